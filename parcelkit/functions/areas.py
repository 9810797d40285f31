"""Area parsing from the free-text area field of an ad.

The field runs several areas together, such as
``Super Built up area 1200(111.48 sq.m.)Built Up area: 1100 sq.ft.Carpet area: 650 sq.ft.``.
All parsing is native regular-expression and string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NUMBER = r"([0-9]+(\.[0-9]+)?)"
SUPER_PATTERN = r"Super Built up area " + NUMBER
BUILT_PATTERN = r"Built Up area\s*:\s*" + NUMBER
CARPET_PATTERN = r"Carpet area\s*:\s*" + NUMBER
PLOT_PATTERN = r"Plot area " + NUMBER
SQM_TO_SQFT = 10.7639
# Ratios of the ad's area to a plot area that reveal the unit it was typed in:
# 9 square feet per square yard, and about 10.7 square feet per square metre.
PLOT_UNIT_FACTORS = {9: 9.0, 11: 10.7}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_after(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("double")


def sqm_fallback(text: ColumnOrName, value: Column) -> Column:
    """If the text holds ``<value> (<m> sq.m.)`` with the value written in shortest
    decimal form (a fractional digit included), return m × 10.7639, else the value.

    Whole numbers written without a point therefore keep their square-foot value.
    """
    t = _col(text)
    marker = F.concat(value.cast("string"), F.lit(" ("))
    pos = F.instr(t, marker)
    rest = F.substring(t, pos + F.length(marker), F.lit(1 << 20))
    metres = F.regexp_extract(rest, r"^" + NUMBER + r" sq\.m\.\)", 1).try_cast("double")
    converted = F.when((pos > 0) & metres.isNotNull(), metres * F.lit(SQM_TO_SQFT))
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(converted, value))


def super_built_up_area(text: ColumnOrName) -> Column:
    t = _col(text)
    return sqm_fallback(t, _number_after(t, SUPER_PATTERN))


def built_up_area_raw(text: ColumnOrName) -> Column:
    t = _col(text)
    return sqm_fallback(t, _number_after(t, BUILT_PATTERN))


def carpet_area(text: ColumnOrName) -> Column:
    t = _col(text)
    return sqm_fallback(t, _number_after(t, CARPET_PATTERN))


def plot_area_fallback(text: ColumnOrName, area: ColumnOrName, super_a: Column, built: Column, carpet: Column) -> Column:
    """Built-up area, falling back to the plot area when no other area is given.

    The plot area is scaled when the ad's own area shows it was typed in square
    yards (ratio 9) or square metres (ratio 11).
    """
    plot = _number_after(_col(text), PLOT_PATTERN)
    ratio = F.bround(F.try_divide(_col(area), plot), 0)
    scaled = plot
    for r, factor in PLOT_UNIT_FACTORS.items():
        scaled = F.when(ratio == F.lit(float(r)), plot * F.lit(factor)).otherwise(scaled)
    all_null = super_a.isNull() & built.isNull() & carpet.isNull()
    return F.when(all_null, scaled).otherwise(built)
