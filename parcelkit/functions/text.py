"""Column expressions that turn scraped ad text into typed values.

Every function takes and returns a ``Column`` built from Spark's native string
functions, so parsing stays inside whole-stage codegen on the executors.
Spark 4 runs in ANSI mode: casts use ``try_cast`` so that bad text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A rating such as "4.2 ★" or "3★": digits, optional decimals, at most one space, a star.
RATING_PATTERN = r"[0-9]+(\.[0-9]+)? ?★"
ZERO_WIDTH_SPACE = "\u200b"
NO_BREAK_SPACE = "\u00a0"
# A price the cleaner accepts: a number, one space, and the unit Lac or Crore.
PRICE_PATTERN = r"^([0-9]+(\.[0-9]+)?) (Lac|Crore)$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: ColumnOrName) -> Column:
    """Canonical project / society name: no rating, no zero-width or no-break spaces,
    single inner spaces, trimmed, lower-case."""
    x = F.regexp_replace(_col(c), RATING_PATTERN, "")
    x = F.replace(x, F.lit(ZERO_WIDTH_SPACE), F.lit(""))
    x = F.replace(x, F.lit(NO_BREAK_SPACE), F.lit(" "))
    x = F.regexp_replace(x, r"\s+", " ")
    return F.lower(F.trim(x))


def collapse_spaces(c: ColumnOrName) -> Column:
    """Trim and collapse inner white space runs to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def is_valid_price(c: ColumnOrName) -> Column:
    """True for text of the form '<number> Lac' or '<number> Crore'."""
    return _col(c).rlike(PRICE_PATTERN)


def parse_price(c: ColumnOrName, digits: int) -> Column:
    """Price in crore: Lac divides by 100, Crore is taken as is; rounded half-even."""
    text = _col(c)
    number = F.regexp_extract(text, PRICE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(text, PRICE_PATTERN, 3)
    crore = F.when(unit == "Lac", number / F.lit(100.0)).when(unit == "Crore", number)
    return F.bround(crore, digits)


def parse_rate(c: ColumnOrName) -> Column:
    """Rate per square foot from text such as '₹ 5,000/sq.ft.'."""
    head = F.substring_index(_col(c), "/", 1)
    return F.regexp_replace(head, "[₹,\\s\u00a0]", "").try_cast("double")


def derive_area(price: ColumnOrName, rate: ColumnOrName, scale: float = 1e7) -> Column:
    """Area = price · 10⁷ / rate, rounded half-even to a whole number; null-safe."""
    return F.bround(F.try_divide(_col(price) * F.lit(scale), _col(rate)), 0)


def leading_int(c: ColumnOrName) -> Column:
    """Leading run of digits as an integer, null when the text does not start with one."""
    return F.regexp_extract(_col(c), r"^\s*([0-9]+)", 1).try_cast("int")


def first_token(c: ColumnOrName) -> Column:
    return F.split_part(_col(c), F.lit(" "), F.lit(1))


def parse_balcony(c: ColumnOrName) -> Column:
    """Balcony label: first token, with 'No' read as '0'; '3+' stays text."""
    tok = first_token(c)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).when(tok == "No", F.lit("0")).otherwise(tok)


def parse_floor(c: ColumnOrName) -> Column:
    """Floor number from '4th of 9', 'Ground of 4', 'Lower Ground' or 'Basement of 4'."""
    tok = first_token(c)
    digits = F.regexp_extract(tok, r"([0-9]+)", 1).try_cast("int")
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("int"))
        .when(tok.isin("Ground", "Lower"), F.lit(0))
        .when(tok == "Basement", F.lit(-1))
        .otherwise(digits)
    )


def strip_suffix(c: ColumnOrName, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``."""
    x = _col(c)
    return F.when(x.endswith(suffix), F.substring(x, F.lit(1), F.length(x) - F.lit(len(suffix)))).otherwise(x)


def ad_sector(c: ColumnOrName, drop_suffix: str | None = None) -> Column:
    """Sector of an ad: lower-cased text after the last ' in ' of its title, with one
    trailing ``drop_suffix`` removed when given; null when the title has no ' in '."""
    name = _col(c)
    tail = F.lower(F.substring_index(name, " in ", -1))
    if drop_suffix:
        tail = strip_suffix(tail, drop_suffix.lower())
    return F.when(name.contains(" in "), tail)


def first_int(c: ColumnOrName) -> Column:
    """First run of digits anywhere in the text, as an integer ('sector 37c' → 37)."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("int")


def leading_number(c: ColumnOrName) -> Column:
    """Leading decimal number of trimmed text ('1200 sq.ft.' → 1200.0), else null."""
    return F.regexp_extract(F.trim(_col(c)), r"^([0-9]+(\.[0-9]+)?)", 1).try_cast("double")
