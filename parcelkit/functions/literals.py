"""Parsing of list and dict literals stored as text.

Scrapers store lists and dicts in the Python literal style, single-quoted unless
an item holds a quote (``['Spa', "Children's Play Area"]``). Spark's JSON reader
accepts single-quoted strings, so ``from_json`` parses both quote styles on the
executors without any Python code; text that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}

PRICE_RECORD = "struct<building_type:string,area_type:string,area:string,`price-range`:string>"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_list(c: ColumnOrName) -> Column:
    """List literal → array<string>; null for null or unparseable text."""
    x = _col(c)
    return F.when(F.ltrim(x).startswith("["), F.from_json(x, "array<string>", _JSON_OPTIONS))


def parse_list_or_empty(c: ColumnOrName) -> Column:
    """List literal → array<string>; null, non-list or unparseable text gives an empty array."""
    return F.coalesce(parse_list(c), F.array().cast("array<string>"))


def parse_dict(c: ColumnOrName, value_type: str = "string") -> Column:
    """Dict literal → map<string, value_type>; null for null or unparseable text."""
    x = _col(c)
    return F.when(F.ltrim(x).startswith("{"), F.from_json(x, f"map<string,{value_type}>", _JSON_OPTIONS))


def parse_price_table(c: ColumnOrName) -> Column:
    """Project price table literal → map<config, struct<building_type, area_type, area, price-range>>."""
    return parse_dict(c, PRICE_RECORD)
