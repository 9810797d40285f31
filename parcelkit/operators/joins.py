"""Join operators with size-checked broadcasting and hot-key handling.

A side is broadcast only after a count shows it is below ``max_broadcast_rows``;
beyond that the join shuffles and adaptive execution splits skewed partitions.
Lookups against a table with a hot key (one society holding a tenth of all
ads) send the hot keys' few lookup rows by broadcast and shuffle only the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Column | list,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join that broadcasts ``right`` only when a count proves it small."""
    if how in ("inner", "left", "left_semi", "left_anti", "leftsemi", "leftanti", "left_outer") and is_small(
        right, max_broadcast_rows
    ):
        right = F.broadcast(right)
    return left.join(right, on=on if not isinstance(on, tuple) else list(on), how=how)


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """All keys holding at least ``min_share`` of the non-null rows: 1 / ``min_share`` at most."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    return [r[0] for r in counts.filter(F.col("_n") >= F.lit(min_share * total)).orderBy(key).collect()]


def skew_aware_lookup(
    left: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join against a lookup table with unique keys, safe under hot keys.

    Small lookups are broadcast outright. Otherwise the rows of hot keys join a
    broadcast slice of the lookup (bounded by the hot-key count) and the other
    rows join by shuffle, so no reducer receives a hot key's whole share.
    """
    if is_small(lookup, max_broadcast_rows):
        return left.join(F.broadcast(lookup), left[left_key] == lookup[right_key], how)
    hot = hot_keys(left, left_key)
    if not hot:
        return left.join(lookup, left[left_key] == lookup[right_key], how)
    hot_lit = [F.lit(h) for h in hot]
    is_hot = F.col(left_key).isin(*hot_lit)
    left_hot = left.filter(is_hot)
    left_rest = left.filter(~is_hot | F.col(left_key).isNull())
    lk_hot = lookup.filter(F.col(right_key).isin(*hot_lit))
    lk_rest = lookup.filter(~F.col(right_key).isin(*hot_lit))
    a = left_hot.join(F.broadcast(lk_hot), left_hot[left_key] == lk_hot[right_key], how)
    b = left_rest.join(lk_rest, left_rest[left_key] == lk_rest[right_key], how)
    return a.unionByName(b)


def update_from(df: DataFrame, other: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Non-null cells of ``other`` overwrite the matching cells of ``df``; no rows are added.

    ``other`` must be unique on ``key``.
    """
    renamed = other.select(*key, *[F.col(c).alias(f"_upd_{c}") for c in cols])
    joined = df.join(renamed, on=list(key), how="left")
    return joined.select(
        *[F.coalesce(F.col(f"_upd_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def patch_cells(
    df: DataFrame,
    patches: DataFrame,
    key: str,
    field_col: str = "field",
    value_col: str = "value",
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply (key, field, value) corrections: one pivot of the patches, one join.

    ``patches`` must hold at most one row per (key, field). ``fields`` maps each
    patchable column to the type its value is cast to; a value out of the type's range
    changes nothing. The pivot runs over the fixed list of patchable fields, so its width
    is bounded.
    """
    fields = dict(fields or {})
    wide = (
        patches.filter(F.col(field_col).isin(list(fields)) & F.col(value_col).isNotNull())
        .groupBy(key)
        .pivot(field_col, list(fields))
        .agg(F.first(value_col))
    )
    wide = wide.select(key, *[F.col(f).try_cast(t).alias(f) for f, t in fields.items()])
    return update_from(df, wide, [key], list(fields))
