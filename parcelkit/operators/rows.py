"""Row-level operators: junk filters, de-duplication, sampling, fills and recodes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the largest ``order_col``.

    Written as ``max(struct(order_col, …))`` so the aggregate combines map-side
    before the shuffle; ties at the same ``order_col`` are broken by the other
    columns, which keeps the result deterministic.
    """
    others = [c for c in df.columns if c not in key and c != order_col]
    packed = F.struct(*[F.col(order_col)] + [F.col(c) for c in others]).alias("_r")
    best = df.groupBy(*key).agg(F.max(packed).alias("_r"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"_r.{c}").alias(c) for c in [order_col] + others]).select(
        *df.columns
    )


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop whole-row (or ``cols``) duplicates; nulls compare equal."""
    return df.dropDuplicates(list(cols) if cols else None)


def duplicate_summary(df: DataFrame, id_col: str) -> DataFrame:
    """Row count, distinct rows (nulls equal), extra copies, distinct ids and ids with
    more than one distinct row. Two aggregations, both combined map-side."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_copies")
    )
    stats = per_id.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_versions") > 1).alias("rescraped_ids"),
    )
    return stats.select(
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        "distinct_ids",
        "rescraped_ids",
    )


def hash_unit(seed: int, cols: Sequence[str]) -> Column:
    """Deterministic pseudo-uniform value in [0, 1) from a seed and key columns.

    Depends only on the seed and the key, so it is stable under repartitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def sample_rows(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, drawn with equal chance by a seeded hash.

    A cheap count sizes a hash threshold that keeps a little more than ``n`` rows
    in expectation, so only about ``n`` rows reach the final top-n; the full top-n
    runs only in the rare case that too few pass the threshold.
    """
    scored = df.withColumn("_u", hash_unit(seed, key))
    total = df.count()
    if total <= n:
        return df
    margin = 10.0 * math.sqrt(n) + 100.0
    frac = min(1.0, (n + margin) / total)
    order = [F.col("_u")] + [F.col(k) for k in key]
    pre = scored.filter(F.col("_u") < F.lit(frac))
    if frac < 1.0 and pre.count() < n:
        pre = scored
    return pre.orderBy(*order).limit(n).drop("_u")


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Per-column constant fills of nulls."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def recode(df: DataFrame, col: str, mapping: Mapping[str, object], out: str | None = None) -> DataFrame:
    """Whole-value remap through a map literal; unmapped values pass through."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.try_element_at(m, F.col(col))
    return df.withColumn(out or col, F.when(mapped.isNull(), F.col(col)).otherwise(mapped))


def reshape(
    df: DataFrame,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    add: Mapping[str, object] | None = None,
) -> DataFrame:
    """Drop columns, rename columns and add constant columns."""
    out = df.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if add:
        out = out.withColumns({k: F.lit(v) for k, v in add.items()})
    return out


def drop_keys(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove rows whose key appears in ``keys`` (anti join)."""
    return df.join(keys.select(*key).distinct(), on=list(key), how="left_anti")
