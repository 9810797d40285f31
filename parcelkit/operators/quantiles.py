"""Exact, distributed order statistics.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
so a large group lands in one task. These operators instead (1) pre-aggregate to
distinct (group, value) counts, (2) split each group's values into range buckets
at approximate cut points, (3) run cumulative counts per bucket and add
per-bucket offsets, and (4) pick the values at the wanted ranks with a small
range join. Every step is a shuffle on (group, bucket), so no task holds more
than a bucket of one group. Interpolation is linear at (n − 1)·p, as NumPy's
default and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.operators.joins import is_small, sized_join

DEFAULT_BUCKETS = 64
IN_MEMORY_DISTINCT_VALUES = 1_000_000
_G0 = "_g0"


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_G0, F.lit(0)), [_G0]


def value_ranks(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Distinct (group, value) rows with ``cnt``, ``cum_before`` and ``cum`` (rows below /
    at or below the value within its group), plus the per-bucket offset table."""
    df, g = _groups(df, group_cols)
    v = F.col(value_col)
    counts = df.filter(v.isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*g).agg(F.percentile_approx(value_col, probs, 10000).alias("_cuts"))
    with_cuts = sized_join(counts, cuts, g)
    bucketed = with_cuts.withColumn("_b", F.size(F.filter("_cuts", lambda x: x < v))).drop("_cuts")
    within = bucketed.withColumn(
        "_within",
        F.sum("cnt").over(
            Window.partitionBy(*g, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = bucketed.groupBy(*g, "_b").agg(F.sum("cnt").alias("_btot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_btot").over(Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    ranks = sized_join(within, offsets.select(*g, "_b", "_off"), g + ["_b"]).select(
        *g,
        F.col(value_col),
        "_b",
        "cnt",
        (F.col("_off") + F.col("_within") - F.col("cnt")).alias("cum_before"),
        (F.col("_off") + F.col("_within")).alias("cum"),
    )
    return ranks, offsets, g


def grouped_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    max_in_memory_values: int = IN_MEMORY_DISTINCT_VALUES,
) -> DataFrame:
    """Exact quantiles per group: columns ``group_cols…, p, value, n``.

    ``value`` interpolates linearly between the order statistics at
    floor((n − 1)·p) and the next one. Groups with no non-null value are absent.

    A cheap count of distinct (group, value) pairs picks the plan: when they are
    few, one ``percentile`` aggregate (its buffers hold distinct values with
    counts) is exact and fastest; beyond that the bucketed rank plan runs, which
    never holds more than one bucket of one group in a task.
    """
    keys = list(group_cols)
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_c"))
    if is_small(counts, max_in_memory_values):
        p_arr = F.array(*[F.lit(float(p)) for p in probs])
        agg = counts.groupBy(*keys).agg(
            F.sum("_c").alias("n"),
            F.percentile(F.col(value_col).cast("double"), [float(p) for p in probs], F.col("_c")).alias("_q"),
        )
        z = agg.select(*keys, "n", F.posexplode(F.arrays_zip(p_arr.alias("p"), F.col("_q").alias("v"))))
        return z.select(*keys, F.col("col.p").alias("p"), F.col("col.v").alias("value"), "n")
    ranks, offsets, g = value_ranks(df, value_col, group_cols, buckets)
    sizes = offsets.groupBy(*g).agg(F.sum("_btot").alias("n"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    needed = (
        sizes.withColumn("p", F.explode(p_arr))
        .withColumn("_pos", (F.col("n") - 1) * F.col("p"))
        .withColumn("_lo", F.floor("_pos").cast("long"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .withColumn("_side", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_r", F.when(F.col("_side") == 0, F.col("_lo")).otherwise(F.col("_hi")))
    )
    # Locate the bucket of each wanted rank from the small offset table. Columns of
    # the right sides are renamed so the joins never compare a lineage with itself.
    off = offsets.select(*[F.col(c).alias(f"_o{c}") for c in g], "_b", "_off", "_btot")
    cond = [F.col(c) == F.col(f"_o{c}") for c in g] + [
        F.col("_r") >= F.col("_off"),
        F.col("_r") < F.col("_off") + F.col("_btot"),
    ]
    located = needed.join(F.broadcast(off) if is_small(off) else off, on=cond, how="inner").select(
        *needed.columns, F.col("_b").alias("_lb")
    )
    rk = ranks.select(*[F.col(c).alias(f"_k{c}") for c in g], "_b", F.col(value_col).alias("_v"), "cum_before", "cum")
    cond2 = [F.col(c) == F.col(f"_k{c}") for c in g] + [
        F.col("_lb") == F.col("_b"),
        F.col("_r") >= F.col("cum_before"),
        F.col("_r") < F.col("cum"),
    ]
    picked = located.join(rk, on=cond2, how="inner").select(*g, "p", "n", "_frac", "_side", "_v")
    out = picked.groupBy(*g, "p", "n", "_frac").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_vhi"),
    )
    value = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    res = out.select(*g, "p", F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(value).alias("value"), "n")
    if not group_cols:
        res = res.drop(_G0)
    return res


def quantile_columns(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles as one wide row per group: ``group_cols…, n, <name>…``."""
    q = grouped_quantiles(df, value_col, list(probs.values()), group_cols)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    return q.groupBy(*group_cols, "n").agg(*aggs) if group_cols else q.groupBy("n").agg(*aggs)
