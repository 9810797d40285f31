"""Aggregations and profiling operators.

All statistics are single-pass aggregates (combined map-side) or the exact
distributed quantiles of ``operators.quantiles``. Outputs are long tables
(one row per column, group or bin) so that their width never depends on data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.operators.joins import sized_join
from parcelkit.operators.quantiles import grouped_quantiles, quantile_columns, value_ranks


def simple_type(dt) -> str:
    """Spark type name in simple form (string, int, double, timestamp, …)."""
    return dt.simpleString()


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: type, row count, nulls, null share and distinct non-null values.

    One aggregate over the table: ``count_distinct`` per column is planned as a
    single expand-and-aggregate, so the table is scanned once.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(simple_type(f.dataType)).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows")).alias("null_share"),
                F.col(f"_d{i}").alias("distinct_values"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of every non-null value of each column (values as text)."""
    parts = [
        df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).filter(
            F.col("value").isNotNull()
        )
        for c in cols
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_tot"))
    return sized_join(counts, totals, ["column_name"]).select(
        "column_name", "value", "rows", (F.col("rows") / F.col("_tot")).alias("share")
    )


FREQUENCY_BANDS = [
    ("Very High (>100)", 101, None),
    ("High (50-100)", 50, 100),
    ("Average (10-49)", 10, 49),
    ("Low (2-9)", 2, 9),
    ("Very Low (1)", 1, 1),
]


def frequency_bands(df: DataFrame, cols: Sequence[str], bands=FREQUENCY_BANDS) -> DataFrame:
    """How many values of each column occur in each frequency band; empty bands give 0."""
    out = None
    for c in cols:
        per_value = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        aggs = []
        for name, lo, hi in bands:
            cond = F.col("_n") >= lo
            if hi is not None:
                cond = cond & (F.col("_n") <= hi)
            aggs.append(F.struct(F.lit(name).alias("band"), F.count_if(cond).alias("values")))
        part = per_value.agg(F.array(*aggs).alias("_a")).select(
            F.lit(c).alias("column_name"), F.explode("_a").alias("r")
        )
        part = part.select("column_name", "r.band", "r.values")
        out = part if out is None else out.unionByName(part)
    return out


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    out = None
    for c in cols:
        base = df.select(F.col(c).cast("double").alias("x"))
        moments = base.agg(
            F.count("x").alias("n"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
        )
        qs = quantile_columns(base, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
        row = attach_row(moments, qs)
        row = row.select(
            F.lit(c).alias("column_name"),
            "n",
            "mean",
            F.when(F.col("n") >= 2, F.col("std")).alias("std"),
            "min",
            "q1",
            "median",
            "q3",
            "max",
        )
        out = row if out is None else out.unionByName(row)
    return out


def attach_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a result with at most one row to a one-row result,
    by an equi-join on a constant key (both sides hold one row)."""
    lk = left.withColumn("_one", F.lit(1))
    rk = right.withColumn("_one", F.lit(1))
    return lk.join(F.broadcast(rk), on="_one", how="left").drop("_one")


def shape_stats(df: DataFrame, col: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (pandas' definitions) of one column."""
    x = F.col(col).cast("double")
    agg = df.agg(
        F.count(x).alias("n"),
        F.skewness(x).alias("g1"),
        F.kurtosis(x).alias("g2"),
        F.stddev_pop(x).alias("_sd"),
    )
    skewness, kurtosis = corrected_shape(F.col("n"), F.col("g1"), F.col("g2"), F.col("_sd"))
    return agg.select("n", skewness.alias("skewness"), kurtosis.alias("kurtosis"))


def corrected_shape(n: Column, g1: Column, g2: Column, sd: Column) -> tuple[Column, Column]:
    """Bias-corrected skewness and excess kurtosis from the plain ones; null where undefined."""
    n = n.cast("double")
    skewness = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when((n >= 3) & (sd > 0), skewness), F.when((n >= 4) & (sd > 0), kurtosis)


def binned_counts(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str]) -> DataFrame:
    """Counts in left-closed, right-open bins; every bin is present, empty ones with 0."""
    x = F.col(col)
    aggs = []
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        aggs.append(
            F.struct(
                F.lit(lab).alias("bin"),
                F.lit(float(lo)).alias("lower"),
                F.lit(float(hi)).alias("upper"),
                F.count_if((x >= lo) & (x < hi)).alias("rows"),
            )
        )
    return df.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("r")).select("r.*")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the last bin is closed."""
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("a"), F.max("x").alias("b"))
    with_rng = attach_row(vals, rng)
    w = (F.col("b") - F.col("a")) / bins
    b = F.when(F.col("b") == F.col("a"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("a")) / w).cast("int"), F.lit(bins - 1))
    )
    counts = with_rng.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "a", "b").filter(
        F.col("a").isNotNull()
    )
    return (
        grid.join(counts, on="bin", how="left")
        .select(
            "bin",
            (F.col("a") + F.col("bin") * (F.col("b") - F.col("a")) / bins).alias("lower"),
            (F.col("a") + (F.col("bin") + 1) * (F.col("b") - F.col("a")) / bins).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott's bandwidth sd·n^(−1/5).

    Values are first reduced to distinct values with counts; each grid point's
    sum runs as one aggregate over (grid point × distinct value), with the grid
    (``points`` rows) broadcast.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    stats = vals.agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("a"), F.max("x").alias("b")
    )
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.filter((F.col("n") >= 2) & (F.col("h") > 0)).select(
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "n",
        "h",
        "a",
        "b",
    )
    grid = grid.withColumn("gx", F.col("a") + F.col("point") * (F.col("b") - F.col("a")) / (points - 1))
    distinct = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    pairs = _grid_join(distinct, grid)
    z = (F.col("gx") - F.col("x")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return pairs.groupBy("point", "gx", "n", "h").agg(F.sum(contrib).alias("_s")).select(
        "point", F.col("gx").alias("x"), (F.col("_s") / (F.col("n") * F.col("h"))).alias("density")
    )


def _grid_join(values: DataFrame, grid: DataFrame) -> DataFrame:
    """Pair every value with every grid point of a fixed-size, broadcast grid."""
    v = values.withColumn("_one", F.lit(1))
    g = grid.withColumn("_one", F.lit(1))
    return v.join(F.broadcast(g), on="_one", how="inner").drop("_one")


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within k·IQR) and outlier count per group."""
    base = df.select(by, F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & F.col(by).isNotNull())
    q = quantile_columns(base, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - k * F.col("iqr")
    hi = F.col("q3") + k * F.col("iqr")
    joined = sized_join(base, q.select(by, "q1", "q3", "iqr"), [by])
    whisk = joined.groupBy(by).agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("outliers"),
    )
    return q.join(whisk, on=by, how="inner").select(
        by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: q1, q3, iqr and the k·IQR fences of a column's non-null values."""
    base = df.select(F.col(col).cast("double").alias("x"))
    q = quantile_columns(base, "x", {"q1": 0.25, "q3": 0.75})
    return q.select(
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_bound"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_bound"),
    )


def group_stats(df: DataFrame, by_cols: Sequence[str], price: str, rate: str) -> DataFrame:
    """Mean and exact median of price and rate per value of each grouping column."""
    out = None
    for c in by_cols:
        base = df.select(
            F.col(c).cast("string").alias("group_value"),
            F.col(price).cast("double").alias("p"),
            F.col(rate).cast("double").alias("r"),
        ).filter(F.col("group_value").isNotNull())
        means = base.groupBy("group_value").agg(
            F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_price"), F.avg("r").alias("mean_rate")
        )
        med_p = quantile_columns(base, "p", {"median_price": 0.5}, ["group_value"]).drop("n")
        med_r = quantile_columns(base, "r", {"median_rate": 0.5}, ["group_value"]).drop("n")
        part = (
            means.join(med_p, "group_value", "left")
            .join(med_r, "group_value", "left")
            .select(
                F.lit(c).alias("group_column"),
                "group_value",
                "n",
                "mean_price",
                "median_price",
                "mean_rate",
                "median_rate",
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def crosstab(df: DataFrame, row: str, col: str, pair: str | None = None) -> DataFrame:
    """Contingency counts over the full grid of observed row and column values (0 when absent).

    A value belongs to the grid if any row has it, also beside a null.
    """
    base = df.select(F.col(row).cast("string").alias("row_value"), F.col(col).alias("property_type"))
    counts = base.groupBy("row_value", "property_type").agg(F.count(F.lit(1)).alias("rows"))
    rows_v = counts.select("row_value").dropna().distinct()
    cols_v = counts.select("property_type").dropna().distinct()
    return (
        _small_grid(rows_v, cols_v)
        .join(counts, ["row_value", "property_type"], "left")
        .select(
            F.lit(pair or row).alias("pair"),
            "row_value",
            "property_type",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def _small_grid(a: DataFrame, b: DataFrame) -> DataFrame:
    """All combinations of two small value lists (distinct category values)."""
    return a.withColumn("_one", F.lit(1)).join(F.broadcast(b.withColumn("_one", F.lit(1))), "_one").drop("_one")


def pivot_mean(df: DataFrame, index: str, columns: str, value: str) -> DataFrame:
    """Mean of ``value`` per (index, columns) cell over the full grid of observed values."""
    base = df.select(index, columns, F.col(value).cast("double").alias("v"))
    cells = base.filter(F.col(index).isNotNull() & F.col(columns).isNotNull()).groupBy(index, columns).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean_v")
    )
    idx = base.filter(F.col(index).isNotNull()).select(index).distinct()
    cols = base.filter(F.col(columns).isNotNull()).select(columns).distinct()
    grid = _small_grid(idx, cols)
    return grid.join(cells, [index, columns], "left").select(
        index, columns, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), F.col("mean_v").alias(f"mean_{value}")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation on pairwise-complete rows for every ordered pair of columns.

    One aggregate computes every pair's co-moments (``regr_*`` skip rows with a
    null in either column), so the table is scanned once.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_count(ya, xb).alias(f"n_{i}_{j}"),
                F.regr_sxy(ya, xb).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(ya, xb).alias(f"sxx_{i}_{j}"),
                F.regr_syy(ya, xb).alias(f"syy_{i}_{j}"),
            ]
            pairs.append((i, j))
    wide = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = (i, j) if i <= j else (j, i)
            n = F.col(f"n_{lo}_{hi}")
            sxy, sxx, syy = F.col(f"sxy_{lo}_{hi}"), F.col(f"sxx_{lo}_{hi}"), F.col(f"syy_{lo}_{hi}")
            # The bounds apply inside the condition: least and greatest would turn a null into a bound.
            bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy)))
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0), bounded)
            if i == j:
                r = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
            structs.append(
                F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), n.cast("bigint").alias("n"), r.alias("correlation"))
            )
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def target_correlation(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of each feature with the target, ranked descending (nulls last)."""
    y = F.col(target).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs.append(F.corr(F.when(x.isNotNull(), y), F.when(y.isNotNull(), x)).alias(f"c{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("correlation")) for i, f in enumerate(features)
    ]
    long = wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    long = long.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
    w = Window.orderBy(F.desc_nulls_last("correlation"), F.asc("feature"))
    return long.withColumn("rank", F.row_number().over(w))


def pair_density(df: DataFrame, x: str, y: str, by: str, bins: int = 20) -> DataFrame:
    """2-D equal-width binned counts of (x, y) per group, bins fitted over all rows."""
    base = df.select(by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull() & F.col(by).isNotNull()
    )
    rng = base.agg(
        F.min("_x").alias("xa"), F.max("_x").alias("xb"), F.min("_y").alias("ya"), F.max("_y").alias("yb")
    )
    j = attach_row(base, rng)

    def bin_of(v, a, b):
        w = (F.col(b) - F.col(a)) / bins
        return F.when(F.col(b) == F.col(a), F.lit(0)).otherwise(
            F.least(F.floor((F.col(v) - F.col(a)) / w).cast("int"), F.lit(bins - 1))
        )

    return j.groupBy(
        by, bin_of("_x", "xa", "xb").alias(f"{x}_bin"), bin_of("_y", "ya", "yb").alias(f"{y}_bin")
    ).agg(F.count(F.lit(1)).alias("rows"))


def cumulative_share(df: DataFrame, col: str, n: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Running share of the ``n`` commonest values (ties by value ascending)."""
    base = df.filter(F.col(col).isNotNull())
    if exclude:
        base = base.filter(~F.col(col).isin(list(exclude)))
    counts = base.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_tot"))
    top = counts.orderBy(F.desc("rows"), F.asc(col)).limit(n)
    top = attach_row(top, total).withColumn("share", F.col("rows") / F.col("_tot"))
    w = Window.orderBy(F.desc("rows"), F.asc(col))
    return top.select(
        F.row_number().over(w).alias("rank"),
        col,
        "rows",
        "share",
        F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_share"),
    )


def ecdf(df: DataFrame, col: str) -> DataFrame:
    """Share of all rows (nulls included in the divisor) at or below each distinct value.

    Uses the bucketed running counts of ``value_ranks``, so no task sorts the
    whole column.
    """
    ranks, _, _ = value_ranks(df.select(col), col)
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return attach_row(ranks, total).select(
        F.col(col), (F.col("cum") / F.col("_all")).alias("ecdf")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in the given order, numbered from 1 as ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


__all__ = [
    "binned_counts",
    "box_stats",
    "column_summary",
    "correlation_matrix",
    "crosstab",
    "cumulative_share",
    "density",
    "describe",
    "ecdf",
    "frequency_bands",
    "group_stats",
    "grouped_quantiles",
    "histogram",
    "iqr_bounds",
    "pair_density",
    "pivot_mean",
    "quantile_columns",
    "shape_stats",
    "target_correlation",
    "top_k",
    "value_counts",
]


def bootstrap_mean_interval(
    df: DataFrame, group_col: str, value_col: str, n_boot: int = 1000, seed: int = 42, level: float = 0.95
) -> DataFrame:
    """Percentile bootstrap interval of the group mean (Poisson bootstrap).

    Each distinct (group, value) with multiplicity c gets, per replicate, a
    Poisson(c) weight drawn from a generator seeded by the seed and a hash of
    the pair, so results do not depend on partitioning. Weighted sums are
    combined per partition in Arrow batches and then per (group, replicate);
    only groups × replicates rows are shuffled, never the rows of a group.
    """
    import numpy as np
    import pandas as pd

    base = df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("x")).dropna()
    counts = base.groupBy("g", "x").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "h", F.xxhash64(F.lit(seed), F.col("g"), F.col("x"))
    )
    g_type = counts.schema["g"].dataType.simpleString()

    def weigh(batches):
        acc: dict = {}
        for pdf in batches:
            for g, x, c, h in zip(pdf["g"], pdf["x"], pdf["c"], pdf["h"]):
                rng = np.random.default_rng([seed & 0xFFFFFFFF, int(h) & 0xFFFFFFFFFFFFFFFF])
                w = rng.poisson(float(c), n_boot).astype(float)
                sw, swx = acc.get(g, (np.zeros(n_boot), np.zeros(n_boot)))
                acc[g] = (sw + w, swx + w * x)
        for g, (sw, swx) in acc.items():
            yield pd.DataFrame({"g": [g] * n_boot, "rep": np.arange(n_boot), "sw": sw, "swx": swx})

    partial = counts.mapInPandas(weigh, f"g {g_type}, rep long, sw double, swx double")
    reps = partial.groupBy("g", "rep").agg(F.sum("sw").alias("sw"), F.sum("swx").alias("swx")).filter(F.col("sw") > 0)
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = reps.groupBy("g").agg(
        F.percentile(F.col("swx") / F.col("sw"), [lo, hi]).alias("_b")
    )
    exact = base.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
    return exact.join(bounds, "g", "left").select(
        F.col("g").alias(group_col),
        "n",
        F.col("mean").alias(f"mean_{value_col}"),
        F.col("_b")[0].alias("lower"),
        F.col("_b")[1].alias("upper"),
    )


# Alert thresholds of the column profile.
MISSING_ALERT_SHARE = 0.05
SKEW_ALERT = 20.0
HIGH_CARDINALITY = 50


def profile(df: DataFrame) -> DataFrame:
    """Per-column profile with alerts (constant, unique, missing, skewed, high cardinality).

    One wide aggregate gathers counts, distinct values, zeros, moments and text
    lengths for every column; the most frequent value of each column comes from
    one stacked count, reduced to its top row per column.
    """
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short")}
    strings = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}")]
        if f.name in numeric:
            x = c.cast("double")
            aggs += [
                F.count_if(x == 0).alias(f"z{i}"),
                F.avg(x).alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
                F.skewness(x).alias(f"g{i}"),
                F.count(x).alias(f"c{i}"),
            ]
        if f.name in strings:
            aggs += [F.min(F.length(c)).alias(f"l0{i}"), F.max(F.length(c)).alias(f"l1{i}"), F.avg(F.length(c)).alias(f"l2{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        num = f.name in numeric
        txt = f.name in strings
        nn = F.col("_rows") - F.col(f"n{i}")
        skew = None
        if num:
            n = F.col(f"c{i}").cast("double")
            skew = F.when(n >= 3, F.col(f"g{i}") * F.sqrt(n * (n - 1)) / (n - 2))
        alerts = F.array_compact(
            F.array(
                F.when(F.col(f"d{i}") == 1, F.lit("constant")),
                F.when((F.col(f"d{i}") == nn) & (nn > 1), F.lit("unique")),
                F.when(F.col(f"n{i}") > F.col("_rows") * MISSING_ALERT_SHARE, F.lit("missing")),
                F.when(F.abs(skew) > SKEW_ALERT, F.lit("skewed")) if num else F.lit(None).cast("string"),
                F.when(F.col(f"d{i}") > HIGH_CARDINALITY, F.lit("high_cardinality")) if txt else F.lit(None).cast("string"),
            )
        )
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(simple_type(f.dataType)).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"n{i}") / F.col("_rows")).alias("null_share"),
                F.col(f"d{i}").alias("distinct_values"),
                (F.col(f"z{i}") if num else F.lit(None)).cast("bigint").alias("zeros"),
                (F.col(f"m{i}") if num else F.lit(None)).cast("double").alias("mean"),
                (F.col(f"s{i}") if num else F.lit(None)).cast("double").alias("std"),
                (F.col(f"lo{i}") if num else F.lit(None)).cast("double").alias("min"),
                (F.col(f"hi{i}") if num else F.lit(None)).cast("double").alias("max"),
                (skew if num else F.lit(None)).cast("double").alias("skewness"),
                (F.col(f"l0{i}") if txt else F.lit(None)).cast("int").alias("min_length"),
                (F.col(f"l1{i}") if txt else F.lit(None)).cast("int").alias("max_length"),
                (F.col(f"l2{i}") if txt else F.lit(None)).cast("double").alias("mean_length"),
                alerts.alias("alerts"),
            )
        )
    long = wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    counts = value_counts(df, [f.name for f in df.schema.fields])
    top = counts.withColumn(
        "_k", F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value")))
    ).filter(F.col("_k") == 1)
    return long.join(
        top.select("column_name", F.col("value").alias("top_value"), F.col("rows").alias("top_count")), "column_name", "left"
    )


# Share of missing cells from which the long report raises an alert.
REPORT_MISSING_SHARE = 0.01


def profile_report(df: DataFrame) -> DataFrame:
    """(column_name, statistic, value, text): one row per column and statistic, alerts included.

    All cells are stacked and counted per column and value, so the work is spread over
    the values of a column as well. Times count as seconds since 1970. An undefined
    statistic has a null value, and an alert on it is 0. ``df`` is read three times, so
    pass a stored table.
    """
    kinds, cells = [], []
    for field in df.schema.fields:
        c, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        if kind == "string":
            text, number = c, F.lit(None).cast("double")
        elif kind == "timestamp":
            text, number = F.lit(None).cast("string"), F.unix_micros(c) / 1e6
        else:
            kind, text, number = "number", F.lit(None).cast("string"), c.cast("double")
        kinds.append((field.name, kind))
        cells.append(F.struct(F.lit(field.name).alias("column_name"), text.alias("text"), number.alias("number")))
    stacked = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")

    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    length = F.length("text")
    counted = (
        stacked.groupBy("column_name", "text", "number")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(~known, F.col("n"))).alias("nulls"),
            F.count_if(known).alias("distinct"),
            F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "text"))).alias("_top"),
            F.min(length).alias("min_length"),
            (F.sum(length * F.col("n")) / F.sum(F.when(length.isNotNull(), F.col("n")))).alias("mean_length"),
            F.max(length).alias("max_length"),
            F.sum(F.when(F.col("number") == 0, F.col("n"))).alias("zeros"),
        )
    )
    numbers = stacked.filter(F.col("number").isNotNull()).select("column_name", "number")
    moments = numbers.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("std"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.skewness("number").alias("g1"),
        F.kurtosis("number").alias("g2"),
        F.stddev_pop("number").alias("sd"),
    )
    skewness, kurtosis = corrected_shape(F.col("n"), F.col("g1"), F.col("g2"), F.col("sd"))
    moments = moments.withColumns({"skewness": skewness, "kurtosis": kurtosis}).drop("n", "g1", "g2", "sd")
    quartiles = quantile_columns(numbers, "number", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["column_name"]).drop("n")
    wide = df.sparkSession.createDataFrame(kinds, "column_name string, kind string")
    for part in (counted, moments, quartiles):  # one row per column of the table
        wide = wide.join(F.broadcast(part), "column_name", "left")
    wide = wide.fillna(0, ["rows", "nulls", "distinct", "zeros"])

    filled = F.col("rows") - F.col("nulls")
    null_share = F.try_divide(F.col("nulls"), F.col("rows"))
    every = {
        "rows": F.col("rows"),
        "nulls": F.col("nulls"),
        "null_share": null_share,
        "distinct": F.col("distinct"),
        "top_count": -F.col("_top.less"),
        "alert_constant": F.col("distinct") == 1,
        "alert_unique": (F.col("distinct") == filled) & (filled > 0),
        "alert_missing": null_share > REPORT_MISSING_SHARE,
    }
    measures = ["mean", "std", "min", "q1", "median", "q3", "max", "zeros", "skewness", "kurtosis"]
    own = {
        "number": {**{m: F.col(m) for m in measures}, "alert_skewed": F.abs("skewness") > SKEW_ALERT},
        "timestamp": {"min": F.col("min"), "max": F.col("max")},
        "string": {
            "top": F.lit(None),
            **{m: F.col(m) for m in ("min_length", "mean_length", "max_length")},
            "alert_high_cardinality": F.col("distinct") > HIGH_CARDINALITY,
        },
    }

    def rows_of(statistics: dict[str, Column]) -> Column:
        out = []
        for name, value in statistics.items():
            value = value.cast("double")
            if name.startswith("alert_"):
                value = F.coalesce(value, F.lit(0.0))
            text = F.col("_top.text") if name == "top" else F.lit(None).cast("string")
            out.append(F.struct(F.lit(name).alias("statistic"), value.alias("value"), text.alias("text")))
        return F.array(*out)

    lists = F.coalesce(*[F.when(F.col("kind") == kind, rows_of({**every, **more})) for kind, more in own.items()])
    return wide.select("column_name", F.explode(lists).alias("s")).select("column_name", "s.*")


def _pairs(cols):
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]


def associations(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Spearman (numeric pairs), Cramér's V (categorical pairs) and nullity correlation
    (pairs of columns with missing values), as one long table (method, column_a, column_b, value).

    Spearman is Pearson on average ranks from the bucketed rank operator; Cramér's V
    uses the χ² of each pair's contingency counts against its margins.
    """
    key = list(key)
    ranked = df.select(*key)
    for c in numeric:
        ranks, _, _ = value_ranks(df.select(F.col(c).cast("double").alias(c)), c)
        avg_rank = ranks.select(F.col(c).alias("_v"), ((F.col("cum_before") + F.col("cum") + 1) / 2.0).alias(f"_r_{c}"))
        part = sized_join(df.select(*key, F.col(c).cast("double").alias("_v")), avg_rank, ["_v"], "left").select(*key, f"_r_{c}")
        ranked = ranked.join(part, key, "left")
    spear = correlation_matrix(ranked.select(*[F.col(f"_r_{c}").alias(c) for c in numeric]), list(numeric))
    spear = spear.filter(F.col("column_a") < F.col("column_b")).select(
        F.lit("spearman").alias("method"), "column_a", "column_b", F.col("correlation").alias("value")
    )
    out = spear
    for a, b in _pairs(list(categorical)):
        base = df.select(F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b")).dropna()
        cells = base.groupBy("a", "b").agg(F.count(F.lit(1)).alias("o"))
        ra = cells.groupBy("a").agg(F.sum("o").alias("na"))
        rb = cells.groupBy("b").agg(F.sum("o").alias("nb"))
        n = cells.agg(F.sum("o").alias("n"), F.count_distinct("a").alias("r"), F.count_distinct("b").alias("k"))
        grid = _small_grid(ra, rb)
        full = attach_row(grid.join(cells, ["a", "b"], "left").fillna(0, subset=["o"]), n)
        e = F.col("na") * F.col("nb") / F.col("n")
        chi = full.agg(F.sum((F.col("o") - e) ** 2 / e).alias("chi2"), F.first("n").alias("n"), F.first("r").alias("r"), F.first("k").alias("k"))
        v = chi.select(
            F.lit("cramers_v").alias("method"),
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.when(F.least("r", "k") > 1, F.sqrt(F.col("chi2") / F.col("n") / (F.least("r", "k") - 1))).alias("value"),
        )
        out = out.unionByName(v)
    flags = df.select(*[F.col(f"`{c}`").isNull().cast("double").alias(c) for c in df.columns])
    null_cols = [c for c in df.columns]
    nul = correlation_matrix(flags, null_cols).filter(
        (F.col("column_a") < F.col("column_b")) & F.col("correlation").isNotNull()
    ).select(F.lit("nullity").alias("method"), "column_a", "column_b", F.col("correlation").alias("value"))
    return out.unionByName(nul)
