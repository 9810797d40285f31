"""Encoders with separate fit and apply steps, so that they can be refitted
inside every training split.

A fit returns plain statistics (means, levels, group means) computed by one
aggregate on the executors. Numbers per level are held as literals, which an apply
projects without a shuffle; a column with more than ``LITERAL_LEVELS`` levels keeps
them as a table, which an apply joins, so no number of levels reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.operators.joins import is_small, skew_aware_lookup
from parcelkit.session import cut_lineage

# Columns with more levels than this keep their numbers in a table.
LITERAL_LEVELS = 10_000
# Indicators are features of their own, and their names stay on the driver.
MAX_INDICATORS = 100_000


@dataclass
class Standardizer:
    """z = (x − mean) / population std per column; constant columns give 0."""

    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> Standardizer:
        row = df.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)],
        ).first()
        means = {c: float(row[f"m_{i}"]) if row[f"m_{i}"] is not None else 0.0 for i, c in enumerate(cols)}
        stds = {c: float(row[f"s_{i}"]) if row[f"s_{i}"] is not None else 0.0 for i, c in enumerate(cols)}
        return cls(means, stds)

    def column(self, c: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(c)).cast("double")
        s = self.stds.get(c, 0.0)
        if s > 0 and not math.isnan(s):
            return (x - F.lit(self.means[c])) / F.lit(s)
        return F.when(x.isNotNull(), F.lit(0.0))

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.column(c) for c in self.means})


def distinct_levels(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def numbered_levels(levels: DataFrame, col: str) -> DataFrame:
    """``levels`` with ``number``, their position in ascending order from 0.

    The levels are sorted over all tasks; the driver sees one count per partition.
    """
    place = cut_lineage(levels.orderBy(col)).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    counts = sorted(place.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for number, rows in counts:
        starts.append((number, before))
        before += rows
    first = levels.sparkSession.createDataFrame(starts, "_part long, _first long")
    in_part = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    joined = place.withColumn("_part", part).join(F.broadcast(first), "_part")
    return joined.select(col, (F.col("_first") + in_part).cast("double").alias("number"))


@dataclass
class LevelNumbers:
    """A number per level of a column, and one for all other values."""

    col: str
    other: float
    literals: dict = field(default_factory=dict)
    table: DataFrame | None = None

    @property
    def joined(self) -> str:
        return f"_number_{self.col}"

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the numbers of a column with many levels; ``column`` and ``known`` need them."""
        if self.table is None:
            return df
        lookup = self.table.select(F.col(self.col).alias("_level"), F.col("number").alias(self.joined))
        return skew_aware_lookup(df, lookup, self.col, "_level").drop("_level")

    def _found(self) -> Column:
        if self.table is not None:
            return F.col(self.joined)
        if not self.literals:
            return F.lit(None).cast("double")
        pairs = [x for v, n in self.literals.items() for x in (F.lit(v), F.lit(float(n)))]
        return F.try_element_at(F.create_map(*pairs), F.col(self.col))

    def known(self) -> Column:
        """True where the value is one of the levels."""
        return self._found().isNotNull()

    def column(self) -> Column:
        return F.coalesce(self._found(), F.lit(float(self.other)))


@dataclass
class OrdinalEncoder:
    """0-based codes in ascending binary order; unseen values get one extra code."""

    numbers: dict[str, LevelNumbers] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> OrdinalEncoder:
        numbers = {}
        for c in cols:
            levels = distinct_levels(df, c)
            if is_small(levels, LITERAL_LEVELS):
                numbers[c] = cls.from_levels(c, sorted(r[0] for r in levels.collect()))
            else:
                table = cut_lineage(numbered_levels(levels, c))
                numbers[c] = LevelNumbers(c, table.count(), table=table)
        return cls(numbers)

    @staticmethod
    def from_levels(col: str, levels: Sequence) -> LevelNumbers:
        return LevelNumbers(col, len(levels), {v: i for i, v in enumerate(levels)})

    def attach(self, df: DataFrame) -> DataFrame:
        """Join what ``column`` needs for columns with many levels."""
        for n in self.numbers.values():
            df = n.attach(df)
        return df

    def column(self, c: str) -> Column:
        return self.numbers[c].column()

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        coded = self.attach(df).withColumns({f"{c}{suffix}": self.column(c) for c in self.numbers})
        return coded.drop(*[n.joined for n in self.numbers.values()])


@dataclass
class OneHotEncoder:
    """0/1 indicators for every fitted level but the first (sorted); null → all 0."""

    levels: dict[str, list] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> OneHotEncoder:
        found = {}
        for c in cols:
            levels = distinct_levels(df, c)
            if not is_small(levels, MAX_INDICATORS):
                raise ValueError(f"column {c} would give more than {MAX_INDICATORS} indicators")
            found[c] = sorted(r[0] for r in levels.collect())
        return cls(found)

    def names(self) -> list[str]:
        return [f"{c}={v}" for c, lv in self.levels.items() for v in lv[1:]]

    def columns(self) -> list[Column]:
        out = []
        for c, lv in self.levels.items():
            for v in lv[1:]:
                out.append(F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)))
        return out


def target_numbers(df: DataFrame, col: str, target: Column) -> LevelNumbers:
    """The smoothed mean of the target per level, and the overall mean for other values."""
    means = cut_lineage(smoothed_group_means(df, col, target))
    prior = means.filter(F.col(col).isNull()).first()["encoded"] or 0.0
    levels = means.filter(F.col(col).isNotNull()).select(col, F.col("encoded").alias("number"))
    if is_small(levels, LITERAL_LEVELS):
        return LevelNumbers(col, prior, dict(levels.collect()))
    return LevelNumbers(col, prior, table=levels)


def smoothed_group_means(df: DataFrame, col: str, target: Column, k: float = 20.0, f: float = 10.0) -> DataFrame:
    """Per group: n, group mean of the target and the smoothed encoding, plus a final
    row with a null group carrying n = 0 and the prior. Fully distributed."""
    base = df.select(F.col(col).alias(col), target.cast("double").alias("_y"))
    prior = base.agg(F.avg("_y").alias("_prior"))
    groups = base.filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("group_mean")
    )
    g = groups.withColumn("_one", F.lit(1)).join(F.broadcast(prior.withColumn("_one", F.lit(1))), "_one").drop("_one")
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("n") - F.lit(k)) / F.lit(f)))
    enc = g.select(col, "n", "group_mean", (w * F.col("group_mean") + (F.lit(1.0) - w) * F.col("_prior")).alias("encoded"))
    unseen = prior.select(
        F.lit(None).cast("string").alias(col),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("group_mean"),
        F.col("_prior").alias("encoded"),
    )
    return enc.unionByName(unseen)
