"""Gapless numbers within groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 20_000


def number_within(df: DataFrame, group: str, order: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, … within each value of ``group``.

    Rows are dealt into chunks by a hash of ``order``; each chunk numbers its own rows
    and starts where the chunks before it in the group end. ``rows`` is the number of
    rows of ``df`` and sets the number of chunks, so that a chunk stays near
    ``ROWS_PER_CHUNK`` rows even if one group holds all of them. ``df`` is read twice
    and must give the same rows both times; rows that are equal in every column get
    different numbers.
    """
    chunks = rows // ROWS_PER_CHUNK + 1
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(F.col(order)), F.lit(chunks)))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_chunk").alias("_part")).agg(
        F.count(F.lit(1)).alias("_size")
    )
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(order, *[c for c in df.columns if c not in (group, order)])
    numbered = dealt.withColumn("_rank", F.row_number().over(in_chunk))
    matched = numbered.join(starts, (F.col(group) == F.col("_group")) & (F.col("_chunk") == F.col("_part")))
    return matched.select(*df.columns, (F.col("_start") + F.col("_rank") - 1).alias(name))
