"""Offers the closest catalogue names for projects that nobody finds by the name given."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.functions.text import collapse_spaces
from parcelkit.session import cut_lineage
from parcelkit.sources import read_table

NAMES_PER_BLOCK = 2_000


def suggest_names(lookups: DataFrame, projects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` catalogue names with the fewest edits to each unknown ``project_name``.

    Case, outer and repeated spaces don't count; equally close names come in binary order. Lookups
    without a name, or with a name of the catalogue, have no rows.

    Each distinct unknown name is compared with blocks of the catalogue, and only the best of
    each block move on. The work is the number of distinct unknown names times that of projects.
    """
    catalogue = projects.filter("PropertyName != 'PropertyName'").select(F.col("PropertyName").alias("project")).distinct()
    catalogue = cut_lineage(catalogue)
    wanted = lookups.select("lookup_id", F.lower(collapse_spaces("project_name")).alias("name")).filter("name is not null")
    unknown = cut_lineage(wanted.join(catalogue.select(F.lower("project").alias("name")), "name", "left_anti"))
    n_blocks = math.ceil(catalogue.count() / NAMES_PER_BLOCK)
    if n_blocks == 0:
        return unknown.limit(0).select("lookup_id", F.lit(1).alias("rank"), F.lit("").alias("project"), F.lit(0).alias("distance"))
    blocks = catalogue.groupBy(F.pmod(F.xxhash64("project"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list("project").alias("projects")
    )
    asked = unknown.select("name").distinct().withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    edits = F.transform(
        "projects", lambda p: F.struct(F.levenshtein(F.col("name"), F.lower(p)).alias("distance"), p.alias("project"))
    )
    best = asked.join(blocks, "block").select("name", F.explode(F.slice(F.array_sort(edits), 1, k)).alias("found"))
    closest = Window.partitionBy("name").orderBy("found")
    ranked = best.select("name", "found.*", F.row_number().over(closest).alias("rank")).filter(F.col("rank") <= k)
    return unknown.join(ranked, "name").select("lookup_id", "rank", "project", "distance")


def suggest_project_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five catalogue names for every recommendation request that names no known project."""
    return suggest_names(read_table(spark, data_dir, "project_lookups"), read_table(spark, data_dir, "projects"))
