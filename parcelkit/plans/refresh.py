"""Rebuild every table from raw ads to the model table in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.plans.features import engineer
from parcelkit.plans.listings import clean_ads, combine_listings
from parcelkit.plans.repair import apply_fixes, impute, model_table, treat
from parcelkit.sources import read_table
from parcelkit.sources.versions import folder_of, replace_table


def refresh_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stage's table, made from the stored table of the stage before, and account for all rows.

    A rerun replaces the tables. One row per stage: rows in and out, and null cells in the table.
    """
    accounts = []

    def write(stage: str, df: DataFrame, rows_in: int) -> tuple[DataFrame, int]:
        table = replace_table(df, folder_of(spark, f"stages/{stage}", data_dir))
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in table.columns])
        rows_out, null_cells = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(nulls), F.lit(0))).first()
        accounts.append((len(accounts) + 1, stage, rows_in, rows_out, rows_in - rows_out, null_cells))
        return table, rows_out

    raw_flats, raw_houses, projects, weights, fixes = (
        read_table(spark, data_dir, name) for name in ("flat_ads", "house_ads", "projects", "amenity_weights", "ad_fixes")
    )
    flats, n_flats = write("clean_flats", clean_ads(raw_flats, "flat"), raw_flats.count())
    houses, n_houses = write("clean_houses", clean_ads(raw_houses, "house"), raw_houses.count())
    table, n = write("combine_listings", combine_listings(flats, houses), n_flats + n_houses)
    for stage, step in (
        ("engineer_features", lambda t: engineer(t, projects, weights)),
        ("apply_ad_fixes", lambda t: apply_fixes(t, fixes)),
        ("treat_outliers", treat),
        ("impute_listings", impute),
        ("build_model_table", model_table),
    ):
        table, n = write(stage, step(table), n)
    return spark.createDataFrame(
        accounts, "position int, stage string, rows_in bigint, rows_out bigint, removed bigint, null_cells bigint"
    )
