"""Hands the listings to tools outside the cluster as CSV files and takes them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit.plans.listings import listings
from parcelkit.sources.tables import read_exact_csv, write_exact_csv
from parcelkit.sources.versions import folder_of, new_version


def exchange_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings as CSV files and return them as read back, equal cell for cell.

    Each run writes a new version of the files, complete in itself, beside the older ones.
    """
    table = listings(spark, data_dir)
    path = new_version(folder_of(spark, "listings_csv", data_dir))
    write_exact_csv(table, path)
    return read_exact_csv(spark, path, table.schema)
