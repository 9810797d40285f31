"""Market reports: how asking prices of ads change over time and compare with the project catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.functions.text import clean_name
from parcelkit.plans.features import KEY
from parcelkit.plans.listings import listings, typed_ads
from parcelkit.plans.recommender import project_price_configs
from parcelkit.sources.versions import folder_of, replace_table


def price_versions(ads: DataFrame) -> DataFrame:
    """One row per asking price of an ad and the period in which it held.

    ``ads`` has a row per scrape; rows without price or time are left out, and the lowest
    of several prices at one time counts. A price that returns later is a new version.
    """
    scrapes = ads.filter("price is not null and scraped_at is not null").groupBy(*KEY, "scraped_at").agg(F.min("price").alias("price"))
    in_time = Window.partitionBy(*KEY).orderBy("scraped_at")
    before = F.lag("price").over(in_time)
    changes = scrapes.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before") != F.col("price")))
    return changes.select(
        *KEY,
        F.row_number().over(in_time).alias("version"),
        "price",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(in_time).alias("valid_to"),
        F.when(F.col("_before") != 0, F.col("price") / F.col("_before") - 1).alias("change"),
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history of every flat and house ad."""
    return replace_table(price_versions(typed_ads(spark, data_dir)), folder_of(spark, "price_history", data_dir))


def asking_vs_catalogue_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking prices of ads against their project's catalogue range, per configuration and property type.

    Listings are counted per distinct price before they meet the catalogue, so a society
    with very many ads sends few rows through the join.
    """
    catalogue = project_price_configs(spark, data_dir).select(
        "project",
        "config",
        "price_low",
        "price_high",
        clean_name("project").alias("society"),
        F.regexp_extract("config", r"^([0-9]+) BHK$", 1).try_cast("int").alias("bedRoom"),
    )
    asked = (
        listings(spark, data_dir, ["property_id", "property_type", "society", "bedRoom", "price"])
        .filter("price is not null")
        .groupBy("society", "bedRoom", "property_type", "price")
        .agg(F.count(F.lit(1)).alias("ads"))
    )
    price = F.round("price", 4)
    below, above = price < F.round("price_low", 4), price > F.round("price_high", 4)
    return (
        asked.join(catalogue, ["society", "bedRoom"])
        .groupBy("project", "config", "property_type", "price_low", "price_high")
        .agg(
            F.sum("ads").alias("n"),
            F.percentile("price", 0.5, F.col("ads")).alias("median_price"),
            F.sum(F.when(below, F.col("ads")).when(~below, 0)).alias("n_below"),
            F.sum(F.when(above, F.col("ads")).when(~above, 0)).alias("n_above"),
        )
    )
