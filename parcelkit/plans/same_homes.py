"""Groups ads that different sellers posted for the same home."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.plans.listings import stored_listings

# Columns in which two ads of one home agree, null with null.
AGREEING = ["property_type", "society", "sector", "bedRoom", "bathroom", "balcony", "floorNum", "facing"]
AREA_PERCENT = 1


def homes(listings: DataFrame) -> DataFrame:
    """The home of each listing, with the number of its ads and the range of their prices.

    Listings alike agree in ``AGREEING`` and differ in area by at most ``AREA_PERCENT`` percent
    of the larger one; a home is a chain of such listings, named by its smallest property_id.
    Listings without area or society, and independent houses, are homes of their own.

    In order of area, a chain breaks exactly where two neighbours are too far apart. Ads are
    first counted per distinct area, so a much-advertised project sends few rows to the window.
    """
    comparable = F.col("area").isNotNull() & F.col("society").isNotNull() & (F.col("society") != "independent")
    comparable = F.coalesce(comparable, F.lit(False))
    ads = F.count(F.lit(1)).alias("n_listings")
    summary = [F.min("property_id").alias("home_id"), ads, F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")]
    by_area = listings.filter(comparable).groupBy(*AGREEING, "area").agg(*summary)
    rising = Window.partitionBy(*AGREEING).orderBy("area")
    smaller = F.lag("area").over(rising)
    apart = 100 * (F.col("area") - smaller) > AREA_PERCENT * F.col("area")
    chains = by_area.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("chain", F.sum("_new").over(rising))
    chain = Window.partitionBy(*AGREEING, "chain")
    of_areas = chains.select(
        *[F.col(c).alias(f"_{c}") for c in [*AGREEING, "area"]],
        F.min("home_id").over(chain).alias("home_id"),
        F.sum("n_listings").over(chain).alias("n_listings"),
        F.min("lowest_price").over(chain).alias("lowest_price"),
        F.max("highest_price").over(chain).alias("highest_price"),
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*AGREEING, "area"]])
    columns = ["property_id", "property_type", "home_id", "n_listings", "lowest_price", "highest_price"]
    grouped = listings.filter(comparable).join(of_areas, same).select(*columns)
    alone = listings.filter(~comparable).select(
        "property_id", "property_type", F.col("property_id").alias("home_id"), F.lit(1).cast("long").alias("n_listings"),
        F.col("price").alias("lowest_price"), F.col("price").alias("highest_price"),
    )
    return grouped.unionByName(alone)


def same_home_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ads for the same home, with their number and lowest and highest price."""
    return homes(stored_listings(spark, data_dir, ["property_id", *AGREEING, "area", "price"]))
