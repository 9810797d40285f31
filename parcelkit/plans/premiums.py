"""What listings with an amenity ask more per square foot than their neighbours without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.joins import sized_join
from parcelkit.plans.features import KEY, amenity_items, fill_features
from parcelkit.plans.listings import listings
from parcelkit.plans.repair import treat_outliers
from parcelkit.session import cut_lineage
from parcelkit.sources import read_table

GROUP = ["property_type", "sector"]


def premiums(offers: DataFrame) -> DataFrame:
    """The premium of each amenity, from listings with property_type, sector, price_per_sqft and ``amenities``.

    Within each type and sector, the mean logarithmic rate of listings with the amenity is
    compared with that of the others. The mean of these differences, weighted by how much each
    group tells, gives the premium: 0.1 means 10 % more. It is null for an amenity that no group
    holds both with and without. Rows without a sector or a positive rate take no part.
    """
    rated = offers.filter("sector is not null and price_per_sqft > 0 and amenities is not null")
    rated = rated.select(*GROUP, F.log("price_per_sqft").alias("rate"), "amenities")
    totals = rated.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.sum("rate").alias("total"))
    having = (
        rated.select(*GROUP, "rate", F.explode(F.array_distinct("amenities")).alias("amenity"))
        .filter("amenity is not null")
        .groupBy(*GROUP, "amenity")
        .agg(F.count(F.lit(1)).alias("n1"), F.sum("rate").alias("with"))
    )
    n0 = F.col("n") - F.col("n1")
    difference = F.col("with") / F.col("n1") - F.try_divide(F.col("total") - F.col("with"), n0)
    weight = F.when(n0 > 0, F.col("n1") * n0 / F.col("n"))
    compared = sized_join(having, totals, GROUP).select("amenity", "n1", weight.alias("w"), (weight * difference).alias("wd"))
    return compared.groupBy("amenity").agg(
        F.sum("n1").alias("n_listings"), (F.exp(F.sum("wd") / F.sum("w")) - 1).alias("premium")
    )


def amenity_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premium of every amenity on offer, beside its hand-set luxury weight."""
    priced = treat_outliers(spark, data_dir).select(*KEY, "sector", "price_per_sqft")
    known = fill_features(
        listings(spark, data_dir, [*KEY, "society", "features"]), read_table(spark, data_dir, "projects")
    ).filter("features is not null")
    offers = cut_lineage(priced.join(known.select(*KEY, amenity_items().alias("amenities")), KEY))
    weights = read_table(spark, data_dir, "amenity_weights")
    return sized_join(premiums(offers), weights, ["amenity"], "left").select("amenity", "n_listings", "premium", "weight")
