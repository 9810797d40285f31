"""Values homes by the most similar ads that stood when the valuation was asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.operators.joins import sized_join
from parcelkit.plans.features import KEY
from parcelkit.plans.listings import typed_ads
from parcelkit.session import cut_lineage
from parcelkit.sources import read_table

ALIKE = ["property_type", "sector", "bedRoom"]
AD_COLUMNS = ["property_id", "price", "price_per_sqft", "area", "scraped_at"]
# Ads that a strip of areas should hold at first, and the growth of strips that held too few.
ADS_PER_STRIP = 64
STRIP_GROWTH = 16


def ad_states(ads: DataFrame) -> DataFrame:
    """Every scrape of an ad with the time ``replaced_at`` of its next scrape (null for the last).

    Scrapes without a time are left out. Of several rows of one ad and time, the one with the
    largest price counts.
    """
    values = F.struct("price", "price_per_sqft", "area", "sector", F.col("bedRoom").cast("double").alias("bedRoom"))
    states = ads.filter("scraped_at is not null").groupBy(*KEY, "scraped_at").agg(F.max(values).alias("ad"))
    in_time = Window.partitionBy(*KEY).orderBy("scraped_at")
    return states.select(*KEY, "scraped_at", "ad.*", F.lead("scraped_at").over(in_time).alias("replaced_at"))


def nearest_ads(requests: DataFrame, states: DataFrame, k: int) -> DataFrame:
    """The ``k`` ads nearest in area to each request, among ads alike that stood at its time.

    ``requests`` has request_id, the columns of ``ALIKE``, wanted_area and requested_at. Equally
    near ads are ordered by later scrape, then by id.

    Areas are cut into strips that hold about ``ADS_PER_STRIP`` ads, and a request meets the ads
    of its own strip and the two beside it. That settles it when the k-th ad lies no further
    away than a strip is wide; the others are tried again with wider strips. So the number of
    ads that a request meets doesn't grow with the table, and a popular sector spreads over many
    strips.
    """
    groups = states.groupBy(*ALIKE).agg(
        F.count(F.lit(1)).alias("n"), F.min("area").alias("least"), F.max("area").alias("most")
    )
    share = (F.col("most") - F.col("least")) * ADS_PER_STRIP / F.col("n")
    # A power of two, so that dividing by it is exact.
    width = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(share, F.lit(1.0)))))
    groups = cut_lineage(groups.withColumn("width", width))
    ads = cut_lineage(sized_join(states, groups.select(*ALIKE, "width"), ALIKE))
    # A request outside the range of areas looks from the nearer end of the range.
    start = F.least(F.greatest("wanted_area", "least"), "most")
    waiting = cut_lineage(sized_join(requests, groups, ALIKE).withColumn("start", start))
    by_distance = Window.partitionBy("request_id").orderBy(
        F.abs(F.col("area") - F.col("wanted_area")), F.desc("scraped_at"), "property_id"
    )
    stood = (F.col("scraped_at") <= F.col("requested_at")) & (
        F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("requested_at"))
    )
    found = None
    growth = 1
    while True:
        strip = F.col("width") * growth
        own = F.floor(F.col("start") / strip)
        asked = waiting.withColumn("strip", F.explode(F.array(own - 1, own, own + 1)))
        offered = ads.withColumn("strip", F.floor(F.col("area") / strip)).drop("width")
        met = asked.join(offered, [*ALIKE, "strip"]).filter(stood).withColumn("rank", F.row_number().over(by_distance))
        met = cut_lineage(
            met.filter(F.col("rank") <= k).select(
                "request_id", "rank", *AD_COLUMNS, (F.abs(F.col("area") - F.col("start")) <= strip).alias("near")
            )
        )
        enough = met.filter((F.col("rank") == k) & F.col("near")).select("request_id", F.lit(True).alias("enough"))
        seen_all = F.greatest(F.col("most") - F.col("start"), F.col("start") - F.col("least")) <= strip
        tried = waiting.join(enough, "request_id", "left").withColumn("enough", F.coalesce("enough", F.lit(False)) | seen_all)
        settled = met.join(tried.filter("enough").select("request_id"), "request_id", "left_semi").drop("near")
        found = settled if found is None else found.unionByName(settled)
        waiting = cut_lineage(tried.filter("not enough").drop("enough"))
        if waiting.isEmpty():
            return found
        growth *= STRIP_GROWTH


def value_requests(requests: DataFrame, ads: DataFrame, k: int = 10) -> DataFrame:
    """Value each request by the median rate of its ``k`` nearest ads, and list these ads.

    ``ads`` has a row per scrape. Requests without sector, bedrooms or a finite area, or without
    any comparable ad, have no rows. Later scrapes never change the rows of a request.
    """
    wanted = requests.select("request_id", *ALIKE, F.col("built_up_area").alias("wanted_area"), "requested_at")
    wanted = wanted.filter(F.abs("wanted_area") < float("inf"))
    states = ad_states(ads).filter("price is not null and area is not null")
    found = nearest_ads(wanted, states, k)
    rate = found.groupBy("request_id").agg(F.median("price_per_sqft").alias("_rate"))
    values = wanted.join(rate, "request_id").select(
        "request_id", (F.col("_rate") * F.col("wanted_area") / 1e7).alias("estimated_price")
    )
    return found.join(values, "request_id").select("request_id", "rank", *AD_COLUMNS, "estimated_price")


def value_by_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every valuation request by the ten most similar ads known when it was made."""
    return value_requests(read_table(spark, data_dir, "valuation_requests"), typed_ads(spark, data_dir))
