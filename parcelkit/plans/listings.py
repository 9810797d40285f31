"""Cleaning jobs: raw scraped ads → one typed row per ad → the combined listings table.

Raw ads arrive as text. Cleaning drops junk rows (repeated headers, 'Price on
Request', malformed prices, ads without bedrooms), keeps the latest scrape of
each ad, and types every field with native column expressions. The combined
``listings`` table is the input of every later job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions import text as tx
from parcelkit.operators.rows import latest_per_key, sample_rows
from parcelkit.session import cut_lineage
from parcelkit.sources import read_table

LISTING_COLUMNS = [
    "property_id",
    "property_type",
    "society",
    "sector",
    "price",
    "price_per_sqft",
    "area",
    "areaWithType",
    "bedRoom",
    "bathroom",
    "balcony",
    "additionalRoom",
    "floorNum",
    "facing",
    "agePossession",
    "nearbyLocations",
    "furnishDetails",
    "features",
    "scraped_at",
]

# Rejection reasons, checked in this order; the first that matches is reported.
REJECT_REASONS = ["header", "price_on_request", "bad_price", "no_bedrooms"]


def reject_reason(property_id: Column, price: Column, bed_room: Column) -> Column:
    """Why cleaning rejects a raw ad row, or null when it is kept."""
    return (
        F.when(property_id == "property_id", F.lit("header"))
        .when(price == "Price on Request", F.lit("price_on_request"))
        .when(price.isNotNull() & ~tx.is_valid_price(price), F.lit("bad_price"))
        .when(bed_room.isNull(), F.lit("no_bedrooms"))
    )


def _typed(raw: DataFrame, kind: str) -> DataFrame:
    """Type the kept rows of one raw ad table (no row is dropped here)."""
    if kind == "flat":
        rate_col, digits = "area", 4
        floor = tx.parse_floor("floorNum")
        society = tx.clean_name("society")
        sector = tx.ad_sector("property_name")
    elif kind == "house":
        rate_col, digits = "rate", 2
        floor = tx.leading_int("noOfFloor")
        society = F.coalesce(tx.clean_name("society"), F.lit("independent"))
        sector = tx.ad_sector("property_name", drop_suffix=" navgarh")
    else:
        raise ValueError(f"unknown ad kind {kind!r}")
    price = tx.parse_price("price", digits)
    rate = tx.parse_rate(rate_col)
    return raw.select(
        F.col("property_id"),
        F.lit(kind).alias("property_type"),
        society.alias("society"),
        sector.alias("sector"),
        price.alias("price"),
        rate.alias("price_per_sqft"),
        tx.derive_area(price, rate).alias("area"),
        F.col("areaWithType"),
        tx.leading_int("bedRoom").alias("bedRoom"),
        tx.leading_int("bathroom").alias("bathroom"),
        tx.parse_balcony("balcony").alias("balcony"),
        F.coalesce(F.lower("additionalRoom"), F.lit("not available")).alias("additionalRoom"),
        floor.alias("floorNum"),
        F.coalesce(F.col("facing"), F.lit("NA")).alias("facing"),
        F.col("agePossession"),
        F.col("nearbyLocations"),
        F.col("furnishDetails"),
        F.col("features"),
        F.col("scraped_at"),
    )


# Rows of an ad with the same scrape time are ranked by these columns first, whatever a job reads.
TIE_COLUMNS = ["price", "price_per_sqft", "society", "sector"]


def latest_ads(ads: DataFrame, key: list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The latest scrape of each ad, with ``columns`` alone (default: all).

    Other columns are dropped before the rows of an ad are compared, so they are neither
    read nor shuffled.
    """
    wanted = list(columns or LISTING_COLUMNS)
    ordered = dict.fromkeys([*key, "scraped_at", *TIE_COLUMNS, *[c for c in LISTING_COLUMNS if c in wanted]])
    return latest_per_key(ads.select(*ordered), key, "scraped_at").select(*wanted)


def kept_ads(raw: DataFrame, kind: str) -> DataFrame:
    """All rows of one raw ad table that are no junk, typed; every scrape of an ad is a row."""
    return _typed(raw.filter(reject_reason(F.col("property_id"), F.col("price"), F.col("bedRoom")).isNull()), kind)


def typed_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scrape of every flat and house ad, typed."""
    flats, houses = (kept_ads(read_table(spark, data_dir, f"{kind}_ads"), kind) for kind in ("flat", "house"))
    return combine_listings(flats, houses)


def clean_ads(raw: DataFrame, kind: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean one raw ad table (``kind`` 'flat' or 'house'): drop junk, keep the latest
    scrape per ad, type the fields."""
    return latest_ads(kept_ads(raw, kind), ["property_id"], columns)


def clean_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flat ads, one typed row per ad."""
    return clean_ads(read_table(spark, data_dir, "flat_ads"), "flat")


def clean_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned house ads, one typed row per ad; a missing society is 'independent'."""
    return clean_ads(read_table(spark, data_dir, "house_ads"), "house")


def combine_listings(*frames: DataFrame) -> DataFrame:
    """Stack cleaned ad tables by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def listings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The combined listings table: cleaned flats followed by cleaned houses.

    ``columns`` names the columns that the caller needs; only these are built.
    """
    return combine_listings(
        clean_ads(read_table(spark, data_dir, "flat_ads"), "flat", columns),
        clean_ads(read_table(spark, data_dir, "house_ads"), "house", columns),
    )


def stored_listings(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Some columns of the listings, written once for jobs that read them several times."""
    return cut_lineage(listings(spark, data_dir, columns))


def quarantine(raw: DataFrame, source: str) -> DataFrame:
    """Every rejected raw row of one ad table with its reason."""
    reason = reject_reason(F.col("property_id"), F.col("price"), F.col("bedRoom"))
    return raw.select(
        F.lit(source).alias("source"),
        "property_id",
        reason.alias("reason"),
        "price",
        "scraped_at",
    ).filter(F.col("reason").isNotNull())


def quarantine_bad_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows of both ad tables, with the reason, for review."""
    return quarantine(read_table(spark, data_dir, "flat_ads"), "flat").unionByName(
        quarantine(read_table(spark, data_dir, "house_ads"), "house")
    )


def rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped rows per source and reason."""
    return quarantine_bad_ads(spark, data_dir).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def clean_society_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw society spelling (header rows excluded) with its canonical name and row count."""
    raw = (
        read_table(spark, data_dir, "flat_ads")
        .select("property_id", "society")
        .unionByName(read_table(spark, data_dir, "house_ads").select("property_id", "society"))
    )
    counts = (
        raw.filter((F.col("property_id") != "property_id") & F.col("society").isNotNull())
        .groupBy(F.col("society").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select("raw", tx.clean_name("raw").alias("cleaned"), "rows")


def sample_listings(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of ``n`` listings without replacement, stable under repartitioning."""
    cols = [
        "property_id",
        "property_type",
        "society",
        "sector",
        "price",
        "price_per_sqft",
        "area",
        "bedRoom",
        "bathroom",
        "agePossession",
        "scraped_at",
    ]
    return sample_rows(listings(spark, data_dir, cols), n, ["property_id", "property_type"], seed)
