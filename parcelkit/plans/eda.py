"""Exploratory summaries of the listings table: counts, shares, distributions,
group statistics, cross tabulations, correlations and outliers.

Each job reads the raw ad tables from ``data_dir``, builds ``listings`` lazily
and returns one summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.functions.text import derive_area, first_int
from parcelkit.operators import stats as st
from parcelkit.operators.quantiles import grouped_quantiles
from parcelkit.operators.rows import duplicate_summary
from parcelkit.plans.listings import LISTING_COLUMNS, listings, stored_listings, typed_ads
from parcelkit.sources import read_table

NUMERIC_COLUMNS = ["price", "price_per_sqft", "area", "bedRoom", "bathroom", "floorNum"]
CATEGORY_COLUMNS = ["property_type", "sector", "society", "balcony", "agePossession", "facing"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
PRICE_BAND_EDGES = [0, 1, 2, 3, 5, 10, 20, 50]
PRICE_BAND_LABELS = ["0-1", "1-2", "2-3", "3-5", "5-10", "10-20", "20-50"]


def sector_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and rate per sector, in natural sector-number order.

    One aggregate per sector (combined map-side); the final numbering runs over
    the aggregated rows only, one per sector.
    """
    per_sector = (
        listings(spark, data_dir, ["sector", "price", "price_per_sqft"])
        .filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("price").alias("mean_price"),
            F.avg("price_per_sqft").alias("mean_rate"),
        )
        .withColumn("sector_number", first_int("sector"))
    )
    w = Window.orderBy(F.asc_nulls_last("sector_number"), F.asc("sector"))
    return per_sector.select(
        F.row_number().over(w).alias("position"), "sector", "sector_number", "n", "mean_price", "mean_rate"
    )


def sector_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and rate per sector and month of scraping.

    An ad counts once in every month in which it was scraped, with its latest scrape of
    that month, so later scrapes never change an earlier month.
    """
    ads = typed_ads(spark, data_dir).filter(F.col("scraped_at").isNotNull() & F.col("sector").isNotNull())
    order = F.struct(
        (-F.unix_micros("scraped_at")).alias("age"),
        F.col("price").isNull().alias("no_price"),
        "price",
        F.col("price_per_sqft").isNull().alias("no_rate"),
        "price_per_sqft",
    )
    month = F.to_date(F.trunc("scraped_at", "month")).alias("month")
    latest = ads.groupBy("property_type", "property_id", "sector", month).agg(F.min(order).alias("ad"))
    return latest.groupBy("sector", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ad.price").alias("mean_price"), F.avg("ad.price_per_sqft").alias("mean_rate")
    )


def distinct_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null sector labels in binary string order, numbered from 1."""
    sectors = listings(spark, data_dir, ["sector"]).filter(F.col("sector").isNotNull()).select("sector").distinct()
    return sectors.select(F.row_number().over(Window.orderBy("sector")).alias("position"), "sector")


def top_priced_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive listings (ties by key)."""
    base = listings(spark, data_dir, ["property_id", "property_type", "society", "sector", "price"]).filter(F.col("price").isNotNull())
    order = [F.desc("price"), F.asc("property_id"), F.asc("property_type")]
    return st.top_k(base, order, k).select("rank", "property_id", "property_type", "society", "sector", "price")


def duplicate_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row copies and re-scraped ads in each raw ad table."""
    flats = duplicate_summary(read_table(spark, data_dir, "flat_ads"), "property_id")
    houses = duplicate_summary(read_table(spark, data_dir, "house_ads"), "property_id")
    return flats.select(F.lit("flat").alias("source"), "*").unionByName(
        houses.select(F.lit("house").alias("source"), "*")
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every listings column."""
    return st.column_summary(listings(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each value of the categorical listing columns."""
    return st.value_counts(stored_listings(spark, data_dir, CATEGORY_COLUMNS), CATEGORY_COLUMNS)


def society_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many societies and sectors have very many, many, some, few or one listing."""
    return st.frequency_bands(stored_listings(spark, data_dir, ["society", "sector"]), ["society", "sector"])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of each numeric listing column."""
    return st.describe(stored_listings(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quantiles at 1, 5, 25, 50, 75, 95 and 99 percent."""
    q = grouped_quantiles(stored_listings(spark, data_dir, ["price"]), "price", QUANTILE_PROBS)
    return q.select("p", "value")


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Price and rate quantiles within a 1 % rank error, from mergeable sketches.

    ``percentile_approx`` with accuracy 10,000 has a relative rank error of at
    most 1/10,000, well inside the 1 % promise, and returns observed values.
    """
    df = stored_listings(spark, data_dir, ["price", "price_per_sqft"])
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    out = None
    for c in ["price", "price_per_sqft"]:
        part = df.agg(F.percentile_approx(F.col(c).cast("double"), QUANTILE_PROBS, accuracy).alias("_v")).select(
            F.lit(c).alias("column_name"), F.posexplode(F.arrays_zip(probs.alias("p"), F.col("_v").alias("v")))
        )
        part = part.select("column_name", F.col("col.p").alias("p"), F.col("col.v").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def price_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of price, raw and after log1p."""
    df = listings(spark, data_dir, ["price"]).select("price", F.log1p("price").alias("log_price"))
    raw = st.shape_stats(df, "price").select(F.lit("raw").alias("transform"), "*")
    logged = st.shape_stats(df, "log_price").select(F.lit("log1p").alias("transform"), "*")
    return raw.unionByName(logged)


def price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per price band in crore; all bands present."""
    return st.binned_counts(listings(spark, data_dir, ["price"]), "price", PRICE_BAND_EDGES, PRICE_BAND_LABELS)


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of price between its minimum and maximum."""
    return st.histogram(stored_listings(spark, data_dir, ["price"]), "price", bins)


def price_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of price on a 200-point grid, Scott's bandwidth."""
    return st.density(stored_listings(spark, data_dir, ["price"]), "price", points)


def box_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of price per property type."""
    return st.box_stats(stored_listings(spark, data_dir, ["property_type", "price"]), "price", "property_type")


def group_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median price and rate per value of the main listing attributes."""
    return st.group_stats(
        stored_listings(spark, data_dir, ["property_type", "bedRoom", "agePossession", "sector", "price", "price_per_sqft"]),
        ["property_type", "bedRoom", "agePossession", "sector"],
        "price",
        "price_per_sqft",
    )


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts of bedrooms and of age text against property type."""
    df = stored_listings(spark, data_dir, ["property_type", "bedRoom", "agePossession"])
    return st.crosstab(df, "bedRoom", "property_type", "bedRoom").unionByName(
        st.crosstab(df, "agePossession", "property_type", "agePossession")
    )


def pivot_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per (age text, bedroom count) cell of the full grid."""
    return st.pivot_mean(stored_listings(spark, data_dir, ["agePossession", "bedRoom", "price"]), "agePossession", "bedRoom", "price")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric listing columns."""
    return st.correlation_matrix(listings(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """2-D binned counts of area against price per property type."""
    return st.pair_density(stored_listings(spark, data_dir, ["property_type", "area", "price"]), "area", "price", "property_type", bins)


def top_society_cumulative_share(spark: SparkSession, data_dir: str, n: int = 75) -> DataFrame:
    """Running share of listings held by the largest societies, independents left out."""
    return st.cumulative_share(stored_listings(spark, data_dir, ["society"]), "society", n, exclude=["independent"])


def price_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings at or below each distinct price (nulls count in the divisor)."""
    return st.ecdf(stored_listings(spark, data_dir, ["price"]), "price")


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Listings whose price lies strictly outside the k·IQR fences."""
    df = stored_listings(spark, data_dir, ["property_id", "property_type", "price"])
    bounds = st.iqr_bounds(df, "price", k).select("lower_bound", "upper_bound")
    j = st.attach_row(df.filter(F.col("price").isNotNull()), bounds)
    return j.filter((F.col("price") < F.col("lower_bound")) | (F.col("price") > F.col("upper_bound"))).select(
        "property_id", "property_type", "price", "lower_bound", "upper_bound"
    )


def repair_units(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Rate outliers: area below 1000 is read as square yards (× 9) and the rate is
    recomputed; adds a boolean ``repaired``."""
    bounds = st.iqr_bounds(df, "price_per_sqft", k).select("lower_bound", "upper_bound")
    j = st.attach_row(df, bounds)
    out_flag = (F.col("price_per_sqft") < F.col("lower_bound")) | (F.col("price_per_sqft") > F.col("upper_bound"))
    out_flag = F.coalesce(out_flag, F.lit(False))
    area = F.when(out_flag & (F.col("area") < 1000), F.col("area") * 9).otherwise(F.col("area"))
    j = j.withColumn("repaired", out_flag).withColumn("area", area)
    j = j.withColumn(
        "price_per_sqft", F.when(F.col("repaired"), derive_area("price", "area")).otherwise(F.col("price_per_sqft"))
    )
    return j.drop("lower_bound", "upper_bound")


def repair_area_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix square-yard areas among rate outliers and recompute their rate."""
    df = stored_listings(spark, data_dir, ["property_id", "property_type", "price", "area", "price_per_sqft"])
    return repair_units(df).select("property_id", "property_type", "price", "area", "price_per_sqft", "repaired")


def area_per_room_screen(spark: SparkSession, data_dir: str, cutoff: float = 183.0) -> DataFrame:
    """Listings with less than ``cutoff`` square feet per bedroom, for manual review."""
    df = stored_listings(spark, data_dir, ["property_id", "property_type", "area", "bedRoom", "price_per_sqft"])
    valid = df.filter(F.col("area").isNotNull() & (F.col("bedRoom") > 0)).withColumn(
        "area_per_room", F.col("area") / F.col("bedRoom")
    )
    q = grouped_quantiles(valid.filter(F.col("price_per_sqft") <= 20000), "area_per_room", [0.02]).select(
        F.col("value").alias("q02")
    )
    flagged = valid.filter(F.col("area_per_room") < cutoff)
    return st.attach_row(flagged, q).select(
        "property_id", "property_type", "area", "bedRoom", "area_per_room", "q02"
    )


def bootstrap_price_intervals(spark: SparkSession, data_dir: str, n_boot: int = 1000, seed: int = 42) -> DataFrame:
    """95 % bootstrap interval of mean price per bedroom count."""
    return st.bootstrap_mean_interval(stored_listings(spark, data_dir, ["bedRoom", "price"]), "bedRoom", "price", n_boot, seed)


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the listings table with data-quality alerts."""
    return st.profile(listings(spark, data_dir))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman, Cramér's V and nullity correlations between the listing columns."""
    return st.associations(listings(spark, data_dir), NUMERIC_COLUMNS, CATEGORY_COLUMNS, ["property_id", "property_type"])


def listing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and alerts of every listings column as one long table, for monitoring."""
    return st.profile_report(stored_listings(spark, data_dir, LISTING_COLUMNS))
