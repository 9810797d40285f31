"""Corrections, outlier treatment and imputation of the engineered listings, and the
model table built from them.

Order of the stages: engineered listings → hand fixes (``apply_ad_fixes``) →
unit repair and trimming (``treat_outliers``) → gap filling
(``impute_listings``) → banded, selected model table (``build_model_table``).
Each stage is a projection plus at most one statistics pass and small joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.text import derive_area, leading_number
from parcelkit.operators import stats as st
from parcelkit.operators.encode import Standardizer, smoothed_group_means
from parcelkit.operators.joins import is_small, patch_cells, sized_join
from parcelkit.operators.quantiles import grouped_quantiles, quantile_columns
from parcelkit.operators.rows import hash_unit
from parcelkit.plans.features import (
    KEY,
    age_class,
    engineer,
    engineer_features,
    floor_band,
    luxury_band,
    with_areas,
)
from parcelkit.plans.listings import listings
from parcelkit.session import store_table
from parcelkit.sources import read_table

# Fields a hand fix may set, with the type each value is cast to.
FIXABLE_FIELDS = {
    "area": "double",
    "bedRoom": "int",
    "price": "double",
    "carpet_area": "double",
    "floorNum": "int",
    "built_up_area": "double",
}


# ---------------------------------------------------------------- hand fixes


def latest_set_fixes(fixes: DataFrame) -> DataFrame:
    """Per (property_id, field), the value of the latest 'set' fix (ties: larger fix_id),
    parsed as its leading number; fixes without a leading number are left out."""
    sets = fixes.filter((F.col("action") == "set") & F.col("field").isNotNull())
    latest = sets.groupBy("property_id", "field").agg(
        F.max(F.struct("noted_at", "fix_id", "value")).alias("_f")
    )
    return latest.select(
        "property_id", "field", leading_number(F.col("_f.value")).alias("value")
    ).filter(F.col("value").isNotNull())


def apply_fixes(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Drop listings named by a 'drop' fix; overwrite cells named by the latest 'set' fix."""
    drops = fixes.filter(F.col("action") == "drop").select("property_id").distinct()
    kept = df.join(F.broadcast(drops) if is_small(drops) else drops, "property_id", "left_anti")
    sets = latest_set_fixes(fixes)
    fields = {f: t for f, t in FIXABLE_FIELDS.items() if f in df.columns}
    patched = patch_cells(kept, sets, "property_id", fields=fields)
    return store_table(patched.select(*df.columns))


def fix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each hand fix: matched, superseded, lacks_number and applied.

    A 'set' fix is superseded by a later one of the same ad and field, and not applied if
    another fix drops the ad.
    """
    fixes = read_table(spark, data_dir, "ad_fixes")
    is_set = F.coalesce(F.col("action") == "set", F.lit(False))
    ids = listings(spark, data_dir, ["property_id"]).distinct().select(F.col("property_id").alias("_listed"))
    dropped = fixes.filter("action = 'drop'").select(F.col("property_id").alias("_dropped")).distinct()
    latest = (
        fixes.filter("action = 'set' AND field IS NOT NULL")
        .groupBy(F.col("property_id").alias("_ad"), F.col("field").alias("_field"))
        .agg(F.max(F.struct("noted_at", "fix_id"))["fix_id"].alias("_latest"))
    )
    joined = (
        fixes.join(ids, F.col("property_id") == F.col("_listed"), "left")
        .join(dropped, F.col("property_id") == F.col("_dropped"), "left")
        .join(latest, (F.col("property_id") == F.col("_ad")) & (F.col("field") == F.col("_field")), "left")
    )
    flagged = joined.select(
        *["fix_id", "property_id", "action", "field", "value", "_dropped"],
        F.col("_listed").isNotNull().alias("matched"),
        (is_set & F.coalesce(F.col("_latest") != F.col("fix_id"), F.lit(False))).alias("superseded"),
        (is_set & leading_number(F.col("value")).isNull()).alias("lacks_number"),
    )
    sets = is_set & ~F.col("superseded") & ~F.col("lacks_number") & F.col("field").isin(*FIXABLE_FIELDS) & F.col("_dropped").isNull()
    applied = F.col("matched") & ((F.col("action") == "drop") | sets)
    return flagged.withColumn("applied", F.coalesce(applied, F.lit(False))).drop("_dropped")


def fixed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered listings with the hand fixes applied."""
    return apply_fixes(engineer_features(spark, data_dir), read_table(spark, data_dir, "ad_fixes"))


def apply_ad_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered listings after drops and cell overwrites from ``ad_fixes``."""
    return fixed_listings(spark, data_dir)


# ---------------------------------------------------------------- outliers


def treat(df: DataFrame, k: float = 1.5, max_rate: float = 50000, max_area: float = 100000, max_bedrooms: int = 10) -> DataFrame:
    """Repair square-yard areas among rate outliers, trim implausible rows, recompute rates."""
    repaired = _repair_rates(df, k)
    kept = repaired.filter(
        (F.col("price_per_sqft") <= max_rate) & (F.col("area") < max_area) & (F.col("bedRoom") <= max_bedrooms)
    )
    return store_table(kept.withColumn("price_per_sqft", derive_area("price", "area")).select(*df.columns))


def _repair_rates(df: DataFrame, k: float) -> DataFrame:
    bounds = st.iqr_bounds(df, "price_per_sqft", k).select("lower_bound", "upper_bound")
    j = st.attach_row(df, bounds)
    flag = F.coalesce(
        (F.col("price_per_sqft") < F.col("lower_bound")) | (F.col("price_per_sqft") > F.col("upper_bound")),
        F.lit(False),
    )
    j = j.withColumn("_out", flag)
    j = j.withColumn("area", F.when(F.col("_out") & (F.col("area") < 1000), F.col("area") * 9).otherwise(F.col("area")))
    j = j.withColumn(
        "price_per_sqft", F.when(F.col("_out"), derive_area("price", "area")).otherwise(F.col("price_per_sqft"))
    )
    return j.drop("lower_bound", "upper_bound", "_out")


def treated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return treat(fixed_listings(spark, data_dir))


def treat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed listings after unit repair, trimming and rate recomputation."""
    return treated_listings(spark, data_dir)


# ---------------------------------------------------------------- imputation

SUPER_TO_BUILT = 1.105
CARPET_TO_BUILT = 0.9


def area_ratio_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median super ÷ built-up and carpet ÷ built-up area over rows with all three."""
    df = with_areas(listings(spark, data_dir)).filter(
        F.col("super_built_up_area").isNotNull()
        & F.col("built_up_area").isNotNull()
        & F.col("carpet_area").isNotNull()
        & (F.col("built_up_area") != 0)
    )
    ratios = df.select(
        (F.col("super_built_up_area") / F.col("built_up_area")).alias("s"),
        (F.col("carpet_area") / F.col("built_up_area")).alias("c"),
    )
    n = ratios.agg(F.count(F.lit(1)).alias("n"))
    sm = quantile_columns(ratios, "s", {"super_ratio": 0.5}).drop("n")
    cm = quantile_columns(ratios, "c", {"carpet_ratio": 0.5}).drop("n")
    return st.attach_row(st.attach_row(n, sm), cm).select("n", "super_ratio", "carpet_ratio")


def impute_built_up(df: DataFrame, super_ratio: float = SUPER_TO_BUILT, carpet_ratio: float = CARPET_TO_BUILT) -> DataFrame:
    """Fill null built-up area from super / carpet ratios, then take the ad area for
    listings priced above 2.5 crore with under 2000 sq ft built up; adds ``source``."""
    est_s = F.col("super_built_up_area") / F.lit(super_ratio)
    est_c = F.col("carpet_area") / F.lit(carpet_ratio)
    n_est = F.when(est_s.isNotNull(), 1).otherwise(0) + F.when(est_c.isNotNull(), 1).otherwise(0)
    mean_est = (F.coalesce(est_s, F.lit(0.0)) + F.coalesce(est_c, F.lit(0.0))) / n_est
    step1 = F.when(F.col("built_up_area").isNull() & (n_est > 0), F.bround(mean_est, 0))
    out = df.withColumn("_b1", F.coalesce(F.col("built_up_area"), step1)).withColumn(
        "_src", F.when(F.col("built_up_area").isNull() & step1.isNotNull(), F.lit("ratio")).otherwise(F.lit("kept"))
    )
    cond = (F.col("_b1") < 2000) & (F.col("price") > 2.5) & F.col("area").isNotNull()
    cond = F.coalesce(cond, F.lit(False))
    return (
        out.withColumn("built_up_area", F.when(cond, F.col("area")).otherwise(F.col("_b1")))
        .withColumn("source", F.when(cond, F.lit("area")).otherwise(F.col("_src")))
        .drop("_b1", "_src")
    )


def impute_built_up_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-up area per listing after ratio and area imputation, with its source."""
    df = with_areas(listings(spark, data_dir))
    return impute_built_up(df).select(*KEY, "built_up_area", "source")


def mode_pass(df: DataFrame, col: str, keys: Sequence[str], sentinel: str = "Undefined") -> DataFrame:
    """Replace ``sentinel`` by the mode of ``col`` over rows sharing ``keys``
    (the sentinel votes; ties take the smallest value; a null key gives null)."""
    modes = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(F.mode(col, deterministic=True).alias("_mode"))
    )
    non_null_key = F.lit(True)
    for k in keys:
        non_null_key = non_null_key & F.col(k).isNotNull()
    modes = modes.filter(non_null_key)
    j = sized_join(df, modes, list(keys), "left")
    return j.withColumn(col, F.when(F.col(col) == sentinel, F.col("_mode")).otherwise(F.col(col))).drop("_mode")


AGE_MODE_LEVELS = [["sector", "property_type"], ["sector"], ["property_type"]]


def impute_age(df: DataFrame, levels: Sequence[Sequence[str]] = AGE_MODE_LEVELS) -> DataFrame:
    """Three mode passes over the age class: (sector, type), then sector, then type."""
    out = df
    for i, keys in enumerate(levels):
        out = mode_pass(out, "agePossession", keys)
        if i < len(levels) - 1:
            out = store_table(out)
    return out


def impute_age_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age class per listing after the three mode passes."""
    df = listings(spark, data_dir).select(*KEY, "sector", age_class().alias("agePossession"))
    return impute_age(df).select(*KEY, "sector", "agePossession")


IMPUTED_COLUMNS = [
    "property_id",
    "property_type",
    "society",
    "sector",
    "price",
    "price_per_sqft",
    "bedRoom",
    "bathroom",
    "balcony",
    "floorNum",
    "agePossession",
    "built_up_area",
    "study_room",
    "servant_room",
    "store_room",
    "pooja_room",
    "others",
    "furnishing_type",
    "luxury_score",
]


def impute(df: DataFrame) -> DataFrame:
    """Fill built-up area, floors (median floor of houses) and age classes."""
    out = impute_built_up(df).drop("source")
    med = grouped_quantiles(out.filter(F.col("property_type") == "house").select("floorNum"), "floorNum", [0.5])
    med = med.select(F.col("value").alias("_median_floor"))
    out = st.attach_row(out, med).withColumn(
        "floorNum", F.coalesce(F.col("floorNum").cast("double"), F.col("_median_floor"))
    ).drop("_median_floor")
    out = impute_age(out)
    return store_table(out.select(*IMPUTED_COLUMNS))


def imputed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute(treated_listings(spark, data_dir))


def impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier-treated listings with gaps filled and working columns dropped."""
    return imputed_listings(spark, data_dir)


# ---------------------------------------------------------------- model table

MODEL_COLUMNS = [
    "property_id",
    "property_type",
    "sector",
    "bedRoom",
    "bathroom",
    "balcony",
    "agePossession",
    "built_up_area",
    "servant_room",
    "store_room",
    "furnishing_type",
    "luxury_category",
    "floor_category",
    "price",
]
CATEGORICAL = ["property_type", "sector", "balcony", "agePossession", "luxury_category", "floor_category"]
NUMERIC = ["bedRoom", "bathroom", "built_up_area", "servant_room", "store_room"]


def model_table(df: DataFrame) -> DataFrame:
    """Banded luxury and floor, selected columns, categories kept as strings."""
    return df.withColumn("luxury_category", luxury_band()).withColumn("floor_category", floor_band()).select(
        *MODEL_COLUMNS
    )


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: one row per imputed listing."""
    return model_table(imputed_listings(spark, data_dir))


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based lexicographic code of every categorical value of the model table."""
    mt = build_model_table(spark, data_dir)
    codes = None
    for c in CATEGORICAL:
        part = mt.select(F.lit(c).alias("column_name"), F.col(c).alias("value")).filter(F.col("value").isNotNull()).distinct()
        codes = part if codes is None else codes.unionByName(part)
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy("value")
    return codes.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the numeric model-table columns."""
    mt = build_model_table(spark, data_dir)
    zs = Standardizer.fit(mt, NUMERIC)
    return mt.select(*KEY, *[zs.column(c).alias(f"{c}_z") for c in NUMERIC])


def sector_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean log price per sector, with the prior for unseen sectors."""
    mt = build_model_table(spark, data_dir)
    return smoothed_group_means(mt, "sector", F.log1p("price"))


def holdout_flag(seed: int = 42, test_share: float = 0.2, key: Sequence[str] = KEY) -> Column:
    """True for the test side: a seeded hash of the key below the test share."""
    return hash_unit(seed, key) < F.lit(test_share)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 split of the model table, stable under repartitioning."""
    mt = build_model_table(spark, data_dir)
    return mt.select(*KEY, holdout_flag(seed, test_share).alias("is_test"))


__all__ = [
    "apply_ad_fixes",
    "area_ratio_medians",
    "build_model_table",
    "engineer",
    "holdout_split",
    "impute_age_by_mode",
    "impute_built_up_area",
    "impute_listings",
    "ordinal_codes",
    "sector_target_encoding",
    "standardize_numeric",
    "treat_outliers",
]
