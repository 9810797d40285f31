"""How far valuation requests have moved away from the listings that the price model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.plans.repair import NUMERIC, build_model_table
from parcelkit.sources import read_table

FEATURES = [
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
]
FURNISHING_NAMES = ["unfurnished", "semifurnished", "furnished"]


def _value_counts(df: DataFrame, side: str) -> DataFrame:
    """Rows per feature and value; numbers stand in ``number``, other values in ``label``."""
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            (F.col(c).cast("double") if c in NUMERIC else F.lit(None).cast("double")).alias("number"),
            (F.lit(None).cast("string") if c in NUMERIC else F.col(c).cast("string")).alias("label"),
        )
        for c in FEATURES
    ]
    counts = df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    n = {name: F.col("n") if name == side else F.lit(0).cast("long") for name in ("model", "requests")}
    return counts.select("cell.*", *[value.alias(name) for name, value in n.items()])


def drift(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Per feature: shares of missing cells, share of request values the model never met, and distance.

    The distance of numbers is the largest gap between the two cumulative distributions, that of
    labels half the summed difference of their shares; 0 means alike, 1 nothing in common. An
    unseen number lies outside the model's range. Shares of an empty table, and the last two
    where either side has no values, are null. Tables are counted per distinct value first.
    """
    counts = _value_counts(model, "model").unionByName(_value_counts(requests, "requests"))
    counts = counts.groupBy("feature", "number", "label").agg(F.sum("model").alias("model"), F.sum("requests").alias("requests"))
    filled = F.col("number").isNotNull() | F.col("label").isNotNull()
    met = F.when(F.col("model") > 0, F.col("number"))
    totals = counts.groupBy("feature").agg(
        F.try_divide(F.sum(F.when(filled, 0).otherwise(F.col("model"))), F.sum("model")).alias("null_share_model"),
        F.try_divide(F.sum(F.when(filled, 0).otherwise(F.col("requests"))), F.sum("requests")).alias("null_share_requests"),
        F.sum(F.when(filled, F.col("model")).otherwise(0)).alias("_model"),
        F.sum(F.when(filled, F.col("requests")).otherwise(0)).alias("_requests"),
        F.min(met).alias("_least"),
        F.max(met).alias("_most"),
    )
    rising = Window.partitionBy("feature").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)

    def gap(of_model, of_requests):
        return F.abs(F.try_divide(of_model, F.col("_model")) - F.try_divide(of_requests, F.col("_requests")))

    shares = counts.filter(filled).join(F.broadcast(totals), "feature")  # a row per feature
    numeric = F.col("feature").isin(NUMERIC)
    unseen = F.when(numeric, ~F.col("number").between(F.col("_least"), F.col("_most"))).otherwise(F.col("model") == 0)
    numbers = shares.filter(numeric).withColumn("gap", gap(F.sum("model").over(rising), F.sum("requests").over(rising)))
    labels = shares.filter(~numeric).withColumn("gap", gap(F.col("model"), F.col("requests")))
    distances = (
        numbers.unionByName(labels)
        .groupBy("feature")
        .agg(
            F.try_divide(F.sum(F.when(unseen, F.col("requests")).otherwise(0)), F.max("_requests")).alias("_unseen"),
            F.when(F.first(numeric), F.max("gap")).otherwise(F.least(F.sum("gap") / 2, F.lit(1.0))).alias("distance"),
        )
    )
    names = model.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    both = (F.col("_model") > 0) & (F.col("_requests") > 0)
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature",
        "null_share_model",
        "null_share_requests",
        F.when(both, F.col("_unseen")).alias("unseen_share"),
        F.when(both, F.col("distance")).alias("distance"),
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the valuation requests with the model table, feature by feature."""
    named = F.array(*[F.lit(name) for name in FURNISHING_NAMES])
    model = build_model_table(spark, data_dir).withColumn("furnishing_type", F.get(named, F.col("furnishing_type")))
    return drift(model, read_table(spark, data_dir, "valuation_requests"))
