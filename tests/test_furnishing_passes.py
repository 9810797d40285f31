"""Clustering reads the furnishing texts a fixed number of times, however many passes it takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelkit.plans.features import with_furnishing_type


def test_furnishing_texts_are_read_twice(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def listed(i):
        reads.add(1)
        return str([f"{i % 5} Fan", "No AC" if i % 3 else "2 AC", "Sofa"])

    df = spark.range(60).select(F.col("id").alias("property_id"), listed("id").alias("furnishDetails"))
    labels = {r["furnishing_type"] for r in with_furnishing_type(df).collect()}
    assert labels == {0, 1, 2}
    assert reads.value <= 2 * 60
