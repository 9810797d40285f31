"""Laws of the queries whose exact output is not fixed: clustering, splits,
sampling, streaming, bootstrap intervals and recommendations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.plans import eda, features, listings, repair
from parcelkit.streaming import ingest


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_sample_is_stable_under_repartitioning(spark, small):
    a = {tuple(r) for r in listings.sample_listings(spark, small, n=50, seed=7).select("property_id", "property_type").collect()}
    df = listings.listings(spark, small).repartition(5)
    from parcelkit.operators.rows import sample_rows

    b = {tuple(r) for r in sample_rows(df, 50, ["property_id", "property_type"], 7).select("property_id", "property_type").collect()}
    assert len(a) == 50 and a == b


def test_holdout_share(spark, small):
    split = repair.holdout_split(spark, small)
    n = split.count()
    share = split.filter("is_test").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n) + 1 / n


def test_furnishing_clusters_laws(spark, small):
    df = listings.listings(spark, small)
    pts, vocab, _ = features._furnishing_points(df)
    labelled = features.with_furnishing_type(df).select("property_id", "property_type", "furnishing_type")
    j = pts.select("property_id", "property_type", "_fc").join(labelled, ["property_id", "property_type"]).collect()
    by_vec: dict = {}
    for r in j:
        by_vec.setdefault(tuple(r["_fc"]), set()).add(r["furnishing_type"])
    assert all(len(v) == 1 for v in by_vec.values())
    if len(by_vec) >= 3:
        assert {r["furnishing_type"] for r in j} == {0, 1, 2}
    totals = {}
    for r in j:
        totals.setdefault(r["furnishing_type"], []).append(sum(r["_fc"]))
    means = [np.mean(totals[k]) for k in sorted(totals)]
    assert means == sorted(means)


def test_kmeans_elbow_laws(spark, small):
    rows = {r["k"]: r["wcss"] for r in features.kmeans_elbow(spark, small, ks=[1, 2, 3]).collect()}
    assert rows[2] <= rows[1] + 1e-6 and rows[3] <= rows[1] + 1e-6


def test_stream_equals_batch(spark, small, tmp_path):
    state = str(tmp_path / "state")
    streamed = {tuple(r) for r in ingest.ingest_listing_stream(spark, small, state).collect()}
    again = ingest.current_listings(spark, ingest.ingest(spark, small, state)).collect()
    batch = listings.listings(spark, small).select(*listings.LISTING_COLUMNS).collect()
    assert streamed == {tuple(r) for r in batch} == {tuple(r) for r in again}
    assert len(again) == len(batch)


def test_stream_resumes_and_upserts_by_ad(spark, small, tmp_path):
    data, state = tmp_path / "data", str(tmp_path / "state")
    seen = None
    for part in range(3):  # ads arrive in three parts, cut across the scrapes of an ad
        for name in ("flat_ads", "house_ads"):
            ads = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
            own = ads.filter(F.pmod(F.xxhash64(*ads.columns), F.lit(3)) == part)
            own.coalesce(1).write.parquet(str(data / f"{name}-{part}.parquet"))
        seen = ingest.ingest_listing_stream(spark, str(data), state).collect()
    batch = listings.listings(spark, small).select(*listings.LISTING_COLUMNS).collect()
    assert len(seen) == len(batch)
    assert {tuple(r) for r in seen} == {tuple(r) for r in batch}


def test_bootstrap_interval_laws(spark, small):
    df = listings.listings(spark, small).filter(F.col("price").isNotNull() & F.col("bedRoom").isNotNull())
    rng = {r["bedRoom"]: (r["lo"], r["hi"]) for r in df.groupBy("bedRoom").agg(F.min("price").alias("lo"), F.max("price").alias("hi")).collect()}
    for r in eda.bootstrap_price_intervals(spark, small, n_boot=200).collect():
        lo, hi = rng[r["bedRoom"]]
        assert lo - 1e-9 <= r["lower"] <= r["mean_price"] + 1e-9 <= r["upper"] + 2e-9 <= hi + 3e-9
        if r["n"] == 1:
            assert r["lower"] == r["upper"] == r["mean_price"]
