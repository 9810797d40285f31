"""Price models on a small made-up model table: scores, weights and encodings against NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.operators.encode import OneHotEncoder, OrdinalEncoder, Standardizer, smoothed_group_means, target_numbers
from parcelkit.plans import models

SCHEMA = (
    "property_id string, property_type string, sector string, bedRoom int, bathroom int, balcony string, agePossession string, "
    "built_up_area double, servant_room int, store_room int, furnishing_type int, luxury_category string, floor_category string, price double"
)


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(4)
    rows = []
    for i in range(240):
        area, rooms = rng.uniform(500, 4000), rng.randint(1, 5)
        kind, sector = rng.choice(["flat", "house"]), f"sector {rng.randint(1, 5)}"
        price = area / 2000 + 0.2 * rooms + 0.3 * (kind == "house") + rng.uniform(0, 0.1)
        choice = [rng.choice(v) for v in (["0", "3+"], ["Old Property", "New Property", "Under Construction"])]
        rows.append(
            (f"p{i}", kind, sector, rooms, rng.randint(1, 3), *choice, area, rng.randint(0, 1), 0, rng.randint(0, 2), rng.choice(["Low", "High"]), "Low Floor", price)
        )
    return spark.createDataFrame(rows, SCHEMA).coalesce(2).cache()


@pytest.fixture(scope="module")
def with_unpriced(spark, table):
    """The same listings and some whose price is unknown, with values that would change any statistic."""
    lost = [(f"u{i}", "house", f"unseen {i}", 90, 9, "9", "Undefined", 1e6, 1, 1, 2, None, None, None) for i in range(9)]
    return table.unionByName(spark.createDataFrame(lost, SCHEMA))


@pytest.mark.parametrize("model", ["linear", "ridge", "lasso", "decision_tree", "gradient_boosting"])
def test_listings_without_a_price_change_no_score(table, with_unpriced, model):
    scores = [models.holdout_score(models.with_label(t), model).first() for t in (table, with_unpriced)]
    assert scores[0] == scores[1]
    assert scores[0]["n_train"] + scores[0]["n_test"] == 240 and scores[0]["r2_test"] <= 1


def sides(table):
    """Base features and labels of both sides of the split, computed with plain Python."""
    rows = models.with_label(table).withColumn("is_test", models.holdout_flag(models.SEED, 0.2)).collect()
    train = [r for r in rows if not r["is_test"]]
    columns = []
    for c in models.NUMERIC:
        known = np.array([r[c] for r in train], float)
        columns.append([(r[c] - known.mean()) / known.std() if known.std() else 0.0 for r in rows])
    for c in models.CATEGORICAL:
        levels = sorted({r[c] for r in train})
        columns.append([levels.index(r[c]) if r[c] in levels else len(levels) for r in rows])
    x, y = np.array(columns, float).T, np.array([r["y"] for r in rows])
    test = np.array([r["is_test"] for r in rows])
    return x[~test], y[~test], x[test], y[test], np.array([r["price"] for r in rows])[test]


@pytest.mark.parametrize("model, alpha", [("linear", 0.0), ("ridge", 1.0)])
def test_linear_models_match_the_closed_form(table, model, alpha):
    x, y, x_test, y_test, price = sides(table)
    centred = x - x.mean(axis=0)
    weights = np.linalg.pinv(centred.T @ centred + alpha * np.eye(x.shape[1])) @ centred.T @ (y - y.mean())
    guess = y.mean() + (x_test - x.mean(axis=0)) @ weights
    got = models.holdout_score(models.with_label(table), model).first()
    assert got["r2_test"] == pytest.approx(1 - ((y_test - guess) ** 2).sum() / ((y_test - y_test.mean()) ** 2).sum(), abs=1e-6)
    assert got["mae_test"] == pytest.approx(np.abs(np.expm1(guess) - price).mean(), rel=1e-5)


def test_folds_are_scored_alike_without_a_price(table, with_unpriced):
    scores = []
    for t in (table, with_unpriced):
        folds = models.with_folds(models.priced(models.with_label(t)), 3).cache()
        scores.append(models.cross_validate(folds, "linear", 3))
    assert scores[0] == scores[1] and sum(n for _, n, _ in scores[0]) == 240 and all(r2 > 0.5 for _, _, r2 in scores[0])


def test_insights_keep_constant_and_dependent_features(table, with_unpriced):
    # Every listing has the same number of servant rooms, and twice as many bathrooms as bedrooms.
    odd = table.withColumn("servant_room", F.lit(0)).withColumn("bathroom", F.col("bedRoom") * 2)
    got = {r["feature"]: r for r in models.price_insights_of(odd).collect()}
    assert got["servant_room"]["coef"] == got["bathroom"]["coef"] == 0 and got["bathroom"]["std_error"] is None
    area = got["built_up_area"]
    assert area["t_value"] == pytest.approx(area["coef"] / area["std_error"]) and area["ci_low"] < area["coef"] < area["ci_high"]
    effects = {r["feature"]: r for r in models.effect_sizes_of(odd).collect()}
    assert set(effects) == set(got) - {"const"}
    assert effects["servant_room"]["pct_change_per_unit"] is None
    per_unit = effects["built_up_area"]
    assert per_unit["pct_change_per_unit"] == pytest.approx(100 * math.expm1(per_unit["coef"] / per_unit["feature_std"]))


def test_standardized_weights_match_least_squares(table, with_unpriced):
    rows = table.withColumn("furnishing_type", F.col("furnishing_type").cast("string")).collect()
    columns = [[float(r[c]) for r in rows] for c in models.NUMERIC]
    columns += [[float(sorted({q[c] for q in rows}).index(r[c])) for r in rows] for c in models.CATEGORICAL]
    x = np.array(columns).T
    spread = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)
    want = np.linalg.pinv(z) @ (np.array([r["price"] for r in rows]) - np.mean([r["price"] for r in rows]))
    got = {(r["method"], r["feature"]): r["coef"] for r in models.standardized_coefficients_of(with_unpriced).collect()}
    assert len(got) == 36
    assert [got["least_squares", f] for f in models.FEATURES] == pytest.approx(list(want), abs=1e-6)
    assert [got["ridge", f] for f in models.FEATURES] == pytest.approx(list(want), abs=1e-4)


def test_encoders(spark):
    rows = [("b", 1.0, 2.0), ("a", 3.0, 2.0), ("a", None, 2.0), (None, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "c string, x double, same double")
    z = Standardizer.fit(df, ["x", "same"]).apply(df).collect()
    sd = np.std([1, 3, 5])
    assert [r["x"] for r in z] == pytest.approx([-2 / sd, 0, None, 2 / sd]) and {r["same"] for r in z} == {0.0}
    codes = OrdinalEncoder.fit(df, ["c"])
    unseen = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "c string")
    assert [r["c"] for r in codes.apply(unseen).collect()] == [0, 1, 2, 2]
    hot = OneHotEncoder.fit(df, ["c"])
    assert hot.names() == ["c=b"] and [r[0] for r in unseen.select(*hot.columns()).collect()] == [0, 1, 0, 0]
    weight = 1 / (1 + math.exp(-(2 - 20) / 10))
    target = target_numbers(df, "c", F.col("x"))
    want = weight * 3.0 + (1 - weight) * 3.0
    assert unseen.select(target.column().alias("t")).collect()[0]["t"] == pytest.approx(want)
    table = {r["c"]: (r["n"], r["encoded"]) for r in smoothed_group_means(df, "c", F.col("x")).collect()}
    assert table["a"] == (2, pytest.approx(want)) and table[None] == (0, 3.0)


def test_columns_with_many_levels_join_a_table(spark, monkeypatch):
    rows = [(f"v{i % 37:02d}", float(i % 37)) for i in range(200)] + [(None, 5.0)]
    df = spark.createDataFrame(rows, "c string, x double").repartition(5)
    unseen = spark.createDataFrame([("v00",), ("v36",), ("new",), (None,)], "c string")
    few = OrdinalEncoder.fit(df, ["c"]), target_numbers(df, "c", F.col("x"))
    monkeypatch.setattr("parcelkit.operators.encode.LITERAL_LEVELS", 10)
    many = OrdinalEncoder.fit(df, ["c"]), target_numbers(df, "c", F.col("x"))
    assert few[0].numbers["c"].table is None and many[0].numbers["c"].table is not None
    for frame in (df, unseen):
        codes = [sorted(r["c"] for r in encoder.apply(frame).collect()) for encoder in (few[0], many[0])]
        means = [sorted(r[0] for r in n.attach(frame).select(n.column()).collect()) for n in (few[1], many[1])]
        assert codes[0] == codes[1] and means[0] == pytest.approx(means[1])
    assert sorted(r["c"] for r in many[0].apply(unseen).collect()) == [0, 36, 37, 37]


def test_preprocessing_with_many_levels_survives_saving(spark, table, monkeypatch, tmp_path):
    labelled = models.with_label(table)
    few = models.BasePreprocessor.fit(labelled, onehot=["agePossession"])
    monkeypatch.setattr("parcelkit.operators.encode.LITERAL_LEVELS", 3)
    many = models.BasePreprocessor.fit(labelled, onehot=["agePossession"])
    again = models.BasePreprocessor.load(spark, many.save(str(tmp_path)), str(tmp_path))
    want, *got = [{r["property_id"]: r["features"] for r in p.transform(labelled).collect()} for p in (few, many, again)]
    assert got == [want, want]


def test_requests_are_priced_alike_with_many_levels(spark, table, monkeypatch):
    labelled = models.with_label(table)
    asked = labelled.select(F.col("property_id").alias("request_id"), *models.FEATURES).filter("request_id < 'p13'")
    odd = asked.limit(1).withColumns({"request_id": F.lit("unseen"), "sector": F.lit("sector 99")})
    empty = asked.limit(1).withColumns({"request_id": F.lit("empty"), "bathroom": F.lit(None).cast("int")})
    requests = asked.unionByName(odd).unionByName(empty).cache()
    prices = []
    for most in (10_000, 3):
        monkeypatch.setattr("parcelkit.operators.encode.LITERAL_LEVELS", most)
        prep = models.BasePreprocessor.fit(labelled)
        forest = models.grow_forest(prep.transform(labelled), 8, models.KEY, seed=1)
        prices.append({r["request_id"]: r["predicted_price"] for r in models.predict(prep, iter([forest]), requests).collect()})
    assert prices[0] == pytest.approx(prices[1]) and len(prices[0]) == requests.count()
    assert {k for k, v in prices[0].items() if v is None} == {"unseen", "empty"}
