"""Forests, feature shuffles, folds, versioned tables and price history on small tables made for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from parcelkit.operators import forest
from parcelkit.operators.forest import Forest, grow_forest
from parcelkit.plans.market import price_versions
from parcelkit.plans.models import grow_in_parts, load_parts, mean_prediction, shuffled_drops, shuffles, with_contiguous_folds


@pytest.fixture(scope="module")
def planted(spark):
    """``y`` follows x0 closely and x1 a little; x2 is noise and x3 constant."""
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("property_id"),
        F.lit("flat").alias("property_type"),
        *[(F.pmod(F.xxhash64(F.lit(k), "id"), F.lit(1000)) / 1000).alias(f"x{k}") for k in range(3)],
        F.lit(1.0).alias("x3"),
    )
    rows = rows.withColumn("y", 5 * F.col("x0") + F.col("x1"))
    return VectorAssembler(inputCols=["x0", "x1", "x2", "x3"], outputCol="features").transform(rows).cache()


KEY = ["property_id", "property_type"]


def test_forest_finds_the_planted_signal_and_survives_saving(planted, tmp_path):
    forest = grow_forest(planted, 16, KEY)
    weight = forest.feature_importances()
    assert forest.n_trees == 16
    assert weight.sum() == pytest.approx(1)
    assert weight[0] > weight[1] > weight[2] > weight[3] == 0
    forest.save(f"{tmp_path}/forest")
    again = Forest.load(f"{tmp_path}/forest", "pred")
    before, after = ([r.pred for r in f.transform(planted).orderBy("property_id").collect()] for f in (forest, again))
    assert before == after


def test_large_nodes_split_across_tasks_give_the_same_forest(planted, monkeypatch):
    def predictions():
        # Not so deep that two cuts of a node are equally good.
        grown = grow_forest(planted, 3, KEY, max_depth=4)
        return len(grown.sizes), grown.feature_importances(), {r.property_id: r.pred for r in grown.transform(planted).collect()}

    pieces, weight, whole = predictions()
    monkeypatch.setattr(forest, "TASK_ROWS", 60)
    more_pieces, same_weight, split = predictions()
    assert pieces == 3 and more_pieces > 12 and len(whole) == 400
    assert split == pytest.approx(whole) and same_weight == pytest.approx(weight)


def test_single_tree_fits_every_row(planted):
    tree = grow_forest(planted.filter("x2 < 0.5"), 1, KEY, bootstrap=False)
    far = tree.transform(planted.filter("x2 < 0.5")).filter("abs(pred - y) > 0.05").count()
    assert far == 0


def test_forest_grown_in_parts_predicts_the_mean_of_all_trees(planted, tmp_path):
    grown = mean_prediction(planted, grow_in_parts(planted, 108, str(tmp_path)))
    loaded = mean_prediction(planted, load_parts(108, str(tmp_path)))
    trees = [(f.n_trees, {r.property_id: r.pred for r in f.transform(planted).collect()}) for f in load_parts(108, str(tmp_path))]
    assert [n for n, _ in trees] == [100, 8]
    for table in (grown, loaded):
        for row in table.collect():
            assert row.pred == pytest.approx(sum(n * p[row.property_id] for n, p in trees) / 108)


def test_shuffles_reach_every_place_once():
    for n in (1, 2, 12, 97):
        for _, _, step, shift in shuffles(n, 3, 4, seed=1):
            assert sorted((step * p + shift) % n for p in range(n)) == list(range(n))


def test_shuffling_hurts_most_where_the_signal_is(planted):
    rows = planted.withColumnsRenamed({"property_id": "_pid", "property_type": "_ptype"})
    forest = grow_forest(rows, 16, ["_pid", "_ptype"], prediction_col="prediction")
    drop = {r.feature: r.mean_drop for r in shuffled_drops(forest, rows, ["x0", "x1", "x2", "x3"], 5).collect()}
    assert drop["x0"] > drop["x1"] > drop["x2"]
    assert drop["x3"] == pytest.approx(0)


def test_contiguous_folds_are_in_key_order(spark):
    rows = spark.range(13).repartition(4)
    folds = [r.fold for r in with_contiguous_folds(rows, 5, ["id"]).orderBy("id").collect()]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_price_history_of_one_ad(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    scrapes = [(day[3], 2.0), (day[0], 1.0), (day[1], 1.0), (day[1], 1.5), (day[2], 2.0), (day[4], 1.0), (None, 9.0), (day[5], None), (day[0], 1.0)]
    ads = spark.createDataFrame([("a", "flat", *s) for s in scrapes], "property_id string, property_type string, scraped_at timestamp, price double")
    got = [tuple(r)[2:] for r in price_versions(ads).orderBy("version").collect()]
    assert got == [(1, 1.0, day[0], day[2], None), (2, 2.0, day[2], day[4], 1.0), (3, 1.0, day[4], None, -0.5)]
