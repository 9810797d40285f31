"""Boosted and extremely randomised trees on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from parcelkit.operators import level_trees, subtrees


def frame(spark, x, y):
    rows = [(i, [float(v) for v in r], float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x array<double>, y double").select("id", array_to_vector("x").alias("features"), "y")


@pytest.fixture(scope="module")
def planted():
    """The label is a step on the first feature plus a slope on the second; the third is noise."""
    rng = np.random.default_rng(2)
    x = rng.random((400, 3)).round(3)
    return x, np.where(x[:, 0] > 0.5, 2.0, 0.0) + x[:, 1]


def predictions(model, df):
    return np.array([r["pred"] for r in model.transform(df).orderBy("id").collect()])


def test_leaf_weights_by_hand(spark):
    # Mean 3; residuals -3, -1, 1, 3. The best cut parts two and two: -4 / (2 + 1) and 4 / (2 + 1), times the rate.
    df = frame(spark, [[1], [2], [3], [4]], [0, 2, 4, 6])
    got = predictions(level_trees.boost(df, n_trees=1, depth=1), df)
    assert got == pytest.approx([3 - 0.3 * 4 / 3] * 2 + [3 + 0.3 * 4 / 3] * 2)
    # Residuals are now -2.6, -0.6, 0.6, 2.6, and the second step adds 3.2 / 3 of them.
    got = predictions(level_trees.boost(df, n_trees=2, depth=1), df)
    assert got == pytest.approx([3 - 0.3 * (4 + 3.2) / 3] * 2 + [3 + 0.3 * (4 + 3.2) / 3] * 2)


def test_boosting_learns_and_ignores_partitions(spark, planted):
    x, y = planted
    df = frame(spark, x, y)
    got = [predictions(level_trees.boost(d, n_trees=8, depth=3), df) for d in (df.coalesce(1), df.repartition(5))]
    assert got[0] == pytest.approx(got[1])
    assert 1 - ((got[0] - y) ** 2).sum() / ((y - y.mean()) ** 2).sum() > 0.9


def one_stump(x, y, w):
    """Best weighted cut of a single feature, by trying all."""
    best = None
    for cut in np.unique(x)[:-1]:
        left = x <= cut
        means = [np.average(y[s], weights=w[s]) for s in (left, ~left)]
        error = (w * (y - np.where(left, *means)) ** 2).sum()
        if best is None or error < best[0] - 1e-12:
            best = (error, np.where(left, *means))
    return best[1]


def test_adaptive_weights_match_numpy(spark):
    x, y = np.arange(12.0), np.array([0, 0.1, 0.2, 0.3, 0.2, 2.1, 2, 2.1, 2.2, 2, 3.9, 4])
    df = frame(spark, x[:, None], y)
    model = level_trees.adaptive_boost(df, n_trees=3, depth=1)
    w, each, weights = np.ones(12), [], []
    for _ in range(3):
        guess = one_stump(x, y, w)
        missed = np.abs(y - guess)
        loss = w @ missed / w.sum() / missed.max()
        odds = loss / (1 - loss)
        w = w * odds ** (1 - missed / missed.max())
        each.append(guess)
        weights.append(np.log(1 / odds))
    assert model.weights == pytest.approx(weights)
    order = np.argsort(each, axis=0, kind="stable")
    reached = np.cumsum(np.array(weights)[order], axis=0) >= sum(weights) / 2
    assert predictions(model, df) == pytest.approx(np.array(each)[order[reached.argmax(axis=0), range(12)], range(12)])


def test_sums_by_table_and_by_sorting_grow_the_same_tree(monkeypatch):
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, k, 3000) for k in (2, 2, 7, 200)]).astype(np.uint8)
    label = rng.integers(0, 50, 3000) + 10.0 * bins[0] + bins[3]
    weight = rng.integers(1, 4, 3000).astype(float)
    grown = []
    for share in (0, 10**6):  # always sort, always use a table
        monkeypatch.setattr(subtrees, "TABLE_SHARE", share)
        nodes, gains = subtrees.grow(bins, label, weight, np.array([2, 2, 7, 200]), 30)
        at = subtrees.leaves(nodes, bins.T)
        assert np.bincount(at, weight, len(nodes))[at] == pytest.approx(nodes["count"][at])
        # Rows that are alike share a leaf, and its value is their weighted mean.
        means = np.bincount(at, weight * label, len(nodes))[at] / nodes["count"][at]
        assert nodes["value"][at] == pytest.approx(means)
        grown.append((nodes["value"][at], gains))
    assert grown[0][0] == pytest.approx(grown[1][0])
    assert grown[0][1] == pytest.approx(grown[1][1])
