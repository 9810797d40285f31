"""Leaderboard of linear models against separate fits on the same made-up listings."""

from __future__ import annotations

import numpy as np
import pytest
from test_price_models import table, with_unpriced

from parcelkit.plans import leaderboard, models

FOLDS = 4


def design(rows, train, recipe):
    """Features of all rows, every statistic taken from the rows marked in ``train``, in plain Python."""
    known = [r for r, own in zip(rows, train) if own]
    out = []
    for c in models.NUMERIC:
        x = np.array([r[c] for r in known], float)
        out.append([(r[c] - x.mean()) / x.std() if x.std() else 0.0 for r in rows])
    levels = {c: sorted({r[c] for r in known}) for c in models.CATEGORICAL}
    for c, values in levels.items():
        out.append([values.index(r[c]) if r[c] in values else len(values) for r in rows])
    extra = {
        "base": [],
        "onehot": ["sector", "agePossession", "furnishing_type"],
        "onehot_pca": ["sector", "agePossession"],
        "target": ["agePossession"],
    }[recipe]
    out += [[float(r[c] == v) for r in rows] for c in extra for v in levels[c][1:]]
    if recipe == "target":
        prior, means = np.mean([r["y"] for r in known]), {}
        for v in levels["sector"]:
            y = [r["y"] for r in known if r["sector"] == v]
            weight = 1 / (1 + np.exp(-(len(y) - 20) / 10))
            means[v] = weight * np.mean(y) + (1 - weight) * prior
        out.append([means.get(r["sector"], prior) for r in rows])
    x = np.array(out, float).T
    if recipe == "onehot_pca":
        centred = x - x[train].mean(axis=0)
        _, size, directions = np.linalg.svd(centred[train], full_matrices=False)
        keep = int(np.searchsorted(np.cumsum(size**2) / (size**2).sum(), 0.95)) + 1
        x = centred @ directions[:keep].T
    return x


def fit_and_guess(x, y, train, alpha):
    middle = x[train].mean(axis=0)
    centred = x[train] - middle
    weights = np.linalg.pinv(centred.T @ centred + alpha * np.eye(x.shape[1]), rcond=1e-10) @ centred.T @ (y[train] - y[train].mean())
    return y[train].mean() + (x - middle) @ weights


def test_scores_equal_separate_fits(table, with_unpriced):
    got = leaderboard.linear_leaderboard(models.with_label(with_unpriced), FOLDS).collect()
    assert [r["rank"] for r in got] == list(range(1, 13)) and [r["mae_test"] for r in got] == sorted(r["mae_test"] for r in got)
    frame = models.with_folds(models.with_label(table), FOLDS).withColumn("is_test", models.holdout_flag(models.SEED, 0.2))
    rows = frame.collect()
    y, fold, test, price = (np.array([r[c] for r in rows]) for c in ("y", "fold", "is_test", "price"))
    for r in got:
        if r["model"] == "lasso":
            continue
        alpha, scores = float(r["model"] == "ridge"), []
        for f in range(1, FOLDS + 1):
            guess = fit_and_guess(design(rows, fold != f, r["recipe"]), y, fold != f, alpha)
            own = fold == f
            scores.append(1 - ((y - guess)[own] ** 2).sum() / ((y[own] - y[own].mean()) ** 2).sum())
        guess = fit_and_guess(design(rows, ~test, r["recipe"]), y, ~test, alpha)
        assert (r["cv_r2_mean"], r["cv_r2_std"]) == pytest.approx((np.mean(scores), np.std(scores)), abs=1e-6)
        assert r["mae_test"] == pytest.approx(np.abs(np.expm1(guess) - price)[test].mean(), abs=1e-6)


def test_lasso_weights_meet_their_conditions():
    x = np.random.default_rng(2).normal(size=(300, 6))
    y = x @ np.array([3, -2, 0.1, 0, 0, 1.5])
    weights = leaderboard.lasso_weights(x.T @ x / 300, x.T @ y / 300, 1.0)
    slope = x.T @ (y - x @ weights) / 300
    used = weights != 0
    assert slope[used] == pytest.approx(np.sign(weights[used]), abs=1e-6) and (np.abs(slope[~used]) <= 1).all() and 0 < used.sum() < 6
