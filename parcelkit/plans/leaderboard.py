"""Leaderboard of the linear price models under four preprocessing recipes.

Every feature of every recipe is a weighted sum of the same columns: the plain numbers and
one indicator per category value. One pass over the listings therefore adds up, per fold,
the products of all pairs of these columns. The sums of a training split give its means,
spreads, codes, components and target means as well as the fitted weights, and the sums of
the held-out fold give the score, so no split reads the listings again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.encode import OneHotEncoder
from parcelkit.plans.models import CATEGORICAL, NUMERIC, SEED, model_frame, priced, with_folds
from parcelkit.plans.repair import holdout_flag
from parcelkit.session import cut_lineage

FOLDS = 10
MODELS = ["linear", "ridge", "lasso"]


@dataclass(frozen=True)
class Recipe:
    """What is added to the base features: indicators, smoothed target means, or a cut to the main components."""

    indicators: tuple[str, ...] = ()
    target_means: tuple[str, ...] = ()
    variance: float | None = None


RECIPES = {
    "base": Recipe(),
    "onehot": Recipe(("sector", "agePossession", "furnishing_type")),
    "onehot_pca": Recipe(("sector", "agePossession"), variance=0.95),
    "target": Recipe(("agePossession",), ("sector",)),
}


def product_sums(df: DataFrame, levels: dict[str, list]) -> dict[tuple[int, bool], np.ndarray]:
    """Per (fold, is_test), the sums of products of all pairs of columns: 1, the numbers, the indicators, ``y``.

    A missing number counts as 0 and has an indicator of its own, so that it can be given the mean.
    """
    starts, width = {}, 1 + 2 * len(NUMERIC)
    for c, values in levels.items():
        starts[c] = width
        width += len(values) + 1  # the last is for a missing value
    codes = {c: {v: i for i, v in enumerate(values)} for c, values in levels.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, bool], np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            wide = np.zeros((len(rows), width + 1))
            wide[:, 0], wide[:, -1] = 1, rows["y"]
            for i, c in enumerate(NUMERIC):
                values = rows[c].to_numpy(float)
                wide[:, 1 + i] = np.nan_to_num(values)
                wide[:, 1 + len(NUMERIC) + i] = np.isnan(values)
            for c, start in starts.items():
                place = rows[c].map(codes[c]).fillna(len(codes[c])).to_numpy(int)
                wide[np.arange(len(rows)), start + place] = 1
            for split, own in rows.groupby(["fold", "is_test"]).indices.items():
                sums[split] = sums.get(split, 0) + wide[own].T @ wide[own]
        for (fold, is_test), total in sums.items():
            row, col = np.nonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"fold": np.full(len(row), fold, np.int32), "is_test": np.full(len(row), is_test), "row": row, "col": col, "v": total[row, col]}
            )

    data = df.select("fold", "is_test", "y", *[F.col(c).cast("double") for c in NUMERIC], *CATEGORICAL)
    cells = data.mapInArrow(run, "fold int, is_test boolean, row long, col long, v double")
    out: dict[tuple[int, bool], np.ndarray] = {}
    # At most one cell per pair of columns and split.
    for r in cells.groupBy("fold", "is_test", "row", "col").agg(F.sum("v").alias("v")).toLocalIterator():
        out.setdefault((r["fold"], r["is_test"]), np.zeros((width + 1, width + 1)))[r["row"], r["col"]] = r["v"]
    return out


def feature_map(sums: np.ndarray, levels: dict[str, list], recipe: Recipe) -> np.ndarray:
    """The recipe fitted on a training split: one column per feature, its weights on the columns of ``sums``."""
    width, n = len(sums) - 1, sums[0, 0]
    features = []

    def feature(weights: dict[int, float]) -> None:
        column = np.zeros(width)
        column[list(weights)] = list(weights.values())
        features.append(column)

    for i in range(1, 1 + len(NUMERIC)):
        missing = i + len(NUMERIC)
        known = max(n - sums[0, missing], 1)
        mean = sums[0, i] / known
        spread = np.sqrt(max(sums[i, i] / known - mean**2, 0))
        if spread > 1e-9 * max(abs(mean), 1):
            feature({0: -mean / spread, i: 1 / spread, missing: mean / spread})
        else:
            feature({})
    start = 1 + 2 * len(NUMERIC)
    seen, places = {}, {}
    for c, values in levels.items():
        places[c] = range(start, start + len(values) + 1)
        seen[c] = [p for p in places[c][:-1] if sums[0, p] > 0]
        codes = {p: i for i, p in enumerate(seen[c])}
        feature({p: codes.get(p, len(codes)) for p in places[c]})
        start += len(values) + 1
    for c in recipe.indicators:
        for p in seen[c][1:]:
            feature({p: 1.0})
    for c in recipe.target_means:
        prior = sums[0, -1] / n
        weight = {p: 1 / (1 + np.exp(-(sums[0, p] - 20) / 10)) for p in seen[c]}
        feature({p: weight[p] * sums[p, -1] / sums[0, p] + (1 - weight[p]) * prior if p in weight else prior for p in places[c]})
    fitted = np.stack(features, axis=1)
    if recipe.variance is not None:
        spread, directions = np.linalg.eigh(centred(sums, fitted)[0])
        share = np.cumsum(spread[::-1]) / max(spread.sum(), 1e-300)
        fitted = fitted @ directions[:, ::-1][:, : int(np.searchsorted(share, recipe.variance - 1e-12)) + 1]
    return fitted


def centred(sums: np.ndarray, fitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Covariance sums of the features, and of the features with ``y``."""
    n, total = sums[0, 0], sums[0, :-1] @ fitted
    return fitted.T @ sums[:-1, :-1] @ fitted - np.outer(total, total) / n, fitted.T @ sums[:-1, -1] - total * sums[0, -1] / n


def fit_weights(sums: np.ndarray, fitted: np.ndarray, model: str) -> np.ndarray:
    """Weights of a linear model on the columns of ``sums``, the intercept included."""
    n = sums[0, 0]
    xx, xy = centred(sums, fitted)
    if model == "lasso":
        weights = lasso_weights(xx / n, xy / n, 1.0)
    else:
        weights = np.linalg.pinv(xx + (model == "ridge") * np.eye(len(xx)), rcond=1e-10, hermitian=True) @ xy
    out = fitted @ weights
    out[0] += (sums[0, -1] - sums[0, :-1] @ out) / n
    return out


def lasso_weights(xx: np.ndarray, xy: np.ndarray, penalty: float) -> np.ndarray:
    """Coordinate descent on half the mean squared error plus ``penalty`` times the absolute weights."""
    weights = np.zeros(len(xy))
    for _ in range(10_000):
        before = weights.copy()
        for j in np.flatnonzero(np.diag(xx) > 1e-12):
            pull = xy[j] - xx[j] @ weights + xx[j, j] * weights[j]
            weights[j] = np.sign(pull) * max(abs(pull) - penalty, 0) / xx[j, j]
        if np.abs(weights - before).max(initial=0) < 1e-10:
            break
    return weights


def r_squared(sums: np.ndarray, weights: np.ndarray) -> float | None:
    """R² on the rows behind ``sums``; None where their labels are all equal."""
    error = np.append(-weights, 1.0)
    total = sums[-1, -1] - sums[0, -1] ** 2 / sums[0, 0]
    return float(1 - error @ sums @ error / total) if total > 0 else None


def mean_price_errors(test: DataFrame, levels: dict[str, list], weights: Sequence[np.ndarray]) -> list[float | None]:
    """Mean absolute error in crore of each set of weights, from one aggregate over the test rows."""
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC]
    missing = [F.col(c).isNull().cast("double") for c in NUMERIC]
    errors = []
    for w in weights:
        guess = F.lit(float(w[0]))
        for x, v in zip(numbers + missing, w[1:]):
            guess = guess + x * F.lit(float(v))
        start = 1 + 2 * len(NUMERIC)
        for c, values in levels.items():
            own = w[start : start + len(values) + 1]
            if len(values):
                pairs = F.create_map(*[x for v, p in zip(values, own) for x in (F.lit(v), F.lit(float(p)))])
                guess = guess + F.coalesce(F.try_element_at(pairs, F.col(c)), F.lit(float(own[-1])))
            else:
                guess = guess + F.lit(float(own[-1]))
            start += len(values) + 1
        errors.append(F.avg(F.abs(F.expm1(guess) - F.col("price"))))
    return list(test.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first())


def linear_leaderboard(frame: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One row per recipe and linear model of a labelled model table; listings without a price take no part."""
    df = cut_lineage(with_folds(cut_lineage(priced(frame)), folds).withColumn("is_test", holdout_flag(SEED, 0.2)))
    levels = OneHotEncoder.fit(df, CATEGORICAL).levels
    sums = product_sums(df, levels)
    total = sum(sums.values())
    of_fold = [sum(s for (f, _), s in sums.items() if f == fold) for fold in range(1, folds + 1)]
    train = sum(s for (_, is_test), s in sums.items() if not is_test)
    rows, final = [], []
    for name, recipe in RECIPES.items():
        splits = [(total - own, own) for own in of_fold if not np.isscalar(own)]
        maps = [feature_map(rest, levels, recipe) for rest, _ in splits]
        on_train = feature_map(train, levels, recipe)
        for model in MODELS:
            scores = [r_squared(own, fit_weights(rest, m, model)) for (rest, own), m in zip(splits, maps)]
            known = [s for s in scores if s is not None]
            rows.append((name, model, float(np.mean(known)), float(np.std(known))))
            final.append(fit_weights(train, on_train, model))
    errors = mean_price_errors(df.filter("is_test"), levels, final)
    ranked = sorted((r + (e,) for r, e in zip(rows, errors)), key=lambda r: (r[4], r[0], r[1]))
    return frame.sparkSession.createDataFrame(
        [(*r, i) for i, r in enumerate(ranked, 1)],
        "recipe string, model string, cv_r2_mean double, cv_r2_std double, mae_test double, rank int",
    )


def linear_price_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear price models under four recipes, by ten-fold cross-validated R² and hold-out error."""
    return linear_leaderboard(model_frame(spark, data_dir))
