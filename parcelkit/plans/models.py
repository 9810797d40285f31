"""Price models on the model table: hold-out scores, cross-validation, the final
forest with save / load / predict, regression insights and feature importance.

Preprocessing is fitted on the training side only (per split or per fold): the
five numeric columns are z-scored with the population std, the seven
categoricals get 0-based lexicographic codes with one extra code for unseen
values. Fitting uses MLlib estimators; splits and folds come from a seeded hash
of the key, so they do not depend on partitioning.
"""

from __future__ import annotations

import json
import logging
import math
import os
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.operators.averaged_fit import fit_kernel_regression, fit_network
from parcelkit.operators.encode import LevelNumbers, OneHotEncoder, OrdinalEncoder, Standardizer
from parcelkit.operators.extra_trees import ExtraTrees
from parcelkit.operators.forest import Forest, grow_forest
from parcelkit.operators.level_trees import adaptive_boost, boost
from parcelkit.operators.rows import hash_unit
from parcelkit.operators.shapley import shapley_values
from parcelkit.plans.features import KEY, floor_band, luxury_band
from parcelkit.plans.repair import build_model_table, holdout_flag, imputed_listings
from parcelkit.session import cut_lineage
from parcelkit.sources import read_table
from parcelkit.sources.versions import folder_of, latest_version, new_version

log = logging.getLogger(__name__)

NUMERIC = ["bedRoom", "bathroom", "built_up_area", "servant_room", "store_room"]
CATEGORICAL = ["property_type", "sector", "balcony", "agePossession", "furnishing_type", "luxury_category", "floor_category"]
FEATURES = NUMERIC + CATEGORICAL
# Furnishing levels written as text, in level order 0, 1, 2.
FURNISHING_NAMES = ["unfurnished", "semifurnished", "furnished"]
SEED = 42


def furnishing_text(c: Column) -> Column:
    m = F.create_map(*[x for i, n in enumerate(FURNISHING_NAMES) for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(m, c.cast("int"))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table with furnishing as text and the log-price label ``y``, which is null for listings without a price."""
    return with_label(build_model_table(spark, data_dir))


def with_label(model_table: DataFrame) -> DataFrame:
    return model_table.withColumn("furnishing_type", furnishing_text(F.col("furnishing_type"))).withColumn(
        "y", F.log1p("price")
    )


def priced(df: DataFrame) -> DataFrame:
    """The rows that a model can learn from or be judged by."""
    return df.filter(F.col("price").isNotNull())


@dataclass
class BasePreprocessor:
    """The base recipe: z-scored numerics plus ordinal-coded categoricals."""

    scaler: Standardizer
    codes: OrdinalEncoder
    extra_onehot: OneHotEncoder | None = None

    @classmethod
    def fit(cls, df: DataFrame, onehot: Sequence[str] = ()) -> BasePreprocessor:
        return cls(
            Standardizer.fit(df, NUMERIC),
            OrdinalEncoder.fit(df, CATEGORICAL),
            OneHotEncoder.fit(df, list(onehot)) if onehot else None,
        )

    def feature_names(self) -> list[str]:
        names = list(FEATURES)
        if self.extra_onehot:
            names += self.extra_onehot.names()
        return names

    def columns(self) -> list[Column]:
        cols = [F.coalesce(self.scaler.column(c), F.lit(0.0)) for c in NUMERIC]
        cols += [self.codes.column(c) for c in CATEGORICAL]
        if self.extra_onehot:
            cols += self.extra_onehot.columns()
        return cols

    def transform(self, df: DataFrame) -> DataFrame:
        names = self.feature_names()
        wide = self.codes.attach(df).select("*", *[c.alias(f"_f{i}") for i, c in enumerate(self.columns())])
        assembler = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(names))], outputCol="features")
        joined = [n.joined for n in self.codes.numbers.values()]
        return assembler.transform(wide).drop(*[f"_f{i}" for i in range(len(names))], *joined)

    def save(self, path: str) -> str:
        """Write the levels of columns with many of them below ``path``; the rest is returned as JSON."""
        levels, tables = {}, {}
        for c, n in self.codes.numbers.items():
            if n.table is None:
                levels[c] = list(n.literals)
            else:
                n.table.write.parquet(os.path.join(path, "levels", c))
                tables[c] = n.other
        onehot = self.extra_onehot.levels if self.extra_onehot else None
        return json.dumps({"means": self.scaler.means, "stds": self.scaler.stds, "levels": levels, "level_tables": tables, "onehot": onehot})

    @classmethod
    def load(cls, spark: SparkSession, text: str, path: str) -> BasePreprocessor:
        d = json.loads(text)
        numbers = {c: OrdinalEncoder.from_levels(c, levels) for c, levels in d["levels"].items()}
        for c, other in d.get("level_tables", {}).items():
            numbers[c] = LevelNumbers(c, other, table=spark.read.parquet(os.path.join(path, "levels", c)))
        oh = OneHotEncoder(d["onehot"]) if d.get("onehot") else None
        return cls(Standardizer(d["means"], d["stds"]), OrdinalEncoder(numbers), oh)


def estimator(name: str, n_train: int = 1, y_std: float = 1.0):
    """MLlib estimator for a model name, with the settings of the price models."""
    common = {"featuresCol": "features", "labelCol": "y", "predictionCol": "pred"}
    if name == "linear":
        return LinearRegression(solver="normal", regParam=0.0, **common)
    if name == "ridge":
        # minimises squared error + 1.0·‖w‖²; MLlib's penalty applies to the label
        # scaled by its std, hence regParam = α·sd(y)/n.
        return LinearRegression(
            solver="normal", regParam=1.0 * y_std / max(n_train, 1), elasticNetParam=0.0, standardization=False, **common
        )
    if name == "lasso":
        return LinearRegression(regParam=1.0, elasticNetParam=1.0, standardization=False, maxIter=200, **common)
    if name == "gradient_boosting":
        return GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, maxBins=256, seed=SEED, **common)
    raise ValueError(f"unknown model {name!r}")


def fit_model(name: str, train: DataFrame, n_train: int, y_std: float):
    """Fit a named price model to ``features`` and ``y``; the result adds ``pred`` to a DataFrame."""
    if name == "decision_tree":
        return grow_forest(train, 1, KEY, bootstrap=False)
    if name == "random_forest":
        return grow_forest(train, 100, KEY, seed=SEED)
    if name == "extra_trees":
        return ExtraTrees(train, 100, KEY, seed=SEED)
    if name == "regularized_boosting":
        return boost(train)
    if name == "adaboost":
        return adaptive_boost(train)
    if name == "svr":
        return fit_kernel_regression(train, KEY, seed=SEED)
    if name == "mlp":
        return fit_network(train, KEY, seed=SEED)
    return estimator(name, n_train, y_std).fit(train)


def regression_scores(pred: DataFrame) -> dict:
    """R² on the log scale and MAE in crore after expm1, from one aggregate."""
    row = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("ybar"),
        F.sum((F.col("y") - F.col("pred")) ** 2).alias("sse"),
        F.var_pop("y").alias("vy"),
        F.avg(F.abs(F.expm1("pred") - F.col("price"))).alias("mae"),
    ).first()
    sst = (row["vy"] or 0.0) * row["n"]
    r2 = 1.0 - row["sse"] / sst if sst > 0 else None
    return {"n": row["n"], "r2": r2, "mae": row["mae"]}


def holdout_fit(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Fit one model on the training side of the hold-out split and score the test side."""
    return holdout_score(model_frame(spark, data_dir), model)


def holdout_score(frame: DataFrame, model: str) -> DataFrame:
    """As ``holdout_fit``, on a labelled model table. Listings without a price take no part."""
    spark = frame.sparkSession
    df = cut_lineage(priced(frame).withColumn("is_test", holdout_flag(SEED, 0.2)))
    train, test = df.filter(~F.col("is_test")), df.filter(F.col("is_test"))
    prep = BasePreprocessor.fit(train)
    tr = prep.transform(train)
    stats = tr.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("y").alias("s")).first()
    fitted = fit_model(model, tr, stats["n"], stats["s"] or 1.0)
    scores = regression_scores(fitted.transform(prep.transform(test)))
    return spark.createDataFrame(
        [(model, int(stats["n"]), int(scores["n"]), scores["r2"], scores["mae"])],
        "model string, n_train bigint, n_test bigint, r2_test double, mae_test double",
    )


def linear_price_fit(spark, data_dir):
    """Hold-out score of least squares on the base features."""
    return holdout_fit(spark, data_dir, "linear")


def ridge_price_fit(spark, data_dir):
    """Hold-out score of ridge regression (α = 1)."""
    return holdout_fit(spark, data_dir, "ridge")


def lasso_price_fit(spark, data_dir):
    """Hold-out score of lasso regression (α = 1)."""
    return holdout_fit(spark, data_dir, "lasso")


def decision_tree_price_model(spark, data_dir):
    """Hold-out score of a single regression tree."""
    return holdout_fit(spark, data_dir, "decision_tree")


def random_forest_price_model(spark, data_dir):
    """Hold-out score of a 100-tree random forest."""
    return holdout_fit(spark, data_dir, "random_forest")


def gbt_price_model(spark, data_dir):
    """Hold-out score of 100 boosted depth-3 trees."""
    return holdout_fit(spark, data_dir, "gradient_boosting")


def extra_trees_price_model(spark, data_dir):
    """Hold-out score of 100 extremely randomised trees."""
    return holdout_fit(spark, data_dir, "extra_trees")


def regularized_boosting_price_model(spark, data_dir):
    """Hold-out score of 100 boosted depth-6 trees with penalised leaf weights."""
    return holdout_fit(spark, data_dir, "regularized_boosting")


def adaboost_price_model(spark, data_dir):
    """Hold-out score of the weighted median of 50 adaptively boosted depth-3 trees."""
    return holdout_fit(spark, data_dir, "adaboost")


def svr_price_model(spark, data_dir):
    """Hold-out score of a support vector regression with an approximated Gaussian kernel."""
    return holdout_fit(spark, data_dir, "svr")


def mlp_price_model(spark, data_dir):
    """Hold-out score of a neural network with one hidden layer of 100 units."""
    return holdout_fit(spark, data_dir, "mlp")


def with_folds(df: DataFrame, k: int, seed: int = SEED, key: Sequence[str] = KEY) -> DataFrame:
    """Add ``fold`` 1…k: rows in the order of a seeded hash of the key, cut into k parts of near-equal size."""
    drawn = df.withColumn("_u", hash_unit(seed + 1, key))
    cuts = drawn.agg(F.percentile_approx("_u", [i / k for i in range(1, k)], 1_000_000)).first()[0] or []
    fold = sum(((F.col("_u") > cut).cast("int") for cut in cuts), F.lit(1))
    return drawn.withColumn("fold", fold).drop("_u")


def cross_validate(df: DataFrame, model: str, k: int = 10) -> list[tuple[int, int, float]]:
    """(fold, n_test, r2) with preprocessing refitted on the other folds."""
    out = []
    for fold in range(1, k + 1):
        train, test = df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)
        prep = BasePreprocessor.fit(train)
        tr = prep.transform(train)
        stats = tr.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("y").alias("s")).first()
        fitted = fit_model(model, tr, stats["n"], stats["s"] or 1.0)
        sc = regression_scores(fitted.transform(prep.transform(test)))
        out.append((fold, int(sc["n"]), sc["r2"]))
    return out


def cross_validate_price(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten-fold cross-validated R² of the linear log-price model."""
    df = cut_lineage(with_folds(cut_lineage(priced(model_frame(spark, data_dir))), k))
    rows = cross_validate(df, "linear", k)
    return spark.createDataFrame(rows, "fold int, n_test bigint, r2 double")


def mispriced_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Asking price of each listing against what a linear model expects that never saw the listing's fold.

    ``gap`` is on the log scale: below 0 asks less than expected. A null price has no gap.
    """
    df = cut_lineage(with_folds(cut_lineage(model_frame(spark, data_dir)), k))
    expected = None
    for fold in range(1, k + 1):
        train = df.filter((F.col("fold") != fold) & F.col("y").isNotNull())
        prep = BasePreprocessor.fit(train)
        fitted = estimator("linear").fit(prep.transform(train))
        own = fitted.transform(prep.transform(df.filter(F.col("fold") == fold)))
        own = own.select(*KEY, "price", "y", "pred", "fold")
        expected = own if expected is None else expected.unionByName(own)
    expected = cut_lineage(expected)
    scores = expected.groupBy("fold").agg((1 - F.sum((F.col("y") - F.col("pred")) ** 2) / (F.var_pop("y") * F.count("y"))).alias("r2"))
    log.info("R² of the expected prices, mean over %d folds: %s", k, scores.agg(F.avg("r2")).first()[0])
    return expected.select(*KEY, "price", F.expm1("pred").alias("expected_price"), (F.col("y") - F.col("pred")).alias("gap"))


# ---------------------------------------------------------------- final model

FINAL_TREES = 500
# Trees that the driver holds at a time.
PART_TREES = 100


def grow_in_parts(train: DataFrame, n_trees: int, folder: str) -> Iterator[Forest]:
    """Grow and save a large forest as smaller ones, of which the caller holds one at a time."""
    for part, first in enumerate(range(0, n_trees, PART_TREES)):
        forest = grow_forest(train, min(PART_TREES, n_trees - first), KEY, seed=SEED + part)
        forest.save(os.path.join(folder, f"part-{part}"))
        yield forest
        del forest  # fitted trees are large, so they go before the next ones are grown


def load_parts(n_trees: int, folder: str) -> Iterator[Forest]:
    """The forests that ``grow_in_parts`` saved, one at a time."""
    for part in range(math.ceil(n_trees / PART_TREES)):
        yield Forest.load(os.path.join(folder, f"part-{part}"), "pred")


def mean_prediction(df: DataFrame, forests: Iterator[Forest]) -> DataFrame:
    """``df`` with ``pred``, the mean prediction of all trees of all forests; each forest is used and let go."""
    out, trees = df.withColumn("_total", F.lit(0.0)), 0
    for forest in forests:
        total = F.col("_total") + F.col("pred") * forest.n_trees
        out = cut_lineage(forest.transform(out).withColumn("_total", total).drop("pred"))
        trees += forest.n_trees
        del forest
    return out.withColumn("pred", F.col("_total") / trees).drop("_total")


def save_preprocessing(prep: BasePreprocessor, n_trees: int, features: DataFrame, path: str) -> None:
    """Save the training feature table, then the preprocessing, which marks the model as complete."""
    features.select(*KEY, "features", "y").write.parquet(os.path.join(path, "training_features"))
    row = [(prep.save(path), n_trees)]
    spark = features.sparkSession
    spark.createDataFrame(row, "preprocessing string, n_trees int").write.json(os.path.join(path, "preprocessing"))


def train_price_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, n_trees: int = FINAL_TREES) -> DataFrame:
    """Fit and save the final forest; one summary row.

    Features are the base recipe plus indicators for sector and age class, fitted on all rows.
    """
    df = cut_lineage(priced(model_frame(spark, data_dir)))
    path = new_version(model_dir or folder_of(spark, "price_model", data_dir))
    prep = BasePreprocessor.fit(df, onehot=["sector", "agePossession"])
    train = cut_lineage(prep.transform(df).select(*KEY, "price", "features", "y"))
    scores = regression_scores(mean_prediction(train, grow_in_parts(train, n_trees, os.path.join(path, "forest"))))
    save_preprocessing(prep, n_trees, train, path)
    return spark.createDataFrame(
        [(int(scores["n"]), len(prep.feature_names()), n_trees, scores["r2"])],
        "n_rows bigint, n_features int, n_trees int, train_r2 double",
    )


def request_features(requests: DataFrame) -> DataFrame:
    """Valuation request columns under the model-table names."""
    return requests.select(
        "request_id",
        *[F.col(c) for c in ["property_type", "sector", "bedRoom", "bathroom", "balcony", "agePossession", "built_up_area", "servant_room", "store_room", "furnishing_type", "luxury_category", "floor_category"]],
    )


def predict(prep: BasePreprocessor, forests: Iterator[Forest], requests: DataFrame) -> DataFrame:
    """Price in crore per request; null for a null feature or an unseen category."""
    req = prep.codes.attach(request_features(requests))
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    for c in CATEGORICAL:
        ok = ok & prep.codes.numbers[c].known()
    req = req.withColumn("_ok", ok).fillna(0, subset=NUMERIC).select("request_id", *FEATURES, "_ok")
    ready = prep.transform(req).select("request_id", "_ok", "features")
    return mean_prediction(ready, forests).select("request_id", F.when(F.col("_ok"), F.expm1("pred")).alias("predicted_price"))


def predict_prices(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every valuation request with the saved model (trained first if absent)."""
    folder = model_dir or folder_of(spark, "price_model", data_dir)
    path = latest_version(spark, folder, "preprocessing/_SUCCESS")
    if path is None:
        train_price_model(spark, data_dir, folder)
        path = latest_version(spark, folder, "preprocessing/_SUCCESS")
    saved = spark.read.json(os.path.join(path, "preprocessing")).first()
    forests = load_parts(saved["n_trees"], os.path.join(path, "forest"))
    return predict(BasePreprocessor.load(spark, saved["preprocessing"], path), forests, read_table(spark, data_dir, "valuation_requests"))


# ---------------------------------------------------------------- insights

AGE_GROUPS = {
    "Relatively New": "new",
    "New Property": "new",
    "Moderately Old": "old",
    "Old Property": "old",
    "Under Construction": "under construction",
}
LUXURY_RANK = {"Low": 0, "Medium": 1, "High": 2}


def t_quantile_975(dof: float) -> float:
    """0.975 quantile of Student's t by the Cornish–Fisher expansion (exact enough for dof ≥ 10)."""
    z = 1.959963984540054
    if dof <= 0:
        return float("nan")
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    return z + g1 / dof + g2 / dof**2 + g3 / dof**3 + g4 / dof**4


def insight_design(df: DataFrame) -> tuple[DataFrame, list[str], dict]:
    """Insight features: recoded, one-hot and z-scored; returns frame, names, raw stds."""
    age_map = F.create_map(*[x for k, v in AGE_GROUPS.items() for x in (F.lit(k), F.lit(v))])
    lux = F.create_map(*[x for k, v in LUXURY_RANK.items() for x in (F.lit(k), F.lit(float(v)))])
    base = df.select(
        F.col("property_id").alias("_pid"),
        "y",
        (F.col("property_type") == "house").cast("double").alias("property_type"),
        "sector",
        F.coalesce(F.try_element_at(age_map, F.col("agePossession")), F.col("agePossession")).alias("agePossession"),
        *[F.col(c).cast("double").alias(c) for c in ["bedRoom", "bathroom", "built_up_area", "servant_room"]],
        F.col("furnishing_type").cast("double").alias("furnishing_type"),
        F.try_element_at(lux, F.col("luxury_category")).alias("luxury_category"),
    ).dropna()
    oh = OneHotEncoder.fit(base, ["sector", "agePossession"])
    raw_names = ["property_type", "bedRoom", "bathroom", "built_up_area", "servant_room", "furnishing_type", "luxury_category"]
    wide = base.select("_pid", "y", *raw_names, *[c.alias(f"oh{i}") for i, c in enumerate(oh.columns())])
    names = raw_names + oh.names()
    cols = raw_names + [f"oh{i}" for i in range(len(oh.names()))]
    scaler = Standardizer.fit(wide, cols)
    z = wide.select("_pid", "y", *[scaler.column(c).alias(f"z{i}") for i, c in enumerate(cols)])
    stds = {n: scaler.stds[c] for n, c in zip(names, cols)}
    keep = [i for i, c in enumerate(cols) if scaler.stds[c] > 0]
    assembled = VectorAssembler(inputCols=[f"z{i}" for i in keep], outputCol="features").transform(z)
    return assembled, [names[i] for i in keep], stds


def independent_columns(design: DataFrame, tolerance: float = 1e-8) -> list[int]:
    """Indexes of the ``features`` that are no linear combination of those before them.

    Only the correlation matrix of the bounded feature set reaches the driver.
    """
    from pyspark.ml.stat import Correlation

    left = Correlation.corr(design, "features").first()[0].toArray()
    kept = []
    for i in range(len(left)):
        if left[i, i] > tolerance:
            kept.append(i)
            left = left - np.outer(left[:, i], left[i]) / left[i, i]
    return kept


def insight_fit(model_table: DataFrame):
    """Regression of log price on the insight features; (fit, features used, std of every feature, design)."""
    design, names, stds = insight_design(cut_lineage(model_table.withColumn("y", F.log1p("price"))))
    design = cut_lineage(design)
    used = independent_columns(design)
    if len(used) < len(names):
        slicer = VectorSlicer(inputCol="features", outputCol="used", indices=used)
        design = slicer.transform(design).drop("features").withColumnRenamed("used", "features")
    lr = LinearRegression(solver="normal", regParam=0.0, featuresCol="features", labelCol="y").fit(design)
    return lr, [names[i] for i in used], stds, design


def insight_coefficients(lr, names: list[str]) -> list[tuple]:
    s = lr.summary
    coefs = list(lr.coefficients) + [lr.intercept]
    se, tv, pv = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    dof = s.degreesOfFreedom
    tq = t_quantile_975(dof)
    rows = []
    for i, name in enumerate(names + ["const"]):
        rows.append((name, float(coefs[i]), float(se[i]), float(tv[i]), float(pv[i]), float(coefs[i] - tq * se[i]), float(coefs[i] + tq * se[i])))
    return rows


def price_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of log price on standardized features, with tests.

    The quality of the fit, cross-validated too, is reported in the log.
    """
    return price_insights_of(build_model_table(spark, data_dir))


def price_insights_of(model_table: DataFrame) -> DataFrame:
    """As ``price_insights``. Features that are constant or follow from others have weight 0 and no errors."""
    lr, names, stds, design = insight_fit(model_table)
    log.info("price regression: %s", {**insight_summary(lr, len(names)), "cv_r2": insight_cross_validation(design)})
    left_out = [(name, 0.0, *[None] * 5) for name in stds if name not in names]
    return model_table.sparkSession.createDataFrame(
        insight_coefficients(lr, names) + left_out,
        "feature string, coef double, std_error double, t_value double, p_value double, ci_low double, ci_high double",
    )


def insight_summary(lr, p: int) -> dict:
    """R², adjusted R², F statistic, AIC and BIC of a regression on ``p`` features."""
    s = lr.summary
    n = s.numInstances
    r2 = float(s.r2)
    f_stat = (r2 / p) / ((1 - r2) / (n - p - 1)) if p and n > p + 1 and r2 < 1 else None
    ll = -n / 2 * (math.log(2 * math.pi) + math.log(float(s.meanSquaredError)) + 1)
    return {"r2": r2, "adj_r2": float(s.r2adj), "f": f_stat, "aic": 2 * (p + 1) - 2 * ll, "bic": math.log(n) * (p + 1) - 2 * ll}


def insight_cross_validation(design: DataFrame, k: int = 10) -> float:
    """Mean R² over ``k`` folds of the regression on the insight features."""
    folds = cut_lineage(with_folds(design, k, key=["_pid"]))
    scores = []
    for fold in range(1, k + 1):
        fitted = LinearRegression(solver="normal", regParam=0.0, labelCol="y").fit(folds.filter(F.col("fold") != fold))
        scores.append(regression_r2(fitted.transform(folds.filter(F.col("fold") == fold))))
    return sum(scores) / k


def effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent price change per raw unit of each feature."""
    return effect_sizes_of(build_model_table(spark, data_dir))


def effect_sizes_of(model_table: DataFrame) -> DataFrame:
    """As ``effect_sizes``. Constant features have no effect size; those that follow from others have weight 0."""
    lr, names, stds, _ = insight_fit(model_table)
    rows = []
    for name, coef in zip(names, lr.coefficients):
        sd = stds.get(name, 0.0)
        pct = 100.0 * math.expm1(coef / sd) if sd > 0 else None
        rows.append((name, float(coef), float(sd), pct))
    rows += [(name, 0.0, float(sd), 0.0 if sd > 0 else None) for name, sd in stds.items() if name not in names]
    return model_table.sparkSession.createDataFrame(rows, "feature string, coef double, feature_std double, pct_change_per_unit double")


def coded_design(df: DataFrame, target: str = "price") -> tuple[DataFrame, list[str]]:
    """All twelve features as ordinal codes / numbers, z-scored, raw price label ``y``."""
    codes = OrdinalEncoder.fit(df, CATEGORICAL)
    wide = codes.attach(df).select(
        F.col("property_id").alias("_pid"), F.col("property_type").alias("_ptype"), F.col(target).alias("y"), *[F.col(c).cast("double").alias(c) for c in NUMERIC], *[codes.column(c).alias(c) for c in CATEGORICAL]
    )
    return wide, list(FEATURES)


def standardized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso, least-squares and ridge weights of z-scored, ordinal-coded features for price."""
    return standardized_coefficients_of(build_model_table(spark, data_dir))


def standardized_coefficients_of(model_table: DataFrame) -> DataFrame:
    mt = cut_lineage(priced(model_table).withColumn("furnishing_type", F.col("furnishing_type").cast("string")))
    wide, names = coded_design(mt)
    scaler = Standardizer.fit(wide, names)
    keep = [c for c in names if scaler.stds[c] > 0]
    z = wide.select("y", *[F.coalesce(scaler.column(c), F.lit(0.0)).alias(c) for c in keep])
    z = VectorAssembler(inputCols=keep, outputCol="features").transform(z)
    stats = z.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("y").alias("s")).first()
    n, sy = stats["n"], stats["s"] or 1.0
    fits = {
        "lasso": LinearRegression(regParam=0.01, elasticNetParam=1.0, standardization=False, maxIter=500, labelCol="y"),
        "least_squares": LinearRegression(solver="normal", regParam=0.0, labelCol="y"),
        "ridge": LinearRegression(solver="normal", regParam=0.0001 * sy / n, elasticNetParam=0.0, standardization=False, labelCol="y"),
    }
    rows = []
    for method, est in fits.items():
        m = est.fit(z)
        coef = dict(zip(keep, m.coefficients))
        rows += [(method, c, float(coef.get(c, 0.0))) for c in names]
    return mt.sparkSession.createDataFrame(rows, "method string, feature string, coef double")


def importance_forest(train: DataFrame) -> Forest:
    """The 100-tree forest whose view of the features is reported."""
    return grow_forest(train, 100, ["_pid", "_ptype"], prediction_col="prediction", seed=SEED)


def coded_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    mt = cut_lineage(priced(build_model_table(spark, data_dir)).withColumn("furnishing_type", F.col("furnishing_type").cast("string")))
    wide, names = coded_design(mt)
    wide = wide.fillna(0.0, subset=NUMERIC)
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide), names


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of a random forest and of gradient boosting fitted to price."""
    data, names = coded_features(spark, data_dir)
    return impurity_importances(data, names, importance_forest(data))


def impurity_importances(data: DataFrame, names: Sequence[str], rf: Forest) -> DataFrame:
    gb = GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, maxBins=256, seed=SEED, labelCol="y").fit(data)
    rows = [("random_forest", n, float(v)) for n, v in zip(names, rf.feature_importances())]
    rows += [("gradient_boosting", n, float(v)) for n, v in zip(names, gb.featureImportances.toArray())]
    return data.sparkSession.createDataFrame(rows, "method string, feature string, importance double")


def recursive_feature_elimination(spark: SparkSession, data_dir: str, keep: int = 12) -> DataFrame:
    """Refit the forest and drop the weakest feature until ``keep`` remain."""
    data, names = coded_features(spark, data_dir)
    remaining = list(names)
    removed: list[str] = []
    while True:
        sub = VectorAssembler(inputCols=remaining, outputCol="features").transform(data.drop("features"))
        model = importance_forest(sub)
        imp = dict(zip(remaining, model.feature_importances()))
        if len(remaining) <= keep:
            break
        weakest = min(remaining, key=lambda f: (imp[f], f))
        remaining.remove(weakest)
        removed.append(weakest)
    rows = [(f, True, 1, float(imp[f])) for f in remaining]
    rows += [(f, False, 2 + i, None) for i, f in enumerate(reversed(removed))]
    return spark.createDataFrame(rows, "feature string, selected boolean, rank int, importance double")


# Listing columns that the model table leaves out.
LEFT_OUT = ["study_room", "pooja_room", "others"]


def in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with ``place``, the row's place from 0 in the order of all rows."""
    dealt = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    numbered = dealt.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    before, first = 0, []
    for part in parts:  # as many as the table has partitions
        first += [F.lit(part["_part"]), F.lit(before)]
        before += part["n"]
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    start = F.create_map(*first)[F.col("_part")] if first else F.lit(0)
    return numbered.withColumn("place", (start + within).cast("long")).drop("_part", "_id")


def with_contiguous_folds(df: DataFrame, k: int, key: Sequence[str]) -> DataFrame:
    """Add ``fold`` 0…k-1: rows in key order, cut into k parts of equal size (the first ones may have one more)."""
    ordered = in_order(df, key)
    n = ordered.count()
    long_folds, size = n % k, n // k
    in_long = F.col("place") < F.lit(long_folds * (size + 1))
    fold = F.when(in_long, F.floor(F.col("place") / (size + 1))).otherwise(
        F.floor((F.col("place") - long_folds) / max(size, 1))
    )
    return ordered.withColumn("fold", fold.cast("int")).drop("place")


def feature_ablation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated R² of the price forest with and without the columns that the model table leaves out."""
    listings = priced(imputed_listings(spark, data_dir)).withColumn("luxury_category", luxury_band()).withColumn("floor_category", floor_band())
    listings = listings.withColumn("furnishing_type", F.col("furnishing_type").cast("string"))
    codes = OrdinalEncoder.fit(listings, CATEGORICAL)
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC + LEFT_OUT]
    coded = codes.attach(listings).select(
        F.col("property_id").alias("_pid"),
        F.col("property_type").alias("_ptype"),
        F.col("price").alias("y"),
        *numbers,
        *[codes.column(c).alias(c) for c in CATEGORICAL],
    )
    folds = cut_lineage(with_contiguous_folds(coded, k, ["_pid", "_ptype"]))
    rows = []
    for variant, names in (("all", FEATURES + LEFT_OUT), ("reduced", FEATURES)):
        data = VectorAssembler(inputCols=names, outputCol="features").transform(folds)
        scores = [
            regression_r2(importance_forest(data.filter(F.col("fold") != f)).transform(data.filter(F.col("fold") == f))) for f in range(k)
        ]
        rows.append((variant, sum(scores) / k))
    return spark.createDataFrame(rows, "variant string, r2_mean double")


def pca_components(spark: SparkSession, data_dir: str, variance: float = 0.95) -> DataFrame:
    """Fewest principal components of the scaled and one-hot features reaching ``variance``.

    The covariance is accumulated on the executors (MLlib's Gramian aggregate);
    only the d × d matrix of the bounded feature set reaches the driver.
    """
    from pyspark.ml.feature import PCA

    mt = cut_lineage(build_model_table(spark, data_dir))
    scaler = Standardizer.fit(mt, NUMERIC)
    z = mt.select(*[scaler.column(c).alias(f"{c}_z") for c in NUMERIC], "sector", "agePossession").dropna()
    oh = OneHotEncoder.fit(z, ["sector", "agePossession"])
    cols = [F.col(f"{c}_z") for c in NUMERIC] + oh.columns()
    wide = z.select(*[c.alias(f"p{i}") for i, c in enumerate(cols)])
    names = [f"p{i}" for i in range(len(cols))]
    trace = sum(float(v or 0.0) for v in wide.agg(*[F.var_samp(n) for n in names]).first())
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(wide)
    model = PCA(k=len(names), inputCol="features", outputCol="pcs").fit(vec)
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    rows, cum = [], 0.0
    for i, r in enumerate(ratios, start=1):
        cum += r
        rows.append((i, r * trace, r, cum))
        if cum >= variance - 1e-12:
            break
    return spark.createDataFrame(rows, "component int, explained_variance double, ratio double, cumulative_ratio double")


def shuffles(n_rows: int, n_features: int, repeats: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(feature, repeat, step, shift): place p takes its value from place (step * p + shift) mod ``n_rows``.

    A step without a common divisor with the number of rows reaches every place once.
    """
    draw = random.Random(seed)
    out = []
    for feature in range(n_features):
        for repeat in range(1, repeats + 1):
            step = draw.randrange(1, max(n_rows, 2))
            while math.gcd(step, n_rows) != 1:
                step = draw.randrange(1, max(n_rows, 2))
            out.append((feature, repeat, step, draw.randrange(max(n_rows, 1))))
    return out


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 30, seed: int = SEED) -> DataFrame:
    """Mean and std of the fall in hold-out R² when one feature is shuffled among all test rows."""
    return permutation_drops(*coded_features(spark, data_dir), repeats, seed)


def permutation_drops(data: DataFrame, names: Sequence[str], repeats: int = 30, seed: int = SEED) -> DataFrame:
    data = cut_lineage(data.withColumn("is_test", holdout_flag(SEED, 0.2, ["_pid", "_ptype"])))
    train, test = data.filter(~F.col("is_test")), data.filter(F.col("is_test"))
    return shuffled_drops(importance_forest(train), test, names, repeats, seed)


def shuffled_drops(model, test: DataFrame, names: Sequence[str], repeats: int, seed: int = SEED) -> DataFrame:
    """Fall in R² of ``model`` per feature over ``repeats`` shuffles of ``test`` (_pid, _ptype, y, features)."""
    base = regression_r2(model.transform(test))
    drawn = test.select(
        F.xxhash64(F.lit(seed), "_pid", "_ptype").alias("_drawn"), "_pid", "_ptype", "y", vector_to_array("features").alias("x")
    )
    rows = in_order(drawn, ["_drawn", "_pid", "_ptype"])
    n = rows.count()
    plan = F.from_json(
        F.lit(json.dumps([dict(zip(("f", "r", "step", "shift"), s)) for s in shuffles(n, len(names), repeats, seed)])),
        "array<struct<f: int, r: int, step: bigint, shift: bigint>>",
    )
    donors = rows.select(F.col("place").alias("source"), F.col("x").alias("_donor"))
    shuffled = (
        rows.select("y", "x", "place", F.explode(plan).alias("s"))
        .select("y", "x", "s.f", "s.r", F.pmod(F.col("s.step") * F.col("place") + F.col("s.shift"), F.lit(n)).alias("source"))
        .join(donors, "source")
        .withColumn("x", F.transform("x", lambda v, i: F.when(i == F.col("f"), F.col("_donor")[i]).otherwise(v)))
        .select("f", "r", "y", array_to_vector("x").alias("features"))
    )
    r2 = 1 - F.sum((F.col("y") - F.col("prediction")) ** 2) / (F.var_pop("y") * F.count(F.lit(1)))
    drops = model.transform(shuffled).groupBy("f", "r").agg((F.lit(base) - r2).alias("drop"))
    feature = F.array(*map(F.lit, names))[F.col("f")].alias("feature")
    return drops.groupBy("f").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop")).select(
        feature, "mean_drop", "std_drop"
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute Shapley value of each feature for the price forest, over all listings."""
    data, names = coded_features(spark, data_dir)
    data = cut_lineage(data)
    return mean_absolute_shap(importance_forest(data), data, names)


def mean_absolute_shap(forest: Forest, data: DataFrame, names: Sequence[str]) -> DataFrame:
    values, expected = shapley_values(forest, data, ["_pid", "_ptype"])
    log.info("expected price of the forest: %s crore", expected)
    each = values.select(F.posexplode("shap").alias("f", "value"))
    feature = F.array(*map(F.lit, names))[F.col("f")].alias("feature")
    return each.groupBy("f").agg(F.avg(F.abs("value")).alias("mean_abs_shap")).select(feature, "mean_abs_shap")


def consensus(scores: DataFrame) -> DataFrame:
    """Rank features by the mean of their shares in each method's ``scores`` (method, feature, score).

    Only features that every method scored count. A method's scores are divided by their sum.
    """
    known = scores.filter(F.col("score").isNotNull())
    n_methods = scores.select("method").distinct().count()
    complete = known.groupBy("feature").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == n_methods).drop("_n")
    kept = known.join(complete, "feature")
    sums = kept.groupBy("method").agg(F.sum("score").alias("_sum"))
    means = kept.join(sums, "method").groupBy("feature").agg(F.avg(F.try_divide("score", "_sum")).alias("consensus"))
    order = Window.orderBy(F.desc("consensus"), "feature")  # one row per feature
    return means.withColumn("rank", F.row_number().over(order))


def consensus_importance(spark: SparkSession, data_dir: str, repeats: int = 30) -> DataFrame:
    """Average of five importance rankings: forest, boosting, permutation, elimination and Shapley values."""
    data, names = coded_features(spark, data_dir)
    return consensus(importance_scores(cut_lineage(data), names, repeats))


def importance_scores(data: DataFrame, names: Sequence[str], repeats: int = 30) -> DataFrame:
    """(method, feature, score) of the five methods, which share one fitted forest."""
    forest = importance_forest(data)
    impurity = cut_lineage(impurity_importances(data, names, forest).withColumnRenamed("importance", "score"))
    # With no feature to drop, elimination ends with the forest it begins with.
    parts = [impurity, impurity.filter("method = 'random_forest'").withColumn("method", F.lit("elimination"))]
    parts.append(permutation_drops(data, names, repeats).select(F.lit("permutation").alias("method"), "feature", F.col("mean_drop").alias("score")))
    parts.append(mean_absolute_shap(forest, data, names).select(F.lit("shap").alias("method"), "feature", F.col("mean_abs_shap").alias("score")))
    return cut_lineage(reduce(DataFrame.unionByName, parts))


def regression_r2(pred: DataFrame) -> float:
    row = pred.agg(
        F.sum((F.col("y") - F.col("prediction")) ** 2).alias("sse"), (F.var_pop("y") * F.count(F.lit(1))).alias("sst")
    ).first()
    return 1.0 - row["sse"] / row["sst"] if row["sst"] else float("nan")
