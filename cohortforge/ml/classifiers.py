"""Ten classifier families for the 28-day mortality label, all trained on Spark.

Each family is a grid (a list of parameter points, in order) and a ``fit``
function from a training frame to a ``Scorer``. A scorer adds
``probability`` (of class 1) and ``predicted`` (0/1) to any frame that has
the feature columns. Complement naive Bayes is MLlib's; Gaussian naive Bayes is built from
Spark aggregates and column expressions; boosted stumps are fitted by ``boosting``, boosted
trees by ``trees``, random forests by ``forests``, and logistic regression, support vector
machines and perceptrons by ``descent``.

Families that are substitutes for another library's learner say so in
``substitute``: boosted trees stand in for XGBoost (depth-wise) and LightGBM
(leaf-size limited), the radial-basis SVM uses random Fourier features with
a linear SVM, and the perceptron has sigmoid units, L-BFGS steps and no L2
term.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.base import Model
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import sql_name
from ..session import reliable_checkpoint, ship_package
from . import boosting, descent, forests, trees

LABEL = "label"
FEATURES = "features"


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column built from numeric columns."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES,
                           handleInvalid="keep").transform(df)


def _with_prediction(df: DataFrame, prob: Column, predicted: Column | None = None) -> DataFrame:
    p = F.least(F.greatest(prob.cast("double"), F.lit(0.0)), F.lit(1.0))
    out = df.withColumn("probability_", p)
    pred = predicted if predicted is not None else (F.col("probability_") >= 0.5)
    return out.withColumn("predicted_", pred.cast("int"))


class Scorer:
    """Scores rows: adds ``probability_`` and ``predicted_`` columns."""

    def score(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class Assembled:
    """The features as they are, in one vector column."""
    features: list[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        return assemble(df, self.features)


@dataclass
class MLlibScorer(Scorer):
    model: object
    prepare: Callable[[DataFrame], DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        x = self.prepare(df)
        out = self.model.transform(x)
        prob = vector_to_array(F.col("probability"))[1]
        keep = [c for c in df.columns]
        scored = out.select(*keep, prob.alias("_p"))
        return _with_prediction(scored, F.col("_p")).drop("_p")


# --- Fits by shared passes: logistic regression, support vectors, perceptron ----

@dataclass
class MarginScorer(Scorer):
    """The probability is a logistic map of the model's margin with this slope and intercept."""
    model: descent.Linear | descent.Perceptron
    features: list[str]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        model = self.model

        @F.pandas_udf("double")
        def margin(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype="float64")
            return pd.Series(model.margins(np.stack(rows.to_numpy()).astype(np.float64))[0].astype(np.float64))

        return df.withColumn("_m", margin(F.array(*[F.col(f).cast("double") for f in self.features])))

    def score(self, df: DataFrame) -> DataFrame:
        prob = 1.0 / (1.0 + F.exp(-(F.lit(self.slope) * F.col("_m") + F.lit(self.intercept))))
        return _with_prediction(self.margins(df), prob).drop("_m")


def by_passes(losses: Callable[[DataFrame, list[str], list[tuple[dict, int | None]], str], list]) -> dict:
    """How a family is fitted and its grid searched, given the losses of its (grid point, fold left out or none)."""
    def fit(train: DataFrame, features: list[str], params: dict) -> MarginScorer:
        whole = train.withColumn("_fold", F.lit(0))
        loss, = losses(whole, features, [(params, None)], "_fold")
        return MarginScorer(descent.fitted(whole, features, LABEL, [(loss, None)], "_fold")[0], features)

    def search(train: DataFrame, features: list[str], grid: list[dict], folds: list[int],
               fold_col: str = "fold") -> dict[tuple[int, int], float | None]:
        fits = [(i, fold) for i in range(len(grid)) for fold in folds]
        each = losses(train, features, [(grid[i], fold) for i, fold in fits], fold_col)
        models = descent.fitted(train, features, LABEL, [(loss, fold) for loss, (_, fold) in zip(each, fits, strict=True)], fold_col)
        held = [(fold, [i], model) for (i, fold), model in zip(fits, models, strict=True)]
        return boosting.held_out_aucs(train, features, LABEL, fold_col, grid, held)

    return {"fit": fit, "fold_search": search}


def logistic_losses(train: DataFrame, features: list[str], fits: list[tuple[dict, int | None]], fold_col: str) -> list:
    """Penalty |w|^2 / 2C beside the summed loss."""
    return [descent.LogisticLoss(len(features), point["C"]) for point, _ in fits]


# --- Tree ensembles ---------------------------------------------------------

@dataclass
class ForestScorer(Scorer):
    """A random forest with the cuts that bin its features."""
    model: forests.Forest
    cuts: list[np.ndarray]
    features: list[str]

    def score(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return _with_prediction(df, boosting.from_codes(self.model.chances, self.cuts, self.features))


def fit_random_forest(train: DataFrame, features: list[str], params: dict) -> Scorer:
    return ForestScorer(*forests.fit(train, features, LABEL, params), features)


def random_forest_fold_aucs(train: DataFrame, features: list[str], grid: list[dict], folds: list[int],
                            fold_col: str = "fold") -> dict[tuple[int, int], float | None]:
    return forests.fold_aucs(train, features, LABEL, grid, folds, fold_col)


@dataclass
class EnsembleScorer(Scorer):
    """Boosted trees or stumps with the cuts that bin their features."""
    model: boosting.Ensemble | trees.BoostedTrees
    cuts: list[np.ndarray]
    features: list[str]

    def score(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return _with_prediction(df, boosting.probability(self.model, self.cuts, self.features))


def boosted_trees(min_rows: int = 1, min_weight: float = 0.0, penalty: float = 0.0) -> dict:
    """How a family of gradient-boosted trees is fitted and how its grid is searched.

    The settings are the least rows and summed slope of a leaf and the L2 penalty on its value.
    """
    settings = {"min_rows": min_rows, "min_weight": min_weight, "penalty": penalty}

    def fit(train: DataFrame, features: list[str], params: dict) -> Scorer:
        whole = train.withColumn("fold", F.lit(0))
        models, cuts = trees.grow(whole, features, LABEL, [(params | settings, None)], "fold")
        return EnsembleScorer(models[0], cuts, features)

    def search(train: DataFrame, features: list[str], grid: list[dict], folds: list[int],
               fold_col: str = "fold") -> dict[tuple[int, int], float | None]:
        return trees.search(train, features, LABEL, [p | settings for p in grid], folds, fold_col, refit=False)[0]

    return {"fit": fit, "fold_search": search, "tree_settings": settings}


def fit_adaboost(train: DataFrame, features: list[str], params: dict) -> Scorer:
    models, cuts = boosting.boosted_stumps(train, features, LABEL, [(params, None)])
    if not models[0].trees:
        raise ValueError("there are no training rows")
    return EnsembleScorer(models[0], cuts, features)


def adaboost_fold_aucs(train: DataFrame, features: list[str], grid: list[dict], folds: list[int],
                       fold_col: str = "fold") -> dict[tuple[int, int], float | None]:
    return boosting.fold_aucs(train, features, LABEL, grid, folds, fold_col)


# --- Support vector classifier with a calibrated probability ----------------

def hinge_losses(train: DataFrame, features: list[str], fits: list[tuple[dict, int | None]], fold_col: str) -> list:
    """Hinge loss with penalty |w|^2 / 2C, both summed over rows.

    ``kernel='rbf'`` maps rows with random Fourier features for the kernel exp(-gamma |x - y|^2),
    gamma = 1 / (features x variance of all values in the fit's rows).
    """
    values = train.select(F.col(fold_col).alias("fold"), F.explode(F.array(*[F.col(f).cast("double") for f in features])).alias("v"))
    parts = values.groupBy("fold").agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("var")).where("n > 0").collect()

    def kernel(left_out: int | None) -> descent.FourierFeatures:
        n, mean, var = np.array([[r["n"], r["mean"], r["var"]] for r in parts if r["fold"] != left_out]).T
        spread = np.average(var + (mean - np.average(mean, weights=n)) ** 2, weights=n)
        return descent.FourierFeatures.for_kernel(len(features), 1.0 / (len(features) * (spread or 1.0)))

    kernels = {fold: kernel(fold) for point, fold in fits if point["kernel"] == "rbf"}
    return [descent.HingeLoss(len(features), point["C"], kernels[fold] if point["kernel"] == "rbf" else None) for point, fold in fits]


def fit_calibrated_svm(train: DataFrame, features: list[str], params: dict) -> MarginScorer:
    """A support vector machine with a probability map fitted on the margins of rows that each model hasn't seen.

    Three models leave out a third of each class in turn. Their margins and labels give the logistic
    map for the model of all rows. Too few rows of a class leave the plain map.
    """
    from ..operators.preprocess import stratified_folds

    counts = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    thirds = range(3) if len(counts) == 2 and min(counts.values()) >= 3 else []
    keyed = train.select(*features, LABEL).withColumn("_row", F.xxhash64(*features))
    parts = reliable_checkpoint(stratified_folds(keyed, "_row", LABEL, 3).withColumnRenamed("fold", "_third"))
    fits = [(params, None), *((params, third) for third in thirds)]
    losses = hinge_losses(parts, features, fits, "_third")
    models = descent.fitted(parts, features, LABEL, [(loss, third) for loss, (_, third) in zip(losses, fits, strict=True)], "_third")
    whole, *others = [MarginScorer(model, features) for model in models]
    if others:
        margins = [model.margins(parts.where(F.col("_third") == third)).select("_m", LABEL) for third, model in enumerate(others)]
        unseen = reliable_checkpoint(VectorAssembler(inputCols=["_m"], outputCol=FEATURES).transform(reduce(DataFrame.unionByName, margins)))
        platt = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1e-3).fit(unseen)
        whole.slope, whole.intercept = float(platt.coefficients[0]), float(platt.intercept)
    return whole


# --- Gaussian naive Bayes from grouped moments --------------------------------

@dataclass
class GaussianNBScorer(Scorer):
    priors: dict[int, float]
    means: dict[int, list[float]]
    variances: dict[int, list[float]]
    features: list[str]

    def _log_joint_sql(self, c: int) -> str:
        # log prior + sum over features of the Gaussian log density, summed left
        # to right. Written as SQL text so a wide model is one parsed expression
        # rather than hundreds of column-building calls.
        terms = [_double_sql(math.log(self.priors[c]))]
        for j, f in enumerate(self.features):
            v = self.variances[c][j]
            terms.append(f"+ {_double_sql(-0.5 * math.log(2 * math.pi * v))}")
            terms.append(f"- power(`{f}` - {_double_sql(self.means[c][j])}, 2) / {_double_sql(2 * v)}")
        return "(" + " ".join(terms) + ")"

    def probability(self) -> Column:
        """Posterior probability of class 1 as a column expression."""
        l1, l0 = self._log_joint_sql(1), self._log_joint_sql(0)
        return F.expr(f"1.0D / (1.0D + exp({l0} - {l1}))")

    def score(self, df: DataFrame) -> DataFrame:
        return _with_prediction(df, self.probability())

    def margins(self, values: np.ndarray, rounds: Sequence[int | None] = (None,)) -> list[np.ndarray]:
        """The posterior probability of class 1, for rows in memory; 0 for a row with a gap, as ``score`` gives."""
        joint = []
        for c in (0, 1):
            mean, variance = np.array(self.means[c]), np.array(self.variances[c])
            fixed = math.log(self.priors[c]) - 0.5 * np.log(2 * math.pi * variance).sum()
            joint.append(fixed - ((values - mean) ** 2 / (2 * variance)).sum(1))
        with np.errstate(over="ignore"):
            return [np.nan_to_num(1.0 / (1.0 + np.exp(joint[0] - joint[1])), nan=0.0)] * len(rounds)


def _double_sql(x: float) -> str:
    """A double as an exact SQL literal (shortest round-trip digits, ``D`` suffix)."""
    return "(" + repr(float(x)).replace("e", "E") + "D)"


def class_moments(train: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Per class and feature: n non-null, mean and population variance (long format)."""
    long = train.select(F.col(label).cast("int").alias("label"),
                        *[F.col(c).cast("double").alias(c) for c in features]) \
        .unpivot(["label"], list(features), "feature", "value")
    return long.groupBy("label", "feature").agg(
        F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"))


@dataclass
class Moments:
    """Row count and, per feature, non-null count, mean and population variance."""
    rows: int
    counts: list[int]
    means: list[float | None]
    variances: list[float | None]

    @staticmethod
    def of_row(r, n_features: int) -> "Moments":
        return Moments(int(r["n"]), [int(r[f"k{j}"]) for j in range(n_features)],
                       [r[f"m{j}"] for j in range(n_features)],
                       [r[f"v{j}"] for j in range(n_features)])

    @staticmethod
    def merge(parts: Sequence["Moments"], n_features: int) -> "Moments":
        """Moments of the union of disjoint row sets (pairwise update, no raw sums)."""
        rows = sum(p.rows for p in parts)
        counts, means, variances = [], [], []
        for j in range(n_features):
            have = [p for p in parts if p.counts[j] > 0]
            k = sum(p.counts[j] for p in have)
            if k == 0:
                counts.append(0)
                means.append(None)
                variances.append(None)
                continue
            m = sum(p.counts[j] * p.means[j] for p in have) / k
            m2 = sum(p.counts[j] * (p.variances[j] + (p.means[j] - m) ** 2) for p in have)
            counts.append(k)
            means.append(m)
            variances.append(m2 / k)
        return Moments(rows, counts, means, variances)


def moment_aggregates(features: Sequence[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, f in enumerate(features):
        aggs += [F.count(f).alias(f"k{j}"), F.avg(f).alias(f"m{j}"), F.var_pop(f).alias(f"v{j}")]
    return aggs


def gaussian_nb_from_moments(per_class: dict[int, Moments], features: list[str],
                             var_smoothing: float) -> GaussianNBScorer:
    """Class priors from training frequencies; variances plus smoothing x the largest feature variance."""
    nf = len(features)
    overall = Moments.merge(list(per_class.values()), nf)
    eps = var_smoothing * max([v or 0.0 for v in overall.variances] + [0.0])
    eps = eps if eps > 0 else 1e-12
    n = overall.rows
    priors, means, variances = {}, {}, {}
    for c in (0, 1):
        r = per_class.get(c)
        if r is None or r.rows == 0:
            priors[c], means[c], variances[c] = 1e-12, [0.0] * nf, [1.0] * nf
            continue
        priors[c] = r.rows / n
        means[c] = [m or 0.0 for m in r.means]
        variances[c] = [(v or 0.0) + eps for v in r.variances]
    return GaussianNBScorer(priors, means, variances, features)


def fit_gaussian_nb(train: DataFrame, features: list[str], params: dict) -> Scorer:
    """Fit from one grouped aggregate of per-class moments (one row per class reaches the driver)."""
    rows = train.groupBy(LABEL).agg(*moment_aggregates(features)).collect()
    per_class = {int(r[LABEL]): Moments.of_row(r, len(features)) for r in rows}
    return gaussian_nb_from_moments(per_class, features, params["var_smoothing"])


def gaussian_nb_fold_aucs(train: DataFrame, features: list[str], grid: list[dict],
                          folds: list[int], fold_col: str = "fold") -> dict[tuple[int, int], float | None]:
    """Held-out ROC AUC of every (grid point, fold) from two passes over the rows.

    One aggregate gives moments per (fold, class); a fold's model is the merge
    of the other folds' moments, so no fit rescans the rows. Every fold's
    held-out rows are then scored by every grid point in one pass, and
    the areas come from one grouped AUC plan (ties count half; a fold whose
    held-out rows lack a class has no AUC).
    """
    nf = len(features)
    rows = train.groupBy(fold_col, LABEL).agg(*moment_aggregates(features)).collect()
    moments = {(int(r[fold_col]), int(r[LABEL])): Moments.of_row(r, nf) for r in rows}
    held = []
    for f in folds:
        per_class = {}
        for c in (0, 1):
            parts = [m for (g, k), m in moments.items() if g != f and k == c]
            if parts:
                per_class[c] = Moments.merge(parts, nf)
        held += [(f, [i], gaussian_nb_from_moments(per_class, features, p["var_smoothing"])) for i, p in enumerate(grid)]
    got = boosting.held_out_aucs(train, features, LABEL, fold_col, grid, held)
    return {(i, f): got.get((i, f)) for i in range(len(grid)) for f in folds}


# --- Complement naive Bayes on [0, 1] features --------------------------------

@dataclass
class UnitScaled:
    """The features scaled from these bounds to [0, 1] and cut off there, in one vector column."""
    features: list[str]
    bounds: list[tuple[float, float]]

    def __call__(self, df: DataFrame) -> DataFrame:
        cols = []
        for (lo, hi), f in zip(self.bounds, self.features, strict=True):
            span = hi - lo if hi > lo else 1.0
            cols.append(F.expr(f"least(greatest(({sql_name(f)} - {_double_sql(lo)}) / {_double_sql(span)}, 0D), 1D) AS {sql_name('_mm_' + f)}"))
        return VectorAssembler(inputCols=[f"_mm_{f}" for f in self.features], outputCol=FEATURES,
                               handleInvalid="keep").transform(df.select("*", *cols))


def _bounds(train: DataFrame, features: list[str], by: str | None = None) -> dict:
    """Least and greatest value of every feature, for each value of the column ``by``."""
    ends = [f"{end}({sql_name(f)}) AS {end}{j}" for j, f in enumerate(features) for end in ("min", "max")]
    rows = train.groupBy(F.col(by) if by else F.lit("all")).agg(*[F.expr(end) for end in ends]).collect()
    return {r[0]: [(r[f"min{j}"], r[f"max{j}"]) for j in range(len(features))] for r in rows}


def _unit_scaled(features: list[str], parts: Sequence[list[tuple]]) -> UnitScaled:
    """Scaling by the bounds of all ``parts`` of the rows together."""
    lows, highs = ([[part[j][side] for part in parts if part[j][side] is not None] for j in range(len(features))] for side in (0, 1))
    return UnitScaled(features, [(min(low, default=0.0), max(high, default=0.0)) for low, high in zip(lows, highs)])


def _complement_nb(rows: DataFrame, alpha: float) -> Model:
    return NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, modelType="complement", smoothing=alpha).fit(rows)


def fit_complement_nb(train: DataFrame, features: list[str], params: dict) -> Scorer:
    """Min-max scale on training rows, clip to [0, 1], then MLlib's complement naive Bayes."""
    prepare = _unit_scaled(features, list(_bounds(train, features).values()))
    return MLlibScorer(_complement_nb(prepare(train), params["alpha"]), prepare)


@dataclass
class ComplementMargins:
    """The probability of class 1 by a complement naive Bayes model, for rows in memory."""
    bounds: np.ndarray   # feature x (least, greatest)
    weights: np.ndarray  # class x feature

    def margins(self, values: np.ndarray, rounds: Sequence[int | None] = (None,)) -> list[np.ndarray]:
        low, high = self.bounds.T
        scaled = np.clip((values - low) / np.where(high > low, high - low, 1.0), 0.0, 1.0)
        return [boosting.logistic(scaled @ (self.weights[1] - self.weights[0]))] * len(rounds)


def complement_nb_fold_aucs(train: DataFrame, features: list[str], grid: list[dict], folds: list[int],
                            fold_col: str = "fold") -> dict[tuple[int, int], float | None]:
    """Held-out ROC AUC of every (grid point, fold): the folds share a pass for their bounds and one for all scores."""
    bounds = _bounds(train, features, fold_col)
    prepared = {f: _unit_scaled(features, [own for g, own in bounds.items() if g != f]) for f in folds}

    def fitted(task: tuple[int, int]) -> tuple[int, list[int], ComplementMargins]:
        i, f = task
        model = _complement_nb(prepared[f](train.where(F.col(fold_col) != f)), grid[i]["alpha"])
        return f, [i], ComplementMargins(np.array(prepared[f].bounds, np.float64), model.theta.toArray())

    with ThreadPoolExecutor(max_workers=4) as pool:
        held = list(pool.map(fitted, [(i, f) for i in range(len(grid)) for f in folds]))
    return boosting.held_out_aucs(train, features, LABEL, fold_col, grid, held)


# --- Multilayer perceptron -----------------------------------------------------

def perceptron_losses(train: DataFrame, features: list[str], fits: list[tuple[dict, int | None]], fold_col: str) -> list:
    return [descent.PerceptronLoss([len(features), *point["hidden_layer_sizes"], 1]) for point, _ in fits]


# --- Family catalogue ---------------------------------------------------------

def product(**axes) -> list[dict]:
    """Grid points in row-major order of the axes as given."""
    points = [{}]
    for name, values in axes.items():
        points = [{**p, name: v} for p in points for v in values]
    return points


@dataclass
class Family:
    key: str
    model: str
    grid: list[dict]
    fit: Callable[[DataFrame, list[str], dict], Scorer]
    substitute: str | None = None
    # Scores the whole grid over the given folds at once: (train, features, grid,
    # folds, fold_col) -> {(point, fold): auc}. Used instead of one fit per
    # (point, fold) when folds share statistics, passes over the rows or fits.
    fold_search: Callable | None = None
    # Settings of a family of boosted trees, whose fits can share passes with other such families.
    tree_settings: dict | None = None
    # The fit on all training rows of the chosen point, where it differs from the folds' fits.
    refit: Callable[[DataFrame, list[str], dict], Scorer] | None = None


FAMILIES: dict[str, Family] = {
    "logistic_regression": Family(
        "logistic_regression", "Logistic Regression", product(C=[0.01, 0.1, 1.0, 10.0]),
        **by_passes(logistic_losses)),
    "random_forest": Family(
        "random_forest", "Random Forest",
        product(n_estimators=[100, 200], max_depth=[10, 20, None], min_rows_per_leaf=[1, 2]),
        fit_random_forest, fold_search=random_forest_fold_aucs),
    "boosted_trees_depthwise": Family(
        "boosted_trees_depthwise", "Boosted Trees (depth-wise, substitute for XGBoost)",
        product(n_estimators=[100, 200], max_depth=[3, 5, 7], learning_rate=[0.01, 0.1]),
        substitute="second-order boosting on binned features in place of XGBoost", **boosted_trees(min_weight=1.0, penalty=1.0)),
    "boosted_trees_leafwise": Family(
        "boosted_trees_leafwise", "Boosted Trees (20+ rows per leaf, substitute for LightGBM)",
        product(n_estimators=[100, 200], max_depth=[3, 5, 7], learning_rate=[0.01, 0.1]),
        substitute="second-order boosting with at least 20 rows a leaf in place of LightGBM", **boosted_trees(min_rows=20, min_weight=1e-3)),
    "gradient_boosting": Family(
        "gradient_boosting", "Gradient Boosting",
        product(n_estimators=[100, 200], max_depth=[3, 5], learning_rate=[0.01, 0.1]),
        **boosted_trees()),
    "adaboost": Family(
        "adaboost", "AdaBoost",
        product(n_estimators=[50, 100], learning_rate=[0.01, 0.1, 1.0]),
        fit_adaboost, fold_search=adaboost_fold_aucs),
    "svm": Family(
        "svm", "SVM (radial kernel by random Fourier features)",
        product(C=[0.1, 1.0, 10.0], kernel=["rbf", "linear"]),
        substitute="radial kernel approximated by random Fourier features and a linear SVM", refit=fit_calibrated_svm, **by_passes(hinge_losses)),
    "gaussian_nb": Family(
        "gaussian_nb", "Gaussian Naive Bayes", product(var_smoothing=[1e-9, 1e-8, 1e-7]),
        fit_gaussian_nb, fold_search=gaussian_nb_fold_aucs),
    "complement_nb": Family(
        "complement_nb", "Complement Naive Bayes", product(alpha=[0.1, 0.5, 1.0]),
        fit_complement_nb, fold_search=complement_nb_fold_aucs),
    "mlp": Family(
        "mlp", "MLP (perceptron, substitute)",
        product(hidden_layer_sizes=[(100,), (100, 50)]),
        substitute="perceptron with sigmoid units, L-BFGS and no L2 term in place of the Adam-trained MLP", **by_passes(perceptron_losses)),
}


def params_json(params: dict) -> str:
    """A grid point as JSON text with sorted keys."""
    def plain(v):
        return list(v) if isinstance(v, tuple) else v
    return json.dumps({k: plain(v) for k, v in params.items()}, sort_keys=True)
