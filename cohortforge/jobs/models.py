"""Modelling jobs: feature screening, the model matrix, splits, tuning and scoring.

The chain is feature table -> model matrix (encode, prune, impute) ->
stratified split -> scaling fitted on training rows -> stratified folds ->
grid search per classifier family -> refit -> test scores. Every stage is a
Spark plan; only statistics, grid scores and model parameters reach the
driver. Stage outputs that feed many fits are checkpointed to the shared
checkpoint folder, so a lost executor recomputes from there, not from raw
events.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__, presets
from ..functions.scalars import encode_gender as encode_gender_column
from ..ml.classifiers import FAMILIES, params_json
from ..ml.tuning import grid_search as run_grid_search
from ..operators import metrics, preprocess
from ..plans import models as plan
from ..plans.features import CANDIDATE_FEATURES, NUMERIC_FEATURES
from ..plans.trained import TrainedFamilies, leaderboard, trained_on
from ..session import output_dir
from ..sources.tables import Tables, input_tag
from .cohort import study_cohort_of
from .features import build_feature_table
from .io import leaderboard_path


def encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort row: stay_id and gender_code (M 1, F 0, anything else null)."""
    c = study_cohort_of(Tables(spark, data_dir))
    return c.select("stay_id", encode_gender_column(F.col("gender")).alias("gender_code"))


def sparse_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate feature: rounded missing percent and whether it is kept (<= 20)."""
    enc = preprocess.encoded_candidates(build_feature_table(spark, data_dir), CANDIDATE_FEATURES)
    return preprocess.sparse_feature_decisions(enc, CANDIDATE_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str, train_only: bool = False) -> DataFrame:
    """Long (stay_id, feature, scaled) rows of the 93 numeric features.

    Mean and population deviation are fitted on all rows, or on the training
    rows of the stratified split with ``train_only``.
    """
    ft = build_feature_table(spark, data_dir).select(
        "stay_id", presets.LABEL_COLUMN, *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
    fit_rows = ft
    if train_only:
        split = preprocess.stratified_split(ft, "stay_id", presets.LABEL_COLUMN)
        fit_rows = split.where(~F.col("is_test"))
    stats = preprocess.fit_standardizer(fit_rows, NUMERIC_FEATURES)
    scaled = preprocess.apply_standardizer(ft.select("stay_id", *NUMERIC_FEATURES), stats)
    return scaled.unpivot(["stay_id"], NUMERIC_FEATURES, "feature", "scaled")


def gaussian_nb_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and numeric feature: non-null count, mean and population variance."""
    from ..ml.classifiers import class_moments

    ft = build_feature_table(spark, data_dir)
    return class_moments(ft, NUMERIC_FEATURES, presets.LABEL_COLUMN).select(
        F.col("label").cast("int"), "feature", "n", "mean", "variance")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = build_feature_table(spark, data_dir)
    return ft.select("stay_id", F.col(presets.LABEL_COLUMN).cast("int").alias("label"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Per feature-table row: stay_id, label and is_test (exactly ceil(0.2 n) test rows)."""
    return preprocess.stratified_split(_labelled(spark, data_dir), "stay_id", "label",
                                       presets.TEST_FRACTION, seed).select("stay_id", "label", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = presets.SEED) -> DataFrame:
    """Per training row: stay_id, label and fold 0..4, stratified by label."""
    train = stratified_split(spark, data_dir, seed).where(~F.col("is_test"))
    return preprocess.stratified_folds(train, "stay_id", "label", presets.N_FOLDS, seed).select(
        "stay_id", "label", "fold")


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and rate overall and in the train and test sets."""
    split = stratified_split(spark, data_dir)
    scope = F.explode(F.array(F.lit("all"), F.when(F.col("is_test"), F.lit("test"))
                              .otherwise(F.lit("train"))))
    return (split.select(scope.alias("scope"), "label").groupBy("scope")
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.count_if(F.col("label") == 1).cast("long").alias("positives"))
            .withColumn("rate", F.try_divide(F.col("positives").cast("double"),
                                             F.col("n").cast("double"))))


def confusion_metrics(spark: SparkSession, data_dir: str,
                      prediction: str = "mechanical_ventilation") -> DataFrame:
    """Confusion counts and ratios of a 0/1 feature-table column against the 28-day label."""
    return metrics.confusion_metrics(build_feature_table(spark, data_dir), prediction,
                                     presets.LABEL_COLUMN)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and PR AUC of each numeric feature used alone as a score."""
    return metrics.feature_auc_screen(build_feature_table(spark, data_dir), NUMERIC_FEATURES,
                                      presets.LABEL_COLUMN)


def precision_recall_curve(spark: SparkSession, data_dir: str,
                           score: str = "heart_rate_mean") -> DataFrame:
    """One precision-recall point per distinct value of a feature-table score column."""
    return metrics.precision_recall_points(build_feature_table(spark, data_dir), score,
                                           presets.LABEL_COLUMN)


def model_matrix_of(spark: SparkSession, data_dir: str) -> plan.ModelMatrix:
    return plan.model_matrix(build_feature_table(spark, data_dir))


def prepare_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, label and the kept features, gender encoded and every gap imputed."""
    return model_matrix_of(spark, data_dir).matrix


def knn_impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned feature matrix with each gap filled by its five nearest rows' mean."""
    mm = model_matrix_of(spark, data_dir)
    return mm.matrix.select("stay_id", *mm.features)


def trained_families(spark: SparkSession, data_dir: str) -> TrainedFamilies:
    """The families trained, or to be trained, on the present files of ``data_dir``."""
    root = output_dir(spark, "models", f"{__version__}-{input_tag(spark, data_dir)}")
    return trained_on(spark, root, lambda: build_feature_table(spark, data_dir))


def _grid_job(key: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return plan.tune_and_test([FAMILIES[key]], plan.training_sets(model_matrix_of(spark, data_dir)))[0].test_scores
    family = FAMILIES[key]
    job.__name__ = f"{key}_grid"
    job.__doc__ = (f"Tune {family.model} by five-fold ROC AUC, refit on the training rows and "
                   "score the test rows: stay_id, label, probability, predicted, best_params.")
    return job


logistic_regression_grid = _grid_job("logistic_regression")
random_forest_grid = _grid_job("random_forest")
boosted_trees_depthwise_grid = _grid_job("boosted_trees_depthwise")
boosted_trees_leafwise_grid = _grid_job("boosted_trees_leafwise")
gradient_boosting_grid = _grid_job("gradient_boosting")
adaboost_stumps_grid = _grid_job("adaboost")
svm_grid = _grid_job("svm")
gaussian_nb_grid = _grid_job("gaussian_nb")
complement_nb_grid = _grid_job("complement_nb")
mlp_grid = _grid_job("mlp")

GRID_SCHEMA = T.StructType([
    T.StructField("params", T.StringType()), T.StructField("mean_auc", T.DoubleType()),
    T.StructField("fold_aucs", T.ArrayType(T.DoubleType())), T.StructField("is_best", T.BooleanType()),
])


def _clean(a):
    return None if a is None or (isinstance(a, float) and math.isnan(a)) else float(a)


def grid_search_cv(spark: SparkSession, data_dir: str, family: str = "logistic_regression") -> DataFrame:
    """Every grid point of one family: params, mean and per-fold ROC AUC, and the chosen point."""
    ts = plan.training_sets(model_matrix_of(spark, data_dir))
    results = run_grid_search(FAMILIES[family], ts.train, ts.features, presets.N_FOLDS)
    rows = [(r.params_json, _clean(r.mean_auc), [_clean(a) for a in r.fold_aucs], r.is_best)
            for r in results]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def batch_scoring(spark: SparkSession, data_dir: str, family: str = "logistic_regression") -> DataFrame:
    """Score every model-matrix row with the saved model of one family, which is trained only if there is none."""
    study = trained_families(spark, data_dir)
    study.train([family])
    failed = study.outcomes().where((F.col("key") == family) & F.col("error").isNotNull()).first()
    if failed:
        raise ValueError(f"{failed['model']} can't be fitted: {failed['error']}")
    return study.model(family).score(study.matrix).select(
        F.col("stay_id").cast("long"), F.col("probability_").alias("probability"), F.col("predicted_").alias("predicted"))


def _ranked(board: DataFrame) -> DataFrame:
    return board.orderBy(F.desc_nulls_last("auc"), F.asc("model"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the ten tuned families on the held-out rows, best ROC AUC first.

    Families already trained on the same files are not trained again. The leaderboard
    and the failed families are also written (overwriting) beside the other study outputs.
    """
    study = trained_families(spark, data_dir)
    study.train()
    path = leaderboard_path(spark, data_dir)
    leaderboard(study.scores()).write.mode("overwrite").parquet(path)
    study.failures().write.mode("overwrite").parquet(path + "_failures")
    return _ranked(spark.read.parquet(path))


def publish_fitted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all families afresh, save the fitted models and check each against its saved copy.

    One row for each family that trained: model, best_params, n_features, the matrix rows scored
    and the largest difference between the probabilities of the model and of its saved copy.
    Families that can't be fitted are written beside the models as ``failures``.
    """
    study = trained_families(spark, data_dir)
    fitted = study.train(fresh=True)
    study.failures().write.mode("overwrite").parquet(f"{study.root}/failures")
    matrix, rows = study.matrix, []
    for key, model in fitted.items():
        before = model.score(matrix).select("stay_id", F.col("probability_").alias("before"))
        after = study.model(key).score(matrix).select("stay_id", F.col("probability_").alias("after"))
        found = before.join(after, "stay_id").agg(F.count("*"), F.max(F.abs(F.col("before") - F.col("after")))).first()
        rows.append((FAMILIES[key].model, params_json(model.params), len(model.features), *found))
    return spark.createDataFrame(rows, "model string, best_params string, n_features int, scored_rows long, max_difference double")


# --- Oracle SQL (DuckDB dialect) for the queries with a fixed answer ----------

def _sql_feature_table(body: str) -> str:
    from .features import feature_table_sql_with
    return feature_table_sql_with(body)


_NUMERIC_LIST = ", ".join(NUMERIC_FEATURES)
_NUMERIC_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES)
_FEATURE_NAMES = ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_FEATURES))

def _encode_gender_sql() -> str:
    from .cohort import STUDY_COHORT_CTE
    return (f"WITH {STUDY_COHORT_CTE}\nSELECT stay_id, CAST(CASE WHEN gender = 'M' THEN 1 "
            "WHEN gender = 'F' THEN 0 END AS INTEGER) AS gender_code FROM cohort")


ENCODE_GENDER_SQL = _encode_gender_sql()

CONFUSION_METRICS_SQL = _sql_feature_table("""
, c AS (
  SELECT CAST(count(*) FILTER (WHERE mechanical_ventilation = 1 AND mortality_28day = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE mechanical_ventilation = 1 AND mortality_28day <> 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE mechanical_ventilation <> 1 AND mortality_28day = 1) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE mechanical_ventilation <> 1 AND mortality_28day <> 1) AS BIGINT) AS tn
  FROM ft WHERE mechanical_ventilation IS NOT NULL AND mortality_28day IS NOT NULL
)
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) * 1.0 / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0.0 END AS sensitivity,
  CASE WHEN tn + fp > 0 THEN tn * 1.0 / (tn + fp) END AS specificity,
  CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0.0 END AS ppv,
  CASE WHEN tn + fn > 0 THEN tn * 1.0 / (tn + fn) END AS npv,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
""".replace("\n, c AS", "SELECT * FROM (WITH c AS", 1) + ")")

GAUSSIAN_NB_STATISTICS_SQL = _sql_feature_table(f"""
SELECT CAST(mortality_28day AS INTEGER) AS label, feature, CAST(count(value) AS BIGINT) AS n,
       avg(value) AS mean, var_pop(value) AS variance
FROM (SELECT mortality_28day, {_NUMERIC_CASTS} FROM ft)
     UNPIVOT INCLUDE NULLS (value FOR feature IN ({_NUMERIC_LIST}))
GROUP BY 1, 2
""")

STANDARDIZE_FEATURES_SQL = _sql_feature_table(f"""
SELECT stay_id, feature,
  (value - avg(value) OVER (PARTITION BY feature)) /
  CASE WHEN coalesce(stddev_pop(value) OVER (PARTITION BY feature), 0) = 0 THEN 1
       ELSE stddev_pop(value) OVER (PARTITION BY feature) END AS scaled
FROM (SELECT stay_id, {_NUMERIC_CASTS} FROM ft)
     UNPIVOT INCLUDE NULLS (value FOR feature IN ({_NUMERIC_LIST})) u
""")

_CANDIDATE_MISSING = "\nUNION ALL\n".join(
    (f"SELECT '{c}' AS feature, count(*) FILTER (WHERE (CASE WHEN gender = 'M' THEN 1 "
     f"WHEN gender = 'F' THEN 0 END) IS NULL) AS m, count(*) AS n FROM ft") if c == "gender" else
    (f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS m, "
     f"count(*) AS n FROM ft") for c in CANDIDATE_FEATURES)

SPARSE_FEATURE_PRUNING_SQL = _sql_feature_table(f"""
SELECT feature, pct AS pct_missing, pct <= {presets.MAX_MISSING_PCT} AS kept FROM (
  SELECT feature, round_even(m * 100.0 / n, 1) AS pct FROM (
{_CANDIDATE_MISSING}
  ) x
) y
""")

_THRESHOLDS = """
g AS (
  SELECT feature, value, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM long WHERE value IS NOT NULL AND y IS NOT NULL GROUP BY feature, value
), t AS (
  SELECT *, sum(pos) OVER (PARTITION BY feature) AS P, sum(neg) OVER (PARTITION BY feature) AS N,
    sum(pos) OVER (PARTITION BY feature ORDER BY value DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (PARTITION BY feature ORDER BY value DESC ROWS UNBOUNDED PRECEDING) AS fp,
    sum(neg) OVER (PARTITION BY feature ORDER BY value ASC ROWS UNBOUNDED PRECEDING) - neg AS neg_below
  FROM g
)"""

FEATURE_AUC_SCREEN_SQL = _sql_feature_table(f"""
, long AS (
  SELECT y, feature, value FROM (UNPIVOT (SELECT mortality_28day AS y, {_NUMERIC_CASTS} FROM ft)
    ON {_NUMERIC_LIST} INTO NAME feature VALUE value)
), {_THRESHOLDS.strip()}, a AS (
  SELECT feature, CAST(max(P) + max(N) AS BIGINT) AS n, CAST(max(P) AS BIGINT) AS positives,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (max(P) * max(N)) END AS roc_auc,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * 1.0 / P * (
      (CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp * 1.0 / (tp + fp) END) +
      (CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE (tp - pos) * 1.0 / (tp - pos + fp - neg) END)) / 2.0) END AS pr_auc
  FROM t GROUP BY feature
), names AS (SELECT * FROM (VALUES {_FEATURE_NAMES}) v(i, feature))
SELECT names.feature, coalesce(a.n, 0) AS n, coalesce(a.positives, 0) AS positives, a.roc_auc, a.pr_auc
FROM names LEFT JOIN a ON a.feature = names.feature
""".replace("\n, long AS", "SELECT * FROM (WITH long AS", 1) + ")")

PRECISION_RECALL_CURVE_SQL = _sql_feature_table(f"""
, long AS (SELECT mortality_28day AS y, 'score' AS feature, CAST(heart_rate_mean AS DOUBLE) AS value FROM ft),
{_THRESHOLDS.strip()}
SELECT value AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  tp * 1.0 / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp * 1.0 / P END AS recall
FROM t
""".replace("\n, long AS", "SELECT * FROM (WITH long AS", 1) + ")")
