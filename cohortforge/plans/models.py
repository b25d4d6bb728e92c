"""From the feature table to tuned, tested classifiers.

``model_matrix``: encode gender, cast candidates to numbers, drop features
whose rounded missing percent exceeds 20, impute the rest by nearest
neighbours, and checkpoint the result (it feeds hundreds of fits).
``training_sets``: stratified 80/20 split, scaling fitted on training rows,
stratified folds on the training rows. ``tune_and_test``: grid search, refit
on all training rows, score the test rows. The study's order (prune and
impute before the split) is kept, which lets test rows inform the imputation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..ml.classifiers import LABEL, Family, Scorer
from ..ml.tuning import GridResult, grid_search, tune_trees
from ..operators import preprocess
from ..operators.knn_impute import knn_impute
from ..session import reliable_checkpoint
from .features import CANDIDATE_FEATURES

KEYS = ("stay_id", "subject_id", "hadm_id")


@dataclass
class ModelMatrix:
    matrix: DataFrame          # keys, mortality_28day and the kept features, no gaps
    features: list[str]
    decisions: DataFrame       # feature, pct_missing, kept


def model_matrix(ft: DataFrame, k: int = presets.KNN_NEIGHBOURS,
                 max_pct: float = presets.MAX_MISSING_PCT,
                 checkpoint: bool = True) -> ModelMatrix:
    enc = preprocess.encoded_candidates(ft, CANDIDATE_FEATURES)
    if checkpoint:
        enc = reliable_checkpoint(enc)
    decisions = preprocess.sparse_feature_decisions(enc, CANDIDATE_FEATURES, max_pct)
    kept = preprocess.kept_features(decisions)
    base = enc.select(*KEYS, presets.LABEL_COLUMN, *kept)
    filled = knn_impute(base, "stay_id", kept, k=k)
    if checkpoint:
        filled = reliable_checkpoint(filled)
    return ModelMatrix(filled, kept, decisions)


@dataclass
class TrainingSets:
    train: DataFrame           # scaled features, label, fold
    test: DataFrame            # scaled features, label
    features: list[str]
    split: DataFrame           # stay_id, label, is_test
    stats: dict                # feature -> (mean, std) fitted on training rows

    def release(self) -> None:
        """Free the rows' memory; they are read again if they are still needed."""
        self.train.unpersist()
        self.test.unpersist()


def training_sets(mm: ModelMatrix, seed: int = presets.SEED,
                  n_folds: int = presets.N_FOLDS) -> TrainingSets:
    m = mm.matrix.withColumn(LABEL, F.col(presets.LABEL_COLUMN).cast("int"))
    split = preprocess.stratified_split(m, "stay_id", LABEL, presets.TEST_FRACTION, seed)
    split = reliable_checkpoint(split)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    stats = preprocess.fit_standardizer(train, mm.features)
    train_s = preprocess.apply_standardizer(train, stats)
    test_s = preprocess.apply_standardizer(test, stats)
    train_f = preprocess.stratified_folds(train_s, "stay_id", LABEL, n_folds, seed)
    train_f = reliable_checkpoint(train_f).cache()
    test_s = test_s.cache()
    return TrainingSets(train_f, test_s, mm.features,
                        split.select("stay_id", F.col(LABEL).alias("label"), "is_test"), stats)


@dataclass
class TunedFamily:
    family: Family
    best: GridResult
    scorer: Scorer
    test_scores: DataFrame     # stay_id, label, probability, predicted, best_params


def tune_and_test(families: list[Family], ts: TrainingSets, n_folds: int = presets.N_FOLDS) -> list[TunedFamily]:
    """Tune, refit and test families; those of boosted trees must come together, any other alone."""
    if ts.train.select(LABEL).distinct().count() < 2:
        raise ValueError("the training rows lack a class")
    if families[0].tree_settings is not None:
        found = tune_trees(families, ts.train, ts.features, n_folds)
    else:
        family, = families
        grid = grid_search(family, ts.train, ts.features, n_folds)
        best = next(r for r in grid if r.is_best)
        found = [(grid, (family.refit or family.fit)(ts.train, ts.features, best.params))]
    out = []
    for family, (grid, scorer) in zip(families, found, strict=True):
        best = next(r for r in grid if r.is_best)
        out.append(TunedFamily(family, best, scorer, scorer.score(ts.test).select(
            F.col("stay_id").cast("long"), F.col(LABEL).cast("int").alias("label"),
            F.col("probability_").cast("double").alias("probability"),
            F.col("predicted_").cast("int").alias("predicted"),
            F.lit(best.params_json).alias("best_params"))))
    return out
