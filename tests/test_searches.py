"""Searches that score all folds at once: the same areas as one fit after the other, from few Spark jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.ml import boosting, descent, trees
from cohortforge.ml.classifiers import FAMILIES
from cohortforge.ml.tuning import fold_auc

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 3))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=500) > 0.8).astype(int)
    df = spark.createDataFrame([(*r, int(c), i % 3) for i, (r, c) in enumerate(zip(x.tolist(), y))], "a double, b double, c double, label int, fold int")
    return df.repartition(2).cache()


def jobs(spark, work):
    """What ``work`` returns and how many Spark jobs it ran."""
    tracker = spark.sparkContext.statusTracker()
    before = max(tracker.getJobIdsForGroup(), default=-1)
    found = work()
    return found, max(tracker.getJobIdsForGroup()) - before


@pytest.mark.parametrize("key", ["gaussian_nb", "complement_nb"])
def test_bayes_searches_have_the_areas_of_single_fits(rows, key):
    family = FAMILIES[key]
    found = family.fold_search(rows, NAMES, family.grid[:2], [0, 2])
    assert found.keys() == {(i, f) for i in (0, 1) for f in (0, 2)}
    for i, f in [(0, 0), (1, 2)]:
        scorer = family.fit(rows.where(F.col("fold") != f), NAMES, family.grid[i])
        assert found[i, f] == pytest.approx(fold_auc(scorer.score(rows.where(F.col("fold") == f))), abs=1e-9)


def test_long_boosting_takes_few_jobs(spark, rows):
    point = {"n_estimators": 40, "max_depth": 2, "learning_rate": 0.1, "min_rows": 1, "min_weight": 0.0, "penalty": 1.0}
    (models, _), count = jobs(spark, lambda: trees.grow(rows, NAMES, "label", [(point, None), (point, 1)], "fold"))
    assert [len(model.trees) for model in models] == [40, 40] and count < 30
    (models, _), count = jobs(spark, lambda: boosting.boosted_stumps(rows, NAMES, "label", [(point, None), (point, 1)], fold_col="fold"))
    assert [len(model.trees) for model in models] == [40, 40] and count < 30


def test_stumps_are_the_same_in_one_task_and_in_several(rows, monkeypatch):
    point, found = {"n_estimators": 12, "learning_rate": 0.5}, []
    for few in (1 << 15, 100):
        monkeypatch.setattr(boosting, "TASK_ROWS", few)
        found.append(boosting.boosted_stumps(rows, NAMES, "label", [(point, None), (point, 1)], fold_col="fold")[0])
    for one, other in zip(*found, strict=True):
        assert [(s.feature, s.cut) for s in one.trees] == [(s.feature, s.cut) for s in other.trees]
        assert [s.below for s in one.trees] == pytest.approx([s.below for s in other.trees])


def test_descent_ends_at_the_same_weights_in_one_task_and_in_several(spark, rows, monkeypatch):
    fits = [(descent.LogisticLoss(3, 0.5), None), (descent.LogisticLoss(3, 2.0), 1), (descent.HingeLoss(3, 1.0), 0)]
    alone, count = jobs(spark, lambda: descent.fitted(rows, NAMES, "label", fits, "fold"))
    assert count < 10
    monkeypatch.setattr(descent, "FEW_ROWS", 100)
    for one, other in zip(alone, descent.fitted(rows, NAMES, "label", fits, "fold"), strict=True):
        assert one.weights == pytest.approx(other.weights, abs=1e-6)


def test_rows_of_one_block_are_not_written_again(rows, monkeypatch):
    written, plain = [], trees._written
    monkeypatch.setattr(trees, "_written", lambda *args: written.append(1) or plain(*args))
    point = {"n_estimators": 24, "max_depth": 2, "learning_rate": 0.1, "min_rows": 1, "min_weight": 0.0, "penalty": 1.0}
    models, _ = trees.grow(rows, NAMES, "label", [(point, None)], "fold")
    assert len(models[0].trees) == 24 and not written
