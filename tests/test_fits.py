"""Fits that share passes over the rows: least losses, and no more passes than the slowest fit needs."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from cohortforge.ml import descent, forests, trees
from cohortforge.ml.classifiers import FAMILIES


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 2))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=600) > 0.5).astype(int)
    df = spark.createDataFrame([(*r, int(c), i % 3) for i, (r, c) in enumerate(zip(x.tolist(), y))], "a double, b double, label int, fold int")
    return x, y, df.cache()


def test_linear_fits_have_the_least_loss_of_their_rows(rows):
    x, y, df = rows
    fits = [(descent.LogisticLoss(2, 0.5), None), (descent.LogisticLoss(2, 0.5), 1), (descent.HingeLoss(2, 2.0), None)]
    models = descent.fitted(df, ["a", "b"], "label", fits, "fold")

    def loss(kind, w, used, C):
        margin = x[used] @ w[:2] + w[2]
        each = np.logaddexp(0, margin) - y[used] * margin if kind == "logistic" else np.maximum(0, 1 - (2 * y[used] - 1) * margin)
        return each.sum() + w[:2] @ w[:2] / (2 * C)

    every, inside = np.full(600, True), np.arange(600) % 3 != 1
    for model, kind, used, C, slack in zip(models, ("logistic", "logistic", "hinge"), (every, inside, every), (0.5, 0.5, 2.0), (1e-6, 1e-6, 3.0)):
        least = loss(kind, model.weights, used, C)
        for move in np.random.default_rng(4).normal(size=(200, 3)) * np.array([[0.3]]):
            assert loss(kind, model.weights + move, used, C) > least - slack


@pytest.mark.parametrize("key", ["logistic_regression", "svm"])
def test_a_search_takes_no_more_passes_than_its_slowest_fit(rows, key, monkeypatch):
    df, family, passes, plain = rows[2], FAMILIES[key], [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", lambda *args: passes.append(1) or plain(*args))
    alone = []
    for fold in (0, 1):
        passes.clear()
        family.fold_search(df, ["a", "b"], family.grid[:2], [fold])
        alone.append(len(passes))
    passes.clear()
    areas = family.fold_search(df, ["a", "b"], family.grid[:2], [0, 1])
    assert 0 < len(passes) <= max(alone) + 2
    assert len(areas) == 4 and min(areas.values()) > 0.7


def test_trees_are_the_same_in_one_block_and_in_several(rows, monkeypatch):
    df = rows[2]
    point = {"n_estimators": 4, "max_depth": 3, "learning_rate": 0.3, "min_rows": 5, "min_weight": 0.0, "penalty": 1.0}
    grown = []
    for size in (1 << 18, 200):
        monkeypatch.setattr(trees, "BLOCK_ROWS", size)
        grown.append(trees.grow(df, ["a", "b"], "label", [(point, 1), (point, None)], "fold")[0])
    for one, other in zip(*grown):
        for a, b in zip(one.trees, other.trees, strict=True):
            assert a.feature.tolist() == b.feature.tolist() and a.cut.tolist() == b.cut.tolist() and a.value == pytest.approx(b.value)


def test_sums_of_a_middling_table_are_not_shuffled(spark, monkeypatch):
    seen, plain = [], trees._level
    monkeypatch.setattr(trees, "_level", lambda rows, alone, *rest: seen.append(alone) or plain(rows, alone, *rest))
    df = spark.range(40_000).select(F.col("id").cast("double").alias("a"), (F.col("id") % 3 == 0).cast("int").alias("label"), F.lit(0).alias("fold"))
    point = {"n_estimators": 1, "max_depth": 2, "learning_rate": 0.3, "min_rows": 1, "min_weight": 0.0, "penalty": 1.0}
    trees.grow(df, ["a"], "label", [(point, None)], "fold")
    assert seen and all(seen)


def _shares(forest, codes, depth):
    """Each tree's share of class 1 for every row, after so many levels."""
    trees = [np.frombuffer(tree, forests.NODE) for tree in forest.trees]
    return np.array([tree["value"][next(forests.places(tree, codes, [depth]))] for tree in trees])


def test_a_forest_of_less_depth_is_the_deep_forest_cut_off(rows):
    x, df = np.round(rows[0] * 4), rows[2].withColumns({c: F.rint(F.col(c) * 4) for c in "ab"})
    point = {"n_estimators": 5, "max_depth": None, "min_rows_per_leaf": 1}
    deep, cuts = forests.fit(df, ["a", "b"], "label", point)
    low, _ = forests.fit(df, ["a", "b"], "label", point | {"max_depth": 3})
    codes = forests.binned(x, cuts)
    assert _shares(deep, codes, 3) == pytest.approx(_shares(low, codes, None))
    assert all(len(one) > len(other) for one, other in zip(deep.trees, low.trees, strict=True))


def test_a_forest_is_small_and_learns_as_much_from_several_blocks(rows, monkeypatch):
    x, y, df = rows
    family, found = FAMILIES["random_forest"], []
    grid = [point | {"n_estimators": point["n_estimators"] // 5} for point in family.grid]
    for size in (1 << 20, 100):
        monkeypatch.setattr(forests, "BLOCK_ROWS", size)
        scorer = family.fit(df, ["a", "b"], grid[-1])
        forest = scorer.model
        nodes = sum(len(tree) for tree in forest.trees) // forests.NODE.itemsize
        assert len(forest.trees) == 40 and len(pickle.dumps(forest)) < 12 * nodes + 4000
        assert nodes > 40 * 60  # no tree ends where its blocks do
        seen = forest.chances(forests.binned(x, scorer.cuts))
        assert ((seen > 0.5) == y).mean() > 0.88
        found.append((seen, family.fold_search(df, ["a", "b"], grid, [0, 1])))
    (one, alone), (other, parted) = found
    assert np.abs(one - other).mean() < 0.06
    assert alone.keys() == parted.keys() == {(i, fold) for i in range(12) for fold in (0, 1)}
    assert max(abs(alone[k] - parted[k]) for k in alone) < 0.03 and min(alone.values()) > 0.75


def test_a_round_of_boosted_trees_takes_one_pass(rows, monkeypatch):
    passes, plain = [], trees._level
    monkeypatch.setattr(trees, "_level", lambda *args: passes.append(1) or plain(*args))
    point = {"n_estimators": 6, "max_depth": 4, "learning_rate": 0.3, "min_rows": 5, "min_weight": 0.0, "penalty": 1.0}
    aucs, models, _ = trees.search(rows[2], ["a", "b"], "label", [point, point | {"max_depth": 2}], [0, 1, 2], "fold")
    assert len(passes) == 6 and min(aucs.values()) > 0.7
    assert [len(models[i].trees) for i in (0, 1)] == [6, 6]
