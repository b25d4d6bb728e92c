"""Cross-validated grid search on a fold column.

A family with a fold search of its own (Gaussian naive Bayes, boosted trees and
stumps) scores its whole grid over all folds in one pass. Otherwise every (grid
point, fold) fit is an independent Spark job set; they are submitted from a small
thread pool, as ``CrossValidator(parallelism=...)`` does, so small fits overlap
instead of queueing.

Fold scores are exact ROC AUC with tied scores counting half. A fold has no AUC where its
rows or those of the other folds lack a class; it is left out of the mean. A grid
point with no defined fold has a null mean and can only be chosen when no
point has one, in which case the first point in grid order is chosen.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import trees
from .classifiers import LABEL, EnsembleScorer, Family, Scorer, params_json


def fold_auc(scored: DataFrame) -> float:
    """Exact ROC AUC of ``probability_``; the rows must hold both classes.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores and joins
    tied scores into one ROC step, which counts them half. It reports 0.0 when
    a class is absent, so callers skip such folds (see ``scorable_folds``).
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability_", labelCol=LABEL,
                                       metricName="areaUnderROC", numBins=0)
    x = scored.select(F.col("probability_").cast("double"), F.col(LABEL).cast("double"))
    return float(ev.evaluate(x))


def scorable_folds(train: DataFrame, n_folds: int, fold_col: str = "fold") -> list[int]:
    """Folds that have both classes and leave both to the other folds, from one small aggregate."""
    rows = train.groupBy(fold_col, (F.col(LABEL) == 1).alias("one")).agg(F.count("*").alias("n")).collect()
    def both(wanted) -> bool:
        return len({r["one"] for r in rows if wanted(r[fold_col])}) == 2
    return [f for f in range(n_folds) if both(lambda fold: fold == f) and both(lambda fold: fold != f)]


@dataclass
class GridResult:
    params: dict
    params_json: str
    fold_aucs: list[float | None]
    mean_auc: float | None
    is_best: bool = False
    error: str | None = None


# What MLlib and the fits here raise for data that a grid point cannot be fitted to.
# Anything else, such as a lost executor, ends the search.
CANNOT_FIT = (IllegalArgumentException, ValueError, ZeroDivisionError)


def grid_search(family: Family, train: DataFrame, features: list[str], n_folds: int,
                fold_col: str = "fold", parallelism: int = 8) -> list[GridResult]:
    """Mean fold ROC AUC for every grid point; the best is the first highest mean."""
    folds = scorable_folds(train, n_folds, fold_col)
    if not folds:
        return grid_results(family, {}, {}, n_folds)
    if family.fold_search is not None:
        return grid_results(family, family.fold_search(train, features, family.grid, folds, fold_col), {}, n_folds)

    def run(task):
        i, f = task
        try:
            scorer = family.fit(train.where(F.col(fold_col) != f), features, family.grid[i])
            auc = fold_auc(scorer.score(train.where(F.col(fold_col) == f)))
            return i, f, None if math.isnan(auc) else auc, None
        except CANNOT_FIT as error:  # such a point scores nothing and cannot win
            return i, f, None, f"fold {f}: {type(error).__name__}: {error}"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(run, [(i, f) for i in range(len(family.grid)) for f in folds]))
    aucs = {(i, f): a for i, f, a, _ in done}
    failed = {i: error for i, _, _, error in done if error}
    return grid_results(family, aucs, failed, n_folds)


def tune_trees(families: list[Family], train: DataFrame, features: list[str], n_folds: int,
               fold_col: str = "fold") -> list[tuple[list[GridResult], Scorer]]:
    """Grid search and final fit of several families of boosted trees, all in the same passes."""
    folds = scorable_folds(train, n_folds, fold_col)
    points = [point | family.tree_settings for family in families for point in family.grid]
    aucs, models, cuts = trees.search(train, features, LABEL, points, folds, fold_col)
    out, first = [], 0
    for family in families:
        own = {(i - first, f): auc for (i, f), auc in aucs.items() if first <= i < first + len(family.grid)}
        results = grid_results(family, own, {}, n_folds)
        best = next(i for i, r in enumerate(results) if r.is_best)
        out.append((results, EnsembleScorer(models[first + best], cuts, features)))
        first += len(family.grid)
    return out


def grid_results(family: Family, aucs: dict, failed: dict[int, str], n_folds: int) -> list[GridResult]:
    """Mean of the defined fold AUCs per point, and the chosen point."""
    if len(failed) == len(family.grid):
        raise ValueError(f"no grid point of {family.key} could be fitted; {next(iter(failed.values()))}")
    results = []
    for i, p in enumerate(family.grid):
        folds = [aucs.get((i, f)) for f in range(n_folds)]
        defined = [a for a in folds if a is not None]
        mean = sum(defined) / len(defined) if defined and i not in failed else None
        results.append(GridResult(p, params_json(p), folds, mean, error=failed.get(i)))
    best = None
    for i, r in enumerate(results):
        if i in failed:
            continue
        if best is None or (r.mean_auc is not None and
                            (best.mean_auc is None or r.mean_auc > best.mean_auc)):
            best = r
    best.is_best = True
    return results
