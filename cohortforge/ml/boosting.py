"""Boosted stumps: every fit of a grid search shares one pass over the training rows a round.

All training rows are learned from. They are cut into at most 256 bins a feature and kept
in blocks with the logarithm of each row's weight in each fit. A round sums the weights by
feature, bin and class where the rows are, adds the sums up one feature to a task, and
brings back only each feature's best split. Weights are carried forward and written every
few rounds. Few rows stay in one task, which has the whole sums and goes through all rounds at once. Points that differ only in the number of rounds share a fit, since the first
50 rounds of 100 are the fit of 50.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import sql_name
from ..operators.metrics import roc_auc
from ..session import reliable_checkpoint, ship_package

ROUNDS = "n_estimators"
WRITTEN_EVERY = 10  # rounds after which the rows' weights are written
TASK_ROWS = 1 << 15
BLOCK = "codes binary, label binary, weight binary"


@dataclass
class Stump:
    """A tree of one split: ``below`` for codes of at most ``cut``, else ``above``."""
    feature: int
    cut: int
    below: float
    above: float

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes[:, self.feature] <= self.cut, self.below, self.above)


@dataclass
class Ensemble:
    """Probability of class 1: the logistic function of all trees' summed values over ``scale``."""
    trees: list[Stump]
    scale: float = 1.0

    def margins(self, codes: np.ndarray, rounds: Sequence[int]) -> list[np.ndarray]:
        """The summed values after each of the given numbers of rounds, in ascending order."""
        total, out, done = np.zeros(len(codes)), [], 0
        for stop in rounds:
            for tree in self.trees[done:stop]:
                total = total + tree.predict(codes)
            done = max(done, stop)
            out.append(total)
        return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Codes of a float matrix; a missing value is above every cut."""
    codes = [np.searchsorted(c, values[:, j], "left") for j, c in enumerate(cuts)]
    return np.stack(codes, axis=1).astype(np.uint8) if codes else np.zeros((len(values), 0), np.uint8)


def feature_cuts(train: DataFrame, features: list[str], bins: int) -> list[np.ndarray]:
    """Between all values of a feature that has at most ``bins`` of them, at quantiles for others."""
    values = train.selectExpr(*[f"nanvl(CAST({sql_name(f)} AS DOUBLE), NULL) AS v{j}" for j, f in enumerate(features)])
    about = values.selectExpr(*[f"hll_sketch_estimate(hll_sketch_agg(xxhash64(v{j}))) AS n{j}" for j in range(len(features))]).first()
    steps = "array(" + ", ".join(f"{i / bins!r}D" for i in range(1, bins + 1)) + ")"
    found = values.selectExpr(*[f"collect_set(v{j})" if n <= 1.2 * bins else f"percentile_approx(v{j}, {steps}, {100 * bins})"
                                for j, n in enumerate(about)]).first()
    cuts = []
    for known in found:
        distinct = np.unique(np.array(known or [], np.float64))
        if len(distinct) > bins:
            distinct = distinct[np.arange(1, bins + 1) * len(distinct) // bins - 1]
        cuts.append(distinct[:-1])
    return cuts


@dataclass
class Weighed:
    """A block's binned features and labels, and the logarithm of each row's weight in each fit."""
    codes: np.ndarray
    label: np.ndarray
    weight: np.ndarray  # rows x fits

    def after(self, recent: Sequence[tuple[int, float, Stump]]) -> Weighed:
        """The same rows weighed anew for the ``recent`` stumps (fit, weight, stump)."""
        weight = self.weight.copy()
        for fit, alpha, stump in recent:
            weight[:, fit] += alpha * ((stump.predict(self.codes) > 0) != (self.label == 1))
        return replace(self, weight=weight)


@dataclass
class Stumps:
    """The stumps of all fits so far, and the fits that go on."""
    points: list[dict]
    models: list[Ensemble]
    live: list[int]
    logs: np.ndarray  # of the weights' growth in each fit, which is taken out again

    def sums(self, blocks: Iterable[Weighed], width: int, size: int) -> np.ndarray:
        """The rows' weights by feature, live fit, class and bin."""
        total = np.zeros((width, len(self.live), 2, size))
        for block in blocks:
            cell = (block.codes + np.arange(width) * size + (block.label * np.int64(width * size))[:, None]).ravel()
            for at, fit in enumerate(self.live):
                w = np.repeat(np.exp(block.weight[:, fit] - self.logs[fit]), width)
                total[:, at] += np.bincount(cell, w, 2 * width * size).reshape(2, width, size).transpose(1, 0, 2)
        return total

    def best(self, feature: int, sums: np.ndarray) -> list[tuple]:
        """A feature's split of least error for each live fit: (fit, error, feature, cut, all weight, below is 1, above is 1)."""
        below = sums.cumsum(2)
        above = np.zeros_like(sums)  # summed from the far end, so that no weight is exactly 0
        above[..., :-1] = sums[..., :0:-1].cumsum(2)[..., ::-1]
        error = below.min(1) + above.min(1)
        cut = error.argmin(1)
        at = np.arange(len(self.live))
        split = (error[at, cut], np.full(len(self.live), feature), cut, sums.sum((1, 2)),
                 below[at, 1, cut] > below[at, 0, cut], above[at, 1, cut] > above[at, 0, cut])
        return list(zip(self.live, *(column.tolist() for column in split)))

    def add(self, splits: Iterable[tuple]) -> list[tuple[int, float, Stump]]:
        """Give each live fit the best stump of all features; returns (fit, weight, stump) of those that go on."""
        found: dict[int, tuple] = {}
        for fit, *split in splits:
            found[fit] = min(found.get(fit, tuple(split)), tuple(split))
        new = []
        for fit, (error, feature, cut, total, below, above) in found.items():
            point, trees = self.points[fit], self.models[fit].trees
            err = error / total if total > 0 else 1.0
            if total <= 0 or err >= 0.5 and trees:
                continue
            last = error == 0 or err >= 0.5
            alpha = 1.0 if last else point["learning_rate"] * float(np.log((1 - err) / err))
            trees.append(Stump(feature, cut, alpha if below else -alpha, alpha if above else -alpha))
            if not last and len(trees) < point[ROUNDS]:
                new.append((fit, alpha, trees[-1]))
                self.logs[fit] += np.log(total * (1 - err + err * np.exp(alpha)))
        self.live = sorted(fit for fit, _, _ in new)
        return new

    def finished(self, held: Iterable[Weighed], width: int, size: int) -> list[Ensemble]:
        """The models after all rounds, from rows that are all here."""
        blocks = list(held)
        while self.live:
            sums = self.sums(blocks, width, size)
            new = self.add([split for feature, own in enumerate(sums) for split in self.best(feature, own)])
            blocks = [block.after(new) for block in blocks]
        return self.models


def _by_rounds(rows: RDD, state: Stumps, width: int, size: int) -> list[Ensemble]:
    """The models after all rounds, with a pass over the rows for each."""
    recent, done = [], 0
    while state.live:
        def summed(blocks: Iterator[Weighed], state=state, recent=tuple(recent)) -> Iterator[tuple[int, np.ndarray]]:
            yield from enumerate(state.sums((block.after(recent) for block in blocks), width, size))

        sums = rows.mapPartitions(summed).reduceByKey(np.add)
        recent += state.add(sums.flatMap(lambda own, state=state: state.best(*own)).collect())
        done += 1
        if state.live and done % WRITTEN_EVERY == 0:
            later = rows.map(lambda block, recent=tuple(recent): block.after(recent)).persist(StorageLevel.MEMORY_AND_DISK)
            later.checkpoint()
            later.count()
            rows.unpersist()
            rows, recent = later, []
    rows.unpersist()
    return state.models


def boosted_stumps(train: DataFrame, features: list[str], label: str, fits: list[tuple[dict, int | None]],
                   bins: int = 256, fold_col: str | None = None) -> tuple[list[Ensemble], list[np.ndarray]]:
    """Discrete AdaBoost on one-split trees with weighted error err, for each (grid point, fold left out).

    A round weighs rate * ln((1 - err) / err) and missed rows are reweighted by its
    exponential. A stump without errors is the last and weighs 1; one no better than
    chance ends the fit and is kept only if it is the first. A fit without rows has no stumps.
    """
    ship_package(train.sparkSession)
    cuts = feature_cuts(train, features, bins)
    width, size = len(features), max(len(c) for c in cuts) + 1
    left_out = np.array([-1 if fold is None else fold for _, fold in fits])

    def block(batches):
        for batch in batches:
            learned = batch["_fold"].to_numpy()[:, None] != left_out
            yield pd.DataFrame({"codes": [binned(batch[features].to_numpy(np.float64), cuts).tobytes()],
                                "label": [(batch["_y"] == 1).to_numpy(np.uint8).tobytes()],
                                "weight": [np.where(learned, 0.0, -np.inf).tobytes()]})

    def arrays(row):
        label = np.frombuffer(row["label"], np.uint8)
        return Weighed(np.frombuffer(row["codes"], np.uint8).reshape(len(label), width), label,
                       np.frombuffer(row["weight"], np.float64).reshape(len(label), -1))

    fold = F.col(fold_col).cast("int") if fold_col else F.lit(-2)
    plain = train.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("int").alias("_y"), fold.alias("_fold"))
    few = train.count() <= TASK_ROWS
    if few:
        plain = plain.coalesce(1)
    rows = reliable_checkpoint(plain.mapInPandas(block, BLOCK)).rdd.map(arrays)
    state = Stumps([point for point, _ in fits], [Ensemble([]) for _ in fits], list(range(len(fits))), np.zeros(len(fits)))
    if few:
        models = rows.mapPartitions(lambda held: state.finished(held, width, size)).collect() or state.models
    else:
        models = _by_rounds(rows.persist(StorageLevel.MEMORY_AND_DISK), state, width, size)
    for model in models:
        model.scale = sum(abs(t.below) for t in model.trees) or 1.0
    return models, cuts


def shared_fits(grid: list[dict]) -> list[tuple[dict, list[int]]]:
    """Grid points grouped by all but their rounds: (the point with most rounds, indexes by rounds)."""
    groups: dict[str, list[int]] = {}
    for i, point in enumerate(grid):
        groups.setdefault(json.dumps({k: v for k, v in point.items() if k != ROUNDS}, sort_keys=True), []).append(i)
    ordered = [sorted(idx, key=lambda i: grid[i][ROUNDS]) for idx in groups.values()]
    return [(grid[idx[-1]], idx) for idx in ordered]


def held_out_aucs(train: DataFrame, features: list[str], label: str, fold_col: str, grid: list[dict],
                  models: list[tuple[int, list[int], Ensemble]], cuts: list[np.ndarray] | None = None
                  ) -> dict[tuple[int, int], float | None]:
    """ROC AUC of every (grid point, fold) over all rows of the fold.

    ``models`` has the held-out fold, the grid points served, by rounds, and the model, which
    reads binned features if there are ``cuts``.
    """
    ship_package(train.sparkSession)
    shared = train.sparkSession.sparkContext.broadcast((models, cuts))

    def score(batches):
        models, cuts = shared.value
        for batch in batches:
            values = batch[features].to_numpy(np.float64)
            codes = values if cuts is None else binned(values, cuts)
            label, folds = batch["_y"].to_numpy(), batch["_fold"].to_numpy()
            for fold, points, model in models:
                held = folds == fold
                if held.any():
                    margins = model.margins(codes[held], [grid[i].get(ROUNDS) for i in points])
                    for i, margin in zip(points, margins, strict=True):
                        yield pd.DataFrame({"_point": i, "_fold": fold, "_score": margin, "_y": label[held]})

    rows = train.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("int").alias("_y"),
                        F.col(fold_col).cast("int").alias("_fold"))
    scored = rows.mapInPandas(score, "_point int, _fold int, _score double, _y int").persist()
    try:
        areas = roc_auc(scored, "_score", "_y", ["_point", "_fold"]).collect()
    finally:
        scored.unpersist()
        shared.unpersist()
    return {(r["_point"], r["_fold"]): r["roc_auc"] for r in areas}


def fold_aucs(train: DataFrame, features: list[str], label: str, grid: list[dict], folds: list[int], fold_col: str,
              bins: int = 256) -> dict[tuple[int, int], float | None]:
    """Held-out ROC AUC of every (grid point, fold)."""
    fits = [(point, idx, fold) for point, idx in shared_fits(grid) for fold in folds]
    models, cuts = boosted_stumps(train, features, label, [(point, fold) for point, _, fold in fits], bins, fold_col)
    served = [(fold, idx, model) for (_, idx, fold), model in zip(fits, models, strict=True) if model.trees]
    got = held_out_aucs(train, features, label, fold_col, grid, served, cuts)
    return {(i, f): got.get((i, f)) for i in range(len(grid)) for f in folds}


def from_codes(chances: Callable[[np.ndarray], np.ndarray], cuts: list[np.ndarray], features: list[str]) -> Column:
    """What ``chances`` gives for the rows' binned features, as a column."""
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(chances(binned(np.stack(rows.to_numpy()).astype(np.float64), cuts)))

    return score(F.array(*[F.col(f).cast("double") for f in features]))


def probability(model: Ensemble, cuts: list[np.ndarray], features: list[str]) -> Column:
    """The probability of class 1 as a column."""
    return from_codes(lambda codes: logistic(model.margins(codes, [len(model.trees)])[0] / model.scale), cuts, features)
