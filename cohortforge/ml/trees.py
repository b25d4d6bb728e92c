"""Gradient-boosted trees: all fits of a search grow in the same passes over the training rows.

A fit is a grid point with a fold left out, or with none. A pass adds one level to the
current tree of every fit, whichever round that fit is in: the sums of gradients, of their slopes and of rows by fit, node, feature
and bin are made where the rows are, added up one fit to a task, and only each node's
best split comes back. A search of 200 rounds and depth 7 therefore takes 1,400 passes at
most, however many grid points, folds and families it has. While all rows fit into one block, a task
has the whole sums, so a pass adds several whole trees to each fit and eight passes do. All training rows are learned from.

Rows are kept in blocks of binned features, with each row's score in every fit. A block is as
large as a task can hold with ease, since every further block sends sums of its own. While
there are fewer blocks than cores, each block is kept several times, for different fits.
Scores are carried forward and written every few passes; in between, tasks add the trees
grown since. Where a pass adds whole trees, the scores stay in memory from one pass to the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, ship_package
from .boosting import ROUNDS, binned, feature_cuts, held_out_aucs, logistic, shared_fits

BINS = 64
BLOCK_ROWS = 1 << 20
LEAST_GAIN = 1e-9
PASSES = 8  # in which the trees of a fit grow while all rows fit into one block
CELLS = 1 << 16  # rows times features that are summed at once
WRITTEN_EVERY = 20  # passes after which the rows' scores are written


@dataclass
class Tree:
    """A complete binary tree; a node that isn't split sends all rows to its first child."""
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        inner = (1 << depth) - 1
        return cls(np.zeros(inner, np.int16), np.full(inner, 255, np.uint8), np.zeros(inner + 1))

    def place(self, codes: np.ndarray, levels: int) -> np.ndarray:
        """Each row's node on a level, counted from its first node."""
        if not levels or not len(codes):
            return np.zeros(len(codes), np.int64)
        columns = codes.T if codes.flags.f_contiguous else np.ascontiguousarray(codes.T)
        node = (columns[self.feature[0]] > self.cut[0]).astype(np.int64)
        flat, rows, start = columns.reshape(-1), np.arange(len(codes)), self.feature.astype(np.int64) * len(codes)
        for level in range(1, levels):
            at = node + ((1 << level) - 1)
            node = 2 * node + (flat.take(start.take(at) + rows) > self.cut.take(at))
        return node

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.value[self.place(codes, (len(self.value)).bit_length() - 1)]


@dataclass
class BoostedTrees:
    """Probability of class 1: the logistic function of ``base`` and all trees' values."""
    base: float
    trees: list[Tree] = field(default_factory=list)
    scale: float = 1.0

    def margins(self, codes: np.ndarray, rounds: Sequence[int]) -> list[np.ndarray]:
        """The score after each of the given numbers of rounds, in ascending order."""
        total, out, done = np.full(len(codes), self.base), [], 0
        for stop in rounds:
            for tree in self.trees[done:stop]:
                total = total + tree.predict(codes)
            done = max(done, stop)
            out.append(total)
        return out

    def first(self, rounds: int) -> BoostedTrees:
        return BoostedTrees(self.base, self.trees[:rounds])


@dataclass
class Growing:
    """A fit's tree under way: the nodes of the current level that may be split, and their sums."""
    tree: Tree
    nodes: np.ndarray
    level: int = 0
    divided: bool = False

    @classmethod
    def started(cls, point: dict) -> Growing:
        return cls(Tree.of_depth(point["max_depth"]), np.zeros(1, np.int64))


@dataclass
class Unit:
    """A block's binned features, labels and folds, and its rows' scores in the fits served here."""
    fits: list[int]
    codes: np.ndarray  # rows x features, stored by feature
    label: np.ndarray
    fold: np.ndarray
    score: np.ndarray
    grown: dict[int, list[Growing]] = field(default_factory=dict)  # by the last pass, if it added whole trees

    def after(self, recent: dict[int, list[Tree]]) -> Unit:
        """The same rows with the ``recent`` trees added to their scores."""
        score = self.score.copy()
        for at, fit in enumerate(self.fits):
            for tree in recent.get(fit, ()):
                score[at] += tree.predict(self.codes)
        return replace(self, score=score)

    def sums(self, at: int, growing: Growing, left_out: int | None, some: np.ndarray | None = None) -> np.ndarray:
        """Gradients, their slopes and rows by open node, feature and bin, or for ``some`` nodes of the level."""
        some = growing.nodes if some is None else some
        place = np.full(1 << growing.level, -1)
        place[some] = np.arange(len(some))
        node = place[growing.tree.place(self.codes, growing.level)]
        used = np.flatnonzero((node >= 0) & (self.fold != (-1 if left_out is None else left_out)))
        chance = logistic(self.score[at, used])
        nodes, width = len(some), self.codes.shape[1]
        step = min(width, max(1, CELLS // max(len(used), 1)))  # features at once
        weights = [np.tile(weight, step) if step > 1 else weight for weight in (chance - self.label[used], chance * (1 - chance))]
        first, shift = node[used] * (step * BINS), np.arange(step)[:, None] * BINS
        sums = np.empty((3, nodes, width, BINS))
        for start in range(0, width, step):
            codes = self.codes.T[start:start + step].take(used, axis=1)
            cells = codes + first
            if step > 1:
                cells += shift[:len(codes)]
            cells = cells.ravel()
            for kind, weight in enumerate([weight[:len(cells)] for weight in weights] + [None]):
                found = np.bincount(cells, weight, nodes * step * BINS).reshape(nodes, step, BINS)
                sums[kind, :, start:start + step] = found[:, :len(codes)]
        return sums

    def finish(self, at: int, growing: Growing, left_out: int | None, point: dict) -> Growing:
        """Add all levels of a tree; of two siblings the smaller one's rows are summed, and the rest is the other's."""
        sums = self.sums(at, growing, left_out)
        while len(growing.nodes):
            above, splits = growing.nodes, _best(sums, point)
            _split(growing, splits, point)
            if not len(growing.nodes):
                break
            parent = np.searchsorted(above, growing.nodes // 2)
            split, own = np.unique(parent, return_inverse=True)
            small = 2 * above[split] + (2 * splits[split, 5] > splits[split, 8])
            fewer, is_small = self.sums(at, growing, left_out, small), growing.nodes == small[own]
            below = np.empty((3, len(own), *sums.shape[2:]))
            for kind in range(3):
                below[kind, is_small] = fewer[kind, own[is_small]]
                below[kind, ~is_small] = sums[kind, parent[~is_small]] - fewer[kind, own[~is_small]]
            sums = below
        return growing

    def with_trees(self, wanted: dict[int, int], points: list[tuple[dict, int | None]]) -> Unit:
        """The same rows after so many further trees of each fit."""
        later = replace(self, score=self.score.copy(), grown={})
        for at, fit in enumerate(self.fits):
            point, left_out = points[fit]
            for _ in range(wanted.get(fit, 0)):
                growing = later.finish(at, Growing.started(point), left_out, point)
                later.grown.setdefault(fit, []).append(growing)
                if not growing.divided:
                    break
                later.score[at] += growing.tree.predict(self.codes)
        return later


def _best(sums: np.ndarray, point: dict) -> np.ndarray:
    """Each node's best split: gain, feature, cut, then gradient, slope and rows below the cut and in all."""
    below = sums.cumsum(3)
    whole = below[:, :, :1, -1:]
    penalty = point["penalty"] + 1e-12
    gain, barred = -(whole[0] ** 2 / (whole[1] + penalty)), False
    for gradient, slope, count in (below, whole - below):
        barred |= count < max(point["min_rows"], 1)
        barred |= slope < point["min_weight"]
        part = gradient * gradient
        part /= slope + penalty
        part += gain
        gain = part
    gain[barred] = -1.0
    gain = gain.reshape(gain.shape[0], -1)
    at, nodes = gain.argmax(1), np.arange(len(gain))
    feature, cut = np.divmod(at, sums.shape[3])
    return np.stack([gain[nodes, at], feature, cut, *below[:, nodes, feature, cut], *whole[:, :, 0, 0]], axis=1)


def _level(units: RDD, alone: bool, points: list[tuple[dict, int | None]], live: dict[int, Growing],
           recent: dict[int, list[Tree]], wanted: dict[int, int]) -> tuple[RDD, dict[int, list[Growing]]]:
    """Every live fit's tree after one more level, from one pass over the rows, and the rows for the next pass.

    If the rows are ``alone`` in one block, the pass adds as many whole trees as are ``wanted``.
    """
    if alone:
        later = units.map(lambda unit: unit.with_trees(wanted, points)).persist(StorageLevel.MEMORY_AND_DISK)
        found = dict(later.flatMap(lambda unit: list(unit.grown.items())).collect())
        units.unpersist()
        return later, found

    def grown(held: Iterator[Unit]) -> Iterator[tuple[int, np.ndarray]]:
        for unit in held:
            unit = unit.after(recent)
            for at, fit in enumerate(unit.fits):
                if fit in live:
                    yield fit, unit.sums(at, live[fit], points[fit][1])

    summed = units.mapPartitions(grown).reduceByKey(np.add, units.getNumPartitions())
    for fit, splits in summed.map(lambda own: (own[0], _best(own[1], points[own[0]][0]))).collect():
        _split(live[fit], splits, points[fit][0])
    return units, {fit: [growing] for fit, growing in live.items()}


def _split(growing: Growing, splits: np.ndarray, point: dict) -> None:
    """Add a level to a tree and set the values of new leaves; no node stays open if the tree can't grow on."""
    tree, depth, level = growing.tree, point["max_depth"], growing.level
    divided = splits[:, 0] > LEAST_GAIN
    growing.divided |= bool(divided.any())
    gradient, slope, count = (np.stack([splits[:, i], splits[:, i + 3] - splits[:, i]], axis=1) for i in (3, 4, 5))
    at = growing.nodes[divided] + (1 << level) - 1
    tree.feature[at], tree.cut[at] = splits[divided, 1], splits[divided, 2]
    # A node's value stands at the first leaf below it until the node is split.
    reach = depth - level
    leaf = -point["learning_rate"] / (splits[:, 7] + point["penalty"] + 1e-12) * splits[:, 6]
    tree.value[growing.nodes[~divided] << reach] = leaf[~divided]
    children = 2 * growing.nodes[divided][:, None] + np.arange(2)
    values = -point["learning_rate"] * gradient[divided] / (slope[divided] + point["penalty"] + 1e-12)
    tree.value[children << (reach - 1)] = values
    large = (count[divided] >= 2 * max(point["min_rows"], 1)) & (slope[divided] >= 2 * point["min_weight"])
    growing.nodes, growing.level = children[large & (level + 1 < depth)], level + 1


def _written(units: RDD, recent: dict[int, list[Tree]]) -> RDD:
    """The units with the recent trees added, kept in memory and in the checkpoint folder."""
    later = units.map(lambda unit: unit.after(recent)).persist(StorageLevel.MEMORY_AND_DISK)
    later.checkpoint()
    later.count()
    units.unpersist()
    return later


def grow(train: DataFrame, features: list[str], label: str, fits: list[tuple[dict, int | None]],
         fold_col: str) -> tuple[list[BoostedTrees], list[np.ndarray]]:
    """Boosted trees with logistic loss for each (grid point, fold left out or none), and the features' cuts.

    A point has n_estimators, max_depth, learning_rate, and the least number of rows
    (``min_rows``) and summed slope (``min_weight``) of a leaf and the L2 ``penalty`` on
    its value. A fit ends early when its tree has no split to make, since the trees after it
    would have none either.
    """
    spark = train.sparkSession
    ship_package(spark)
    cuts = feature_cuts(train, features, BINS)
    width = len(features)
    counts = train.groupBy(F.col(fold_col).cast("int").alias("fold"), (F.col(label) == 1).alias("one")).count().collect()
    blocks = max(1, -(-sum(r["count"] for r in counts) // BLOCK_ROWS))
    parts = max(1, min(len(fits), spark.sparkContext.defaultParallelism // blocks))
    # Fits that take long, with deep trees or all rows, are dealt out evenly.
    longest = sorted(range(len(fits)), key=lambda fit: (-fits[fit][0]["max_depth"], fits[fit][1] is not None))
    served = [longest[part::parts] for part in range(parts)]
    models = []
    for _, fold in fits:
        one, zero = (sum(r["count"] for r in counts if r["one"] == is_one and r["fold"] != fold) for is_one in (True, False))
        models.append(BoostedTrees(float(np.log(max(one, 0.5) / max(zero, 0.5)))))

    def block(batches):
        held = list(batches)
        batch = pd.concat(held) if held else pd.DataFrame()
        if len(batch):
            yield pd.DataFrame({"codes": [binned(batch[features].to_numpy(np.float64), cuts).tobytes("F")],
                                "label": [(batch["_y"] == 1).to_numpy(np.uint8).tobytes()],
                                "fold": [batch["_fold"].to_numpy(np.int32).tobytes()]})

    def dealt(index, held):
        for codes, label, fold in held:
            label, fold = np.frombuffer(label, np.uint8), np.frombuffer(fold, np.int32)
            codes = np.frombuffer(codes, np.uint8).reshape(len(label), width, order="F")
            for part, some in enumerate(served):
                score = np.repeat([[models[fit].base] for fit in some], len(label), axis=1)
                yield index * parts + part, Unit(some, codes, label, fold, score)

    plain = train.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("int").alias("_y"),
                         F.col(fold_col).cast("int").alias("_fold"))
    written = reliable_checkpoint(plain.repartition(blocks).mapInPandas(block, "codes binary, label binary, fold binary"))
    units = (written.rdd.mapPartitionsWithIndex(dealt).partitionBy(blocks * parts, int).values()
             .persist(StorageLevel.MEMORY_AND_DISK))

    live, recent, passes = {fit: Growing.started(point) for fit, (point, _) in enumerate(fits)}, {}, 0
    while live:
        wanted = {fit: min(-(-fits[fit][0][ROUNDS] // PASSES), fits[fit][0][ROUNDS] - len(models[fit].trees)) for fit in live}
        units, found = _level(units, blocks == 1, fits, live, recent, wanted)
        passes += 1
        for fit, growing in [(fit, growing) for fit, several in found.items() for growing in several]:
            if not growing.divided:
                del live[fit]  # no rows, or nothing to split
            elif not len(growing.nodes):
                models[fit].trees.append(growing.tree)
                if blocks > 1:
                    recent.setdefault(fit, []).append(growing.tree)
                if len(models[fit].trees) < fits[fit][0][ROUNDS]:
                    live[fit] = Growing.started(fits[fit][0])
                else:
                    del live[fit]
        if live and blocks > 1 and passes % WRITTEN_EVERY == 0:
            units, recent = _written(units, recent), {}
    units.unpersist()
    return models, cuts


def search(train: DataFrame, features: list[str], label: str, grid: list[dict], folds: Sequence[int], fold_col: str,
           refit: bool = True) -> tuple[dict[tuple[int, int], float | None], dict[int, BoostedTrees], list[np.ndarray]]:
    """Held-out ROC AUC of every (grid point, fold), and every point's model of all rows if ``refit``.

    Points that differ only in rounds share a fit. The points may come from several families.
    """
    wanted = [*folds, *([None] if refit else [])]
    fits = [(point, served, fold) for point, served in shared_fits(grid) for fold in wanted]
    models, cuts = grow(train, features, label, [(point, fold) for point, _, fold in fits], fold_col)
    held = [(fold, served, model) for (_, served, fold), model in zip(fits, models, strict=True) if fold is not None]
    aucs = held_out_aucs(train, features, label, fold_col, grid, held, cuts) if held else {}
    whole = {i: model.first(grid[i][ROUNDS]) for (_, served, fold), model in zip(fits, models, strict=True) if fold is None for i in served}
    return aucs, whole, cuts
