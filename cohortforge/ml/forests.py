"""Random forests: the trees of all grid points and folds grow side by side, and stay on the executors.

A tree learns from a bootstrap of the training rows and tries a few features, drawn anew, at each
node. A node's draws don't depend on what grows below it, so a tree cut off at a depth is the tree of that
depth, and the first 100 trees of 200 are the forest of 100: such points share their trees.

Rows are kept in blocks of binned features. Nodes with more rows than a block are split by sums that
every block adds to. The rows of any smaller node are brought together and its subtree is finished there; while
there is one block, they are together already. A search sends only held-out scores on, and only the
forest of the chosen point reaches the driver, in 11 bytes a node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.metrics import roc_auc
from ..session import reliable_checkpoint, ship_package
from .boosting import ROUNDS, binned, feature_cuts

BINS = 32
BLOCK_ROWS = 1 << 20
LEAST_GAIN = 1e-9
SEED = 42
NODE = np.dtype([("feature", "<i2"), ("cut", "u1"), ("child", "<i4"), ("value", "<f4")])  # child: the first of two, 0 for a leaf


def step(tree: np.ndarray, codes: np.ndarray, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The children that rows at inner nodes go to."""
    at = tree[node]
    return at["child"] + (codes[rows, at["feature"]] > at["cut"])


def places(tree: np.ndarray, codes: np.ndarray, depths: Sequence[int | None]) -> Iterator[np.ndarray]:
    """Each row's node after each number of levels, in ascending order; None is the last level."""
    node, level = np.zeros(len(codes), np.int64), 0
    going = np.flatnonzero(tree["child"][node])
    for depth in depths:
        while len(going) and (depth is None or level < depth):
            node[going] = step(tree, codes, going, node[going])
            going, level = going[tree["child"][node[going]] > 0], level + 1
        yield node


@dataclass
class Forest:
    """The chance of class 1 is the mean share of class 1 in the leaves that a row reaches."""
    trees: list[bytes]

    def chances(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes))
        for tree in self.trees:
            nodes = np.frombuffer(tree, NODE)
            total += nodes["value"][next(places(nodes, codes, [None]))]
        return total / len(self.trees)


@dataclass
class Block:
    index: int
    codes: np.ndarray  # rows x features
    label: np.ndarray
    fold: np.ndarray

    def drawn(self, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
        """The rows in a tree's bootstrap and how often each was drawn."""
        times = np.random.default_rng([SEED, plan.tree, self.index]).poisson(1.0, len(self.label))
        rows = np.flatnonzero((times > 0) & (self.fold != (-1 if plan.left_out is None else plan.left_out)))
        return rows, times[rows]


@dataclass(frozen=True)
class Plan:
    """One tree of one fit."""
    fit: int
    tree: int
    left_out: int | None
    least: int  # rows of a leaf
    depth: int | None


class Growing:
    """A tree under way: its nodes so far, and those of the current level that may be split."""

    def __init__(self, plan: Plan, width: int, depth: int = 0, place: int = 0):
        self.plan, self.width, self.level = plan, width, depth
        self.rng = np.random.default_rng([SEED, plan.tree, depth, place, 1])
        self.nodes, self.open = np.zeros(1, NODE), np.zeros(1, np.int64)
        self.draw()

    def draw(self) -> None:
        """The features to try at each open node."""
        self.tried = self.rng.random((len(self.open), self.width)).argsort(1)[:, :math.ceil(math.sqrt(self.width))]

    def sums(self, codes: np.ndarray, label: np.ndarray, rows: np.ndarray, times: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Draws by feature tried, class, open node and bin; ``at`` has each row's open node."""
        count = len(self.open)
        first = (label[rows].astype(np.int64) * count + at) * BINS
        return np.stack([np.bincount(first + codes[rows, tried[at]], times, 2 * count * BINS).reshape(2, count, BINS) for tried in self.tried.T])

    def split(self, sums: np.ndarray, smallest: int = 0) -> None:
        """Split the open nodes where that makes their classes purer; children of over ``smallest`` draws stay open."""
        below = sums.cumsum(3)
        whole = below[0, :, :, -1]
        above = below[..., -1:] - below
        size = below.sum(1), above.sum(1)
        pure = sum((side ** 2).sum(1) / np.maximum(n, 1) for side, n in zip((below, above), size))
        pure = np.where(np.minimum(*size) < self.plan.least, -1.0, pure).transpose(1, 0, 2).reshape(len(self.open), -1)
        best, every = pure.argmax(1), np.arange(len(self.open))
        self.nodes["value"][self.open] = whole[1] / np.maximum(whole.sum(0), 1)
        divided = pure[every, best] - (whole ** 2).sum(0) / np.maximum(whole.sum(0), 1) > LEAST_GAIN
        if self.plan.depth is not None and self.level >= self.plan.depth:
            divided[:] = False
        every, (which, cut) = every[divided], np.divmod(best[divided], BINS)
        parents, children = self.open[divided], len(self.nodes) + np.arange(2 * len(every)).reshape(-1, 2)
        self.nodes["feature"][parents], self.nodes["cut"][parents] = self.tried[every, which], cut
        self.nodes["child"][parents] = children[:, 0]
        held = np.stack([side[which, :, every, cut] for side in (below, above)], axis=1)  # node, side, class
        total = held.sum(2)
        added = np.zeros(2 * len(every), NODE)
        added["value"] = (held[:, :, 1] / np.maximum(total, 1)).ravel()
        self.nodes, self.level = np.concatenate([self.nodes, added]), self.level + 1
        self.open = children[(held.min(2) > 0) & (total >= 2 * self.plan.least) & (total > smallest)]
        self.draw()

    def finish(self, codes: np.ndarray, label: np.ndarray, rows: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The whole tree, from rows that are all here."""
        at = np.zeros(len(rows), np.int64)
        while len(self.open) and len(rows):
            parents = self.open[at]
            self.split(self.sums(codes, label, rows, times, at))
            place = np.full(len(self.nodes), -1)
            place[self.open] = np.arange(len(self.open))
            inner = self.nodes["child"][parents] > 0
            rows, times, parents = rows[inner], times[inner], parents[inner]
            at = place[step(self.nodes, codes, rows, parents)]
            rows, times, at = rows[at >= 0], times[at >= 0], at[at >= 0]
        return self.nodes


def _blocks(train: DataFrame, features: list[str], label: str, fold_col: str, cuts: list[np.ndarray]) -> RDD:
    """The rows in blocks; rows are put in order, so that a bootstrap draws the same ones again."""
    def block(batches):
        held = [batch for batch in batches if len(batch)]
        if held:
            batch = pd.concat(held)
            yield pd.DataFrame({"codes": [binned(batch[features].to_numpy(np.float64), cuts).tobytes()],
                                "label": [(batch["_y"] == 1).to_numpy(np.uint8).tobytes()], "fold": [batch["_fold"].to_numpy(np.int32).tobytes()]})

    def arrays(index, held):
        for codes, label, fold in held:
            yield Block(index, np.frombuffer(codes, np.uint8).reshape(len(label), -1), np.frombuffer(label, np.uint8), np.frombuffer(fold, np.int32))

    plain = train.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("int").alias("_y"),
                         F.col(fold_col).cast("int").alias("_fold"))
    parts = plain.repartition(max(1, -(-train.count() // BLOCK_ROWS))).sortWithinPartitions(*plain.columns)
    return reliable_checkpoint(parts.mapInPandas(block, "codes binary, label binary, fold binary")).rdd.mapPartitionsWithIndex(arrays)


def _tops(blocks: RDD, plans: list[Plan], width: int) -> list[Growing]:
    """Every tree's nodes of more than BLOCK_ROWS draws, split by sums over all blocks."""
    tops = [Growing(plan, width) for plan in plans]
    while any(len(top.open) for top in tops):
        def summed(block: Block, tops=tops):
            for number, top in enumerate(tops):
                if len(top.open):
                    rows, times = block.drawn(top.plan)
                    place = np.full(len(top.nodes), -1)
                    place[top.open] = np.arange(len(top.open))
                    at = place[next(places(top.nodes, block.codes[rows], [None]))]
                    yield number, top.sums(block.codes, block.label, rows[at >= 0], times[at >= 0], at[at >= 0])

        for number, sums in blocks.flatMap(summed).reduceByKey(np.add).toLocalIterator():
            tops[number].split(sums, BLOCK_ROWS)
    return tops


def _joined(top: np.ndarray, below: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """A tree with subtrees put in place of some of its leaves."""
    parts, size = [top.copy()], len(top)
    for leaf, tree in below:
        moved = tree.copy()
        moved["child"][tree["child"] > 0] += size - 1
        parts[0][leaf] = moved[0]
        parts.append(moved[1:])
        size += len(moved) - 1
    return np.concatenate(parts)


def _grown(blocks: RDD, plans: list[Plan], width: int) -> RDD:
    """Lists of (plan, tree), one list to a task."""
    context = blocks.context
    tasks = min(len(plans), 2 * context.defaultParallelism)
    if blocks.getNumPartitions() == 1:
        dealt = context.parallelize([plans[task::tasks] for task in range(tasks)], tasks)
        return blocks.cartesian(dealt).map(lambda pair: [
            (plan, Growing(plan, width).finish(pair[0].codes, pair[0].label, *pair[0].drawn(plan))) for plan in pair[1]])
    tops = context.broadcast([(top.plan, top.nodes) for top in _tops(blocks, plans, width)])

    def parted(block: Block):
        for number, (plan, nodes) in enumerate(tops.value):
            rows, times = block.drawn(plan)
            leaf = next(places(nodes, block.codes[rows], [None]))
            for one in np.unique(leaf):
                here = rows[leaf == one]
                yield (number, int(one)), (block.codes[here], block.label[here], times[leaf == one])

    def finished(item):
        (number, leaf), held = item
        codes, label, times = (np.concatenate(part) for part in zip(*held))
        plan, nodes = tops.value[number]
        depth, at = 0, leaf
        while at:  # a parent stands before its children
            at, depth = int(np.flatnonzero((nodes["child"] == at) | (nodes["child"] == at - 1) & (nodes["child"] > 0))[0]), depth + 1
        return number, (leaf, Growing(plan, width, depth, leaf).finish(codes, label, np.arange(len(label)), times))

    whole = blocks.flatMap(parted).groupByKey(tasks * blocks.getNumPartitions()).map(finished).groupByKey(tasks)
    return whole.map(lambda item: (tops.value[item[0]][0], _joined(tops.value[item[0]][1], sorted(item[1], key=lambda part: part[0])))).glom()


def fit(train: DataFrame, features: list[str], label: str, point: dict) -> tuple[Forest, list[np.ndarray]]:
    """The forest of one grid point on all rows, and the features' cuts."""
    ship_package(train.sparkSession)
    cuts = feature_cuts(train, features, BINS)
    blocks = _blocks(train.withColumn("_part", F.lit(0)), features, label, "_part", cuts)
    plans = [Plan(0, tree, None, point["min_rows_per_leaf"], point["max_depth"]) for tree in range(point[ROUNDS])]
    if blocks.isEmpty():
        raise ValueError("there are no training rows")
    found = _grown(blocks, plans, len(features)).flatMap(lambda part: [(plan.tree, nodes.tobytes()) for plan, nodes in part]).collect()
    return Forest([nodes for _, nodes in sorted(found)]), cuts


def fold_aucs(train: DataFrame, features: list[str], label: str, grid: list[dict], folds: Sequence[int],
              fold_col: str) -> dict[tuple[int, int], float | None]:
    """Held-out ROC AUC of every (grid point, fold)."""
    spark = train.sparkSession
    ship_package(spark)
    cuts = feature_cuts(train, features, BINS)
    blocks = _blocks(train, features, label, fold_col, cuts)
    fits = [(least, fold) for least in sorted({p["min_rows_per_leaf"] for p in grid}) for fold in folds]
    served = [[i for i, p in enumerate(grid) if p["min_rows_per_leaf"] == least] for least, _ in fits]
    depths = [sorted({grid[i]["max_depth"] for i in own}, key=lambda d: math.inf if d is None else d) for own in served]
    plans = [Plan(fit, tree, fold, least, depths[fit][-1]) for fit, (least, fold) in enumerate(fits)
             for tree in range(max(grid[i][ROUNDS] for i in served[fit]))]
    trees = _grown(blocks, plans, len(features)).persist(StorageLevel.MEMORY_AND_DISK)

    def scored(pairs):
        for block, part in pairs:
            total: dict[int, np.ndarray] = {}
            for plan, nodes in part:
                codes, own = block.codes[block.fold == plan.left_out], served[plan.fit]
                sums = total.setdefault(plan.fit, np.zeros((len(own), len(codes))))
                for depth, node in zip(depths[plan.fit], places(nodes, codes, depths[plan.fit])):
                    for at, i in enumerate(own):
                        if grid[i]["max_depth"] == depth and plan.tree < grid[i][ROUNDS]:
                            sums[at] += nodes["value"][node]
            for fit, sums in total.items():
                yield (fit, block.index), (sums, block.label[block.fold == fits[fit][1]])

    def rows(item):
        (fit, _), (sums, y) = item
        return [(i, fits[fit][1], (own / grid[i][ROUNDS]).tobytes(), y.tobytes()) for i, own in zip(served[fit], sums)]

    def unpacked(batches):
        for batch in batches:
            for i, fold, sums, y in batch.itertuples(index=False):
                yield pd.DataFrame({"_point": i, "_fold": fold, "_score": np.frombuffer(sums).round(12), "_y": np.frombuffer(y, np.uint8)})

    added = blocks.cartesian(trees).mapPartitions(scored).reduceByKey(lambda a, b: (a[0] + b[0], a[1])).flatMap(rows)
    packed = spark.createDataFrame(added, "_point int, _fold int, scores binary, labels binary")
    held = packed.mapInPandas(unpacked, "_point int, _fold int, _score double, _y int").persist()
    try:
        areas = roc_auc(held, "_score", "_y", ["_point", "_fold"]).collect()
    finally:
        held.unpersist()
        trees.unpersist()
    return {(r["_point"], r["_fold"]): r["roc_auc"] for r in areas}
