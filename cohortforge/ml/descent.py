"""Logistic regression, support vector machines and perceptrons: all fits of a search share passes over the rows.

A fit minimises a loss over the training rows with a fold left out, or with none. It asks for the
loss and its derivatives at one point at a time. A pass answers every fit that is still at work: each
task adds up its own rows, and only the sums reach the driver, which takes the next steps. A search
therefore needs as many passes as its slowest fit, however many grid points and folds it has. While the rows
are few, tasks share out the fits instead: each takes all steps of its own, and one pass does.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, ship_package
from .boosting import logistic

FEW_ROWS = 1 << 13  # up to which a pass takes longer to start than to run
BLOCK_ROWS = 1 << 17
FOURIER_COMPONENTS = 200
SMOOTH = (1.0, 0.5, 0.25, 0.12, 0.06, 0.03, 0.015)  # how far, in margins, the hinge's corner is rounded


@dataclass
class FourierFeatures:
    """Random Fourier features sqrt(2/D) cos(xW + b)."""
    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def for_kernel(cls, width: int, gamma: float) -> FourierFeatures:
        """Features whose inner products approximate the kernel exp(-gamma |x - y|^2)."""
        rng = np.random.default_rng(42)
        directions = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(width, FOURIER_COMPONENTS))
        return cls(directions, rng.uniform(0.0, 2.0 * math.pi, size=FOURIER_COMPONENTS))

    def of(self, values: np.ndarray) -> np.ndarray:
        return math.sqrt(2.0 / len(self.shifts)) * np.cos(values @ self.directions + self.shifts)


@dataclass
class Linear:
    """A weighted sum of the features, or of their Fourier features; the intercept is the last weight."""
    weights: np.ndarray
    kernel: FourierFeatures | None = None

    def margins(self, values: np.ndarray, rounds: Sequence[int | None] = (None,)) -> list[np.ndarray]:
        x = self.kernel.of(values) if self.kernel else values
        return [x @ self.weights[:-1] + self.weights[-1]] * len(rounds)


@dataclass
class LogisticLoss:
    """Summed logistic loss and the penalty |w|^2 / 2C, least by Newton's method."""
    width: int
    C: float
    kernel: FourierFeatures | None = None
    precision: float = 1e-10  # of the least loss

    def slopes(self, margin: np.ndarray, label: np.ndarray, _: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's loss with its first and second derivative by the margin."""
        chance = logistic(margin)
        return np.logaddexp(0.0, margin) - label * margin, chance - label, chance * (1.0 - chance)

    def sums(self, asked: tuple[np.ndarray, float], x: np.ndarray, label: np.ndarray) -> np.ndarray:
        weights, smooth = asked
        loss, first, second = self.slopes(x @ weights[:-1] + weights[-1], label, smooth)
        x, bent = np.column_stack([x, np.ones(len(x))]), second > 0
        held = x[bent]
        return np.concatenate([[loss.sum()], x.T @ first, ((held * second[bent, None]).T @ held).ravel()])

    def search(self, smooth: float = 0.0, weights: np.ndarray | None = None) -> Generator:
        size = (FOURIER_COMPONENTS if self.kernel else self.width) + 1
        shrink = np.append(np.full(size - 1, 1.0 / self.C), 0.0)

        def penalised(w: np.ndarray, sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            return sums[0] + shrink @ w ** 2 / 2, sums[1:size + 1] + shrink * w, sums[size + 1:].reshape(size, size) + np.diag(shrink)

        w = np.zeros(size) if weights is None else weights
        value, gradient, bend = penalised(w, (yield w, smooth))
        for _ in range(100):
            # The least curvature keeps the step finite where no row bends the loss.
            step = -np.linalg.solve(bend + np.eye(size) * 1e-9 * max(1.0, np.trace(bend)), gradient)
            fall, length = -gradient @ step, 1.0
            if fall <= self.precision * (1.0 + abs(value)):
                break
            while length > 1e-9:
                later = w + length * step
                found = penalised(later, (yield later, smooth))
                if found[0] <= value - 1e-4 * length * fall:
                    break
                length /= 2
            else:
                break
            w, (value, gradient, bend) = later, found
        return w

    def model(self, weights: np.ndarray) -> Linear:
        return Linear(weights, self.kernel)


@dataclass
class HingeLoss(LogisticLoss):
    """Summed hinge loss and the penalty |w|^2 / 2C.

    The corner of the loss is rounded, and less so from one solution to the next, so that each is
    a few steps from the last.
    """
    precision: float = 1e-4

    def slopes(self, margin: np.ndarray, label: np.ndarray, smooth: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        side = 2.0 * label - 1.0
        gap = (1.0 - side * margin) / smooth
        chance = logistic(gap)
        return smooth * np.logaddexp(0.0, gap), -side * chance, chance * (1.0 - chance) / smooth

    def search(self) -> Generator:
        weights = None
        for smooth in SMOOTH:
            weights = yield from super().search(smooth, weights)
        return weights


@dataclass
class Perceptron:
    """Layers of logistic units; the last layer's single unit gives the log odds of class 1."""
    layers: list[int]
    weights: np.ndarray

    def parts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights and intercepts."""
        out, start = [], 0
        for before, after in zip(self.layers, self.layers[1:]):
            stop = start + before * after
            out.append((self.weights[start:stop].reshape(before, after), self.weights[stop:stop + after]))
            start = stop + after
        return out

    def outputs(self, values: np.ndarray) -> list[np.ndarray]:
        """The values, every hidden layer's outputs and the log odds."""
        out, parts = [values], self.parts()
        for weights, intercept in parts[:-1]:
            out.append(logistic(out[-1] @ weights + intercept))
        return [*out, out[-1] @ parts[-1][0] + parts[-1][1]]

    def margins(self, values: np.ndarray, rounds: Sequence[int | None] = (None,)) -> list[np.ndarray]:
        return [self.outputs(values)[-1][:, 0]] * len(rounds)


@dataclass
class PerceptronLoss:
    """Mean logistic loss of a perceptron, least by L-BFGS steps."""
    layers: list[int]
    rounds: int = 500
    kernel: None = None

    def sums(self, asked: np.ndarray, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        net = Perceptron(self.layers, asked.astype(np.float32))
        outputs, slopes = net.outputs(x.astype(np.float32)), []
        margin = outputs[-1][:, 0].astype(np.float64)
        error = (logistic(margin) - label).astype(np.float32)[:, None]
        for (weights, _), before in zip(reversed(net.parts()), reversed(outputs[:-1]), strict=True):
            slopes = [(before.T @ error).ravel(), error.sum(0), *slopes]
            error = (error @ weights.T) * before * (1 - before)
        return np.concatenate([[len(x), (np.logaddexp(0.0, margin) - label * margin).sum()], *slopes]).astype(np.float64)

    def search(self) -> Generator:
        rng, start = np.random.default_rng(42), []
        for before, after in zip(self.layers, self.layers[1:]):
            start.append(rng.uniform(-2.4, 2.4, (before + 1) * after) / math.sqrt(before))
        w = np.concatenate(start)

        def mean(sums: np.ndarray) -> tuple[float, np.ndarray]:
            return sums[1] / sums[0], sums[2:] / sums[0]

        value, gradient = mean((yield w))
        pairs, values = [], [value]
        for _ in range(self.rounds):
            step, length = -_curved(gradient, pairs), 1.0 if pairs else 1.0 / max(1.0, np.linalg.norm(gradient))
            fall = -gradient @ step
            while length > 1e-9:
                later = w + length * step
                new, slope = mean((yield later))
                if new <= value - 1e-4 * length * fall:
                    break
                length /= 2
            else:
                break
            moved, turned = later - w, slope - gradient
            if moved @ turned > 1e-10 * (turned @ turned):
                pairs = [*pairs[-9:], (moved, turned)]
            w, value, gradient = later, new, slope
            values = [*values[-19:], value]
            if max(values) - value <= 1e-6 or np.linalg.norm(gradient) <= max(1e-6 * value, 1e-8):
                break
        return w

    def model(self, weights: np.ndarray) -> Perceptron:
        return Perceptron(self.layers, weights)


def _curved(gradient: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The gradient over the curvature that the last steps (moves, turns of the gradient) have shown."""
    out, shares = gradient.copy(), []
    for moved, turned in reversed(pairs):
        shares.append(moved @ out / (moved @ turned))
        out -= shares[-1] * turned
    if pairs:
        moved, turned = pairs[-1]
        out *= (moved @ turned) / (turned @ turned)
    for (moved, turned), share in zip(pairs, reversed(shares), strict=True):
        out += (share - turned @ out / (moved @ turned)) * moved
    return out


def _blocks(train: DataFrame, features: list[str], label: str, fold_col: str) -> RDD:
    """The rows as (values, labels, folds), one block to a task, kept in memory."""
    def block(batches):
        held = [batch for batch in batches if len(batch)]
        if held:
            batch = pd.concat(held)
            yield pd.DataFrame({"x": [batch[features].to_numpy(np.float64).tobytes()], "y": [batch["_y"].to_numpy(np.float64).tobytes()],
                                "fold": [batch["_fold"].to_numpy(np.int32).tobytes()]})

    def arrays(row):
        y = np.frombuffer(row["y"])
        return np.frombuffer(row["x"]).reshape(len(y), len(features)), y, np.frombuffer(row["fold"], np.int32)

    n = train.count()
    tasks = 1 if n <= FEW_ROWS else max(train.sparkSession.sparkContext.defaultParallelism, -(-n // BLOCK_ROWS))
    plain = train.select(*[F.col(f).cast("double") for f in features], (F.col(label) == 1).cast("double").alias("_y"),
                         F.col(fold_col).cast("int").alias("_fold"))
    written = reliable_checkpoint(plain.repartition(tasks).mapInPandas(block, "x binary, y binary, fold binary"))
    return written.rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)


def _added(one: dict[int, np.ndarray], other: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {fit: one[fit] + other[fit] if fit in one and fit in other else one.get(fit, other.get(fit)) for fit in one.keys() | other.keys()}


def fitted(train: DataFrame, features: list[str], label: str, fits: list[tuple[LogisticLoss | PerceptronLoss, int | None]],
           fold_col: str) -> list[Linear | Perceptron]:
    """The model of least loss for each (loss, fold left out or none)."""
    ship_package(train.sparkSession)
    rows = _blocks(train, features, label, fold_col)
    found = _side_by_side(rows, fits) if rows.getNumPartitions() == 1 else _in_step(rows, fits)
    rows.unpersist()
    return [loss.model(found[fit]) for fit, (loss, _) in enumerate(fits)]


def _summed(blocks: Iterable[tuple], fits: list[tuple[LogisticLoss | PerceptronLoss, int | None]], asked: dict[int, object],
            mapped: dict[tuple, tuple]) -> dict[int, np.ndarray]:
    """What each fit asked for, over these blocks; ``mapped`` keeps the rows of each kernel and fold left out."""
    total: dict[int, np.ndarray] = {}
    for number, (values, y, fold) in enumerate(blocks):
        for fit, point in asked.items():
            loss, left_out = fits[fit]
            of = number, id(loss.kernel), left_out
            if of not in mapped:
                used = slice(None) if left_out is None else fold != left_out
                mapped[of] = loss.kernel.of(values[used]) if loss.kernel else values[used], y[used]
            sums = loss.sums(point, *mapped[of])
            total[fit] = total[fit] + sums if fit in total else sums
    return total


def _side_by_side(rows: RDD, fits: list[tuple[LogisticLoss | PerceptronLoss, int | None]]) -> dict[int, np.ndarray]:
    """Each fit's weights, from tasks that have all rows and some of the fits."""
    tasks = min(len(fits), rows.context.defaultParallelism)
    shares = rows.context.parallelize([range(task, len(fits), tasks) for task in range(tasks)], tasks)

    def solved(pair: tuple) -> dict[int, np.ndarray]:
        block, share = pair
        weights, mapped = {}, {}
        for fit in share:
            search = fits[fit][0].search()
            asked = next(search)
            while fit not in weights:
                try:
                    asked = search.send(_summed([block], fits, {fit: asked}, mapped)[fit])
                except StopIteration as done:
                    weights[fit] = done.value
        return weights

    return rows.cartesian(shares).map(solved).treeReduce(_added, 1)


def _in_step(rows: RDD, fits: list[tuple[LogisticLoss | PerceptronLoss, int | None]]) -> dict[int, np.ndarray]:
    """Each fit's weights, from passes that all fits share."""
    searches, weights = [loss.search() for loss, _ in fits], {}
    asked = {fit: next(search) for fit, search in enumerate(searches)}
    depth = 1 if rows.getNumPartitions() <= 16 else 2
    while asked:
        found = rows.mapPartitions(lambda blocks, asked=dict(asked): [_summed(blocks, fits, asked, {})]).treeReduce(_added, depth)
        for fit in list(asked):
            try:
                asked[fit] = searches[fit].send(found[fit])
            except StopIteration as done:
                weights[fit] = done.value
                del asked[fit]
    return weights
