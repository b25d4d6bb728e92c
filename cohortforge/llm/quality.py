"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short vector; the products of all pairs of vectors
are summed in linear time as half the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import text_slices
from cohortforge.llm.features import hashed_words, statistics
from cohortforge.session import ship_package

WORD_BITS = 14


@dataclass
class FactorisationMachine:
    """Features 0 to 2**WORD_BITS - 1 are words; the dense statistics and metadata follow."""

    bias: float
    weight: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    metadata: list[str]

    def margins(self, doc: np.ndarray, word: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return _forward(self.bias, self.weight, self.factors, doc, word, self.scaled(dense))[0]

    def scaled(self, dense: np.ndarray) -> np.ndarray:
        return np.clip((dense - self.mean) / self.scale, -4, 4)


def _forward(bias, weight, factors, doc, word, dense):
    """Margins of all rows, and the parts that the gradient needs: word values and vector sums."""
    count, words = len(dense), 1 << WORD_BITS
    value = 1 / np.sqrt(np.maximum(np.bincount(doc, minlength=count), 1))[doc]
    linear = np.bincount(doc, value * weight[word], count) + dense @ weight[words:]
    sums = dense @ factors[words:]
    squares = dense**2 @ factors[words:] ** 2
    for k in range(factors.shape[1]):
        part = value * factors[word, k]
        sums[:, k] += np.bincount(doc, part, count)
        squares[:, k] += np.bincount(doc, part * part, count)
    return bias + linear + 0.5 * (sums**2 - squares).sum(1), value, sums


def _fit(docs: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, metadata: list[str], rank: int = 4,
         passes: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Logistic loss by Adam over shuffled batches."""
    random, n_words = np.random.default_rng(0), 1 << WORD_BITS
    mean, scale = dense.mean(0), dense.std(0) + 1e-6
    share = np.clip(labels.mean(), 0.02, 0.98)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(n_words + dense.shape[1]),
                                 random.normal(0, 0.02, (n_words + dense.shape[1], rank)), mean, scale, metadata)
    table = np.concatenate([model.weight[:, None], model.factors], axis=1)
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    x = model.scaled(dense)
    for _ in range(passes):
        order = random.permutation(len(docs))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            word = np.concatenate([docs[i] for i in rows]).astype(np.int64)
            doc = np.repeat(np.arange(len(rows)), [len(docs[i]) for i in rows])
            margin, value, sums = _forward(model.bias, table[:, 0], table[:, 1:], doc, word, x[rows])
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
            slope = decay * table
            of_word = (error[doc] * value)[:, None]
            slope[:n_words, 0] += np.bincount(word, of_word[:, 0], n_words)
            inner = of_word * (sums[doc] - value[:, None] * table[word, 1:])
            for k in range(rank):
                slope[:n_words, k + 1] += np.bincount(word, inner[:, k], n_words)
            slope[n_words:, 0] += x[rows].T @ error
            slope[n_words:, 1:] += (x[rows] * error[:, None]).T @ sums - ((x[rows] ** 2).T @ error)[:, None] * table[n_words:, 1:]
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            model.bias -= rate * error.sum()
    model.weight, model.factors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def _metadata(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    columns = [np.nan_to_num(np.array(batch.column(c).cast(pa.float64()).to_pylist(), float)) for c in names]
    return np.sign(columns) * np.log1p(np.abs(columns)) if names else np.zeros((0, len(batch)))


def fit_quality(docs: DataFrame, labelled: DataFrame, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit on the texts whose ids are in ``labelled`` (doc_id, label), a bounded sample.

    ``metadata`` names numeric columns of ``docs`` that are features too. Without any
    labelled text the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    names = list(metadata)

    def featurised(batches):
        for batch, data, offsets in text_slices(batches):
            doc, word = hashed_words(data, offsets, WORD_BITS)
            ends = np.searchsorted(doc, np.arange(len(batch) + 1))
            dense = np.concatenate([statistics(data, offsets), _metadata(batch, names).T], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([word[a:b].astype(np.int32).tobytes() for a, b in
                                                  zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                 pa.array([r.tobytes() for r in dense], pa.binary())], ["label", "words", "dense"])

    rows = (docs.select("doc_id", "text", *names).join(F.broadcast(labelled), "doc_id").drop("doc_id")
            .mapInArrow(featurised, "label int, words binary, dense binary").toPandas())
    if rows.empty:
        width = 12 + len(names)
        return FactorisationMachine(0.0, np.zeros((1 << WORD_BITS) + width), np.zeros(((1 << WORD_BITS) + width, 1)),
                                    np.zeros(width), np.ones(width), names)
    return _fit([np.frombuffer(w, np.int32) for w in rows["words"]],
                np.array([np.frombuffer(d) for d in rows["dense"]]), rows["label"].to_numpy(float), names)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 of good quality, of every row.

    Null texts count as empty; an empty text is scored from its statistics. Repeated
    rows each get a row; null metadata counts as 0.
    """
    ship_package(docs.sparkSession)

    def scored(batches):
        for batch, data, offsets in text_slices(batches):
            doc, word = hashed_words(data, offsets, WORD_BITS)
            dense = np.concatenate([statistics(data, offsets), _metadata(batch, model.metadata).T], axis=1)
            margin = np.clip(model.margins(doc, word, dense), -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-margin)))],
                                             ["doc_id", "score"])

    rows = docs.select("doc_id", "text", *model.metadata)
    return rows.mapInArrow(scored, rows.selectExpr("doc_id", "0D AS score").schema)
