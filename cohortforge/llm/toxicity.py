"""Toxicity by non-negative positive-unlabelled learning over hashed words.

Only confirmed toxic texts are labelled examples; all other texts are unlabelled and
may be toxic too. With the share p of toxic texts, the risk of calling the clean ones
toxic is that of the unlabelled less p times that of the toxic ones. It cannot truly be
negative, so a batch that estimates it below zero counts it as zero: the model would
otherwise go on to memorise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import text_slices
from cohortforge.llm.features import hashed_words
from cohortforge.session import ship_package

BITS = 18
PREFIX = 5


def _margins(weights: np.ndarray, doc: np.ndarray, feature: np.ndarray, count: int) -> np.ndarray:
    return weights[-1] + np.bincount(doc, weights[feature], count)


def telling(docs: list[np.ndarray], positive: np.ndarray, prior: float, least: float = 5.0,
            support: float = 0.01) -> np.ndarray:
    """Which features are clearly more frequent in toxic than in unlabelled texts.

    They are so by ``least`` standard errors, and by a factor halfway (on a log scale)
    between 1, for words without meaning here, and 1 / prior, for words that only toxic
    texts have. Longer texts hold more of every word, which the factor allows for. A feature
    of fewer than ``support`` of the toxic texts, or of 4, tells the topic of a few near copies.
    """
    def frequency(rows: np.ndarray) -> np.ndarray:
        found = np.concatenate([docs[i] for i in np.flatnonzero(rows)]).astype(np.int64)
        return np.bincount(found, minlength=1 << BITS) / rows.sum()

    toxic, any_text = frequency(positive), frequency(~positive)
    chance = (any_text * (~positive).sum() + 1) / ((~positive).sum() + 2)
    error = np.sqrt(chance * (1 - chance) * (1 / positive.sum() + 1 / (~positive).sum()))
    common = toxic >= max(support, 4 / positive.sum())
    return common & (toxic > any_text / np.sqrt(prior)) & (toxic - any_text > least * error)


def fit_non_negative(docs: list[np.ndarray], positive: np.ndarray, prior: float, passes: int = 15,
                     batch: int = 1024, rate: float = 0.1, decay: float = 1e-3) -> np.ndarray:
    """Weights of a linear classifier, the bias last, from toxic (``positive``) and unlabelled rows.

    The loss is logistic and the steps are Adam's; ``decay`` draws weights to zero.
    """
    random = np.random.default_rng(0)
    weights = np.zeros((1 << BITS) + 1)
    weights[-1] = -2.0
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    toxic, other = np.flatnonzero(positive), np.flatnonzero(~positive)

    def sigmoid(m: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(m, -30, 30)))

    for _ in range(passes):
        parts = max(1, len(other) // batch)
        for some, rest in zip(np.array_split(random.permutation(np.resize(toxic, max(len(toxic), parts))), parts),
                              np.array_split(random.permutation(other), parts), strict=True):
            rows = np.concatenate([some, rest])
            feature = np.concatenate([docs[i] for i in rows]).astype(np.int64)
            doc = np.repeat(np.arange(len(rows)), [len(docs[i]) for i in rows])
            chance = sigmoid(_margins(weights, doc, feature, len(rows)))
            n = len(some)
            loss = -np.log(np.maximum(1 - chance, 1e-12))
            clean_risk = loss[n:].mean() - prior * loss[:n].mean()
            clean = np.concatenate([-prior * chance[:n] / n, chance[n:] / max(len(rest), 1)])
            error = clean if clean_risk > 0 else np.zeros(len(rows))
            error[:n] += prior * (chance[:n] - 1) / n
            slope = decay * weights / len(docs)
            slope[:-1] += np.bincount(feature, error[doc], 1 << BITS)
            slope[-1] += error.sum()
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
    return weights


def fit_toxicity(docs: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float) -> np.ndarray:
    """Fit on the texts of two bounded samples of ids (doc_id): confirmed toxic, and any others.

    Copies of a text count once. Only features that tell toxic texts get a weight.
    Without a toxic text the model scores every text by the prior.
    """
    ship_package(docs.sparkSession)
    ids = toxic.select("doc_id", F.lit(True).alias("toxic")).unionByName(
        unlabelled.select("doc_id", F.lit(False).alias("toxic")))

    def featurised(batches):
        for batch, data, offsets in text_slices(batches):
            doc, feature = hashed_words(data, offsets, BITS, PREFIX)
            ends = np.searchsorted(doc, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in
                                                  zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                ["toxic", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")
            .mapInArrow(featurised, "toxic boolean, features binary").toPandas())
    rows = rows.drop_duplicates()
    docs, positive = [np.frombuffer(f, np.int32) for f in rows["features"]], rows["toxic"].to_numpy(bool)
    if not positive.any() or positive.all():
        weights = np.zeros((1 << BITS) + 1)
        weights[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        return weights
    keep = telling(docs, positive, prior)
    weights = fit_non_negative([d[keep[d]] for d in docs], positive, prior)
    weights[:-1] *= keep
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 of being toxic, of every row.

    Null texts count as empty, which score as texts without any known word. Repeated
    rows each get a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights)

    def scored(batches):
        for batch, data, offsets in text_slices(batches):
            margin = _margins(model.value, *hashed_words(data, offsets, BITS, PREFIX), len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scored, rows.selectExpr("doc_id", "0D AS score").schema)
