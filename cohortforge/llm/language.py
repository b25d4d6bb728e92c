"""Language identification by the nearest of several centroids per language.

A text's profile counts its hashed letter trigrams (of UTF-8 bytes, lower case, all
other signs as one blank), weighted by TF-IDF and normalised. Each language has a few
centroids, found by clustering the profiles of a bounded sample of its labelled
texts; the inverse document frequencies come from all texts that may be learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import LETTERS, text_slices
from cohortforge.session import ship_package

DIMENSIONS = 4096
ROWS = 500
FOLD = np.where(LETTERS, np.arange(256), 32).astype(np.uint32)
FOLD[65:91] += 32


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of the hashed trigrams of every text, one row each."""
    count = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((count, DIMENSIONS), np.float32)
    folded = FOLD[data]
    code = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    feature = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    feature += np.repeat(np.arange(count) * DIMENSIONS, np.diff(offsets))[:-2]
    whole = np.ones(len(data), bool)
    ends = offsets[1:][np.diff(offsets) > 0]
    whole[ends - 1] = whole[np.maximum(ends - 2, 0)] = False
    return np.bincount(feature[whole[:-2]], minlength=count * DIMENSIONS).reshape(count, -1).astype(np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1; rows without trigrams stay 0."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def clustered(rows: np.ndarray, clusters: int, passes: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means, begun from rows that lie far from each other."""
    centroids = [rows.mean(0)]
    for _ in range(min(clusters, len(rows)) - 1):
        centroids.append(rows[np.argmin(np.max(rows @ np.array(centroids).T, axis=1))])
    centroids = np.array(centroids)
    for _ in range(passes):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        centroids = np.array([rows[nearest == k].mean(0) if (nearest == k).any() else c
                              for k, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's language and its cosine with the nearest centroid."""
        cosine = weighted(counts, self.idf) @ self.centroids.T
        best = np.argmax(cosine, axis=1)
        return self.owner[best], np.clip(cosine[np.arange(len(best)), best], 0, 1)


def fit_languages(docs: DataFrame, learnable: Column, sample_rows: int = 4000, clusters: int = 4) -> LanguageModel:
    """Learn from the rows that ``learnable`` admits and whose ``lang`` is not null.

    ``sample_rows`` bounds the texts, over all languages, that are clustered.
    """
    ship_package(docs.sparkSession)
    known = docs.where(learnable & F.col("lang").isNotNull()).select("doc_id", "text", "lang")

    def document_frequencies(batches):
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for batch, data, offsets in text_slices(batches, rows=ROWS):
            total[:-1] += (profiles(data, offsets) > 0).sum(0)
            total[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["feature", "n"])

    found = (known.select("text").mapInArrow(document_frequencies, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(DIMENSIONS + 1)
    total[found["feature"]] = found["n"]
    idf = np.log((1 + total[-1]) / (1 + total[:-1])).astype(np.float32) + 1e-3
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1, DIMENSIONS), np.float32), np.zeros(1, np.int64), idf)
    share = F.lit(0)
    for lang, n in counts.items():
        part = min(1.0, sample_rows / len(counts) / n)
        share = F.when(F.col("lang") == lang, int(part * (1 << 30))).otherwise(share)

    def sampled(batches):
        for batch, data, offsets in text_slices(batches, rows=ROWS):
            rows = profiles(data, offsets).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "counts"])

    rows = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).select("text", "lang")
            .mapInArrow(sampled, "lang string, counts binary").toPandas())
    languages, centroids, owner = sorted(counts), [], []
    for i, lang in enumerate(languages):
        own = [np.frombuffer(c, np.uint32) for c in rows["counts"][rows["lang"] == lang]]
        if own:
            centroids.append(clustered(weighted(np.array(own, np.float32), idf), clusters))
            owner += [i] * len(centroids[-1])
    return LanguageModel(languages, np.concatenate(centroids), np.array(owner), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, least_cosine: float = 0.1) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    The score is the cosine with the nearest centroid. Texts that are null or have no
    letter are ``und`` with score 0, and are rejected; so is a text whose cosine with every
    centroid is under ``least_cosine``, which still names its nearest language. Texts of
    under 400 bytes have thin profiles, so less is asked of them, by the root of their
    length. With no language learned, all are ``und``. Columns of those names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    added = ["lang_pred", "lang_score", "lang_accepted"]
    docs = docs.drop(*added)
    schema = docs.selectExpr("*", "'' AS lang_pred", "0D AS lang_score", "true AS lang_accepted").schema
    names = pa.array([*model.languages, "und"])

    def label(batches):
        for batch, data, offsets in text_slices(batches, rows=ROWS):
            language, score = model.nearest(profiles(data, offsets))
            seen = np.concatenate([[0], np.cumsum(LETTERS[data] & (data < 128))])
            lettered = seen[offsets[1:]] > seen[offsets[:-1]]
            for i in np.flatnonzero(~lettered):
                text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                lettered[i] = any(c.isalpha() for c in text)
            lettered &= bool(model.languages)
            score = np.where(lettered, score, 0).astype(float)
            asked = least_cosine * np.sqrt(np.minimum(np.diff(offsets) / 400, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(np.where(lettered, language, len(names) - 1))),
                 pa.array(score), pa.array(lettered & (score >= asked))],
                [*batch.schema.names, *added])

    return docs.mapInArrow(label, schema)
