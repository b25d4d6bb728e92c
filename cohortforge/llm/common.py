"""Helpers shared by the corpus operators: scratch tables and whole-batch text hashing.

The text helpers work on the byte buffer of an Arrow string column, so one numpy
pass handles thousands of documents and no Python object is made per word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.session import checkpoint_dir

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False


class Scratch:
    """Intermediate tables of one run, written under the shared checkpoint folder.

    A written table cuts the lineage, so a lost executor repeats only the work
    since the last table. ``drop`` removes a table that this object has written,
    once nothing reads it any more; the rest stays with the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        for name in set(names) & self.written:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit hashes, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (MULTIPLIER, INVERSE):
        p = np.full((1 << bits) + 1, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


class Hasher:
    """Hashes of any substring of one byte buffer, from running sums modulo 2**64."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.forward, self.back = _powers(max(22, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * self.forward[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.back[start]
                     + (end - start).astype(np.uint64))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 22,
                rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their texts' UTF-8 bytes and offsets, about ``limit`` bytes and fewer than ``rows`` rows at a time.

    Null texts count as empty. A single longer text makes a slice of its own, whole.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            j = min(j, i + rows - 1)
            yield batch.slice(i, j - i), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_BLANK
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of ``inside`` bytes; runs end with their document."""
    body = inside[data]
    begins = body.copy()
    begins[1:] &= ~body[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = body
    ends[:-1] &= ~body
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = body[first]
    last = first[first > 0]
    ends[last] |= body[last - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(offsets, start, "right") - 1


def distinct_in_document(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 52-bit values of each document of a slice, by document, then by value.

    ``value`` holds 64-bit hashes, of which the upper 52 bits are kept, so that
    document and value sort as one number.
    """
    keys = np.sort((doc.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64(2**52 - 1)


def sampled_labels(labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """At most about ``rows`` labelled ids, by a hash of the id, for broadcasting.

    Rows with a null id or label are left out; an id with several labels counts with
    the highest.
    """
    known = (labels.where(learnable & F.col(label).isNotNull()).groupBy("doc_id")
             .agg(F.max(label).cast("int").alias("label")))
    count = known.count()
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / max(count, 1)))
    return known.where(part)
