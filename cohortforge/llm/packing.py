"""Pack documents into fixed-length token sequences, neighbours on a space-filling curve together.

A document's hashed token vector is projected to a few dimensions by random signs. Its
place on a Hilbert curve through that space is the sort key, so documents of like
vocabulary share sequences. Ranges of the curve are packed independently.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import Scratch
from cohortforge.llm.encoding import encoder
from cohortforge.session import ship_package

END_ID = 1
DIMENSIONS = 4
DEPTH = 15


def hilbert_keys(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The place on the Hilbert curve of whole-number points below 2**depth, one row each."""
    x = points.astype(np.int64).T.copy()
    bit = 1 << (depth - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (depth - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


@lru_cache(maxsize=1)
def _signs() -> np.ndarray:
    return np.random.default_rng(5).choice([-1.0, 1.0], (1 << 16, DIMENSIONS)).astype(np.int8)


def _curve_places(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of token lists, from the mean of the tokens' random signs."""
    mean = np.stack([_signs()[i].sum(axis=0, dtype=np.int64) / len(i) for i in ids])
    return hilbert_keys(np.clip((mean + 1) / 2 * (1 << DEPTH), 0, (1 << DEPTH) - 1))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048,
                   with_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces and lay the pieces end to end in sequences of ``length`` tokens.

    ``tokenizer`` is the path, on the calling machine, of a byte-level BPE tokenizer
    file with fewer than 65,536 ids (by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names). Each document ends with id 1; null and empty texts have that
    id alone. The string of a token that the file adds, such as an end marker, gives that
    token's id. Returns one row for each piece:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for,
    ids. The last sequence of each range of the curve is split into powers of two, which
    need no padding. An empty table gives no rows; repeated rows are each packed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def encoded(batches):
        encode = encoder(vocabulary.value)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                ids = [np.append(encode(t), END_ID).astype(np.uint16) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(_curve_places(ids)), pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["doc_id", "curve", "ids"])

    slim = docs.select("doc_id", "text")
    schema = slim.selectExpr("doc_id", "0L AS curve", "binary('') AS ids").schema
    tokens = Scratch(spark, "packing").save(slim.mapInArrow(encoded, schema), "tokens")

    def packed(batches):
        first, filled, pieces = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                ids, start = np.frombuffer(ids, np.uint16).astype("<u4"), 0
                while start < len(ids):
                    part = ids[start:start + length - filled]
                    pieces.append((doc_id, start, part, len(ids)))
                    start, filled = start + len(part), filled + len(part)
                    if filled == length:
                        out += _laid(pieces, [length], first)
                        first, filled, pieces = first + 1, 0, []
            yield _rows(out, with_ids, kind)
        sizes = [1 << b for b in range(filled.bit_length() - 1, -1, -1) if filled >> b & 1]
        yield _rows(_laid(pieces, sizes, first), with_ids, kind)

    result = tokens.selectExpr(
        "doc_id", "0L AS start", "0L AS length", "0L AS ids_crc32", "0L AS doc_tokens", "0L AS sequence_id",
        "0L AS offset", *(["array(0) AS ids"] if with_ids else [])).schema
    kind = pa.int64() if result["doc_id"].dataType.typeName() == "long" else None
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (tokens.repartitionByRange(ranges, "curve", F.xxhash64("doc_id"))
            .sortWithinPartitions("curve", F.xxhash64("doc_id"), "doc_id", "ids")
            .select("doc_id", "ids").mapInArrow(packed, result))


def _laid(pieces: list[tuple], sizes: list[int], sequence: int) -> list[tuple]:
    """Rows of the pieces laid into sequences of these sizes, cut where one ends."""
    out, sizes, offset = [], iter(sizes), 0
    size = next(sizes, 0)
    for doc_id, start, ids, total in pieces:
        while len(ids):
            part, ids = ids[:size - offset], ids[size - offset:]
            out.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), total, sequence, offset, part))
            start, offset = start + len(part), offset + len(part)
            if offset == size:
                size, sequence, offset = next(sizes, 0), sequence + 1, 0
    return out


def _rows(out: list[tuple], with_ids: bool, kind: pa.DataType | None) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    columns = [pa.array([r[i] for r in out], kind if i == 0 else pa.int64()) for i in range(len(names))]
    if with_ids:
        ids = np.concatenate([r[7] for r in out]).astype(np.int32) if out else np.zeros(0, np.int32)
        ends = np.cumsum([0, *(r[2] for r in out)]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(ends, ids))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names)
