"""Write a corpus as raw token ids and find any document in them by its key.

``write_tokens`` fills a folder with shards in ascending order of key. A shard is one
binary file:

    ids        all documents' token ids, back to back, unsigned 16 or 32 bits
    keys       each document's key, signed 64 bits, in the order of the ids
    slots      16 bytes a document: fingerprint of the key, number of ids, first id
    levels     one byte for eight places of the minimal perfect hash
    footer     eight signed 64-bit numbers, see ``FOOTER``
    closing    the bytes ``TOKENIDS``

All numbers are little-endian. The hash sends each of a shard's n keys to its own slot of
n, so a document is found by one probe however many there are; the fingerprint tells keys
that the shard doesn't hold. Beside the shards, the table ``directory`` names every file
with its first and last key and the number of ids before it.
"""

from __future__ import annotations

import os
import zlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge.llm.common import mix64
from cohortforge.llm.encoding import encoder
from cohortforge.session import ship_package

SHARD_IDS = 1 << 23
SHARD_DOCUMENTS = 1 << 20
CLOSING = "TOKENIDS"
FOOTER = ("documents", "ids", "id_bytes", "first_key", "last_key", "seed", "level_bytes", "closing")
SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("start", "<i8")])
NO_KEY = -(1 << 63)  # stands for a null key
ROOM = 2  # places a key on each level of the hash


def _hashes(keys: np.ndarray, nth: np.ndarray, seed: int) -> np.ndarray:
    """Different 64-bit numbers for different keys; ``nth`` tells rows with one key apart."""
    step = np.uint64((0x9E3779B97F4A7C15 * (2 * seed + 1)) % 2**64)
    return mix64(keys.astype(np.int64).view(np.uint64) + nth.astype(np.uint64) * step)


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64)
    return (mix64(hashes ^ salt) % np.uint64(size)).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix64(~hashes) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """A minimal perfect hash: n distinct 64-bit numbers to 0..n-1.

    A number takes its place on the first level where no other number wants the same one;
    its slot is the number of places taken before. Each level has ``ROOM`` places, rounded
    up to whole bytes, for every number that the levels before left over.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.sizes = [len(level) for level in levels]
        self.taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        self.before = np.concatenate([[0], np.cumsum(self.taken)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash | None:
        """The hash of these numbers, or none if two of them are equal."""
        levels = []
        while len(hashes):
            if len(levels) == 64:
                return None
            size = cls.level_size(len(hashes))
            places = _places(hashes, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[places]]
        return cls(levels)

    @staticmethod
    def level_size(left: int) -> int:
        return -(-left * ROOM // 8) * 8

    def to_bytes(self) -> bytes:
        return np.packbits(self.taken).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, count: int) -> PerfectHash:
        taken = np.unpackbits(np.frombuffer(data, np.uint8)).astype(bool)
        levels, at = [], 0
        while count > 0:
            size = cls.level_size(count)
            levels.append(taken[at:at + size])
            count, at = count - int(levels[-1].sum()), at + size
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each number; -1 for some of the numbers that the hash wasn't built from."""
        out, left, at = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            place = at + _places(hashes[left], level, size)
            found = self.taken[place]
            out[left[found]] = self.before[place[found]]
            left, at = left[~found], at + size
        return out


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How many of the rows before have the same key; the keys are in order."""
    rows = np.arange(len(keys))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    return rows - np.maximum.accumulate(np.where(new, rows, 0))


def pack_shard(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard's bytes, but for the closing ones."""
    nth, seed, found = _repeats(keys), 0, None
    while found is None:
        hashes = _hashes(keys, nth, seed)
        found = PerfectHash.build(hashes)
        seed += 1
    slots = np.zeros(len(keys), SLOT)
    at = found.slots(hashes)
    slots["fingerprint"][at], slots["length"][at] = _fingerprints(hashes), lengths
    slots["start"][at] = np.cumsum(lengths) - lengths
    levels = found.to_bytes()
    closing = int.from_bytes(CLOSING.encode(), "little")
    footer = np.array([len(keys), len(ids), ids.itemsize, keys[0], keys[-1], seed - 1, len(levels), closing], "<i8")
    return b"".join([ids.tobytes(), keys.astype("<i8").tobytes(), slots.tobytes(), levels, footer[:-1].tobytes()])


class Shard:
    """The index of one shard, read from its bytes after the ids; ``find`` gives places among the ids."""

    def __init__(self, index: bytes, footer: dict[str, int]):
        count = footer["documents"]
        self.seed = footer["seed"]
        self.keys = np.frombuffer(index, "<i8", count)
        self.table = np.frombuffer(index, SLOT, count, 8 * count)
        at = (8 + SLOT.itemsize) * count
        self.hash = PerfectHash.from_bytes(index[at:at + footer["level_bytes"]], count)

    def find(self, keys: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of the ``nth`` row, from 0, with each key; -1 and 0 where there is none."""
        hashes = _hashes(keys, nth, self.seed)
        slot = self.hash.slots(hashes)
        row = self.table[np.maximum(slot, 0)]
        known = (slot >= 0) & (row["fingerprint"] == _fingerprints(hashes))
        return np.where(known, row["start"], -1), np.where(known, row["length"], 0).astype(np.int64)


def read_footer(data: bytes) -> dict[str, int]:
    """The footer's numbers, from a shard's last 64 bytes."""
    found = dict(zip(FOOTER, np.frombuffer(data[-64:], "<i8").tolist(), strict=True))
    if found.pop("closing") != int.from_bytes(CLOSING.encode(), "little"):
        raise ValueError("not a whole token file")
    return found


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Every shard's file with its place in the order of writing."""
    files = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/shards").where("length > 0")
    place = [F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2)]
    return files.withColumn("shard", F.shiftleft(place[0], 32) + place[1])


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                 shard_ids: int = SHARD_IDS) -> None:
    """Encode all texts and write their ids, each document ending with ``end_id``, to the new folder ``path``.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path, on the calling machine, of a byte-level BPE tokenizer file
    (by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names). A null or
    empty text has the end id alone. Rows with one id are all written, in order of their
    texts' hashes. A null id sorts first. A shard ends after ``shard_ids`` ids or with the
    document that goes beyond; no document is divided. An empty table gives no shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        width = np.dtype("<u2" if encode.size <= 1 << 16 else "<u4")
        keys, ids, filled = [], [], 0
        for key, text in _rows(batches):
            keys.append(key)
            ids.append(np.append(encode(text), end_id).astype(width))
            filled += len(ids[-1])
            if filled >= shard_ids or len(ids) == SHARD_DOCUMENTS:
                yield _shard_row(keys, ids)
                keys, ids, filled = [], [], 0
        if keys:
            yield _shard_row(keys, ids)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("text")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"), "text")
    shards = (rows.repartitionByRange(parts, "key", tie).sortWithinPartitions("key", tie)
              .mapInArrow(packed, "shard binary"))
    # One row is one file; the text writer puts the bytes down as they are and closes them with the line's end.
    (shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("lineSep", CLOSING).text(f"{path.rstrip('/')}/shards"))
    _write_directory(spark, path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None]]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            yield from zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True)


def _shard_row(keys: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    data = pack_shard(np.array(keys, np.int64), np.array([len(i) for i in ids]), np.concatenate(ids))
    return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["shard"])


def _write_directory(spark: SparkSession, path: str) -> None:
    """One row for each shard, in order, with the number of ids in those before it."""
    def summed(batches):
        for batch in batches:
            rows = pd.DataFrame([read_footer(end) for end in batch.column("ending").to_pylist()], columns=FOOTER[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("path"), *[pa.array(rows[c].astype("int64")) for c in FOOTER[:-1]]],
                ["shard", "path", *FOOTER[:-1]])

    endings = _files(spark, path).select("shard", "path", F.substring("content", -64, 64).alias("ending"))
    found = endings.mapInArrow(summed, "shard long, path string, " + ", ".join(f"{c} long" for c in FOOTER[:-1]))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard, not a document
    (found.withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
     .write.parquet(f"{path.rstrip('/')}/directory"))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder of token files, each found in its shard by its key.

    Returns doc_id, start (ids of all documents before), n_tokens, ids_crc32 (of the ids
    as little-endian unsigned 32-bit numbers) and, if asked for, ids.
    """
    ship_package(spark)

    def found(batches):
        for batch in batches:
            for before, data in zip(batch.column("ids_before").to_pylist(), batch.column("content"), strict=True):
                data = data.as_buffer()
                footer = read_footer(data[len(data) - 64:].to_pybytes())
                size = footer["ids"] * footer["id_bytes"]
                shard = Shard(data[size:].to_pybytes(), footer)
                ids = np.frombuffer(data, f"<u{footer['id_bytes']}", footer["ids"])
                starts, lengths = shard.find(shard.keys, _repeats(shard.keys))
                for at in range(0, len(starts), 4096):
                    start, length = starts[at:at + 4096], lengths[at:at + 4096]
                    own = [ids[s:s + n].astype("<u4") for s, n in zip(start, length, strict=True)]
                    keys = shard.keys[at:at + 4096]
                    columns = [pa.array(keys, mask=keys == NO_KEY), pa.array(start + before), pa.array(length),
                               pa.array([zlib.crc32(i) for i in own], pa.int64())]
                    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns.append(pa.array([i.astype(np.int64) for i in own], pa.list_(pa.int64())))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names)

    directory = spark.read.parquet(f"{path.rstrip('/')}/directory").select("shard", "ids_before")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    # The directory has a row for each file of millions of ids.
    return (_files(spark, path).join(F.broadcast(directory), "shard").select("ids_before", "content")
            .mapInArrow(found, schema))


class TokenReader:
    """Reads single documents of a folder of token files, from any file system that Spark reads.

    The shards' key ranges are held in memory, and the indexes of the shards used last.
    """

    def __init__(self, spark: SparkSession, path: str, cached: int = 16):
        self.spark, self.cached = spark, cached
        self.directory = spark.read.parquet(f"{path.rstrip('/')}/directory").orderBy("shard").toPandas()
        self.first, self.last = self.directory["first_key"].to_numpy(), self.directory["last_key"].to_numpy()
        self.indexes: OrderedDict[int, Shard] = OrderedDict()

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key: none, one, or several if the key was repeated."""
        out = []
        for at in range(int(np.searchsorted(self.last, key)), int(np.searchsorted(self.first, key, "right"))):
            row, nth = self.directory.iloc[at], 0
            while True:
                start, length = self._index(at).find(np.array([key]), np.array([nth]))
                if start[0] < 0:
                    break
                width = int(row["id_bytes"])
                out.append(np.frombuffer(self._bytes(row["path"], int(start[0]) * width, int(length[0]) * width), f"<u{width}"))
                nth += 1
        return out

    def _index(self, at: int) -> Shard:
        if at not in self.indexes:
            row = self.directory.iloc[at]
            footer = {c: int(row[c]) for c in FOOTER[:-1]}
            size = (8 + SLOT.itemsize) * footer["documents"] + footer["level_bytes"]
            self.indexes[at] = Shard(self._bytes(row["path"], footer["ids"] * footer["id_bytes"], size), footer)
            if len(self.indexes) > self.cached:
                self.indexes.popitem(last=False)
        self.indexes.move_to_end(at)
        return self.indexes[at]

    def _bytes(self, path: str, start: int, size: int) -> bytes:
        jvm = self.spark._jvm
        file = jvm.org.apache.hadoop.fs.Path(path)
        stream = file.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(file)
        try:
            stream.seek(start)
            return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size))
        finally:
            stream.close()
