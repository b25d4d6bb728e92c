"""Remove every passage that occurs more than once, by suffix arrays of shards.

A byte is removed if a string of ``span`` bytes that covers it starts anywhere else in
the corpus. Every string is known by the anchor in it: the GRAM-byte piece with the
smallest hash, which depends on the string alone. Consecutive strings of a text with the
same anchor form a block. Strings can only be equal if their anchors are, so

1. blocks are counted by anchor and content. An anchor seen once has no repeats, and
   equal blocks repeat as a whole;
2. the different blocks of one anchor are brought together in a shard, whose suffix
   array is refined by doubling until it is sorted to the depth of a whole string;
3. an anchor with very many different blocks is spread over several shards, which are
   merged by the hashes of their strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import Hasher, Scratch, text_slices
from cohortforge.session import ship_package

GRAM = 48
SHARD_BYTES = 1 << 21
SHARD_BLOCKS = 1 << 13


def blocks_of(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Document, first start, number of starts, anchor hash and content hash of every block."""
    wide, none = span - GRAM + 1, np.zeros(0, np.int64)
    if len(data) < span:
        return none, none, none, none, none
    hasher = Hasher(data)
    gram = np.arange(len(data) - GRAM + 1)
    value = hasher(gram, gram + GRAM)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    ranked = (value & ~low) | gram.astype(np.uint64)
    padded = np.full(-(-len(ranked) // wide) * wide, np.uint64(2**64 - 1))
    padded[:len(ranked)] = ranked
    rows = padded.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - span + 1
    anchor = (np.minimum(behind[:starts], ahead[wide - 1:wide - 1 + starts]) & low).astype(np.int64)
    whole = np.zeros(starts + 1, np.int64)
    sizes = np.diff(offsets)
    long = sizes >= span
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - span + 1, -1)
    whole = np.cumsum(whole)[:-1] > 0
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= new[1:] | ~whole[1:]
    first, end = np.flatnonzero(new), np.flatnonzero(last)
    doc = np.searchsorted(offsets, first, "right") - 1
    content = hasher(first, end + span) ^ (anchor[first] - first).astype(np.uint64)
    return doc, first - offsets[doc], end - first + 1, value[anchor[first]].view(np.int64), content.view(np.int64)


def repeated_starts(data: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Which of ``starts`` begin a ``span``-byte string that another of them begins too.

    The suffix array starts in the order of the first 8 bytes. Each refinement sorts the
    groups that are still tied by the rank of the suffix that follows the part compared,
    which doubles that part; suffixes alone in their group are done.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(2 * span, np.uint8)])
    head = np.zeros(size + span, np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | padded[k:k + len(head)]
    order = np.argsort(head)
    rank = np.zeros(len(head), np.int64)
    key, depth = head[order], 8
    base = np.zeros(len(order), np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(key)))
        begin = np.repeat(first, length)
        # A group keeps its place: its rank is that of the old group and its distance into it.
        rank[order] = base + begin
        tied = np.repeat(length > 1, length)
        if depth == span or not tied.any():
            break
        order = order[tied]
        step = min(depth, span - depth)
        order = order[order < size]
        old = rank[order]
        key = (old.astype(np.uint64) << np.uint64(32)) | rank[np.minimum(order + step, len(rank) - 1)].astype(np.uint64)
        place = np.argsort(key)
        order, key, old = order[place], key[place], old[place]
        head_of_old = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]])) if len(old) else np.zeros(0, np.int64)
        base = old - np.repeat(head_of_old, np.diff(np.append(head_of_old, len(old))))
        depth += step
    ranks = np.sort(rank[starts])
    twice = np.unique(ranks[1:][ranks[1:] == ranks[:-1]])
    return np.isin(rank[starts], twice)


def _ranges(flags: np.ndarray) -> list[dict]:
    """First and last place of every run of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in edge.reshape(-1, 2)]


def repeated_ranges(docs: DataFrame, span: int, scratch: Scratch, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """doc_id, ``text_hash`` and ``repeats``: ranges of starts in that text whose strings start elsewhere too.

    The hash tells apart different texts of one id.
    """
    def cut(batches):
        for batch, data, offsets in text_slices(batches, limit=1 << 21):
            doc, start, count, anchor, content = blocks_of(data, offsets, span)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), batch.column("text_hash").take(pa.array(doc)), pa.array(start), pa.array(count.astype(np.int32)),
                 pa.array(anchor), pa.array(content)], ["doc_id", "text_hash", "start", "starts", "anchor", "content"])

    slim = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = scratch.save(slim.mapInArrow(cut, slim.selectExpr(
        "doc_id", "text_hash", "0L AS start", "0 AS starts", "0L AS anchor", "0L AS content").schema), "found")
    blocks = found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start", "starts")).alias("at"))
    counts = blocks.groupBy("anchor").agg(F.sum("n").alias("all"), F.count("*").alias("different")).where("all > 1")
    blocks = scratch.save(blocks.join(counts, "anchor").withColumn(
        "parts", F.ceil(F.col("different") / shard_blocks).cast("int")), "blocks")

    wanted = (blocks.where("different > 1")
              .groupBy("at.doc_id", "at.text_hash").agg(F.collect_list(F.struct(
                  "anchor", "content", "parts", F.col("n").alias("n"), "at.start", "at.starts")).alias("blocks")))

    def fetched(batches):
        for batch in batches:
            rows = []
            for text, blocks in zip(batch.column("text"), batch.column("blocks").to_pylist(), strict=True):
                text = (text.as_py() or "").encode()
                rows += [(b["anchor"], b["content"], b["parts"], b["n"], b["starts"],
                          text[b["start"]:b["start"] + b["starts"] + span - 1]) for b in blocks]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["anchor", "content", "parts", "n", "starts", "bytes"])

    pieces = slim.join(wanted, ["doc_id", "text_hash"]).select("text", "blocks").mapInArrow(
        fetched, "anchor long, content long, parts int, n long, starts int, bytes binary")
    pieces = pieces.dropDuplicates(["anchor", "content"]).withColumn("part", F.pmod("content", F.col("parts")))

    def searched(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "part", "content", "parts", "n", "starts", "bytes")],
                           strict=True):
                if size >= SHARD_BYTES and row[:2] != last:
                    yield marked(held)
                    held, size = [], 0
                last, size = row[:2], size + len(row[6])
                held.append(row)
        if held:
            yield marked(held)

    def marked(held: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[6] for r in held), np.uint8)
        begin = np.cumsum([0, *(len(r[6]) for r in held)])[:-1]
        count = np.array([r[5] for r in held])
        starts = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
        flags = repeated_starts(data, starts, span)
        hashes = Hasher(data)(starts, starts + span).view(np.int64) if any(r[3] > 1 for r in held) else None
        ranges, left, at = [], [], 0
        for row in held:
            own = flags[at:at + row[5]] | (row[4] > 1)
            ranges.append(_ranges(own))
            left.append(hashes[at:at + row[5]].tolist() if row[3] > 1 else [])
            at += row[5]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in held], pa.int64()), pa.array([r[2] for r in held], pa.int64()),
             pa.array([r[1] for r in held], pa.int64()), pa.array(ranges, kind), pa.array(left, pa.list_(pa.int64()))],
            ["anchor", "content", "part", "ranges", "strings"])

    shards = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    marks = scratch.save(shards.select("anchor", "part", "content", "parts", "n", "starts", "bytes").mapInArrow(
        searched, "anchor long, content long, part long, ranges array<struct<first:int,last:int>>, strings array<long>"), "marks")
    strings = marks.where("size(strings) > 0").select(
        "anchor", "content", "part", F.posexplode("strings").alias("place", "string"))
    shared = strings.groupBy("anchor", "string").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b")
    across = strings.join(shared, ["anchor", "string"]).select(
        "anchor", "content", F.array(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("ranges"))
    equal = blocks.where("different = 1").select(
        "anchor", "content", F.array(F.struct(F.lit(0).alias("first"), (F.col("at.starts") - 1).alias("last"))).alias("ranges"))
    every = marks.where("size(ranges) > 0").select("anchor", "content", "ranges").unionByName(across).unionByName(equal)
    return (found.join(every, ["anchor", "content"])
            .select("doc_id", "text_hash", F.transform("ranges", lambda r: F.struct(
                (r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last"))).alias("ranges"))
            .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("ranges")).alias("repeats")))


def remove_repeats(docs: DataFrame, span: int = 200, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Every row of ``docs`` without its repeated passages, and what was removed.

    Works on the UTF-8 bytes of whole texts; a match never crosses documents, and is
    judged on the input. Adds kept_bytes, n_bytes, n_removed and ``removed``, the runs
    removed as an array of from and to; columns of those names are replaced. Null texts
    count as empty and, like texts under ``span`` bytes, lose nothing. Rows that repeat
    both id and text lose all of a text that is long enough. Rows of one id with different
    texts each lose their own repeats. ``shard_blocks`` bounds the different blocks of one
    anchor that one shard holds.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "repeats")
    docs = docs.drop("kept_bytes", "n_bytes", "n_removed", "removed", "repeats")
    ranges = scratch.save(repeated_ranges(docs, span, scratch, shard_blocks), "ranges")
    scratch.drop("found", "blocks", "marks")
    schema = docs.selectExpr("*", "binary('') AS kept_bytes", "0L AS n_bytes", "0L AS n_removed",
                             "array(struct(0L AS `from`, 0L AS `to`)) AS removed").schema
    run = pa.struct([("from", pa.int64()), ("to", pa.int64())])

    def shortened(batches):
        for batch in batches:
            kept, total, lost, runs = [], [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats").to_pylist(), strict=True):
                text = (text.as_py() or "").encode()
                out, at, own = [], 0, []
                for r in sorted(repeats or [], key=lambda r: r["first"]):
                    begin, end = min(r["first"], len(text)), min(r["last"] + span, len(text))
                    if own and begin <= own[-1]["to"]:
                        own[-1]["to"] = max(own[-1]["to"], end)
                    elif begin < end:
                        own.append({"from": begin, "to": end})
                for r in own:
                    out.append(text[at:r["from"]])
                    at = r["to"]
                kept.append(b"".join([*out, text[at:]]))
                total.append(len(text))
                lost.append(len(text) - len(kept[-1]))
                runs.append(own)
            rest = [batch.column(c) for c in schema.names[:-4]]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(lost, pa.int64()),
                 pa.array(runs, pa.list_(run))], schema.names)

    same = (docs["doc_id"] == ranges["doc_id"]) & (F.xxhash64(docs["text"]) == ranges["text_hash"])
    return docs.join(ranges, same, "left").select(*[docs[c] for c in docs.columns], "repeats").mapInArrow(shortened, schema)
