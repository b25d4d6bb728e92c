"""Near-duplicate groups by SuperMinHash signatures, banding, verification and union-find.

Each distinct shingle ranks all signature slots by a permutation of its own, and a slot
keeps the smallest rank and fraction it is given. Ranks are handed out one by one and
stop once every slot of the document is filled. Documents that agree in a band of slots
are candidates; each link is confirmed on the full shingle sets.

Equal sets are one node. Candidates are compared with the hub of their bucket first;
only nodes that this leaves in different groups of a bucket are then compared with each
other, so a large group of copies costs one comparison for each member and no link
between groups is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import Hasher, Scratch, distinct_in_document, mix64, text_slices, words
from cohortforge.session import ship_package

SLOTS = 163  # a prime, so that steps of any size visit every slot
USED = 160  # slots that bands are made of, at most
MISSED = 4e-6  # share of the pairs just alike enough that may have no band in common
MARKS = 16  # 64-bit words of a set's bitmap
FREE = np.uint64(2**64 - 1)


def banding(percent: int) -> tuple[int, int, int]:
    """Bands, slots of a band, and how many of the slots' bits may differ, for sets alike by ``percent``.

    Bands are as wide as MISSED allows. One bit of each slot differs for half of the slots
    that do; the limit lies more than six standard deviations above their mean number.
    """
    alike = percent / 100
    widths = [n for n in range(1, USED + 1) if (1 - alike**n) ** (USED // n) <= MISSED]
    if not widths or percent > 100:
        raise ValueError("percent must be from 8 to 100")
    width = max(widths)
    count, differs = USED // width * width, (1 - alike) / 2
    return USED // width, width, math.ceil(count * differs + 6.3 * math.sqrt(count * differs * (1 - differs)))


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and 52-bit hash of the distinct ``width``-word shingles of every text.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    start, end, doc = words(data, offsets)
    word = Hasher(data, fold_case=True)(start, end)
    count = np.bincount(doc, minlength=len(offsets) - 1)
    place = np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
    value = np.zeros(len(doc), np.uint64)
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    for k in range(width):
        inside = place + k < count[doc]
        value = mix64(value * np.uint64(31) + np.where(inside, padded[k:len(doc) + k], np.uint64(k)))
    keep = (place + width <= count[doc]) | (place == 0)
    return distinct_in_document(doc[keep], value[keep])


def signatures(doc: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures, one row for each document; rows without shingles stay free."""
    slots = np.full(count * SLOTS, FREE, np.uint64)
    seed = mix64(value)
    step = (seed % np.uint64(SLOTS - 1)).astype(np.uint32) + np.uint32(1)
    slot = ((seed >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.uint32)
    row = doc * SLOTS
    for rank in range(SLOTS):
        fraction = mix64(seed + np.uint64(rank + 1)) >> np.uint64(16)
        np.minimum.at(slots, row + slot, (np.uint64(rank) << np.uint64(48)) | fraction)
        open_rows = (slots.reshape(count, SLOTS) == FREE).any(1)
        live = open_rows[row // SLOTS]
        if not live.any():
            break
        seed, step, slot, row = seed[live], step[live], slot[live], row[live]
        slot = slot + step
        slot = np.where(slot >= SLOTS, slot - np.uint32(SLOTS), slot)
    return slots.reshape(count, SLOTS)


def _sketches(docs: DataFrame, width: int, n_bands: int, band_slots: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the whole set), band hashes, a bitmap of the set and one bit of each slot."""
    def sketch(batches):
        for batch, data, offsets in text_slices(batches, limit=1 << 21, rows=2048):
            count = len(batch)
            doc, value = shingles(data, offsets, width)
            size = np.bincount(doc, minlength=count)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(value + np.uint64(9)))])
            ends = np.cumsum(size)
            node = mix64((total[ends] - total[ends - size]) ^ size.astype(np.uint64)).view(np.int64)
            used = signatures(doc, value, count)[:, :n_bands * band_slots]
            bands = np.zeros((count, n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
            for k in range(band_slots):
                bands = mix64(bands * np.uint64(31) + used[:, k * n_bands:(k + 1) * n_bands])
            bits = np.packbits(np.pad((mix64(used) & np.uint64(1)).astype(bool), ((0, 0), (0, 192 - used.shape[1]))), axis=1)
            bits = bits.view(np.int64)
            marks = np.zeros((count, 64 * MARKS), bool)
            marks[doc, (value >> np.uint64(4)) % np.uint64(64 * MARKS)] = True
            marks = np.packbits(marks, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(node),
                 *[pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                   for x in (bands.view(np.int64), marks)],
                 *[pa.array(np.ascontiguousarray(bits[:, i])) for i in range(3)]],
                ["doc_id", "n_shingles", "node", "bands", "marks", "bits0", "bits1", "bits2"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(sketch, rows.selectExpr(
        "doc_id", "0L AS n_shingles", "0L AS node", "array(0L) AS bands", "array(0L) AS marks", "0L AS bits0", "0L AS bits1", "0L AS bits2").schema)


def connected(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, of every node that is not a root.

    ``edges`` has ``a`` > ``b``. Each round unites: every node and all that it points to
    point to the smallest of them. Then it finds: a node points to where its target
    points. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = scratch.save(edges.select("a", "b").distinct(), f"{name}0")
    rounds = 0
    while True:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        united = (edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a > b").distinct())
        target = united.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("next"))
        rounds += 1
        found = scratch.save(united.join(target, "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved")), f"{name}{rounds}")
        scratch.drop(f"{name}{rounds - 1}")
        state = found.agg(F.count("*").alias("n"), F.countDistinct("a").alias("nodes"), F.max("moved").alias("moved")).first()
        edges = found.select("a", "b")
        if state["n"] == state["nodes"] and not state["moved"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = edges.distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs of nodes (a, b) whose full sets are alike enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    heads = nodes.join(wanted, "node", "left_semi").select(F.col("head").alias("doc_id"), "node")

    def listed(batches):
        for batch, data, offsets in text_slices(batches):
            doc, value = shingles(data, offsets, width)
            kept = np.ascontiguousarray((value >> np.uint64(4)).astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6]
            ends = np.searchsorted(doc, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)],
                                                pa.binary())], ["node", "set"])

    sets = docs.select("doc_id", "text").join(heads, "doc_id").select("node", "text").mapInArrow(
        listed, "node long, set binary").dropDuplicates(["node"])
    sets = Scratch(docs.sparkSession, "sets").save(sets, "sets")

    def numbers(packed: bytes) -> np.ndarray:
        wide = np.zeros((len(packed) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
        return wide.view("<u8").ravel()

    def compared(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("set"), batch.column("other"), strict=True):
                one, other = numbers(one.as_py()), numbers(other.as_py())
                both = np.sort(np.concatenate([one, other]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    other = sets.select(F.col("node").alias("b"), F.col("set").alias("other"))
    return (pairs.join(sets.withColumnRenamed("node", "a"), "a").join(other, "b")
            .select("a", "b", "set", "other").mapInArrow(compared, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets whose intersection is ``percent`` of their union or more.

    Words are runs of non-blank bytes, with A-Z in lower case. Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept, true where
    these are the same. Texts that are null or have no word are alone. Equal texts and
    repeated rows are one group; an empty table gives no rows. Of pairs alike by exactly
    ``percent``, which is 8 or more, a few in a hundred thousand share no band.
    """
    n_bands, band_slots, most_different_bits = banding(percent)
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "near")
    sketches = scratch.save(_sketches(docs, width, n_bands, band_slots), "sketches")
    parts = ["n_shingles", "bits0", "bits1", "bits2"]
    nodes = scratch.save(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("head"), *[F.min(c).alias(c) for c in parts], F.min("bands").alias("bands"), F.min("marks").alias("marks")), "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    crowds = shared.groupBy("node").agg(F.sum("n").alias("crowd"), F.collect_list("band").alias("bands"))
    crowds = scratch.save(nodes.select("node", "marks", *parts).join(crowds, "node"), "crowds")
    banded = crowds.select("node", "crowd", *parts, F.explode("bands").alias("band"))
    alike = (f"100 * least(n_shingles, n_other) >= {percent} * greatest(n_shingles, n_other) AND "
             + " + ".join(f"bit_count(bits{i} ^ other{i})" for i in range(3)) + f" <= {most_different_bits}")

    def renamed(column: str) -> str:
        return column.replace("n_shingles", "n_other").replace("bits", "other")

    # The hub is the node that meets most others in all its buckets: the text that the rest of a group was edited from.
    hubs = (banded.groupBy("band").agg(F.max(F.struct("crowd", "node", *parts)).alias("hub"))
            .select("band", F.col("hub.node").alias("b"), *[F.col(f"hub.{c}").alias(renamed(c)) for c in parts]))
    first = scratch.save(banded.join(hubs, "band").where(f"node != b AND {alike}")
                         .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct(), "first")
    links = scratch.save(_confirmed(first, docs, nodes, width, percent), "links")
    roots = connected(links, scratch, "early")

    # Buckets that still hold several groups: all but their largest group meet the whole bucket.
    # A bit that only one of two bitmaps has stands for a shingle or more that only its set has,
    # which bounds the intersection from above and spares most pairs that are not alike enough.
    grouped = scratch.save(banded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "grouped")
    largest = (grouped.groupBy("band", "root").count().groupBy("band")
               .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups"))
               .where("groups > 1").select("band", "main"))
    marks = crowds.select("node", *[F.col("marks")[i].alias(f"mark{i}") for i in range(MARKS)])
    mixed = scratch.save(grouped.join(largest, "band").join(marks, "node"), "mixed")
    every = mixed.select("band", F.col("node").alias("b"), F.col("root").alias("root_b"),
                         *[F.col(c).alias(renamed(c)) for c in parts], *[F.col(f"mark{i}").alias(f"seen{i}") for i in range(MARKS)])
    only_a = " + ".join(f"bit_count(mark{i} & ~seen{i})" for i in range(MARKS))
    only_b = " + ".join(f"bit_count(seen{i} & ~mark{i})" for i in range(MARKS))
    most_shared = f"least(n_shingles - ({only_a}), n_other - ({only_b}))"
    possible = f"{100 + percent} * {most_shared} >= {percent} * (n_shingles + n_other)"
    second = scratch.save(mixed.where("root != main").join(every, "band").where(f"root != root_b AND {alike} AND {possible}")
                          .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct()
                          .join(first, ["a", "b"], "left_anti"), "second")
    more = _confirmed(second, docs, nodes, width, percent)
    tree = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected(tree.unionByName(more), scratch, "late")
    labelled = nodes.select("node", "head").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = labelled.groupBy("root").agg(F.min("head").alias("component_id"))
    groups = scratch.save(labelled.join(heads, "root").select("node", "component_id"), "groups")
    scratch.drop("crowds", "first", "links", "grouped", "mixed", "second", "nodes")
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return found.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
