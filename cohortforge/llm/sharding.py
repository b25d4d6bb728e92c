"""Shards of near-equal bytes: a minimax contiguous partition of ordered groups of equal texts.

Equal texts share a hash and never part. Their hashes fall into a fixed number of
ordered cells, each an atomic group that no cut divides; the sizes of the cells are
all that the driver sees, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortforge.llm.common import Scratch

CELLS = 1 << 16


def shards_needed(total: np.ndarray, capacity: int, limit: int) -> list[int]:
    """Ends of the greedy shards of at most ``capacity``; over ``limit`` of them if it is too small.

    ``total`` holds the running sums of the ordered sizes, from 0.
    """
    ends, at = [], 0
    while at < len(total) - 1 and len(ends) <= limit:
        at = int(np.searchsorted(total, total[at] + capacity, "right")) - 1
        ends.append(at)
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every group, for ordered group sizes, with the smallest possible largest shard.

    Binary search finds the smallest capacity that ``shards`` greedy runs can hold.
    Within it, every run stops at the cut nearest to the mean of what is left, as
    long as the rest still fits, so that no last shard is left short.
    """
    total = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    low, high = max(int(sizes.max(initial=0)), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        if len(shards_needed(total, middle, shards)) <= shards:
            high = middle
        else:
            low = middle + 1
    # last[k]: the earliest start from which k runs of this capacity reach the end
    last = [len(sizes)]
    for _ in range(shards):
        last.append(int(np.searchsorted(total, total[last[-1]] - low, "left")))
    shard, at = np.zeros(len(sizes), np.int64), 0
    for k in range(shards):
        left = shards - k
        goal = total[at] + (total[-1] - total[at]) / left
        end = int(np.searchsorted(total, goal, "left"))
        if end > at and goal - total[end - 1] < total[min(end, len(sizes))] - goal:
            end -= 1
        most = int(np.searchsorted(total, total[at] + low, "right")) - 1
        end = min(max(end, last[left - 1]), most) if left > 1 else len(sizes)
        shard[at:end] = k
        at = end
    return shard


def plan_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every group. Groups above the mean stand first in the order, largest first.

    Each of those fills a shard of its own, and the rest is cut evenly among the
    shards that remain.
    """
    out, order, first = np.zeros(len(sizes), np.int64), np.argsort(-sizes, kind="stable"), 0
    left = int(sizes.sum())
    while first < min(len(sizes), shards - 1) and sizes[order[first]] * (shards - first) > left:
        out[order[first]] = first
        left -= int(sizes[order[first]])
        first += 1
    rest = np.sort(order[first:])
    out[rest] = first + minimax_cuts(sizes[rest], shards - first)
    return out


def shard_by_bytes(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes, equal texts together.

    A document's size is its text's UTF-8 length (0 if null) plus ``overhead``.
    Returns doc_id, size, text_crc32, shard and slot, the row's place in its shard,
    without gaps from 0. Repeated rows each get a slot. An empty table gives no rows;
    with fewer groups than shards some shards stay empty. Other columns are ignored.

    A cell is numbered in parts, by a hash of the id, so that many copies of one text
    do not meet in one task.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.save(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell")), "rows")
    cells = (rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
             .orderBy("cell").toPandas())
    if cells.empty:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    cells["shard"] = plan_shards(cells["size"].to_numpy(np.int64), shards)
    cells["parts"] = np.ceil(cells["n"] * CELLS / max(cells["n"].sum(), CELLS)).astype(int)
    spark = docs.sparkSession
    layout = spark.createDataFrame(pd.DataFrame(cells[["cell", "shard", "parts"]]), "cell int, shard int, parts int")
    placed = (rows.join(F.broadcast(layout), "cell")
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
    counts = placed.groupBy("shard", "cell", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("cell", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(own) - 1)
            .join(starts, ["cell", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
