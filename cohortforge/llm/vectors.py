"""Exact top-k inner products by a pivot-distance index and triangle-inequality bounds.

Inner products become distances when every row gets one more component that gives all
rows the same length. Rows are keyed by their nearest pivot and ranked by their distance
from it; a run of that order is a block (an annulus around the pivot), stored as one
table row. No row of a block is nearer to a query than the gap between the query's
distance from the pivot and the annulus. A sample of the rows gives every query a k-th
score that the answer can't fall below; the query then goes outwards from its own
annulus and stops at the gap beyond which no row can reach that score. In clustered
vectors that leaves few blocks; where all rows are about equally far apart, as with
random directions, it leaves them all and the search compares every pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortforge.llm.common import Scratch
from cohortforge.session import ship_package

BLOCK_ROWS = 2048
MOST_BLOCKS = 1 << 16
LOWEST = -(1 << 62)


def _products(own: np.ndarray, rows: np.ndarray, ids: np.ndarray, row_ids: np.ndarray, reach: float) -> np.ndarray:
    """Exact inner products of whole-number vectors, LOWEST where both have one id.

    Below 2**53 sums of 64-bit floats are exact, and much faster than whole numbers.
    """
    kind = np.float64 if reach < 2**53 else np.int64
    score = own.astype(kind) @ rows.astype(kind).T
    score[ids[:, None] == row_ids] = LOWEST
    return score


@dataclass
class PivotIndex:
    """What tasks need to know of the indexed rows to bound a query's search."""

    n: int
    block_rows: int
    width: int
    kind: type
    reach: float
    centres: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray

    def matrix(self, values: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(values), self.kind).reshape(-1, self.width)


def build_index(vectors: DataFrame, is_query: Column, pivots: int, sample_rows: int, block_rows: int = BLOCK_ROWS
                ) -> tuple[PivotIndex, DataFrame, DataFrame] | None:
    """The index, its blocks of rows (each an annulus around a pivot) and the queries; None for an empty table.

    ``vectors`` is as in ``top_k``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "vectors")
    rows = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select(
        "vec_id", F.col("vector").cast("array<long>").alias("vector"), is_query.alias("query"))
    sizes = rows.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("n"),
                     F.max(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)).alias("reach")).first()
    if not sizes["n"]:
        return None
    width, reach = sizes["width"], float(sizes["reach"])
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    kind = np.int32 if reach < 2**62 else np.int64
    block_rows = max(block_rows, sizes["n"] // MOST_BLOCKS)
    share = min(1.0, sample_rows / sizes["n"])
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vec_id", "vector").toPandas()
    sample = np.array(drawn["vector"].tolist(), kind).reshape(-1, width)
    centres = sample[:: max(1, len(sample) // pivots)][:pivots].astype(float)
    centres = np.concatenate([centres, np.sqrt(np.maximum(reach - (centres**2).sum(1, keepdims=True), 0))], axis=1)

    def keyed(batches):
        for batch in batches:
            plain = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)
            squares = (plain.astype(float) ** 2).sum(1)
            lifted = np.concatenate([plain, np.sqrt(np.maximum(reach - squares, 0))[:, None]], axis=1)
            apart = np.sqrt(np.maximum(reach + (centres**2).sum(1) - 2 * lifted @ centres.T, 0))
            pivot = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("query"), pa.array(pivot.astype(np.int32)),
                 pa.array(apart[np.arange(len(pivot)), pivot]), pa.array([v.tobytes() for v in plain], pa.binary())],
                ["vec_id", "query", "pivot", "distance", "vector"])

    index = scratch.save(rows.mapInArrow(
        keyed, "vec_id long, query boolean, pivot int, distance double, vector binary"), "index")
    # Bounded edges cut every pivot's distances into runs of about block_rows rows.
    counts = index.groupBy("pivot").count()
    runs = {r["pivot"]: max(1, -(-r["count"] // block_rows)) for r in counts.collect()}
    steps = max(runs.values())
    edges = {r["pivot"]: sorted(set(r["edges"])) for r in index.groupBy("pivot").agg(
        F.percentile_approx("distance", [i / steps for i in range(steps)], 10000).alias("edges")).collect()}
    kept = {p: e[:: max(1, len(e) // runs[p])] for p, e in edges.items()}
    edge_rows = spark.createDataFrame(pd.DataFrame({"pivot": list(kept), "edges": list(kept.values())}),
                                      "pivot int, edges array<double>")
    ring = F.size(F.filter("edges", lambda e: e <= F.col("distance")))
    # Rows that tie in distance can crowd one ring; parts by id keep its blocks small.
    ringed = index.join(F.broadcast(edge_rows), "pivot").withColumn("ring", ring)
    crowd = ringed.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / (2 * block_rows)).alias("parts"))
    blocks = scratch.save(
        ringed.join(F.broadcast(crowd), ["pivot", "ring"])
        .groupBy("pivot", "ring", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"))
        .agg(F.min("distance").alias("near"), F.max("distance").alias("far"),
             F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .withColumn("block", F.xxhash64("pivot", "ring", "part")), "blocks")
    known = PivotIndex(sizes["n"], block_rows, width, kind, reach, centres, sample, drawn["vec_id"].to_numpy())
    return known, blocks, index.where("query").select("vec_id", "vector")


def blocks_to_search(index: PivotIndex, blocks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """block, query_id and vector for every block that may hold one of a query's ``k`` best rows."""
    def gaps(own: np.ndarray, table: pd.DataFrame) -> np.ndarray:
        """Least distance of every query from every block, by the triangle inequality."""
        lifted = np.concatenate([own, np.zeros((len(own), 1))], axis=1)
        apart = np.sqrt(np.maximum((lifted**2).sum(1)[:, None] + (index.centres**2).sum(1) - 2 * lifted @ index.centres.T, 0))
        to_pivot = apart[:, table["pivot"].to_numpy()]
        return np.maximum(np.maximum(table["near"].to_numpy() - to_pivot, to_pivot - table["far"].to_numpy()), 0)

    def assign(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table = pd.DataFrame(row["annuli"])
                ids = np.array([q["vec_id"] for q in row["queries"]])
                vectors = [q["vector"] for q in row["queries"]]
                own = index.matrix(vectors)
                least = np.full(len(own), float(LOWEST))
                if len(index.sample) >= k:
                    least = np.partition(_products(own, index.sample, ids, index.sample_ids, index.reach), -k, axis=1)[:, -k].astype(float)
                own = own.astype(float)
                most = ((own**2).sum(1)[:, None] + index.reach - gaps(own, table) ** 2) / 2
                # The margin covers the rounding of distances.
                query, block = np.nonzero(most + 1e-6 * index.reach + 1 >= least[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table["block"].to_numpy()[block]), pa.array(ids[query]),
                     pa.array([vectors[i] for i in query], pa.binary())], ["block", "query_id", "vector"])

    # The list of annuli has a few times MOST_BLOCKS entries at most; it goes to every block of queries.
    groups = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, index.n // (index.block_rows * 16)))).alias("group")
    query_blocks = queries.groupBy(groups).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    annuli = blocks.groupBy().agg(F.collect_list(F.struct("block", "pivot", "near", "far")).alias("annuli"))
    return query_blocks.join(F.broadcast(annuli)).mapInArrow(assign, "block long, query_id long, vector binary")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 64, sample_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` has a whole-number ``vec_id`` and ``vector``, an array of whole numbers whose
    products stay below 2**62 in size; a shorter vector counts as if zeros followed. Returns
    query_id, rank from 1, vec_id and score, ties to the smaller vec_id; fewer than k if there
    are fewer rows. Rows with the query's own id are no candidates. Null vectors, and vectors
    holding nulls, are left out. Pivots and first bounds come from a bounded sample; every row
    is indexed. An empty table gives no rows.
    """
    built = build_index(vectors, is_query, pivots, sample_rows)
    if built is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index, blocks, queries = built
    matrix, reach = index.matrix, index.reach

    def searched(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array([r["vec_id"] for r in row["rows"]])
                order = np.argsort(ids)
                ids = ids[order]
                held = matrix([r["vector"] for r in row["rows"]])[order]
                wanted = np.array([q["query_id"] for q in row["queries"]])
                own = matrix([q["vector"] for q in row["queries"]])
                for at in range(0, len(own), 512):
                    score = _products(own[at:at + 512], held, wanted[at:at + 512], ids, reach)
                    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    query = np.repeat(np.arange(len(score)), best.shape[1])
                    value = score[query, best.ravel()]
                    real = value > LOWEST
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(wanted[at + query[real]]), pa.array(ids[best.ravel()[real]]),
                         pa.array(value[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    lots = blocks_to_search(index, blocks, queries, k).withColumn(
        "lot", F.pmod(F.xxhash64("query_id"), F.lit(max(1, index.n // (index.block_rows * 32)))))
    lots = lots.groupBy("block", "lot").agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
    found = blocks.select("block", "rows").join(lots, "block").select("rows", "queries").mapInArrow(
        searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
