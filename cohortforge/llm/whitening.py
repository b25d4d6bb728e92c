"""Whiten vectors: rotate and scale them so that their components are uncorrelated with variance 1.

The vectors are the rows of a distributed block matrix. Its transpose times itself is the
scatter matrix, whose eigenvectors are found on the calling machine, since it has only a row for each
dimension. The same blocks times the whitening matrix give the whitened vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.common import Scratch

BLOCK_ROWS = 1024
BLOCK_COLUMNS = 1024
BLOCKS_A_TASK = 32
NOTHING = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``index`` and the array ``vector`` as a matrix of blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)


def _rows(blocks: BlockMatrix) -> DataFrame:
    """``index`` and the array ``vector`` of each row of a matrix of blocks."""
    found = callMLlibFunc("getIndexedRows", blocks.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(found, "vector").select("index", vector_to_array("vector").alias("vector"))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    All products belong to the few blocks of the result. Split along the rows, they are
    summed in as many tasks as the rows need; Python's ``multiply`` doesn't offer the split.
    """
    parts = max(1, -(-blocks.numRows() // (BLOCK_ROWS * BLOCKS_A_TASK)))
    turned = blocks.transpose()
    product = turned._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, turned.rowsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """The first ``most`` whitened components of every vector.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Null and empty
    vectors, vectors that hold nulls and those shorter than the longest are left out; repeated rows
    count each time. Returns a row for each vector and component, numbered from 1 by
    falling variance:

    * ``n``, the number of vectors, and ``deviation``, the exact sum over all dimensions
      of (n * x - S) squared, where S is the dimension's sum,
    * ``whitened``, the vector less the mean, along the component, over its standard deviation,
    * ``explained``, the component's share of the whole variance, and
    * ``identity_error``, the largest difference between the whitened components'
      covariance and the identity matrix.

    Components without variance are left out, so vectors that are all equal, like an empty
    table, give no rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select(
        "vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], NOTHING)
    # The rows' places in the tasks that write them, counted on from part to part, number them without gaps.
    rows = scratch.save(whole.where(F.size("vector") == width).select("*", F.monotonically_increasing_id().alias("place")), "vectors")
    part = F.shiftright("place", 33).cast("int")
    sums = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), *[F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)])
    parts = sums.orderBy("part").toPandas()
    n = int(parts["rows"].sum())
    total = [int(parts[f"s{i}"].sum()) for i in range(width)]
    before = spark.createDataFrame(list(zip(parts["part"].tolist(), (parts["rows"].cumsum() - parts["rows"]).tolist(), strict=True)),
                                   "part int, before long")
    apart = F.zip_with("vector", F.array(*[F.lit(s) for s in total]), lambda x, s: x * F.lit(n) - s)
    squares = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"),
                          lambda t, x: (t + (x.cast("decimal(19,0)") * x.cast("decimal(19,0)"))).cast("decimal(38,0)"))
    centred = scratch.save(
        rows.withColumn("part", part).join(F.broadcast(before), "part")
        .select("vec_id", (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("index"), apart.alias("apart"))
        .select("vec_id", "index", squares.alias("deviation"), F.transform("apart", lambda x: x / F.lit(float(n))).alias("vector")),
        "centred")

    blocks = _blocks(centred, n, width)
    values, axes = np.linalg.eigh(_scatter(blocks) / n)
    values, axes = values[::-1], axes[:, ::-1]
    count = int(np.sum(values[:most] > max(values[0], 0) * width * np.finfo(float).eps))
    if not count:
        return spark.createDataFrame([], NOTHING)
    scaled = axes[:, :count] / np.sqrt(values[:count])
    pieces = [((i // BLOCK_COLUMNS, 0), Matrices.dense(*scaled[i:i + BLOCK_COLUMNS].shape, scaled[i:i + BLOCK_COLUMNS].ravel("F")))
              for i in range(0, width, BLOCK_COLUMNS)]
    matrix = BlockMatrix(spark.sparkContext.parallelize(pieces), BLOCK_COLUMNS, BLOCK_COLUMNS, width, count)
    whitened = scratch.save(_rows(blocks.multiply(matrix)), "whitened")
    error = float(np.abs(_scatter(_blocks(whitened, n, count)) / n - np.eye(count)).max())
    share = F.array(*[F.lit(float(v)) for v in values[:count] / values.sum()])
    return (centred.select("vec_id", "index", "deviation").join(whitened, "index")
            .select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
