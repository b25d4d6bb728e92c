"""Nearest-neighbour imputation of a numeric matrix, with the neighbours found by an index.

A missing cell (row i, column c) gets the mean of column c over the ``k``
nearest rows that have c. Distance between two rows uses the features both
have: ``sqrt(d / m * sum((x - y)^2))`` over those ``m`` of the ``d``
features, on unscaled values. Donors that share no feature with the row are
not comparable; when no comparable donor has c, the cell gets the column
mean. Ties in distance go to the smaller donor key. Observed cells are never
changed.

The index has about as many cells as the square root of the number of donors. Every donor
lies in the cell whose centre, a row of the table, is nearest. A row with a gap is compared with the donors of
its nearest cells: eight of them, or as many as hold ``SEARCHED`` rows on average. Up to that many donors the
result is exact; beyond, a true neighbour in a farther cell can be missed. The compared
pairs grow with the rows times their square root. Cells with very many rows are split, so
no task holds more than ``BLOCK_ROWS`` donors and ``LOT_ROWS`` rows with gaps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalars import sql_name
from ..session import reliable_checkpoint, ship_package

SEARCHED = 4096
BLOCK_ROWS = 4096
LOT_ROWS = 1 << 15

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("_key", T.LongType()),
    T.StructField("_col", T.IntegerType()),
    T.StructField("_dist", T.DoubleType()),
    T.StructField("_donor", T.LongType()),
    T.StructField("_value", T.DoubleType()),
])


def block_candidates(recipients: pd.DataFrame, donors: pd.DataFrame, k: int,
                     n_features: int) -> pd.DataFrame:
    """Local top-``k`` donors per missing cell for one recipient block and one donor block."""
    empty = pd.DataFrame({f.name: pd.Series(dtype=t) for f, t in zip(
        CANDIDATE_SCHEMA.fields, ["int64", "int32", "float64", "int64", "float64"])})
    if recipients.empty or donors.empty:
        return empty
    fcols = [f"f{j}" for j in range(n_features)]
    # Donors sorted by key: a stable sort by distance then breaks ties by key.
    donors = donors.sort_values("_key", kind="stable")
    xr = recipients[fcols].to_numpy(dtype=np.float64)
    xd = donors[fcols].to_numpy(dtype=np.float64)
    rkey = recipients["_key"].to_numpy(dtype=np.int64)
    dkey = donors["_key"].to_numpy(dtype=np.int64)
    mr, md = ~np.isnan(xr), ~np.isnan(xd)
    zr, zd = np.where(mr, xr, 0.0), np.where(md, xd, 0.0)
    # Squared distance over features present in both rows, and their number.
    sq = (zr * zr) @ md.T + mr @ (zd * zd).T - 2.0 * (zr @ zd.T)
    sq = np.maximum(sq, 0.0)
    common = mr.astype(np.float64) @ md.T.astype(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        dist = np.sqrt(n_features / common * sq)
    dist[common == 0] = np.inf
    # A row never donates to itself.
    dist[rkey[:, None] == dkey[None, :]] = np.inf

    parts = []
    for c in range(n_features):
        need = np.nonzero(~mr[:, c])[0]
        have = np.nonzero(md[:, c])[0]
        if need.size == 0 or have.size == 0:
            continue
        sub = dist[np.ix_(need, have)]
        take = min(k, have.size)
        idx = np.argsort(sub, axis=1, kind="stable")[:, :take]
        dsel = np.take_along_axis(sub, idx, axis=1)
        ok = np.isfinite(dsel).ravel()
        if not ok.any():
            continue
        donor_pos = have[idx.ravel()][ok]
        parts.append(pd.DataFrame({
            "_key": np.repeat(rkey[need], take)[ok],
            "_col": np.full(int(ok.sum()), c, dtype=np.int32),
            "_dist": dsel.ravel()[ok],
            "_donor": dkey[donor_pos],
            "_value": xd[donor_pos, c],
        }))
    if not parts:
        return empty
    return pd.concat(parts, ignore_index=True)


def nearest_cells(values: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of each row, over the features that the row has, nearest first."""
    known = ~np.isnan(values)
    filled = np.where(known, values, 0.0)
    apart = known @ (centres * centres).T - 2.0 * (filled @ centres.T)
    if count < len(centres):
        near = np.argpartition(apart, count - 1, axis=1)[:, :count]
        return np.take_along_axis(near, np.take_along_axis(apart, near, 1).argsort(1, kind="stable"), 1)
    return apart.argsort(1, kind="stable")


def knn_impute(df: DataFrame, key: str, features: Sequence[str], k: int = 5, donors: DataFrame | None = None,
               searched: int = SEARCHED) -> DataFrame:
    """Fill the nulls of ``features`` in ``df`` (rows keyed by the unique long ``key``).

    Returns ``df`` with the same rows and columns, gaps filled. ``donors`` has the rows to
    learn from, with the same columns; by default they are those of ``df``.
    """
    feats = list(features)
    nf = len(feats)

    # Wide projections and aggregates are written as SQL text: one parsed
    # expression per column.
    def renamed(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(f"CAST({sql_name(key)} AS BIGINT) AS _key",
                               *[f"CAST({sql_name(c)} AS DOUBLE) AS f{j}" for j, c in enumerate(feats)])

    givers = renamed(df if donors is None else donors)
    stats = givers.agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"avg(f{j}) AS m{j}") for j in range(nf)]).first()
    means = [stats[f"m{j}"] for j in range(nf)]
    if nf == 0:
        return df

    ship_package(df.sparkSession)
    cells = max(1, math.isqrt(stats["n"]))
    chosen = givers.orderBy(F.xxhash64("_key"), "_key").limit(cells).drop("_key").toPandas().to_numpy(np.float64)
    centres = np.where(np.isnan(chosen), np.array([0.0 if m is None else m for m in means]), chosen) if len(chosen) else np.zeros((1, nf))
    probes = min(len(centres), max(8, math.ceil(searched * len(centres) / max(stats["n"], 1))))

    def placed(rows: DataFrame, count: int, gaps_only: bool) -> DataFrame:
        """Rows with their nearest ``count`` cells. (A filter on all columns would slow the planning of renamed ones.)"""
        def place(batches):
            for pdf in batches:
                if gaps_only:
                    pdf = pdf[pdf.isna().any(axis=1)]
                near = nearest_cells(pdf.drop(columns="_key").to_numpy(np.float64), centres, count)
                yield pdf.assign(_cells=pd.Series(list(near.astype(np.int32)), index=pdf.index, dtype=object))  # also without rows
        return rows.mapInPandas(place, T.StructType([*rows.schema.fields, T.StructField("_cells", T.ArrayType(T.IntegerType()))]))

    def in_cells(rows: DataFrame, count: int, gaps_only: bool = False) -> DataFrame:
        # Written, since the cells are counted first and the rows are compared after that.
        return reliable_checkpoint(placed(rows, count, gaps_only)).withColumn("_cell", F.explode("_cells")).drop("_cells")

    with ThreadPoolExecutor(max_workers=2) as pool:  # neither side needs the other
        r, d = pool.map(lambda side: in_cells(*side), [(renamed(df), probes, True), (givers, 1)])
    if r.isEmpty():
        return df
    # One row for each cell, of which there are about as many as the square root of the donors.
    sizes = (d.groupBy("_cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_parts"))
             .join(r.groupBy("_cell").agg(F.ceil(F.count("*") / LOT_ROWS).cast("int").alias("_lots")), "_cell"))
    sizes = df.sparkSession.createDataFrame(sizes.toArrow())

    def split(rows: DataFrame, own: str, all_of: str) -> DataFrame:
        """Rows in one of their cell's ``own`` shares, once for each of the other side's shares."""
        return (rows.join(F.broadcast(sizes), "_cell").withColumn(f"{own}_at", F.pmod(F.xxhash64("_key"), F.col(own)).cast("int"))
                .withColumn(f"{all_of}_at", F.explode(F.sequence(F.lit(0), F.col(all_of) - 1))).drop("_parts", "_lots"))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [block_candidates(left[at:at + 1024], right, k, nf) for at in range(0, max(len(left), 1), 1024)]
        return pd.concat([f for f in found if len(f)] or found[:1], ignore_index=True)

    unit = ["_cell", "_parts_at", "_lots_at"]
    cands = (split(r, "_lots", "_parts").groupBy(*unit).cogroup(split(d, "_parts", "_lots").groupBy(*unit))
             .applyInPandas(pair, CANDIDATE_SCHEMA))
    w = Window.partitionBy("_key", "_col").orderBy("_dist", "_donor")
    best = (cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .groupBy("_key", "_col").agg(F.avg("_value").alias("_imp")))
    wide = best.groupBy("_key").agg(
        *[F.expr(f"max(CASE WHEN _col = {j} THEN _imp END) AS i{j}") for j in range(nf)])

    filled = df.join(wide.withColumnRenamed("_key", "_ikey"),
                     F.col(key).cast("long") == F.col("_ikey"), "left")
    out = []
    for c in df.columns:
        q = sql_name(c)
        if c in feats:
            j = feats.index(c)
            mean = "CAST(NULL AS DOUBLE)" if means[j] is None else \
                "(" + repr(float(means[j])).replace("e", "E") + "D)"
            out.append(f"coalesce(CAST({q} AS DOUBLE), i{j}, {mean}) AS {q}")
        else:
            out.append(q)
    return filled.selectExpr(*out)
