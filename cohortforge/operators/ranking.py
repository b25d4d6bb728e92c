"""Exact running totals over a sorted key without a single-task window.

A window ordered over a whole table (or over one label) runs in one task.
Here the key is first cut into value-range buckets from approximate
quantiles per partition group; each bucket's totals give the offset of the
buckets before it, and the exact running sum is then a window inside each
bucket plus that offset. Every step is a plain aggregate, join or bucketed
window; only the bounds are computed before the plan runs. Callers reduce their rows to unique keys first
(for example one row per distinct score with its counts), so a hot value
cannot overload a bucket. Groups of few rows need no buckets: each fits a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.scalars import sql_name

FEW_ROWS = 1 << 17  # of a group, which one task sorts with ease


def default_buckets(spark: SparkSession) -> int:
    """Twice the shuffle partitions, at least 4."""
    return max(4, 2 * int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(df: DataFrame, order: str, sums: Sequence[str],
                   partition: Sequence[str] = (), tiebreak: Sequence[str] = (),
                   descending: bool = False, buckets: int | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><s>``: the sum of ``s`` over the rows up to this one.

    Rows are ordered by ``order`` (then ``tiebreak``) within each
    ``partition`` group, ascending unless ``descending``; the sum includes
    the row itself. ``order`` must be numeric and non-null. ``partition``
    must have few groups (labels, feature names): one row of bucket bounds per
    group is computed first and kept, so that repeated tasks cut the same buckets.
    While no group has more than ``FEW_ROWS`` rows, each is one bucket, unless ``buckets`` are asked for.
    """
    spark = df.sparkSession
    nb = buckets or default_buckets(spark)
    part = list(partition)
    key = F.col(order).cast("double")
    base = df.withColumn("_rt_key", -key if descending else key)

    probs = [i / nb for i in range(1, nb)]
    bounds = base.groupBy(*part).agg(
        F.percentile_approx("_rt_key", probs, 1000).alias("_rt_bounds"), F.count("*").alias("_rt_rows"))
    found = bounds.collect()
    if buckets is None and all(r["_rt_rows"] <= FEW_ROWS for r in found):
        group = Window.partitionBy(*(part or [F.lit(0)])).orderBy("_rt_key", *tiebreak).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        known = base.where(" AND ".join(f"{sql_name(c)} IS NOT NULL" for c in part)) if part else base
        return known.select(*part, *[c for c in df.columns if c not in part], *[F.sum(s).over(group).alias(f"{prefix}{s}") for s in sums])
    bounds = spark.createDataFrame(found, bounds.schema).drop("_rt_rows")
    bucket = F.size(F.filter(F.col("_rt_bounds"), lambda b: b < F.col("_rt_key")))
    tagged = base.join(F.broadcast(bounds), part or F.lit(True)).withColumn("_rt_bucket", bucket).drop("_rt_bounds")

    totals = tagged.groupBy(*part, "_rt_bucket").agg(
        *[F.sum(s).alias(f"_rt_tot_{s}") for s in sums])
    before = (Window.partitionBy(*part) if part else Window).orderBy("_rt_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, "_rt_bucket",
        *[F.coalesce(F.sum(f"_rt_tot_{s}").over(before), F.lit(0)).alias(f"_rt_off_{s}")
          for s in sums])

    inside = Window.partitionBy(*part, "_rt_bucket").orderBy(
        "_rt_key", *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), part + ["_rt_bucket"], "inner")
    for s in sums:
        out = out.withColumn(f"{prefix}{s}", F.sum(s).over(inside) + F.col(f"_rt_off_{s}"))
    return out.drop("_rt_key", "_rt_bucket", *[f"_rt_off_{s}" for s in sums])
