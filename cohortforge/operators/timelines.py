"""Measurements in event time: hour by hour, gaps carried forward."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets


def hourly_timeline(stays: DataFrame, chartevents: DataFrame,
                    items: OrderedDict[str, list[int]] = presets.VITAL_ITEMS) -> DataFrame:
    """One row per stay and hour with a measurement: each concept's mean, or its value of the latest hour before.

    ``stays`` has stay_id, intime and outtime; a stay without intime is left out, one without outtime has no end.
    Measurements outside the stay don't count. Only hours pass through the window, so a stay with
    very many measurements is reduced before it is put in order.
    """
    ids = [i for own in items.values() for i in own]
    within = (F.col("charttime") >= F.col("intime")) & (F.col("outtime").isNull() | (F.col("charttime") <= F.col("outtime")))
    rows = (chartevents.where(F.col("itemid").isin(ids) & F.col("valuenum").isNotNull())
            .join(stays.select("stay_id", "intime", "outtime").where("intime IS NOT NULL"), "stay_id").where(within))
    means = [F.avg(F.when(F.col("itemid").isin(own), F.col("valuenum"))).alias(concept) for concept, own in items.items()]
    hours = rows.groupBy("stay_id", F.timestamp_diff("HOUR", F.col("intime"), F.col("charttime")).cast("int").alias("hour")).agg(*means)
    before = Window.partitionBy("stay_id").orderBy("hour")
    return hours.select("stay_id", "hour", *[F.last(concept, ignorenulls=True).over(before).alias(concept) for concept in items])
