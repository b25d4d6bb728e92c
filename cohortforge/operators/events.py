"""Long event tables reduced to one row per key.

Each summary is one grouped aggregate of conditional ``min``/``max``/``avg``
expressions over the rows of the listed items: one scan with the item filter
pushed into the Parquet reader, a map-side partial aggregate, and one shuffle
of partial rows. A hot key (one stay can hold a tenth of all bedside rows)
therefore ships one partial row per map task, not its raw events.

Summaries are computed for every key and then restricted to the cohort by a
join on the already-reduced rows, so the join never sees raw events. All
rows count, repeats included, over all time (no time window, despite the
``24h`` in the urine column name); outliers are kept; ``temp`` pools the
Fahrenheit and Celsius items without conversion.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets


def _ids(items: "OrderedDict[str, list[int]]") -> list[int]:
    return [i for ids in items.values() for i in ids]


def concept_aggregates(items: "OrderedDict[str, list[int]]", value: str = "valuenum") -> list[Column]:
    """``<concept>_min/_max/_mean`` of the non-null values of each concept's items.

    Each aggregate is written as SQL text, which builds a wide summary with
    one call per column.
    """
    aggs = []
    for concept, ids in items.items():
        v = f"CASE WHEN itemid IN ({', '.join(str(int(i)) for i in ids)}) THEN `{value}` END"
        aggs += [F.expr(f"min({v}) AS `{concept}_min`"), F.expr(f"max({v}) AS `{concept}_max`"),
                 F.expr(f"avg({v}) AS `{concept}_mean`")]
    return aggs


def concept_summary(events: DataFrame, key: str, items: "OrderedDict[str, list[int]]",
                    value: str = "valuenum") -> DataFrame:
    """One row per ``key`` with at least one row of a listed item (value null or not)."""
    return (events.where(F.col("itemid").isin(_ids(items)) & F.col(key).isNotNull())
            .groupBy(key).agg(*concept_aggregates(items, value)))


def restrict(summary: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep the summary rows whose ``key`` occurs in ``keys`` (a semi-join)."""
    return summary.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def vitals_summary(chartevents: DataFrame,
                   items: "OrderedDict[str, list[int]]" = presets.VITAL_ITEMS) -> DataFrame:
    """Per ICU stay with vital rows: min, max and mean of each vital concept."""
    return concept_summary(chartevents, "stay_id", items)


def labs_summary(labevents: DataFrame, key: str = "subject_id",
                 items: "OrderedDict[str, list[int]]" = presets.LAB_ITEMS) -> DataFrame:
    """Per ``key`` (person, or admission with ``key='hadm_id'``): lab concept summaries.

    By person, every lab row counts, from any admission and outpatient draws
    with no admission; by admission, rows without ``hadm_id`` never count.
    """
    return concept_summary(labevents, key, items)


def urine_output(outputevents: DataFrame, items: list[int] = presets.URINE_ITEMS) -> DataFrame:
    """Per stay with a urine row: total of non-null values; only nulls gives 0.

    The column keeps its study name ``urine_output_24h`` although the total has
    no time limit.
    """
    return (outputevents.where(F.col("itemid").isin(items) & F.col("stay_id").isNotNull())
            .groupBy("stay_id")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("urine_output_24h")))


def gcs_minimum(chartevents: DataFrame, items: list[int] = presets.GCS_ITEMS) -> DataFrame:
    """Per stay with a coma-scale row: lowest non-null value (null if all are null).

    Item 220739 is one component of the scale; the minimum of it is reported
    as ``gcs_min``, not a total score.
    """
    return (chartevents.where(F.col("itemid").isin(items) & F.col("stay_id").isNotNull())
            .groupBy("stay_id").agg(F.min("valuenum").alias("gcs_min")))


def chart_features(chartevents: DataFrame,
                   vitals: "OrderedDict[str, list[int]]" = presets.VITAL_ITEMS,
                   gcs_items: list[int] = presets.GCS_ITEMS) -> DataFrame:
    """Vital summaries and ``gcs_min`` from a single chartevents scan and shuffle."""
    gcs = F.min(F.when(F.col("itemid").isin(gcs_items), F.col("valuenum"))).alias("gcs_min")
    return (chartevents.where(F.col("itemid").isin(_ids(vitals) + list(gcs_items))
                              & F.col("stay_id").isNotNull())
            .groupBy("stay_id").agg(*concept_aggregates(vitals), gcs))


def ventilated_stays(procedureevents: DataFrame,
                     items: list[int] = presets.VENTILATION_ITEMS) -> DataFrame:
    """Distinct stays with at least one listed ventilation procedure."""
    return (procedureevents.where(F.col("itemid").isin(items) & F.col("stay_id").isNotNull())
            .select("stay_id").distinct())


def ventilation_flag(cohort: DataFrame, procedureevents: DataFrame,
                     items: list[int] = presets.VENTILATION_ITEMS) -> DataFrame:
    """Every cohort stay with ``mechanical_ventilation`` 1 or 0; repeats never add rows."""
    vented = ventilated_stays(procedureevents, items).withColumn("_vent", F.lit(1))
    return (cohort.select("stay_id").join(vented, "stay_id", "left")
            .select("stay_id", F.coalesce("_vent", F.lit(0)).cast("int").alias("mechanical_ventilation")))
