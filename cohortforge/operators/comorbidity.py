"""Comorbidity flags from ICD-9 and ICD-10 prefixes and a weighted index.

The index is Charlson-style with nine conditions and no age term; mild and
severe liver disease both add. Codes match as stored (case-sensitive,
untrimmed) from any admission, and the ICD version is not checked.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import starts_with_any

FLAG_COLUMNS = list(presets.COMORBIDITY_PREFIXES)


def weighted_index(weights: "OrderedDict[str, int]" = presets.COMORBIDITY_WEIGHTS) -> Column:
    """Sum of flag times weight over the flag columns."""
    total = F.lit(0)
    for flag, w in weights.items():
        total = total + F.col(flag) * F.lit(w)
    return total.cast("int")


def person_flags(diagnoses: DataFrame,
                 prefixes: "OrderedDict[str, list[str]]" = presets.COMORBIDITY_PREFIXES) -> DataFrame:
    """Per person with any diagnosis row: one 0/1 column per flag (a partial aggregate)."""
    aggs = [F.max(F.when(starts_with_any("icd_code", ps), F.lit(1)).otherwise(F.lit(0)))
            .cast("int").alias(flag) for flag, ps in prefixes.items()]
    return (diagnoses.where(F.col("subject_id").isNotNull())
            .groupBy("subject_id").agg(*aggs))


def comorbidity_index(people: DataFrame, diagnoses: DataFrame,
                      prefixes: "OrderedDict[str, list[str]]" = presets.COMORBIDITY_PREFIXES,
                      weights: "OrderedDict[str, int]" = presets.COMORBIDITY_WEIGHTS) -> DataFrame:
    """One row per distinct ``subject_id`` of ``people``: flags and ``charlson_index``.

    A person without diagnoses gets all zeros. Diagnoses are reduced per
    person before the join, so the join sees one row per person.
    """
    keys = people.select("subject_id").where(F.col("subject_id").isNotNull()).distinct()
    flags = person_flags(diagnoses, prefixes)
    joined = keys.join(flags, "subject_id", "left")
    out = joined.select("subject_id", *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f)
                                        for f in prefixes])
    return out.withColumn("charlson_index", weighted_index(weights))


def comorbidity_prevalence(index: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Per flag: people with the flag and their share of all people in ``index``."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(F.col(f)).alias(f) for f in flags]
    totals = index.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}`" for f in flags)
    long = totals.selectExpr("_n", f"stack({len(flags)}, {stack}) as (flag, n_people)")
    return long.select(
        "flag", F.coalesce(F.col("n_people"), F.lit(0)).cast("long").alias("n_people"),
        F.try_divide(F.col("n_people").cast("double"), F.col("_n").cast("double")).alias("share"))
