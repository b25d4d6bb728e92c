"""Rules that clinical tables must keep: references that joins rely on, and times in order.

Each table is read once. Its failing rows are written once for each broken rule and then counted
there, so the input is joined one time, however many rules it has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IN_PERSON = ("admissions", "icustays", "diagnoses_icd", "chartevents", "labevents", "outputevents", "procedureevents")
IN_ADMISSION = IN_PERSON[1:]
IN_STAY = ("chartevents", "outputevents", "procedureevents")
INSIDE = ("chartevents", "outputevents")
ORDER = {"admissions": ("admittime", ("dischtime", "deathtime")), "icustays": ("intime", ("outtime",)),
         "procedureevents": ("starttime", ("endtime",))}


def rules_of(table: str) -> list[str]:
    having = {"person": IN_PERSON, "admission": IN_ADMISSION, "stay": IN_STAY, "order": ORDER, "inside": INSIDE}
    return [rule for rule, tables in having.items() if table in tables]


def broken_rules(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """The table's failing rows, each once for every rule that it breaks, named in ``rule``.

    ``person``, ``admission`` and ``stay``: the row's keys are in patients, admissions and icustays; a null
    hadm_id passes the second. ``order``: no end is before its start. ``inside``: charttime lies
    within the stay with that stay_id, if there is one. Comparisons with a null time pass.
    """
    df, checks = tables[table], {}

    def known(source: str, *keys: str) -> Column:
        nonlocal df
        mark = f"_in_{source}"
        listed = tables[source].select(*[F.col(k).alias(f"{mark}_{k}") for k in keys]).distinct().withColumn(mark, F.lit(True))
        df = df.join(listed, [F.col(k) == F.col(f"{mark}_{k}") for k in keys], "left").drop(*[f"{mark}_{k}" for k in keys])
        return F.col(mark).isNotNull()

    columns = df.columns
    if table in IN_PERSON:
        checks["person"] = known("patients", "subject_id")
    if table in IN_ADMISSION:
        checks["admission"] = F.col("hadm_id").isNull() | known("admissions", "subject_id", "hadm_id")
    if table in IN_STAY:
        checks["stay"] = known("icustays", "subject_id", "hadm_id", "stay_id")
    if table in ORDER:
        start, ends = ORDER[table]
        checks["order"] = ~F.coalesce(F.greatest(*[F.coalesce(F.col(end) < F.col(start), F.lit(False)) for end in ends], F.lit(False)))
    if table in INSIDE:
        spans = (tables["icustays"].groupBy(F.col("stay_id").alias("_stay"))
                 .agg(F.min("intime").alias("_intime"), F.max("outtime").alias("_outtime")))
        df = df.join(spans, F.col("stay_id") == F.col("_stay"), "left")
        outside = (F.col("charttime") < F.col("_intime")) | (F.col("charttime") > F.col("_outtime"))
        checks["inside"] = ~F.coalesce(outside, F.lit(False))
    broken = F.array_compact(F.array(*[F.when(~passed, F.lit(rule)) for rule, passed in checks.items()]))
    return df.select(F.explode(broken).alias("rule"), *columns)
