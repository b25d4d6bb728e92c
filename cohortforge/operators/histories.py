"""A person's record in order of time, and what of it was known at a given moment."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..session import reliable_checkpoint

# Kind, time, code, number and text of the events of each table.
EVENT_KINDS = {
    "admissions": [("admission", "admittime", "admission_type", "NULL", "NULL"), ("discharge", "dischtime", "discharge_location", "NULL", "NULL"),
                   ("death", "deathtime", "NULL", "NULL", "NULL")],
    "icustays": [("icu_in", "intime", "first_careunit", "NULL", "NULL"), ("icu_out", "outtime", "last_careunit", "NULL", "NULL")],
    "diagnoses_icd": [("diagnosis", "dischtime", "icd_code", "NULL", "NULL")],
    "chartevents": [("chart", "charttime", "itemid", "valuenum", "value")],
    "labevents": [("lab", "charttime", "itemid", "valuenum", "value")],
    "outputevents": [("output", "charttime", "itemid", "value", "NULL")],
    "procedureevents": [("procedure", "starttime", "itemid", "value", "NULL")],
}
EVENT_ORDER = ("time", "kind", "code", "number", "text", "hadm_id")


def patient_events(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per event of the clinical tables; a stay or admission event needs a time, others may lack it.

    A diagnosis has no time of its own and takes the discharge time of its admission.
    """
    discharges = tables["admissions"].where("hadm_id IS NOT NULL").groupBy("hadm_id").agg(F.max("dischtime").alias("dischtime"))
    out = None
    for name, kinds in EVENT_KINDS.items():
        rows = tables[name]
        if name == "diagnoses_icd":
            rows = rows.join(discharges, "hadm_id", "left")
        for kind, time, code, number, text in kinds:
            own = rows.where(f"{time} IS NOT NULL") if name in ("admissions", "icustays") else rows
            own = own.selectExpr("subject_id", f"{time} AS time", f"'{kind}' AS kind", f"CAST({code} AS STRING) AS code",
                                 f"nanvl(CAST({number} AS DOUBLE), CAST(NULL AS DOUBLE)) AS number", f"CAST({text} AS STRING) AS text", "hadm_id")
            out = own if out is None else out.unionByName(own)
    return out


def in_order(events: DataFrame) -> DataFrame:
    """Events with ``position``, which counts each person's events from 1 in EVENT_ORDER, nulls last.

    The events are dealt out by ranges of person and order, so that a person with very many
    events is numbered by several tasks. Each part starts from the number of that
    person's events in the parts before it.
    """
    order = [F.col(c).asc_nulls_last() for c in EVENT_ORDER]
    parts = reliable_checkpoint(events.repartitionByRange("subject_id", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("subject_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("subject_id", "part").agg(F.count("*").alias("n"))
              .select(F.col("subject_id").alias("person"), F.col("part").alias("own_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    placed = parts.withColumn("place", F.row_number().over(Window.partitionBy("subject_id", "part").orderBy(*order)))
    return (placed.join(starts, F.col("subject_id").eqNullSafe(F.col("person")) & (F.col("part") == F.col("own_part")))
            .select("subject_id", (F.col("before") + F.col("place")).alias("position"), "time", "kind", "code", "number", "text", "hadm_id"))


def daily_marks(stays: DataFrame, admissions: DataFrame, horizon: int = presets.MORTALITY_HORIZON_DAYS) -> DataFrame:
    """A row for every 24 hours that a stay has lasted, while the patient lived: day, ``mark`` and whether death followed.

    ``died`` is 1 if death in that admission came at most ``horizon`` days after the mark.
    """
    def days(to: str):
        return F.timestamp_diff("MICROSECOND", F.col("intime"), F.col(to)) / F.lit(86_400_000_000)

    ends = stays.select("stay_id", "subject_id", "hadm_id", "intime", "outtime").join(
        admissions.select("subject_id", "hadm_id", "deathtime"), ["subject_id", "hadm_id"], "left")
    last = F.least(F.floor(days("outtime")), F.ceil(days("deathtime")) - 1).cast("int")
    marks = (ends.where("intime IS NOT NULL AND outtime IS NOT NULL").withColumn("last", last).where("last >= 1")
             .withColumn("day", F.explode(F.sequence(F.lit(1), "last")))
             .withColumn("mark", F.timestamp_add("HOUR", F.col("day") * 24, F.col("intime"))))
    died = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("mark"), F.col("deathtime")) <= horizon * 86_400_000_000, F.lit(False))
    return marks.select("stay_id", "subject_id", "day", "mark", died.cast("int").alias("died"))


def latest_known(marks: DataFrame, results: DataFrame, key: str, items: OrderedDict[str, list[int]]) -> DataFrame:
    """Each concept's latest result at every mark of a key, from results both charted and stored by then.

    Results charted at the same time count with their mean; a result without a store time is known once charted.
    Every result goes to the first mark that knows it and is reduced there, so only one row per
    key and mark is carried forward, however many results a person has. A key's marks (a day of
    intensive care each) are held in one array.
    """
    own = marks.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set("mark")).alias("marks"))
    concept = "CASE " + " ".join(f"WHEN itemid IN ({', '.join(map(str, ids))}) THEN '{name}'" for name, ids in items.items()) + " END"
    known = F.greatest("charttime", "storetime")
    rows = (results.where(F.col("itemid").isin([i for ids in items.values() for i in ids]) & F.nanvl("valuenum", F.lit(None)).isNotNull())
            .select(key, "charttime", known.alias("known"), "valuenum", F.expr(concept).alias("concept")).join(own, key)
            .withColumn("mark", F.get(F.filter("marks", lambda m: m >= F.col("known")), F.lit(0))).where("mark IS NOT NULL"))
    # At a mark only its newest chart time can matter: an older one is older than what is known already.
    newest = (rows.groupBy(key, "mark", "concept", "charttime").agg(F.sum("valuenum").alias("total"), F.count("*").alias("n"))
              .groupBy(key, "mark", "concept").agg(F.max(F.struct("charttime", "total", "n")).alias("newest"))
              .select(key, "mark", "concept", "newest.*"))
    so_far = Window.partitionBy(key, "concept", "charttime").orderBy("mark")
    means = newest.withColumn("mean", F.sum("total").over(so_far) / F.sum("n").over(so_far))
    wide = means.groupBy(key, "mark").agg(*[
        F.max(F.when(F.col("concept") == name, F.struct("charttime", "mark", "mean"))).alias(name) for name in items])
    until = Window.partitionBy(key).orderBy("mark")
    return (marks.select(key, "mark").distinct().join(wide, [key, "mark"], "left")
            .select(key, "mark", *[F.max(name).over(until)["mean"].alias(name) for name in items]))


def daily_risk(stays: DataFrame, admissions: DataFrame, chartevents: DataFrame, labevents: DataFrame) -> DataFrame:
    """What was known about each patient after each day of a stay, and whether death followed within 28 days."""
    marks = daily_marks(stays, admissions)
    vitals = latest_known(marks, chartevents, "stay_id", presets.VITAL_ITEMS)
    labs = latest_known(marks, labevents, "subject_id", presets.LAB_ITEMS)
    return (marks.join(vitals, ["stay_id", "mark"], "left").join(labs, ["subject_id", "mark"], "left")
            .select("stay_id", "day", *presets.VITAL_ITEMS, *presets.LAB_ITEMS, F.col("died").alias("died_28day")))
