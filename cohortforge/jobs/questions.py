"""Questions asked of the study's tables: who dies, when, with which diagnoses, and whether an extract is sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..operators import cohort as ops
from ..operators import survival
from ..operators.outcomes import mortality_label
from ..operators.timelines import hourly_timeline
from ..operators.validation import broken_rules, rules_of
from ..session import output_dir
from ..sources.tables import CLINICAL_TABLES, Tables, input_tag
from .cohort import GROUP_CASE_SQL, IMMUNO_MATCH_SQL, STUDY_COHORT_CTE, study_cohort_of


def cohort_code_prefix_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with codes of two or more groups, counted once under exactly the groups that they have."""
    order = F.array(*[F.lit(g) for g in presets.IMMUNO_CODE_GROUPS])
    pairs = ops.diagnoses_in_code_sets(Tables(spark, data_dir).diagnoses_icd).where("subject_id IS NOT NULL")
    people = pairs.groupBy("subject_id").agg(F.collect_set("code_group").alias("own"))  # four groups at most
    named = people.where(F.size("own") > 1).select(F.array_intersect(order, "own").alias("own"))
    return named.groupBy(F.array_join("own", "+").alias("code_groups"), F.size("own").alias("n_groups")).agg(F.count("*").alias("n_people"))


def hospital_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival in hospital of the cohort by code group: at risk, deaths and share surviving on each day with deaths."""
    t = Tables(spark, data_dir)
    ends = survival.hospital_ends(study_cohort_of(t), t.admissions)
    return survival.survival_curves(ends.join(survival.people_in_code_groups(t.diagnoses_icd), "subject_id"))


def excess_mortality_vs_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code group, deaths within 28 days against those expected from like patients without such diagnoses."""
    t = Tables(spark, data_dir)
    coded = ops.coded_people(t.diagnoses_icd)
    others = t.patients.join(coded, "subject_id", "left_anti").where(F.col("anchor_age") >= presets.MIN_AGE)

    def labelled(cohort: DataFrame) -> DataFrame:
        labels = mortality_label(cohort, t.admissions).select("subject_id", "hadm_id", F.col("mortality_28day").alias("died"))
        return cohort.join(labels, ["subject_id", "hadm_id"])

    controls = ops.cohort_from(ops.qualifying_stays(t.icustays, others), others)
    return survival.excess_mortality(labelled(study_cohort_of(t)), labelled(controls), survival.people_in_code_groups(t.diagnoses_icd))


def diagnosis_mortality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis category's link with death within 28 days among the cohort's people."""
    t = Tables(spark, data_dir)
    labels = mortality_label(study_cohort_of(t), t.admissions)
    return survival.diagnosis_scan(labels.groupBy("subject_id").agg(F.max("mortality_28day").alias("died")), t.diagnoses_icd)


def hourly_vitals_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-hour vital signs of each cohort stay, with the latest value carried over gaps."""
    t = Tables(spark, data_dir)
    return hourly_timeline(study_cohort_of(t), t.chartevents)


def validate_clinical_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rows and failures of every table and rule; failing rows are written to a quarantine folder.

    The folder has a table for each clinical table that has rules, with the broken rule's name beside the row.
    """
    t = Tables(spark, data_dir)
    root = target or output_dir(spark, "quarantine", input_tag(spark, data_dir))
    out = None
    for table in CLINICAL_TABLES:
        if not rules_of(table):
            continue
        path = f"{root}/table_name={table}"
        broken_rules(t, table).write.mode("overwrite").parquet(path)
        failures = spark.read.parquet(path).groupBy("rule").agg(F.count("*").alias("failures"))
        rules = spark.createDataFrame([(table, rule) for rule in rules_of(table)], "table_name string, rule string")
        found = (rules.join(t[table].agg(F.count("*").alias("rows"))).join(failures, "rule", "left")
                 .select("table_name", "rule", "rows", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
        out = found if out is None else out.unionByName(found)
    return out


# --- The same questions as SQL (DuckDB dialect) -------------------------------

_GROUPS = f"""
tagged AS (
  SELECT DISTINCT subject_id, {GROUP_CASE_SQL} AS code_group FROM diagnoses_icd
  WHERE {IMMUNO_MATCH_SQL} AND subject_id IS NOT NULL
), grouped AS (SELECT * FROM tagged UNION ALL SELECT DISTINCT subject_id, 'any' FROM tagged)"""

COHORT_CODE_PREFIX_OVERLAP_SQL = f"""
WITH {_GROUPS}, own AS (
  SELECT subject_id, string_agg(code_group, '+' ORDER BY list_position({list(presets.IMMUNO_CODE_GROUPS)}, code_group)) AS code_groups,
         CAST(count(*) AS INTEGER) AS n_groups
  FROM tagged GROUP BY subject_id HAVING count(*) > 1
)
SELECT code_groups, n_groups, count(*) AS n_people FROM own GROUP BY ALL
"""

HOSPITAL_SURVIVAL_CURVES_SQL = f"""
WITH {STUDY_COHORT_CTE}, {_GROUPS}, ends AS (
  SELECT g.code_group, a.deathtime IS NOT NULL AS died,
    CAST(greatest(0, floor(epoch(coalesce(a.deathtime, a.dischtime) - a.admittime) / 86400)) AS INTEGER) AS day
  FROM cohort c JOIN admissions a USING (subject_id, hadm_id) JOIN grouped g USING (subject_id)
  WHERE coalesce(a.deathtime, a.dischtime) IS NOT NULL
), days AS (
  SELECT d.code_group, d.day, count(*) AS at_risk, count(*) FILTER (WHERE e.died AND e.day = d.day) AS deaths
  FROM (SELECT DISTINCT code_group, day FROM ends WHERE died) d JOIN ends e ON e.code_group = d.code_group AND e.day >= d.day
  GROUP BY ALL
)
SELECT x.code_group, x.day, x.at_risk, x.deaths, product(1 - y.deaths / y.at_risk) AS survival
FROM days x JOIN days y ON y.code_group = x.code_group AND y.day <= x.day GROUP BY ALL
"""

_VITAL_CASE = "CASE " + " ".join(f"WHEN itemid IN ({', '.join(map(str, ids))}) THEN '{c}'" for c, ids in presets.VITAL_ITEMS.items()) + " END"

HOURLY_VITALS_TIMELINE_SQL = f"""
WITH {STUDY_COHORT_CTE}, m AS (
  SELECT e.stay_id, CAST(floor(epoch(e.charttime - c.intime) / 3600) AS INTEGER) AS hour, {_VITAL_CASE} AS concept, avg(e.valuenum) AS value
  FROM chartevents e JOIN cohort c ON c.stay_id = e.stay_id
  WHERE {_VITAL_CASE} IS NOT NULL AND e.valuenum IS NOT NULL AND NOT isnan(e.valuenum)
    AND e.charttime >= c.intime AND (c.outtime IS NULL OR e.charttime <= c.outtime)
  GROUP BY ALL
), h AS (SELECT DISTINCT stay_id, hour FROM m)
SELECT h.stay_id, h.hour, {', '.join(
    f"(SELECT arg_max(m.value, m.hour) FROM m WHERE m.stay_id = h.stay_id AND m.hour <= h.hour AND m.concept = '{c}') AS {c}"
    for c in presets.VITAL_ITEMS)}
FROM h
"""


def _rule_sql(table: str, rule: str) -> str:
    keys = {"person": ("patients", "subject_id"), "admission": ("admissions", "subject_id", "hadm_id"),
            "stay": ("icustays", "subject_id", "hadm_id", "stay_id")}
    if rule in keys:
        source, *own = keys[rule]
        fails = f"NOT EXISTS (SELECT 1 FROM {source} s WHERE {' AND '.join(f's.{k} = t.{k}' for k in own)})"
        fails += " AND t.hadm_id IS NOT NULL" if rule == "admission" else ""
    elif rule == "order":
        fails = {"admissions": "dischtime < admittime OR deathtime < admittime", "icustays": "outtime < intime",
                 "procedureevents": "endtime < starttime"}[table]
    else:
        fails = "EXISTS (SELECT 1 FROM icustays s WHERE s.stay_id = t.stay_id AND (t.charttime < s.intime OR t.charttime > s.outtime))"
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS rows, "
            f"count(*) FILTER (WHERE {fails}) AS failures FROM {table} t")


VALIDATE_CLINICAL_TABLES_SQL = "\nUNION ALL\n".join(_rule_sql(t, r) for t in CLINICAL_TABLES for r in rules_of(t))

_LABELLED = """SELECT f.subject_id, f.hadm_id, f.gender, f.first_careunit, f.anchor_age // 10 AS band,
    CASE WHEN epoch(a.deathtime - a.admittime) / 86400 <= 28 THEN 1 ELSE 0 END AS died
  FROM {} f LEFT JOIN admissions a USING (subject_id, hadm_id)"""

EXCESS_MORTALITY_VS_CONTROLS_SQL = f"""
WITH {STUDY_COHORT_CTE}, {_GROUPS}, other_stays AS (
  SELECT * FROM icustays s JOIN patients p USING (subject_id)
  WHERE s.los >= {presets.MIN_LOS_DAYS} AND p.anchor_age >= {presets.MIN_AGE} AND s.hadm_id IS NOT NULL
    AND subject_id NOT IN (SELECT subject_id FROM coded)
), others AS (
  SELECT subject_id, hadm_id, gender, anchor_age,
    first(first_careunit ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE first_careunit IS NOT NULL) AS first_careunit
  FROM other_stays GROUP BY ALL
), patient_rows AS ({_LABELLED.format('cohort')}), control_rows AS ({_LABELLED.format('others')}), expected AS (
  SELECT p.subject_id, p.died, (SELECT avg(c.died) FROM control_rows c WHERE c.gender IS NOT DISTINCT FROM p.gender
    AND c.first_careunit IS NOT DISTINCT FROM p.first_careunit AND c.band = p.band) AS share
  FROM patient_rows p
)
SELECT code_group, count(*) AS stays, count(share) AS comparable, count(*) FILTER (WHERE died = 1 AND share IS NOT NULL) AS deaths,
  coalesce(sum(share), 0) AS expected_deaths,
  CASE WHEN sum(share) > 0 THEN count(*) FILTER (WHERE died = 1 AND share IS NOT NULL) / sum(share) END AS ratio
FROM expected JOIN grouped USING (subject_id) GROUP BY code_group
"""
