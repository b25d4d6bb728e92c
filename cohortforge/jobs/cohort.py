"""Cohort jobs: code sets, the study cohort and its descriptions.

Each job takes a Spark session and the folder of the clinical tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results as
plain SQL over the tables (valid in DuckDB) and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import presets
from ..functions.codes import prefix_sql
from ..operators import cohort as ops
from ..operators import profile
from ..session import folder_tag, output_dir
from ..sources.tables import Tables

IMMUNO_MATCH_SQL = prefix_sql("icd_code", presets.all_immuno_prefixes())
GROUP_CASE_SQL = "CASE " + " ".join(
    f"WHEN {prefix_sql('icd_code', ps)} THEN '{g}'" for g, ps in presets.IMMUNO_CODE_GROUPS.items()
) + " END"

# The study cohort as SQL: the first qualifying stay per admission, each column
# taking its first non-null value in (intime nulls last, stay_id) order.
STUDY_COHORT_CTE = f"""
coded AS (
  SELECT DISTINCT subject_id FROM diagnoses_icd
  WHERE {IMMUNO_MATCH_SQL} AND subject_id IS NOT NULL
), people AS (
  SELECT p.subject_id, p.gender, p.anchor_age
  FROM coded c JOIN patients p ON p.subject_id = c.subject_id
  WHERE p.anchor_age >= {presets.MIN_AGE}
), stays AS (
  SELECT * FROM icustays
  WHERE los >= {presets.MIN_LOS_DAYS} AND subject_id IN (SELECT subject_id FROM people)
), firsts AS (
  SELECT subject_id, hadm_id,
    first(stay_id ORDER BY intime ASC NULLS LAST, stay_id) AS stay_id,
    first(first_careunit ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE first_careunit IS NOT NULL) AS first_careunit,
    first(last_careunit ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE last_careunit IS NOT NULL) AS last_careunit,
    first(intime ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE intime IS NOT NULL) AS intime,
    first(outtime ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE outtime IS NOT NULL) AS outtime,
    first(los ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE los IS NOT NULL) AS los
  FROM stays WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id
), cohort AS (
  SELECT f.stay_id, f.subject_id, f.hadm_id, f.first_careunit, f.last_careunit,
         f.intime, f.outtime, f.los, p.gender, p.anchor_age
  FROM firsts f JOIN people p ON p.subject_id = f.subject_id
)"""

STUDY_COHORT_SQL = f"WITH {STUDY_COHORT_CTE}\nSELECT * FROM cohort"

INDEX_ADMISSION_COHORT_SQL = f"""
WITH coded_adm AS (
  SELECT DISTINCT hadm_id FROM diagnoses_icd WHERE {IMMUNO_MATCH_SQL} AND hadm_id IS NOT NULL
), people AS (
  SELECT subject_id, gender, anchor_age FROM patients WHERE anchor_age >= {presets.MIN_AGE}
), stays AS (
  SELECT * FROM icustays
  WHERE los >= {presets.MIN_LOS_DAYS} AND hadm_id IN (SELECT hadm_id FROM coded_adm)
    AND subject_id IN (SELECT subject_id FROM people)
), firsts AS (
  SELECT subject_id, hadm_id,
    first(stay_id ORDER BY intime ASC NULLS LAST, stay_id) AS stay_id,
    first(first_careunit ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE first_careunit IS NOT NULL) AS first_careunit,
    first(last_careunit ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE last_careunit IS NOT NULL) AS last_careunit,
    first(intime ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE intime IS NOT NULL) AS intime,
    first(outtime ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE outtime IS NOT NULL) AS outtime,
    first(los ORDER BY intime ASC NULLS LAST, stay_id) FILTER (WHERE los IS NOT NULL) AS los
  FROM stays WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id
)
SELECT f.stay_id, f.subject_id, f.hadm_id, f.first_careunit, f.last_careunit,
       f.intime, f.outtime, f.los, p.gender, p.anchor_age
FROM firsts f JOIN people p ON p.subject_id = f.subject_id
"""

COHORT_CODE_PATIENTS_SQL = f"""
SELECT DISTINCT subject_id FROM diagnoses_icd
WHERE {IMMUNO_MATCH_SQL} AND subject_id IS NOT NULL
"""

PEOPLE_PER_CODE_PREFIX_SQL = f"""
SELECT substr(icd_code, 1, 3) AS prefix, {GROUP_CASE_SQL} AS code_group,
       CAST(count(DISTINCT subject_id) AS BIGINT) AS n_people
FROM diagnoses_icd
WHERE {IMMUNO_MATCH_SQL} AND subject_id IS NOT NULL
GROUP BY 1, 2
"""

PEOPLE_PER_CODE_GROUP_SQL = f"""
WITH m AS (
  SELECT {GROUP_CASE_SQL} AS code_group, subject_id FROM diagnoses_icd
  WHERE {IMMUNO_MATCH_SQL} AND subject_id IS NOT NULL
)
SELECT code_group, CAST(count(DISTINCT subject_id) AS BIGINT) AS n_people FROM m GROUP BY 1
UNION ALL
SELECT 'any', CAST(count(DISTINCT subject_id) AS BIGINT) FROM m HAVING count(*) > 0
"""

DIAGNOSES_IN_CODE_SETS_SQL = f"""
SELECT subject_id, hadm_id, seq_num, icd_code, {GROUP_CASE_SQL} AS code_group,
       substr(icd_code, 1, 3) AS prefix
FROM diagnoses_icd WHERE {IMMUNO_MATCH_SQL}
"""

COHORT_ATTRITION_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT CAST(1 AS INTEGER) AS step_order, 'coded_people' AS step, 'person' AS unit,
       CAST(count(*) AS BIGINT) AS n FROM coded
UNION ALL SELECT 2, 'adults', 'person', count(*) FROM people
UNION ALL SELECT 3, 'stays_6h', 'stay', count(*) FROM stays
UNION ALL SELECT 4, 'first_stays', 'admission', count(*) FROM
  (SELECT DISTINCT subject_id, hadm_id FROM stays WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL)
UNION ALL SELECT 5, 'final_rows', 'row', count(*) FROM cohort
"""

COHORT_GENDER_COUNTS_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT gender, CAST(count(*) AS BIGINT) AS n FROM cohort WHERE gender IS NOT NULL
GROUP BY gender ORDER BY n DESC, gender
"""

COHORT_AGE_LOS_SUMMARY_SQL = f"""
WITH {STUDY_COHORT_CTE}, v AS (
  SELECT 'anchor_age' AS variable, CAST(anchor_age AS DOUBLE) AS x FROM cohort
  UNION ALL SELECT 'los', los FROM cohort
)
SELECT variable, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY variable
"""


def cohort_code_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people with at least one immunocompromising diagnosis code."""
    return ops.coded_people(Tables(spark, data_dir).diagnoses_icd)


def people_per_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct people per immunocompromising code prefix."""
    return ops.people_per_code_prefix(Tables(spark, data_dir).diagnoses_icd)


def approx_people_per_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct people per code prefix, for very large tables."""
    return ops.approx_people_per_code_prefix(Tables(spark, data_dir).diagnoses_icd)


def people_per_code_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people per code group and overall."""
    return ops.people_per_code_group(Tables(spark, data_dir).diagnoses_icd)


def diagnoses_in_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching diagnosis row tagged with its group and prefix."""
    return ops.diagnoses_in_code_sets(Tables(spark, data_dir).diagnoses_icd)


def study_cohort_of(t: Tables) -> DataFrame:
    return ops.study_cohort(t.patients, t.icustays, t.diagnoses_icd)


def build_study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cohort: first qualifying ICU stay per admission of immunocompromised adults.

    Writes the table ``study_cohort`` to the output folder of ``data_dir`` and returns it.
    Beside it go ``attrition``, ``age_los_summary`` and ``gender_counts``, which describe
    the written rows.
    """
    t = Tables(spark, data_dir)
    target = output_dir(spark, "cohort", folder_tag(data_dir))
    study_cohort_of(t).write.mode("overwrite").parquet(f"{target}/study_cohort")
    cohort = spark.read.parquet(f"{target}/study_cohort")
    for name, table in (("attrition", ops.attrition(t.patients, t.icustays, t.diagnoses_icd)),
                        ("age_los_summary", profile.describe(cohort, ["anchor_age", "los"])),
                        ("gender_counts", profile.value_counts(cohort, "gender", "n"))):
        table.write.mode("overwrite").parquet(f"{target}/{name}")
    return cohort


def build_study_cohort_index_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with codes counted only from the stay's own admission."""
    t = Tables(spark, data_dir)
    return ops.index_admission_cohort(t.patients, t.icustays, t.diagnoses_icd)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-step cohort funnel with the unit of each count."""
    t = Tables(spark, data_dir)
    return ops.attrition(t.patients, t.icustays, t.diagnoses_icd)


def cohort_age_los_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max of anchor_age and los over cohort rows."""
    cohort = study_cohort_of(Tables(spark, data_dir))
    return profile.describe(cohort, ["anchor_age", "los"])


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of anchor_age and los over cohort rows (bounded memory)."""
    cohort = study_cohort_of(Tables(spark, data_dir))
    return profile.approx_quantiles(cohort, ["anchor_age", "los"])


def cohort_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each non-null gender value over cohort rows, most frequent first."""
    return profile.value_counts(study_cohort_of(Tables(spark, data_dir)), "gender", "n")
