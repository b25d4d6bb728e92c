"""Tables for chart review, sequence models and bedside prediction: whole timelines and daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import presets
from ..operators import histories
from ..session import folder_tag, output_dir
from ..sources.tables import Tables
from .cohort import STUDY_COHORT_CTE, study_cohort_of


def _written(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    path = output_dir(spark, "histories", folder_tag(data_dir), name)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_patient_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of all clinical tables, numbered by time for each person.

    Writes the table ``patient_timelines`` to the output folder of ``data_dir`` and returns it.
    """
    t = Tables(spark, data_dir)
    return _written(spark, data_dir, "patient_timelines", histories.in_order(histories.patient_events(t)))


def daily_risk_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort stay's latest known vital signs and lab results after every day, with the outcome.

    Writes the table ``daily_risk`` to the output folder of ``data_dir`` and returns it.
    """
    t = Tables(spark, data_dir)
    return _written(spark, data_dir, "daily_risk", histories.daily_risk(study_cohort_of(t), t.admissions, t.chartevents, t.labevents))


# --- The same tables as SQL (DuckDB dialect) ----------------------------------

PATIENT_TIMELINES_SQL = """
WITH happened AS (
  SELECT subject_id, admittime AS time, 'admission' AS kind, admission_type AS code, NULL AS number, NULL AS text, hadm_id FROM admissions WHERE admittime IS NOT NULL
  UNION ALL SELECT subject_id, dischtime, 'discharge', discharge_location, NULL, NULL, hadm_id FROM admissions WHERE dischtime IS NOT NULL
  UNION ALL SELECT subject_id, deathtime, 'death', NULL, NULL, NULL, hadm_id FROM admissions WHERE deathtime IS NOT NULL
  UNION ALL SELECT subject_id, intime, 'icu_in', first_careunit, NULL, NULL, hadm_id FROM icustays WHERE intime IS NOT NULL
  UNION ALL SELECT subject_id, outtime, 'icu_out', last_careunit, NULL, NULL, hadm_id FROM icustays WHERE outtime IS NOT NULL
  UNION ALL SELECT d.subject_id, a.dischtime, 'diagnosis', d.icd_code, NULL, NULL, d.hadm_id FROM diagnoses_icd d LEFT JOIN admissions a USING (hadm_id)
  UNION ALL SELECT subject_id, charttime, 'chart', CAST(itemid AS VARCHAR), valuenum, value, hadm_id FROM chartevents
  UNION ALL SELECT subject_id, charttime, 'lab', CAST(itemid AS VARCHAR), valuenum, value, hadm_id FROM labevents
  UNION ALL SELECT subject_id, charttime, 'output', CAST(itemid AS VARCHAR), value, NULL, hadm_id FROM outputevents
  UNION ALL SELECT subject_id, starttime, 'procedure', CAST(itemid AS VARCHAR), value, NULL, hadm_id FROM procedureevents
), clean AS (SELECT * REPLACE (CASE WHEN NOT isnan(number) THEN CAST(number AS DOUBLE) END AS number) FROM happened)
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY time NULLS LAST, kind, code NULLS LAST, number NULLS LAST,
    text NULLS LAST, hadm_id NULLS LAST) AS position, time, kind, code, number, text, hadm_id
FROM clean
"""


def _results_sql(table: str, key: str, items: dict[str, list[int]]) -> str:
    concept = "CASE " + " ".join(f"WHEN itemid IN ({', '.join(map(str, ids))}) THEN '{c}'" for c, ids in items.items()) + " END"
    return (f"SELECT m.stay_id, m.day, {concept} AS concept, e.charttime, e.valuenum FROM marks m JOIN {table} e USING ({key}) "
            f"WHERE {concept} IS NOT NULL AND e.valuenum IS NOT NULL AND NOT isnan(e.valuenum) AND e.charttime <= m.mark "
            "AND (e.storetime IS NULL OR e.storetime <= m.mark)")


DAILY_RISK_SQL = f"""
WITH {STUDY_COHORT_CTE}, days AS (
  SELECT c.stay_id, c.subject_id, c.intime, c.outtime, a.deathtime,
    unnest(range(1, 1 + greatest(0, CAST(floor(epoch(c.outtime - c.intime) / 86400) AS BIGINT)))) AS day
  FROM cohort c LEFT JOIN admissions a USING (subject_id, hadm_id)
), marks AS (
  SELECT stay_id, subject_id, CAST(day AS INTEGER) AS day, intime + to_hours(24 * day) AS mark, deathtime
  FROM days WHERE deathtime IS NULL OR intime + to_hours(24 * day) < deathtime
), known AS (
  {_results_sql('chartevents', 'stay_id', presets.VITAL_ITEMS)}
  UNION ALL {_results_sql('labevents', 'subject_id', presets.LAB_ITEMS)}
), newest AS (
  SELECT *, rank() OVER (PARTITION BY stay_id, day, concept ORDER BY charttime DESC) AS place FROM known
)
SELECT m.stay_id, m.day, {', '.join(f"avg(valuenum) FILTER (WHERE concept = '{c}') AS {c}" for c in [*presets.VITAL_ITEMS, *presets.LAB_ITEMS])},
  CAST(coalesce(m.deathtime <= m.mark + INTERVAL 28 DAY, FALSE) AS INTEGER) AS died_28day
FROM marks m LEFT JOIN newest n ON n.stay_id = m.stay_id AND n.day = m.day AND n.place = 1
GROUP BY m.stay_id, m.day, m.deathtime, m.mark
"""
