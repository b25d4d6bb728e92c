"""Data-quality audits and table exploration over the raw clinical tables.

These jobs look at the tables before any study logic: row and column counts,
exact repeats, code spellings that the prefix rules would miss, item coverage
of the event tables and how well bedside text values parse. Each is a single
grouped aggregate per table with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile
from ..sources.tables import CLINICAL_TABLES, Tables

EVENT_VALUE_COLUMNS = {
    "chartevents": "valuenum",
    "labevents": "valuenum",
    "outputevents": "value",
    "procedureevents": "value",
}


def explore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column count and comma-joined column names of every clinical table."""
    t = Tables(spark, data_dir)
    return profile.explore_tables({name: t[name] for name in CLINICAL_TABLES})


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every clinical table."""
    t = Tables(spark, data_dir)
    return profile.duplicate_rows({name: t[name] for name in CLINICAL_TABLES})


def diagnosis_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ICD version: null, lower-case, blank-edged and dotted codes, and repeated rows."""
    return profile.diagnosis_code_audit(Tables(spark, data_dir).diagnoses_icd)


def event_item_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event table and item: rows, missing numeric values and distinct people."""
    t = Tables(spark, data_dir)
    return profile.event_item_volume(
        {name: (t[name], value) for name, value in EVENT_VALUE_COLUMNS.items()})


def chart_value_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bedside item: numeric text, other text, nulls and disagreement with valuenum."""
    return profile.chart_value_parse_audit(Tables(spark, data_dir).chartevents)


def table_preview(spark: SparkSession, data_dir: str, table: str = "admissions",
                  n: int = 3) -> DataFrame:
    """The first ``n`` rows of a clinical table by its first column (a top-k sort)."""
    return profile.first_rows(Tables(spark, data_dir)[table], n)


# Oracle SQL over the raw tables (DuckDB dialect), one statement per audit.
DIAGNOSIS_CODE_AUDIT_SQL = """
WITH g AS (
  SELECT subject_id, hadm_id, seq_num, icd_code, icd_version, count(*) AS c
  FROM diagnoses_icd GROUP BY ALL
)
SELECT icd_version, CAST(sum(c) AS BIGINT) AS rows,
  CAST(coalesce(sum(c) FILTER (WHERE icd_code IS NULL), 0) AS BIGINT) AS null_code,
  CAST(coalesce(sum(c) FILTER (WHERE regexp_matches(icd_code, '[a-z]')), 0) AS BIGINT) AS lower_case,
  CAST(coalesce(sum(c) FILTER (WHERE regexp_matches(icd_code, '^\\s|\\s$')), 0) AS BIGINT) AS edge_space,
  CAST(coalesce(sum(c) FILTER (WHERE strpos(icd_code, '.') > 0), 0) AS BIGINT) AS dotted,
  CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY icd_version
"""

EXPLORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {name})) AS INTEGER) AS n_columns, "
    f"(SELECT string_agg(column_name, ',' ORDER BY rowid) FROM "
    f"(SELECT column_name, row_number() OVER () AS rowid FROM (DESCRIBE {name}))) AS column_names "
    f"FROM {name}" for name in CLINICAL_TABLES)

DUPLICATE_EVENT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM {name}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
    f"AS BIGINT) AS repeated" for name in CLINICAL_TABLES)

EVENT_ITEM_VOLUME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, itemid, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {value} IS NULL OR isnan({value})) AS BIGINT) AS null_values, "
    f"CAST(count(DISTINCT subject_id) AS BIGINT) AS subjects FROM {name} GROUP BY itemid"
    for name, value in EVENT_VALUE_COLUMNS.items())

_NUMERIC_SQL = r"regexp_matches(trim(value, ' \t\n\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')"

CHART_VALUE_PARSE_AUDIT_SQL = f"""
SELECT itemid, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE coalesce({_NUMERIC_SQL}, false)) AS BIGINT) AS numeric_text,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT coalesce({_NUMERIC_SQL}, false)) AS BIGINT) AS other_text,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_text,
  CAST(count(*) FILTER (WHERE valuenum IS NULL) AS BIGINT) AS valuenum_null,
  CAST(count(*) FILTER (WHERE coalesce({_NUMERIC_SQL}, false) AND (valuenum IS NULL OR
       TRY_CAST(trim(value, ' \t\n\r') AS DOUBLE) <> valuenum)) AS BIGINT) AS mismatch
FROM chartevents GROUP BY itemid
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM admissions
ORDER BY hadm_id NULLS LAST, subject_id NULLS LAST, admittime NULLS LAST, dischtime NULLS LAST,
  deathtime NULLS LAST, admission_type NULLS LAST, admission_location NULLS LAST,
  discharge_location NULLS LAST, insurance NULLS LAST, race NULLS LAST, hospital_expire_flag NULLS LAST
LIMIT 3
"""
