"""Feature jobs: per-stay, per-person and per-admission summaries, labels and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import prefix_sql
from ..operators import comorbidity, events, outcomes, profile
from ..plans.features import FEATURE_TABLE_COLUMNS, feature_table
from ..sources.tables import Tables
from .cohort import STUDY_COHORT_CTE, study_cohort_of


def _concept_sql(items, value="valuenum") -> str:
    parts = []
    for c, ids in items.items():
        cond = f"itemid IN ({', '.join(map(str, ids))})"
        parts += [f"min(CASE WHEN {cond} THEN {value} END) AS {c}_min",
                  f"max(CASE WHEN {cond} THEN {value} END) AS {c}_max",
                  f"avg(CASE WHEN {cond} THEN {value} END) AS {c}_mean"]
    return ",\n  ".join(parts)


def _ids_sql(items) -> str:
    return ", ".join(str(i) for ids in items.values() for i in ids)


VITALS_SUMMARY_ALL_STAYS_SQL = f"""
SELECT stay_id,
  {_concept_sql(presets.VITAL_ITEMS)}
FROM chartevents WHERE itemid IN ({_ids_sql(presets.VITAL_ITEMS)}) AND stay_id IS NOT NULL
GROUP BY stay_id
"""

VITALS_SUMMARY_PER_STAY_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT stay_id,
  {_concept_sql(presets.VITAL_ITEMS)}
FROM chartevents WHERE itemid IN ({_ids_sql(presets.VITAL_ITEMS)})
  AND stay_id IN (SELECT stay_id FROM cohort)
GROUP BY stay_id
"""

LABS_SUMMARY_PER_SUBJECT_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT subject_id,
  {_concept_sql(presets.LAB_ITEMS)}
FROM labevents WHERE itemid IN ({_ids_sql(presets.LAB_ITEMS)})
  AND subject_id IN (SELECT subject_id FROM cohort)
GROUP BY subject_id
"""

LABS_SUMMARY_PER_ADMISSION_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT hadm_id,
  {_concept_sql(presets.LAB_ITEMS)}
FROM labevents WHERE itemid IN ({_ids_sql(presets.LAB_ITEMS)})
  AND hadm_id IN (SELECT hadm_id FROM cohort)
GROUP BY hadm_id
"""

URINE_OUTPUT_PER_STAY_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT stay_id, coalesce(sum(value), 0.0) AS urine_output_24h
FROM outputevents WHERE itemid IN ({', '.join(map(str, presets.URINE_ITEMS))})
  AND stay_id IN (SELECT stay_id FROM cohort)
GROUP BY stay_id
"""

GCS_MIN_PER_STAY_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT stay_id, min(valuenum) AS gcs_min
FROM chartevents WHERE itemid IN ({', '.join(map(str, presets.GCS_ITEMS))})
  AND stay_id IN (SELECT stay_id FROM cohort)
GROUP BY stay_id
"""

VENTILATION_FLAG_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT stay_id, CAST(CASE WHEN stay_id IN (
    SELECT stay_id FROM procedureevents
    WHERE itemid IN ({', '.join(map(str, presets.VENTILATION_ITEMS))}) AND stay_id IS NOT NULL)
  THEN 1 ELSE 0 END AS INTEGER) AS mechanical_ventilation
FROM cohort
"""

_FLAGS_SQL = ",\n  ".join(
    f"CAST(coalesce(max(CASE WHEN {prefix_sql('d.icd_code', ps)} THEN 1 ELSE 0 END), 0) AS INTEGER) AS {f}"
    for f, ps in presets.COMORBIDITY_PREFIXES.items())
_INDEX_SQL = " + ".join(f"{f} * {w}" for f, w in presets.COMORBIDITY_WEIGHTS.items())

# Flags for a set of people (the CTE ``people_keys``), then the weighted index.
_COMORBIDITY_BODY = f"""
flags AS (
  SELECT k.subject_id,
  {_FLAGS_SQL}
  FROM people_keys k LEFT JOIN diagnoses_icd d ON d.subject_id = k.subject_id
  GROUP BY k.subject_id
)
SELECT *, CAST({_INDEX_SQL} AS INTEGER) AS charlson_index FROM flags"""

COMORBIDITY_INDEX_SQL = f"""
WITH {STUDY_COHORT_CTE}, people_keys AS (SELECT DISTINCT subject_id FROM cohort),
{_COMORBIDITY_BODY}
"""

COMORBIDITY_INDEX_ALL_PEOPLE_SQL = f"""
WITH people_keys AS (SELECT DISTINCT subject_id FROM patients WHERE subject_id IS NOT NULL),
{_COMORBIDITY_BODY}
"""

_DAYS_SQL = "date_diff('microsecond', a.admittime, a.deathtime) / 86400e6"

MORTALITY_28DAY_LABEL_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT c.subject_id, c.hadm_id, c.stay_id, {_DAYS_SQL} AS days_to_death,
       CAST(CASE WHEN {_DAYS_SQL} <= 28 THEN 1 ELSE 0 END AS INTEGER) AS mortality_28day
FROM cohort c LEFT JOIN admissions a ON a.subject_id = c.subject_id AND a.hadm_id = c.hadm_id
"""

MORTALITY_HORIZON_LABELS_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT c.hadm_id, CAST(h.horizon_days AS INTEGER) AS horizon_days,
       CAST(CASE WHEN {_DAYS_SQL} <= h.horizon_days THEN 1 ELSE 0 END AS INTEGER) AS label
FROM cohort c LEFT JOIN admissions a ON a.subject_id = c.subject_id AND a.hadm_id = c.hadm_id
CROSS JOIN (VALUES {', '.join(f'({h})' for h in presets.DEFAULT_HORIZONS)}) AS h(horizon_days)
"""

COMORBIDITY_PREVALENCE_SQL = f"""
WITH {STUDY_COHORT_CTE}, people_keys AS (SELECT DISTINCT subject_id FROM cohort),
flags AS (
  SELECT k.subject_id,
  {_FLAGS_SQL}
  FROM people_keys k LEFT JOIN diagnoses_icd d ON d.subject_id = k.subject_id
  GROUP BY k.subject_id
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, CAST(coalesce(sum({f}), 0) AS BIGINT) AS n_people, "
    f"sum({f}) * 1.0 / count(*) AS share FROM flags" for f in presets.COMORBIDITY_PREFIXES)

# The whole 102-column feature table as SQL.
FEATURE_TABLE_SQL = f"""
WITH {STUDY_COHORT_CTE},
chart AS (
  SELECT stay_id, {_concept_sql(presets.VITAL_ITEMS)},
    min(CASE WHEN itemid IN ({', '.join(map(str, presets.GCS_ITEMS))}) THEN valuenum END) AS gcs_min
  FROM chartevents WHERE itemid IN ({_ids_sql(presets.VITAL_ITEMS)}, {', '.join(map(str, presets.GCS_ITEMS))})
  GROUP BY stay_id
), labs AS (
  SELECT subject_id, {_concept_sql(presets.LAB_ITEMS)}
  FROM labevents WHERE itemid IN ({_ids_sql(presets.LAB_ITEMS)}) GROUP BY subject_id
), urine AS (
  SELECT stay_id, coalesce(sum(value), 0.0) AS urine_output_24h FROM outputevents
  WHERE itemid IN ({', '.join(map(str, presets.URINE_ITEMS))}) GROUP BY stay_id
), vent AS (
  SELECT DISTINCT stay_id FROM procedureevents
  WHERE itemid IN ({', '.join(map(str, presets.VENTILATION_ITEMS))})
), people_keys AS (SELECT DISTINCT subject_id FROM cohort),
flags AS (
  SELECT k.subject_id,
  {_FLAGS_SQL}
  FROM people_keys k LEFT JOIN diagnoses_icd d ON d.subject_id = k.subject_id
  GROUP BY k.subject_id
)
SELECT {', '.join('c.' + x for x in ['stay_id', 'subject_id', 'hadm_id', 'first_careunit', 'last_careunit', 'intime', 'outtime', 'los', 'gender', 'anchor_age'])},
  {', '.join(presets.concept_columns(presets.VITAL_ITEMS))},
  {', '.join(presets.concept_columns(presets.LAB_ITEMS))},
  urine.urine_output_24h, chart.gcs_min,
  {', '.join('f.' + f for f in presets.COMORBIDITY_PREFIXES)},
  CAST({' + '.join(f'f.{f} * {w}' for f, w in presets.COMORBIDITY_WEIGHTS.items())} AS INTEGER) AS charlson_index,
  CAST(CASE WHEN vent.stay_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS mechanical_ventilation,
  CAST(CASE WHEN {_DAYS_SQL} <= 28 THEN 1 ELSE 0 END AS INTEGER) AS mortality_28day
FROM cohort c
LEFT JOIN chart ON chart.stay_id = c.stay_id
LEFT JOIN labs ON labs.subject_id = c.subject_id
LEFT JOIN urine ON urine.stay_id = c.stay_id
LEFT JOIN vent ON vent.stay_id = c.stay_id
LEFT JOIN flags f ON f.subject_id = c.subject_id
LEFT JOIN admissions a ON a.subject_id = c.subject_id AND a.hadm_id = c.hadm_id
"""

def feature_table_sql_with(body: str) -> str:
    """SQL that evaluates ``body`` over the feature table bound as ``ft``."""
    inner = FEATURE_TABLE_SQL.strip()
    return f"WITH ft AS (\n{inner}\n)\n{body}"


def vitals_summary_all_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign min, max and mean for every stay with vital rows, no cohort restriction."""
    return events.vitals_summary(Tables(spark, data_dir).chartevents)


def vitals_summary_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign min, max and mean per cohort ICU stay."""
    t = Tables(spark, data_dir)
    return events.restrict(events.vitals_summary(t.chartevents), study_cohort_of(t), "stay_id")


def labs_summary_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab concept summaries per cohort person over the whole lab record."""
    t = Tables(spark, data_dir)
    return events.restrict(events.labs_summary(t.labevents, "subject_id"), study_cohort_of(t),
                           "subject_id")


def labs_summary_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab concept summaries per cohort admission, over that admission's results only."""
    t = Tables(spark, data_dir)
    return events.restrict(events.labs_summary(t.labevents, "hadm_id"), study_cohort_of(t),
                           "hadm_id")


def urine_output_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total urine output per cohort stay over the listed output items."""
    t = Tables(spark, data_dir)
    return events.restrict(events.urine_output(t.outputevents), study_cohort_of(t), "stay_id")


def gcs_min_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest coma-scale value (item 220739) per cohort stay."""
    t = Tables(spark, data_dir)
    return events.restrict(events.gcs_minimum(t.chartevents), study_cohort_of(t), "stay_id")


def ventilation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for each cohort stay with a mechanical ventilation procedure, else 0."""
    t = Tables(spark, data_dir)
    return events.ventilation_flag(study_cohort_of(t), t.procedureevents)


def comorbidity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine comorbidity flags and the weighted index per cohort person."""
    t = Tables(spark, data_dir)
    return comorbidity.comorbidity_index(study_cohort_of(t), t.diagnoses_icd)


def comorbidity_index_all_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comorbidity flags and index for every person in patients."""
    t = Tables(spark, data_dir)
    return comorbidity.comorbidity_index(t.patients, t.diagnoses_icd)


def comorbidity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """People carrying each comorbidity flag, and their share of cohort people."""
    return comorbidity.comorbidity_prevalence(comorbidity_index(spark, data_dir))


def mortality_28day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort row: days from hospital admission to death and the 28-day label."""
    t = Tables(spark, data_dir)
    return outcomes.mortality_label(study_cohort_of(t), t.admissions)


def mortality_horizon_labels(spark: SparkSession, data_dir: str,
                             horizons=presets.DEFAULT_HORIZONS) -> DataFrame:
    """Death-within-horizon labels per cohort row for several horizons (days)."""
    t = Tables(spark, data_dir)
    return outcomes.horizon_labels(study_cohort_of(t), t.admissions, horizons)


def feature_table_of(t: Tables, cohort: DataFrame | None = None) -> DataFrame:
    c = cohort if cohort is not None else study_cohort_of(t)
    return feature_table(c, t.admissions, t.chartevents, t.labevents, t.outputevents,
                         t.procedureevents, t.diagnoses_icd)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 102-column labelled feature table, one row per cohort admission."""
    return feature_table_of(Tables(spark, data_dir))


def mortality_by_careunit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays, 28-day deaths and rate per first care unit (null is its own group)."""
    labels = mortality_28day_label(spark, data_dir)
    t = Tables(spark, data_dir)
    c = study_cohort_of(t).select("hadm_id", "first_careunit")
    return (c.join(labels.select("hadm_id", "mortality_28day"), "hadm_id")
            .groupBy("first_careunit")
            .agg(F.count(F.lit(1)).cast("long").alias("stays"),
                 F.sum("mortality_28day").cast("long").alias("deaths"))
            .withColumn("rate", F.col("deaths") / F.col("stays")))


def mortality_by_charlson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays, 28-day deaths and rate per Charlson index value."""
    ft = build_feature_table(spark, data_dir)
    return (ft.groupBy("charlson_index")
            .agg(F.count(F.lit(1)).cast("long").alias("stays"),
                 F.sum(presets.LABEL_COLUMN).cast("long").alias("deaths"))
            .withColumn("rate", F.col("deaths") / F.col("stays")))


MORTALITY_BY_CARE_UNIT_SQL = f"""
WITH {STUDY_COHORT_CTE}
SELECT c.first_careunit, CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(CASE WHEN {_DAYS_SQL} <= 28 THEN 1 ELSE 0 END) AS BIGINT) AS deaths,
       sum(CASE WHEN {_DAYS_SQL} <= 28 THEN 1 ELSE 0 END) * 1.0 / count(*) AS rate
FROM cohort c LEFT JOIN admissions a ON a.subject_id = c.subject_id AND a.hadm_id = c.hadm_id
GROUP BY c.first_careunit
"""

MORTALITY_BY_CHARLSON_SQL = feature_table_sql_with("""
SELECT charlson_index, CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(mortality_28day) AS BIGINT) AS deaths, sum(mortality_28day) * 1.0 / count(*) AS rate
FROM ft GROUP BY charlson_index
""")

FEATURE_COLUMNS = FEATURE_TABLE_COLUMNS


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent (one decimal, halves to even) per feature-table column."""
    return profile.missingness(build_feature_table(spark, data_dir))


def missing_columns_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` feature-table columns, in column order, that have gaps."""
    m = feature_missingness(spark, data_dir)
    return (m.where(F.col("n_missing") > 0).orderBy("position").limit(n)
            .select("position", "column_name", "pct_missing"))


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column and feature counts, positives and label rate of the feature table."""
    ft = build_feature_table(spark, data_dir)
    n_features = len([c for c in ft.columns if c not in presets.NON_FEATURE_COLUMNS])
    return ft.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.count_if(F.col(presets.LABEL_COLUMN) == 1).cast("long").alias("positives")) \
        .select("rows", F.lit(len(ft.columns)).cast("int").alias("n_columns"),
                F.lit(n_features).cast("int").alias("n_features"), "positives",
                F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double"))
                .alias("label_rate"))


_MISSING_TERMS = [
    f"SELECT {i + 1} AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_missing, count(*) AS n FROM ft"
    for i, c in enumerate(FEATURE_TABLE_COLUMNS)]

# Percent missing per column, rounded to one decimal with halves to even.
FEATURE_MISSINGNESS_SQL = feature_table_sql_with(
    "SELECT column_name, CAST(position AS INTEGER) AS position, CAST(n_missing AS BIGINT) AS n_missing, "
    "round_even(n_missing * 100.0 / n, 1) AS pct_missing FROM (\n"
    + "\nUNION ALL\n".join(_MISSING_TERMS) + "\n) m")

FEATURE_TABLE_PROFILE_SQL = feature_table_sql_with(f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(FEATURE_TABLE_COLUMNS)} AS INTEGER) AS n_columns,
       CAST({len(FEATURE_TABLE_COLUMNS) - len(presets.NON_FEATURE_COLUMNS)} AS INTEGER) AS n_features,
       CAST(count(*) FILTER (WHERE mortality_28day = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE mortality_28day = 1) * 1.0 / count(*) END AS label_rate
FROM ft
""")


def labs_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort person, lab summaries maintained from labevents read as a stream."""
    from ..sources.tables import table_path
    from ..streaming.summaries import run_concept_stream

    t = Tables(spark, data_dir)
    source, fmt = table_path(spark, data_dir, "labevents")
    return run_concept_stream(spark, source, "labevents", "subject_id", presets.LAB_ITEMS,
                              study_cohort_of(t), "labs_summary", fmt=fmt)


def vitals_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay, vital-sign summaries maintained from chartevents read as a stream."""
    from ..sources.tables import table_path
    from ..streaming.summaries import run_concept_stream

    t = Tables(spark, data_dir)
    source, fmt = table_path(spark, data_dir, "chartevents")
    return run_concept_stream(spark, source, "chartevents", "stay_id", presets.VITAL_ITEMS,
                              study_cohort_of(t), "vitals_summary", fmt=fmt)

MISSING_COLUMNS_PREVIEW_SQL = feature_table_sql_with(
    "SELECT CAST(position AS INTEGER) AS position, column_name, "
    "round_even(n_missing * 100.0 / n, 1) AS pct_missing FROM (\n"
    + "\nUNION ALL\n".join(_MISSING_TERMS) + "\n) m WHERE n_missing > 0 ORDER BY position LIMIT 20")
