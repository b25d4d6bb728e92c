"""The labelled feature table: one row per cohort admission, 102 columns.

Column order: the 10 cohort columns; ``<vital>_{min,max,mean}`` (21);
``<lab>_{min,max,mean}`` (57, per person over the whole lab record);
``urine_output_24h``; ``gcs_min``; nine comorbidity flags; ``charlson_index``;
``mechanical_ventilation``; ``mortality_28day``. Absent blocks give null
columns, never missing ones, so the schema is fixed by the presets.

Plan shape: every block is reduced to one row per key before it meets the
cohort; the joins are grouped by key (stay, then person, then admission) so
consecutive joins on one key reuse one partitioning of the cohort, and AQE
turns a join into a broadcast only when a side measures under the broadcast
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..operators import comorbidity, events, outcomes
from ..operators.cohort import COHORT_COLUMNS

VITAL_COLUMNS = presets.concept_columns(presets.VITAL_ITEMS)
LAB_COLUMNS = presets.concept_columns(presets.LAB_ITEMS)
FEATURE_TABLE_COLUMNS = (
    COHORT_COLUMNS + VITAL_COLUMNS + LAB_COLUMNS + ["urine_output_24h", "gcs_min"]
    + list(presets.COMORBIDITY_PREFIXES) + ["charlson_index", "mechanical_ventilation",
                                            presets.LABEL_COLUMN]
)
CANDIDATE_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in presets.NON_FEATURE_COLUMNS]
NUMERIC_FEATURES = [c for c in CANDIDATE_FEATURES if c != "gender"]


def feature_table(cohort: DataFrame, admissions: DataFrame, chartevents: DataFrame,
                  labevents: DataFrame, outputevents: DataFrame, procedureevents: DataFrame,
                  diagnoses: DataFrame) -> DataFrame:
    """Join every per-key block onto the cohort; the row count is the cohort's."""
    chart = events.chart_features(chartevents)
    urine = events.urine_output(outputevents)
    vented = events.ventilated_stays(procedureevents).withColumn("_vent", F.lit(1))
    labs = events.labs_summary(labevents, "subject_id")
    flags = comorbidity.person_flags(diagnoses)

    by_stay = (cohort.join(chart, "stay_id", "left")
               .join(urine, "stay_id", "left")
               .join(vented, "stay_id", "left"))
    by_person = by_stay.join(labs, "subject_id", "left").join(flags, "subject_id", "left")
    labelled = outcomes.days_to_death(by_person, admissions)

    flag_cols = [F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f)
                 for f in presets.COMORBIDITY_PREFIXES]
    out = labelled.select(
        *COHORT_COLUMNS, *VITAL_COLUMNS, *LAB_COLUMNS, "urine_output_24h", "gcs_min",
        *flag_cols,
        F.coalesce(F.col("_vent"), F.lit(0)).cast("int").alias("mechanical_ventilation"),
        outcomes.horizon_label("days_to_death").alias(presets.LABEL_COLUMN),
    )
    return out.withColumn("charlson_index", comorbidity.weighted_index()).select(
        *FEATURE_TABLE_COLUMNS)
