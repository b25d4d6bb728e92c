"""Cohort selection: immunocompromised adults and their first qualifying ICU stays.

Semantics kept from the study design, and stated here for users:

* Diagnoses from any admission qualify a person, also admissions after the
  stay, and the ICD version is never checked (ICD-10 prefixes only).
  ``index_admission_cohort`` is the variant that counts only the same
  admission's codes.
* Short stays are removed before the first stay is picked, so the row is the
  first *qualifying* stay of the admission.
* The row takes, column by column, the first non-null value in stay order, so
  it can mix values of several stays of one admission; ``stay_id`` is the
  first stay's.
* Counts in the funnel are of people, stays, admissions and rows; the final
  "patients" are admissions, one person can have many rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.codes import prefix_group, starts_with_any

STAY_COLUMNS = ["stay_id", "subject_id", "hadm_id", "first_careunit", "last_careunit",
                "intime", "outtime", "los"]
COHORT_COLUMNS = STAY_COLUMNS + ["gender", "anchor_age"]


def matching_diagnoses(diagnoses: DataFrame,
                       groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS) -> DataFrame:
    """Diagnosis rows whose code starts with a prefix of ``groups``; repeats kept."""
    return diagnoses.where(starts_with_any("icd_code", presets.all_immuno_prefixes(groups)))


def diagnoses_in_code_sets(diagnoses: DataFrame,
                           groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS) -> DataFrame:
    """Tag each matching diagnosis row with its code group and three-character prefix."""
    return matching_diagnoses(diagnoses, groups).select(
        "subject_id", "hadm_id", "seq_num", "icd_code",
        prefix_group("icd_code", groups).alias("code_group"),
        F.substring("icd_code", 1, 3).alias("prefix"),
    )


def coded_people(diagnoses: DataFrame,
                 groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS) -> DataFrame:
    """Distinct ``subject_id`` with at least one matching diagnosis.

    The distinct is a hash aggregate with a map-side partial step, so a person
    with very many diagnosis rows costs one row per map task in the shuffle.
    """
    return (matching_diagnoses(diagnoses, groups)
            .where(F.col("subject_id").isNotNull())
            .select("subject_id").distinct())


def people_per_code_prefix(diagnoses: DataFrame,
                           groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS) -> DataFrame:
    """Exact distinct people per matched prefix, with the prefix's group.

    De-duplicating (prefix, person) pairs first keeps the final count a plain
    count; prefixes without a match have no row.
    """
    tagged = diagnoses_in_code_sets(diagnoses, groups).where(F.col("subject_id").isNotNull())
    pairs = tagged.select("prefix", "code_group", "subject_id").distinct()
    return (pairs.groupBy("prefix", "code_group")
            .agg(F.count(F.lit(1)).alias("n_people"))
            .select("prefix", "code_group", "n_people"))


def approx_people_per_code_prefix(diagnoses: DataFrame,
                                  groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS,
                                  rsd: float = 0.01) -> DataFrame:
    """Distinct people per prefix estimated with HyperLogLog++ (``rsd`` relative error).

    One partial-aggregated pass with a fixed-size sketch per prefix, so the
    shuffle does not grow with the number of people.
    """
    tagged = diagnoses_in_code_sets(diagnoses, groups).where(F.col("subject_id").isNotNull())
    return (tagged.groupBy("prefix")
            .agg(F.approx_count_distinct("subject_id", rsd).cast("long").alias("n_people")))


def people_per_code_group(diagnoses: DataFrame,
                          groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS) -> DataFrame:
    """Distinct people per code group, plus an ``any`` row counting each person once."""
    tagged = (diagnoses_in_code_sets(diagnoses, groups)
              .where(F.col("subject_id").isNotNull())
              .select("code_group", "subject_id"))
    # One row per person and group (a code matches one group only), then both
    # levels from the same de-duplicated pairs.
    pairs = tagged.distinct()
    per_group = pairs.groupBy("code_group").agg(F.count(F.lit(1)).alias("n_people"))
    overall = (pairs.select("subject_id").distinct()
               .agg(F.count(F.lit(1)).alias("n_people"))
               .select(F.lit("any").alias("code_group"), "n_people")
               .where(F.col("n_people") > 0))
    return per_group.unionByName(overall)


def adults(coded: DataFrame, patients: DataFrame, min_age: int = presets.MIN_AGE) -> DataFrame:
    """Coded people with a patients row and ``anchor_age >= min_age`` (null fails)."""
    demo = patients.select("subject_id", "gender", "anchor_age")
    return coded.join(demo, "subject_id", "inner").where(F.col("anchor_age") >= F.lit(min_age))


def qualifying_stays(icustays: DataFrame, people: DataFrame,
                     min_los: float = presets.MIN_LOS_DAYS) -> DataFrame:
    """ICU stays of ``people`` lasting at least ``min_los`` days (null fails)."""
    return (icustays.where(F.col("los") >= F.lit(min_los))
            .join(people.select("subject_id"), "subject_id", "left_semi"))


def _stay_order() -> Column:
    # intime ascending with nulls last, then stay_id: a struct compares field by field.
    return F.struct(F.col("intime").isNull().alias("no_intime"), F.col("intime"), F.col("stay_id"))


def first_stay_per_admission(stays: DataFrame) -> DataFrame:
    """One row per (subject_id, hadm_id): each column's first non-null value in stay order.

    A grouped ``min_by`` per column with the order struct, made null where the
    value is null so that row is skipped; the aggregate has a partial step and
    groups are admissions, which hold a handful of stays.
    """
    order = _stay_order()
    aggs = [F.min_by("stay_id", order).alias("stay_id")]
    for c in ["first_careunit", "last_careunit", "intime", "outtime", "los"]:
        aggs.append(F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c))
    return (stays.where(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull())
            .groupBy("subject_id", "hadm_id").agg(*aggs)
            .select(*STAY_COLUMNS))


def cohort_from(stays: DataFrame, people: DataFrame) -> DataFrame:
    first = first_stay_per_admission(stays)
    demo = people.select("subject_id", "gender", "anchor_age")
    return first.join(demo, "subject_id", "inner").select(*COHORT_COLUMNS)


def study_cohort(patients: DataFrame, icustays: DataFrame, diagnoses: DataFrame,
                 groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS,
                 min_age: int = presets.MIN_AGE,
                 min_los: float = presets.MIN_LOS_DAYS) -> DataFrame:
    """First qualifying ICU stay per admission of immunocompromised adults."""
    people = adults(coded_people(diagnoses, groups), patients, min_age)
    return cohort_from(qualifying_stays(icustays, people, min_los), people)


def index_admission_cohort(patients: DataFrame, icustays: DataFrame, diagnoses: DataFrame,
                           groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS,
                           min_age: int = presets.MIN_AGE,
                           min_los: float = presets.MIN_LOS_DAYS) -> DataFrame:
    """The cohort with diagnoses counted only from the stay's own admission.

    Later admissions' codes cannot qualify an earlier stay. The person must
    still be an adult; the result is a subset of ``study_cohort``'s admissions.
    """
    coded_adm = (matching_diagnoses(diagnoses, groups)
                 .where(F.col("hadm_id").isNotNull())
                 .select("hadm_id").distinct())
    demo = patients.select("subject_id", "gender", "anchor_age")
    people = demo.where(F.col("anchor_age") >= F.lit(min_age))
    stays = (icustays.where(F.col("los") >= F.lit(min_los))
             .join(coded_adm, "hadm_id", "left_semi")
             .join(people.select("subject_id"), "subject_id", "left_semi"))
    return cohort_from(stays, people)


def attrition(patients: DataFrame, icustays: DataFrame, diagnoses: DataFrame,
              groups: Mapping[str, list[str]] = presets.IMMUNO_CODE_GROUPS,
              min_age: int = presets.MIN_AGE,
              min_los: float = presets.MIN_LOS_DAYS) -> DataFrame:
    """The cohort funnel as rows (step_order, step, unit, n), one Spark job.

    Steps: coded people; adults; stays of the adults lasting ``min_los`` days;
    distinct admissions among them; final cohort rows. The branches share
    their scans and shuffles (exchange reuse), so this costs one cohort build.
    """
    coded = coded_people(diagnoses, groups)
    people = adults(coded, patients, min_age)
    stays = qualifying_stays(icustays, people, min_los)
    cohort = cohort_from(stays, people)

    def step(order: int, name: str, unit: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(order).cast("int").alias("step_order"), F.lit(name).alias("step"),
            F.lit(unit).alias("unit"), F.col("n").cast("long").alias("n"))

    admissions = stays.select("subject_id", "hadm_id").where(
        F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull()).distinct()
    parts = [
        step(1, "coded_people", "person", coded),
        step(2, "adults", "person", people),
        step(3, "stays_6h", "stay", stays),
        step(4, "first_stays", "admission", admissions),
        step(5, "final_rows", "row", cohort),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
