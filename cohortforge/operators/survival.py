"""Survival in hospital, deaths against comparable patients, and links between diagnoses and death."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cohort import diagnoses_in_code_sets

MATCHED_ON = ("gender", "first_careunit", "age_band")


def people_in_code_groups(diagnoses: DataFrame) -> DataFrame:
    """One row per person and code group, and one with the group ``any``."""
    tagged = diagnoses_in_code_sets(diagnoses).where("subject_id IS NOT NULL").select("subject_id", "code_group").distinct()
    return tagged.unionByName(tagged.select("subject_id", F.lit("any").alias("code_group")).distinct())


def hospital_ends(cohort: DataFrame, admissions: DataFrame) -> DataFrame:
    """Each cohort row's whole days in hospital and whether they end in death; rows without an end are left out.

    An end before admission counts as day 0.
    """
    end = F.coalesce("deathtime", "dischtime")
    days = F.greatest(F.timestamp_diff("DAY", F.col("admittime"), end), F.lit(0)).cast("int")
    return (cohort.select("subject_id", "hadm_id").join(admissions, ["subject_id", "hadm_id"])
            .where(F.col("admittime").isNotNull() & end.isNotNull())
            .select("subject_id", days.alias("day"), F.col("deathtime").isNotNull().alias("died")))


def survival_curves(ends: DataFrame, group: str = "code_group") -> DataFrame:
    """Kaplan-Meier curves: for each group and day with deaths, those at risk, the deaths and the share surviving.

    ``ends`` has each row's group, last day and whether it died. The windows run over one row a day, not over patients.
    """
    days = ends.groupBy(group, "day").agg(F.count("*").alias("ended"), F.count_if("died").alias("deaths"))
    later = Window.partitionBy(group).orderBy(F.desc("day"))
    so_far = Window.partitionBy(group).orderBy("day")
    return (days.withColumn("at_risk", F.sum("ended").over(later)).where("deaths > 0")
            .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far))
            .select(group, "day", "at_risk", "deaths", "survival"))


def excess_mortality(patients: DataFrame, controls: DataFrame, groups: DataFrame) -> DataFrame:
    """Per code group, deaths among patients against those expected from controls alike in gender, unit and age.

    Both sides have ``subject_id``, gender, first_careunit, anchor_age and ``died`` (0 or 1); ``groups``
    has each person's code groups. Controls are reduced to one row for each combination first.
    """
    band = F.floor(F.col("anchor_age") / 10).alias("age_band")
    share = (controls.select("*", band).groupBy(*MATCHED_ON).agg(F.avg("died").alias("share"))
             .withColumnsRenamed({c: f"_{c}" for c in MATCHED_ON}))
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MATCHED_ON]
    rows = patients.select("*", band).join(share, alike, "left").join(groups, "subject_id")
    known = F.col("share").isNotNull()
    return (rows.groupBy("code_group").agg(
        F.count("*").alias("stays"), F.count_if(known).alias("comparable"), F.count_if(known & (F.col("died") == 1)).alias("deaths"),
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("expected_deaths"))
        .withColumn("ratio", F.try_divide(F.col("deaths").cast("double"), F.col("expected_deaths"))))


def diagnosis_scan(people: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Each diagnosis category's link with death among ``people`` (subject_id, died), with a false discovery rate.

    A category is a code version and the code's first three characters. The odds ratio adds a half to all
    four counts; p is that of its logarithm over the standard error, and q the Benjamini-Hochberg value.
    """
    whole = people.agg(F.count("*").alias("all_people"), F.sum("died").alias("all_deaths")).first()
    living, dead = whole["all_people"] - (whole["all_deaths"] or 0), whole["all_deaths"] or 0
    pairs = (diagnoses.where("icd_code IS NOT NULL")
             .select("subject_id", "icd_version", F.substring("icd_code", 1, 3).alias("category")).distinct())
    found = pairs.join(people, "subject_id").groupBy("icd_version", "category").agg(
        F.count("*").alias("people"), F.sum("died").cast("long").alias("deaths"))
    a, b = F.col("deaths") + 0.5, F.col("people") - F.col("deaths") + 0.5
    c, d = F.lit(dead) - F.col("deaths") + 0.5, F.lit(living) - (F.col("people") - F.col("deaths")) + 0.5
    z = F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    tested = found.withColumn("odds_ratio", a * d / (b * c)).withColumn("p_value", two_sided(z))
    # One row a category: there are at most a few tens of thousands, however many people.
    rank = F.count("*").over(Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tests = F.count("*").over(Window.partitionBy())
    best = F.min("_q").over(Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (tested.withColumn("_q", F.col("p_value") * tests / rank).withColumn("q_value", best)
            .select("icd_version", "category", "people", "deaths", "odds_ratio", "p_value", "q_value"))


def two_sided(z: Column) -> Column:
    """The chance that a standard normal value lies farther from 0 than ``z`` does."""
    @F.pandas_udf("double")
    def tail(values: pd.Series) -> pd.Series:
        return values.map(lambda x: math.erfc(abs(x) / math.sqrt(2.0))).astype("float64")

    return tail(z)
