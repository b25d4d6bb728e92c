"""Survival, timelines, validation and links with death on small tables made up for the tests."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortforge.operators import profile, survival, timelines, validation

START = datetime(2150, 1, 1, 12)


def test_survival_of_deaths_and_discharges(spark):
    ends = spark.createDataFrame([("x", 1, True), ("x", 1, False), ("x", 2, False), ("x", 3, True), ("y", 0, False)],
                                 "code_group string, day int, died boolean")
    got = survival.survival_curves(ends).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("x", 1, 4, 1, 0.75), ("x", 3, 1, 1, 0.0)]


def test_ends_before_admission_count_as_day_zero(spark):
    cohort = spark.createDataFrame([(i, i) for i in range(4)], "subject_id long, hadm_id long")
    times = [(START - timedelta(days=2), None), (None, START + timedelta(days=1, hours=23)), (None, None)]
    admissions = spark.createDataFrame([(i, i, START, *t) for i, t in enumerate(times)],
                                       "subject_id long, hadm_id long, admittime timestamp_ntz, deathtime timestamp_ntz, dischtime timestamp_ntz")
    got = survival.hospital_ends(cohort, admissions).orderBy("subject_id").collect()
    assert [tuple(r) for r in got] == [(0, 0, True), (1, 1, False)]


def test_expected_deaths_come_from_alike_controls(spark):
    schema = "subject_id long, gender string, first_careunit string, anchor_age int, died int"
    patients = spark.createDataFrame([(i, None, "A", 40 + i, int(i == 0)) for i in range(4)] + [(9, "F", "B", 40, 1)], schema)
    controls = spark.createDataFrame([(100 + i, None, "A", 49, int(i == 0)) for i in range(8)] + [(200, None, "A", 50, 1)], schema)
    groups = spark.createDataFrame([(i, "any") for i in range(10)] + [(9, "hiv")], "subject_id long, code_group string")
    got = {r["code_group"]: tuple(r)[1:] for r in survival.excess_mortality(patients, controls, groups).collect()}
    assert got == {"any": (5, 4, 1, 0.5, 2.0), "hiv": (1, 0, 0, 0.0, None)}


def test_diagnosis_scan_corrects_for_many_tests(spark):
    people = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "subject_id long, died int")
    codes = [(i, 10, c) for i in range(100) for n, c in enumerate(["A01", "B02x", "C", "D04"]) if i % (n + 2) == 0 or (c == "D04" and i % 5 == 0)]
    diagnoses = spark.createDataFrame([*codes, *codes[:9], (1, 10, None), (500, 9, "Z99")], "subject_id long, icd_version int, icd_code string")
    got = {r["category"]: r for r in survival.diagnosis_scan(people, diagnoses).collect()}
    assert set(got) == {"A01", "B02", "C", "D04"}
    want = {}
    for category in got:
        own = {i for i, _, c in codes if c[:3] == category}
        dead = {i for i in range(100) if i % 5 == 0}
        a, b, c, d = (len(x) + 0.5 for x in (own & dead, own - dead, dead - own, set(range(100)) - dead - own))
        z = math.log(a * d / (b * c)) / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        want[category] = math.erfc(abs(z) / math.sqrt(2))
        assert got[category]["p_value"] == pytest.approx(want[category], rel=1e-9)
    for category, p in want.items():
        q = min(x * len(want) / sum(y <= x for y in want.values()) for x in want.values() if x >= p)
        assert got[category]["q_value"] == pytest.approx(q, rel=1e-9)


def test_later_measurements_never_change_earlier_hours(spark):
    stays = spark.createDataFrame([(1, START, None), (2, None, None)], "stay_id long, intime timestamp_ntz, outtime timestamp_ntz")
    rows = [(1, START + timedelta(minutes=m), item, v) for m, item, v in (
        (0, 220045, 80.0), (59, 220045, 90.0), (60, 220277, 97.0), (185, 220045, 70.0), (-1, 220045, 1.0), (200, 1, 5.0))]
    events = spark.createDataFrame([*rows, (2, START, 220045, 60.0)], "stay_id long, charttime timestamp_ntz, itemid int, valuenum double")
    got = [(r["hour"], r["heart_rate"], r["spo2"], r["temp"]) for r in timelines.hourly_timeline(stays, events).orderBy("hour").collect()]
    assert got == [(0, 85.0, None, None), (1, 85.0, 97.0, None), (3, 70.0, 97.0, None)]
    early = timelines.hourly_timeline(stays, events.where(F.col("charttime") < F.lit(START + timedelta(hours=2)))).orderBy("hour").collect()
    assert [(r["hour"], r["heart_rate"], r["spo2"], r["temp"]) for r in early] == got[:2]


def test_failing_rows_appear_once_for_every_broken_rule(spark):
    tables = {
        "patients": spark.createDataFrame([(1,)], "subject_id long"),
        "admissions": spark.createDataFrame([(1, 10)], "subject_id long, hadm_id long"),
        "icustays": spark.createDataFrame([(1, 10, 5, START, START + timedelta(hours=1))],
                                          "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz"),
        "chartevents": spark.createDataFrame(
            [(1, 10, 5, START, "good"), (1, 10, 5, START + timedelta(hours=2), "late"), (2, 10, 5, START, "person"), (2, 10, 5, START, "person"),
             (1, None, 6, START, "stay")], "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, value string"),
    }
    got = sorted((r["value"], r["rule"]) for r in validation.broken_rules(tables, "chartevents").collect())
    assert got == [("late", "inside"), *[("person", rule) for rule in ("admission", "admission", "person", "person", "stay", "stay")], ("stay", "stay")]


def test_columns_without_values_are_described_by_a_row(spark):
    got = profile.describe(spark.createDataFrame([], "age int, los double"), ["age", "los"]).collect()
    assert sorted(tuple(r)[:3] for r in got) == [("age", 0, None), ("los", 0, None)]
