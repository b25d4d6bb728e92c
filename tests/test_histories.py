"""Timelines and daily snapshots on small tables made up for the tests."""

from collections import OrderedDict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cohortforge.operators import histories

START = datetime(2150, 1, 1, 12)


def hours(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_positions_run_through_parts_of_one_person(spark):
    rows = [(1, hours(i % 97), "chart", str(i % 5), float(i % 3), None, None) for i in range(4000)] + [(2, None, "lab", None, None, None, None)] * 3
    events = spark.createDataFrame(rows, "subject_id long, time timestamp_ntz, kind string, code string, number double, text string, hadm_id long")
    got = histories.in_order(events.repartition(7)).orderBy("subject_id", "position").collect()
    assert [r["position"] for r in got] == [*range(1, 4001), 1, 2, 3]
    assert [(r["time"], r["code"], r["number"]) for r in got[:4000]] == sorted((r[1], r[3], r[4]) for r in rows[:4000])


def test_marks_end_with_the_stay_and_before_death(spark):
    stays = spark.createDataFrame(
        [(1, 1, 1, START, hours(48)), (2, 2, 2, START, hours(90)), (3, 3, 3, START, None), (4, 4, 4, START, hours(23.9)), (5, 5, 5, None, START)],
        "stay_id long, subject_id long, hadm_id long, intime timestamp_ntz, outtime timestamp_ntz")
    admissions = spark.createDataFrame([(1, 1, hours(24 * 29 + 1)), (2, 2, hours(48)), (3, 3, None)], "subject_id long, hadm_id long, deathtime timestamp_ntz")
    got = histories.daily_marks(stays, admissions).orderBy("stay_id", "day").collect()
    assert [(r["stay_id"], r["day"], r["mark"], r["died"]) for r in got] == [
        (1, 1, hours(24), 0), (1, 2, hours(48), 1), (2, 1, hours(24), 1)]


def test_results_stored_after_a_mark_never_change_it(spark):
    items = OrderedDict(a=[1, 2], b=[3])
    marks = spark.createDataFrame([(7, hours(24 * d)) for d in (1, 2, 3)], "key long, mark timestamp_ntz")
    results = spark.createDataFrame([
        (7, hours(-900), None, 3, 5.0),
        (7, hours(10), hours(11), 1, 10.0), (7, hours(10), hours(30), 2, 20.0),  # of one time, known on two days
        (7, hours(20), hours(60), 1, 99.0),  # newer, but stored on the third day only
        (7, hours(23), None, 1, None), (7, hours(23), None, 1, float("nan")), (7, hours(73), None, 3, 1.0), (8, hours(1), None, 1, 1.0),
    ], "key long, charttime timestamp_ntz, storetime timestamp_ntz, itemid int, valuenum double")
    got = histories.latest_known(marks, results, "key", items).orderBy("mark").collect()
    assert [(r["a"], r["b"]) for r in got] == [(10.0, 5.0), (15.0, 5.0), (99.0, 5.0)]
    early = results.where(F.coalesce("storetime", "charttime") <= F.lit(hours(48)))
    assert histories.latest_known(marks, early, "key", items).orderBy("mark").collect()[:2] == got[:2]
