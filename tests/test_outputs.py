"""Written outputs: CSV folders, the cohort tables and the streaming summaries. The rows are made up here."""

import datetime as dt
import importlib
import os

from pyspark.sql import functions as F

cohort, io = (importlib.import_module(f"cohortforge.jobs.{m}") for m in ("cohort", "io"))
metrics = importlib.import_module("cohortforge.operators.metrics")
presets = importlib.import_module("cohortforge.presets")
session = importlib.import_module("cohortforge.session")
summaries = importlib.import_module("cohortforge.streaming.summaries")


def test_csv_round_trip_keeps_every_text(spark, tmp_path):
    texts = [" M", "M ", "", None, 'a "quoted" word', "two\nlines", "042", "a,b", '""']
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    io.write_csv(df, str(tmp_path / "out"))
    got = io.read_csv(spark, str(tmp_path / "out"), df.schema).orderBy("id").collect()
    assert [r["text"] for r in got] == texts


def test_cohort_is_written_with_its_summaries(spark, sf0001):
    got = cohort.build_study_cohort(spark, sf0001)
    target = session.output_dir(spark, "cohort", session.folder_tag(sf0001))
    saved = spark.read.parquet(f"{target}/study_cohort")
    assert sorted(saved.collect()) == sorted(got.collect())
    assert spark.read.parquet(f"{target}/attrition").count() == 5
    assert spark.read.parquet(f"{target}/age_los_summary").count() == 2


def test_stream_resumes_and_follows_its_output_folder(spark, tmp_path):
    source, keys = str(tmp_path / "chartevents.parquet"), spark.createDataFrame([(1,), (2,)], "stay_id long")
    item = next(iter(presets.VITAL_ITEMS.values()))[0]
    schema = ("subject_id long, hadm_id long, stay_id long, caregiver_id long, charttime timestamp_ntz, "
              "storetime timestamp_ntz, itemid int, value string, valuenum double, valueuom string, warning int")
    when = dt.datetime(2150, 1, 1)

    def arrive(*readings):
        rows = [(1, 1, stay, 1, when, when, item, str(v), v, "u", 0) for stay, v in readings]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def summary():
        rows = summaries.run_concept_stream(spark, source, "chartevents", "stay_id", presets.VITAL_ITEMS, keys, "test")
        columns = presets.concept_columns(presets.VITAL_ITEMS)[:3]
        return {r["stay_id"]: sorted(r[c] for c in columns) for r in rows.collect()}

    arrive((1, 60.0), (2, 80.0))
    arrive((1, 70.0))
    assert summary() == {1: [60.0, 65.0, 70.0], 2: [80.0, 80.0, 80.0]}
    arrive((1, 80.0))
    assert summary() == {1: [60.0, 70.0, 80.0], 2: [80.0, 80.0, 80.0]}
    before = spark.conf.get(session.OUTPUT_DIR_CONF)
    spark.conf.set(session.OUTPUT_DIR_CONF, os.path.join(str(tmp_path), "moved"))
    try:
        assert summary() == {1: [60.0, 70.0, 80.0], 2: [80.0, 80.0, 80.0]}
    finally:
        spark.conf.set(session.OUTPUT_DIR_CONF, before)


def test_precision_recall_needs_no_cartesian_product(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = spark.range(500).select((F.col("id") % 97).cast("double").alias("s"), (F.col("id") % 3 == 0).cast("int").alias("y"))
        points = metrics.precision_recall_points(scores, "s", "y")
        assert "CartesianProduct" not in points._jdf.queryExecution().toString()
        spread = metrics.precision_recall_points(scores.repartition(7), "s", "y")
        assert sorted(points.collect()) == sorted(spread.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
