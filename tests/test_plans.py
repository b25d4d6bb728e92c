"""Physical-plan properties of the feature table and the cohort.

The feature table must read each event table once, with the item filter and
the column projection in the Parquet scan, and run no Python in its plan, so
its cost stays one pass over the events and JVM-side at any scale.
"""

import re

from cohortforge.jobs import cohort, features
from cohortforge.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.split("\n")
            if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_feature_table_scans_each_event_table_once_with_pushdown(spark, sf0001):
    plan = _plan(features.build_feature_table(spark, sf0001))
    for table in ("chartevents", "labevents", "outputevents", "procedureevents"):
        scans = _scans(plan, table)
        assert len(scans) == 1, (table, len(scans))
        assert "PushedFilters: [In(itemid" in scans[0], table
        read = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
        assert len(read.split(",")) <= 3, (table, read)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cohort_plan_has_no_python_and_prunes_columns(spark, sf0001):
    plan = _plan(cohort.study_cohort_of(Tables(spark, sf0001)))
    assert "Python" not in plan and "ArrowEval" not in plan
    for scan in _scans(plan, "diagnoses_icd"):
        read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "seq_num" not in read and "icd_version" not in read
