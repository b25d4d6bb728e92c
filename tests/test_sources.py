"""Reading clinical tables from headed CSV text: binding by name and lenient casts."""

import math
import os

from cohortforge.sources.tables import read_table


def test_csv_binds_by_name_and_casts_leniently(spark, tmp_path):
    # Made-up diagnosis and output rows; columns are out of order and one is extra.
    folder = str(tmp_path)
    with open(os.path.join(folder, "diagnoses_icd.csv"), "w") as f:
        f.write("icd_code,extra,hadm_id,subject_id,seq_num,icd_version\n")
        f.write("042,x,20.0,10,1,9\n")
        f.write(" C509 ,y,21,11,2,10\n")
        f.write(",z,bad,12,3,ten\n")
    with open(os.path.join(folder, "outputevents.csv"), "w") as f:
        f.write("subject_id,hadm_id,stay_id,caregiver_id,charttime,storetime,itemid,value,valueuom\n")
        f.write("1,2,3,,2150-01-01 10:00:00,2150-01-01 10:05:00,226559,NaN,mL\n")
        f.write("1,2,3,4,not a time,,226559, 25.5 ,ml\n")
    dx = read_table(spark, folder, "diagnoses_icd")
    assert dx.columns == ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"]
    assert [f.dataType.simpleString() for f in dx.schema.fields] == [
        "bigint", "bigint", "int", "string", "int"]
    rows = sorted(dx.collect(), key=lambda r: r["subject_id"])
    assert rows[0]["icd_code"] == "042" and rows[0]["hadm_id"] == 20
    assert rows[1]["icd_code"] == " C509 "          # codes stay as written
    assert rows[2]["hadm_id"] is None and rows[2]["icd_version"] is None and rows[2]["icd_code"] is None

    out = read_table(spark, folder, "outputevents")
    got = sorted(out.collect(), key=lambda r: r["caregiver_id"] or 0)
    assert got[0]["value"] is None                   # NaN becomes null
    assert got[0]["charttime"].year == 2150
    assert got[1]["charttime"] is None and math.isclose(got[1]["value"], 25.5)
