"""Declared schemas and readers for the eight clinical tables.

Columns are bound by name, never by position: a CSV header or a Parquet file
may carry more columns, in any order. Codes stay text so leading zeros
survive, keys are 64-bit, timestamps carry no zone, and NaN in a double column
becomes SQL NULL (NaN compares greater than every number in Spark and would
poison min, max and mean).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .files import path_exists, state_tag

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "patients": [
        ("subject_id", _L), ("gender", _S), ("anchor_age", _I),
        ("anchor_year", _I), ("anchor_year_group", _S), ("dod", _DATE),
    ],
    "admissions": [
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("dischtime", _TS),
        ("deathtime", _TS), ("admission_type", _S), ("admission_location", _S),
        ("discharge_location", _S), ("insurance", _S), ("race", _S),
        ("hospital_expire_flag", _I),
    ],
    "icustays": [
        ("stay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("first_careunit", _S),
        ("last_careunit", _S), ("intime", _TS), ("outtime", _TS), ("los", _D),
    ],
    "diagnoses_icd": [
        ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd_code", _S),
        ("icd_version", _I),
    ],
    "chartevents": [
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L),
        ("charttime", _TS), ("storetime", _TS), ("itemid", _I), ("value", _S),
        ("valuenum", _D), ("valueuom", _S), ("warning", _I),
    ],
    "labevents": [
        ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("specimen_id", _L),
        ("itemid", _I), ("charttime", _TS), ("storetime", _TS), ("value", _S),
        ("valuenum", _D), ("valueuom", _S), ("ref_range_lower", _D),
        ("ref_range_upper", _D), ("flag", _S), ("priority", _S), ("comments", _S),
    ],
    "outputevents": [
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L),
        ("charttime", _TS), ("storetime", _TS), ("itemid", _I), ("value", _D),
        ("valueuom", _S),
    ],
    "procedureevents": [
        ("orderid", _L), ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L),
        ("caregiver_id", _L), ("starttime", _TS), ("endtime", _TS), ("storetime", _TS),
        ("itemid", _I), ("value", _D), ("valueuom", _S), ("location", _S),
        ("ordercategoryname", _S), ("statusdescription", _S), ("linkorderid", _L),
    ],
}

CLINICAL_TABLES = tuple(SCHEMAS)


def struct_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def _typed(c: str, t: T.DataType, source_type: T.DataType | None) -> str:
    """SQL text giving column ``c`` the declared type ``t``."""
    col = "`" + c.replace("`", "``") + "`"
    target = t.simpleString()
    if source_type == t:
        out = col
    elif isinstance(t, T.StringType):
        out = f"CAST({col} AS STRING)"
    elif isinstance(source_type, T.StringType):
        # Text input (CSV): lenient cast, so a bad cell is null rather than an error.
        if isinstance(t, (T.LongType, T.IntegerType)):
            # Ids written as floats ("12.0") go through decimal first.
            out = f"TRY_CAST(TRY_CAST(trim({col}) AS DECIMAL(38,6)) AS {target})"
        else:
            out = f"TRY_CAST(trim({col}) AS {target})"
    else:
        out = f"CAST({col} AS {target})"
    if isinstance(t, T.DoubleType):
        out = f"nanvl({out}, CAST(NULL AS DOUBLE))"
    return f"{out} AS {col}"


def bind(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name`` by column name.

    Missing declared columns raise; extra source columns are dropped. Output
    columns follow the declared order. The projection is one SQL select list.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in SCHEMAS[name] if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.selectExpr(*[_typed(c, t, present[c]) for c, t in SCHEMAS[name]])


def table_path(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a table's file or folder; where there is none, those of a Parquet table."""
    root = data_dir.rstrip("/")
    for suffix, fmt in ((".parquet", "parquet"), (".csv.gz", "csv"), (".csv", "csv")):
        if path_exists(spark, f"{root}/{name}{suffix}"):
            return f"{root}/{name}{suffix}", fmt
    return f"{root}/{name}.parquet", "parquet"


def input_tag(spark: SparkSession, data_dir: str) -> str:
    """A short name for the present contents of a folder's clinical tables, for results saved from them."""
    return state_tag(spark, *[table_path(spark, data_dir, name)[0] for name in CLINICAL_TABLES])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table file as stored: Parquet as typed, CSV as headed text."""
    path, fmt = table_path(spark, data_dir, name)
    if fmt == "parquet":
        return spark.read.parquet(path)
    # Every CSV column is read as text and cast by name later: a CSV schema binds
    # by position, and type inference would turn the code 042 into 42.
    return spark.read.csv(path, header=True, inferSchema=False, escape='"')


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read clinical table ``name`` from ``data_dir`` bound to its declared schema."""
    return bind(read_raw(spark, data_dir, name), name)


class Tables:
    """Lazily read clinical tables of one data folder, each read once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
