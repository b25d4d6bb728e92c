"""Table profiles, audits and descriptive statistics, as DataFrames.

Every profile is an aggregate that Spark computes in parallel with a
map-side partial step; only tiny result frames reach the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalars import NUMERIC_TEXT, round_half_even, sql_name
from .ranking import running_totals


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long(df: DataFrame, cols: Sequence[str], name: str = "variable",
          value: str = "x") -> DataFrame:
    """Stack numeric columns into (name, value) rows, values as double."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], list(cols), name, value)


def describe(df: DataFrame, cols: Sequence[str], quartiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics at ``p (n - 1)``
    (as pandas does). Order statistics come from running counts over the
    distinct values, computed with bucketed windows, so no task holds a
    whole column.
    """
    long = _long(df, cols).where(F.col("x").isNotNull())
    basic = long.groupBy("variable").agg(
        F.count("x").cast("long").alias("count"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))

    counts = long.groupBy("variable", "x").agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, "x", ["c"], partition=["variable"])
    n = basic.select("variable", F.col("count").alias("_n"))
    with_n = cum.join(n, "variable")
    aggs = []
    for i, p in enumerate(quartiles):
        h = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        # The value at 0-based position k is the smallest x whose running count exceeds k.
        aggs.append(F.min(F.when(F.col("cum_c") > lo, F.col("x"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum_c") > hi, F.col("x"))).alias(f"_hi{i}"))
        aggs.append(F.first(h - lo).alias(f"_fr{i}"))
    qs = with_n.groupBy("variable").agg(*aggs)
    names = ["q25", "q50", "q75"] if tuple(quartiles) == (0.25, 0.5, 0.75) else [
        f"q{int(round(p * 100))}" for p in quartiles]
    qcols = [(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
             for i, nm in enumerate(names)]
    out = basic.join(qs.select("variable", *qcols), "variable", "left")
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")  # columns without values have a row too
    return every.join(out, "variable", "left").select(
        "variable", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", *names, "max")


def approx_quantiles(df: DataFrame, cols: Sequence[str],
                     probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error at most n / accuracy) per column.

    ``percentile_approx`` keeps a bounded-size summary per group, merged
    across tasks, so memory does not grow with the rows.
    """
    long = _long(df, cols).where(F.col("x").isNotNull())
    q = long.groupBy("variable").agg(
        F.percentile_approx("x", list(probs), accuracy).alias("_q"))
    p = F.array(*[F.lit(float(v)) for v in probs])
    return q.select("variable", F.arrays_zip(p.alias("p"), F.col("_q").alias("value")).alias("z")) \
        .select("variable", F.explode("z").alias("z")) \
        .select("variable", F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first, then by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).cast("long").alias(name))
            .orderBy(F.desc(name), F.asc(col)))


def explore_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, column count and column names joined by a comma."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.lit(",".join(df.columns)).alias("column_names")))
    return _union(frames)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal to nulls) and repeated rows.

    A grouped count over all columns; the partial aggregate collapses repeats
    inside each task before the shuffle.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("_c"))
        frames.append(groups.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return _union(frames)


def diagnosis_code_audit(diagnoses: DataFrame) -> DataFrame:
    """Per icd_version: rows, null codes, lower-case, edge blanks, dotted and repeats."""
    groups = diagnoses.groupBy(*diagnoses.columns).agg(F.count(F.lit(1)).alias("_c"))
    code = F.col("icd_code")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0)).cast("long")

    return groups.groupBy("icd_version").agg(
        F.sum("_c").cast("long").alias("rows"),
        weighted(code.isNull()).alias("null_code"),
        weighted(code.rlike(r"\p{Ll}")).alias("lower_case"),
        weighted(code.rlike(r"^\s|\s$")).alias("edge_space"),
        weighted(F.instr(code, ".") > 0).alias("dotted"),
        (F.sum("_c") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def event_item_volume(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per event table and item: rows, null or NaN values and distinct people."""
    frames = []
    for name, (df, value) in tables.items():
        v = F.col(value)
        missing = v.isNull() | (F.isnan(v) if isinstance(df.schema[value].dataType,
                                                          (T.DoubleType, T.FloatType)) else F.lit(False))
        frames.append(df.groupBy("itemid").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(missing).cast("long").alias("null_values"),
            F.count_distinct("subject_id").cast("long").alias("subjects"),
        ).select(F.lit(name).alias("table_name"), "itemid", "rows", "null_values", "subjects"))
    return _union(frames)


def chart_value_parse_audit(chartevents: DataFrame) -> DataFrame:
    """Per item: how often the text value is a number and whether it equals valuenum."""
    text = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    numeric = F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))
    parsed = text.try_cast("double")
    mismatch = numeric & (F.col("valuenum").isNull() | (parsed != F.col("valuenum")))
    return chartevents.groupBy("itemid").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(numeric).cast("long").alias("numeric_text"),
        F.count_if(F.col("value").isNotNull() & ~numeric).cast("long").alias("other_text"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_text"),
        F.count_if(F.col("valuenum").isNull()).cast("long").alias("valuenum_null"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).cast("long").alias("mismatch"),
    )


def missingness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: 1-based position, missing count (null, or NaN for doubles) and percent.

    One aggregate over the table computes every count; percent is rounded to
    one decimal with halves to even.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}

    def miss(c: str) -> Column:
        q = sql_name(c)
        m = f"{q} IS NULL"
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            m += f" OR isnan({q})"
        return F.expr(f"count_if({m}) AS {q}")

    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[miss(c) for c in cols])
    stack = ", ".join(f"{i + 1}, '{c}', `{c}`" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (position, column_name, n_missing)")
    pct = round_half_even(F.try_divide(F.col("n_missing") * F.lit(100.0), F.col("_rows").cast("double")))
    return long.select("column_name", F.col("position").cast("int"),
                       F.col("n_missing").cast("long"), pct.alias("pct_missing"))


def first_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest first column, ties by the other columns, nulls last."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in df.columns]).limit(n)
