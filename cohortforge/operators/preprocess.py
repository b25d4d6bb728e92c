"""Model-matrix preparation: encoding, pruning, scaling, splits and folds.

Fitting is separate from applying: ``fit_standardizer`` and
``sparse_feature_decisions`` return small statistics that the caller may fit
on training rows only. (The study itself prunes and imputes before the split
and scales before the folds, which leaks test information into training;
the job functions keep that order, the operators do not force it.)

Splits and folds rank rows inside each class by a seeded 64-bit hash of the
key, so the same rows and seed give the same assignment whatever the
partitioning, and class sizes are exact, unlike ``randomSplit``/``sampleBy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import presets
from ..functions.scalars import finite_double_sql, gender_code_sql, lenient_double, sql_name
from .profile import missingness
from .ranking import running_totals


def encoded_candidates(ft: DataFrame, candidates: Sequence[str],
                       keep: Sequence[str] = ("stay_id", "subject_id", "hadm_id",
                                              presets.LABEL_COLUMN)) -> DataFrame:
    """Keys, label and every candidate feature as a double; gender encoded M=1, F=0.

    Numeric columns take one SQL cast each (NaN and infinities become null,
    as lenient parsing of their text would give); text columns are parsed
    leniently.
    """
    types = {f.name: f.dataType for f in ft.schema.fields}
    cols: list[Column] = [F.col(k) for k in keep if k in ft.columns]
    for c in candidates:
        if c == "gender":
            cols.append(F.expr(f"CAST({gender_code_sql(c)} AS DOUBLE) AS {sql_name(c)}"))
        elif isinstance(types[c], T.NumericType):
            cols.append(F.expr(f"{finite_double_sql(c)} AS {sql_name(c)}"))
        else:
            cols.append(lenient_double(F.col(c)).alias(c))
    return ft.select(*cols)


def sparse_feature_decisions(df: DataFrame, candidates: Sequence[str],
                             max_pct: float = presets.MAX_MISSING_PCT) -> DataFrame:
    """Per candidate: rounded missing percent and ``kept`` (pct <= max_pct)."""
    m = missingness(df, candidates)
    return m.select(F.col("column_name").alias("feature"), "pct_missing",
                    (F.col("pct_missing") <= F.lit(max_pct)).alias("kept"))


def kept_features(decisions: DataFrame) -> list[str]:
    """The kept feature names, in candidate order (a small driver-side list)."""
    rows = decisions.select("feature", "kept").collect()
    return [r["feature"] for r in rows if r["kept"]]


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per feature over non-null values; zero or undefined std is 1."""
    aggs = []
    for c in features:
        aggs += [F.expr(f"avg({sql_name(c)}) AS {sql_name('m_' + c)}"),
                 F.expr(f"stddev_pop({sql_name(c)}) AS {sql_name('s_' + c)}")]
    row = df.agg(*aggs).collect()[0]
    stats = {}
    for c in features:
        mean = row[f"m_{c}"]
        std = row[f"s_{c}"]
        if std is None or std == 0 or math.isnan(std):
            std = 1.0
        stats[c] = (0.0 if mean is None else float(mean), float(std))
    return stats


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - mean) / std`` per fitted feature; null stays null."""
    out = []
    for c in df.columns:
        q = sql_name(c)
        if c in stats:
            m, s = stats[c]
            out.append(f"({q} - {_double_sql(m)}) / {_double_sql(s)} AS {q}")
        else:
            out.append(q)
    return df.selectExpr(*out)


def _double_sql(x: float) -> str:
    return "(" + repr(float(x)).replace("e", "E") + "D)"


def _hash_rank(df: DataFrame, key: str, label: str, seed: int, salt: str) -> DataFrame:
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))
    ranked = running_totals(df.withColumn("_h", h).withColumn("_one", F.lit(1)), "_h", ["_one"],
                            partition=[label], tiebreak=[key], prefix="_rank")
    return ranked.withColumnRenamed("_rank_one", "_rank").drop("_h", "_one")


def class_test_quota(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class: ``ceil(fraction n)`` shared in proportion, largest remainders first."""
    n = sum(counts.values())
    total = math.ceil(fraction * n - 1e-9)
    quota = {c: (total * k) // n for c, k in counts.items()} if n else {}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n) if n else 0, c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str = "stay_id", label: str = presets.LABEL_COLUMN,
                     test_fraction: float = presets.TEST_FRACTION,
                     seed: int = presets.SEED) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_fraction n)`` rows, shared among classes in proportion."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = class_test_quota(counts, test_fraction)
    ranked = _hash_rank(df, key, label, seed, "split")
    limit = F.lit(0)
    for c, q in quota.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(limit)
    return ranked.withColumn("is_test", F.col("_rank") <= limit).drop("_rank")


def stratified_folds(df: DataFrame, key: str = "stay_id", label: str = presets.LABEL_COLUMN,
                     n_folds: int = presets.N_FOLDS, seed: int = presets.SEED) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1; within each class fold sizes differ by at most one."""
    ranked = _hash_rank(df, key, label, seed, "folds")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % F.lit(n_folds)).cast("int")).drop("_rank")
