"""Scalar column functions of the study, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender encoding for modelling: exactly 'M' is 1, exactly 'F' is 0.
GENDER_CODES = {"M": 1, "F": 0}

# A number as text: optional sign, digits with optional fraction (or a fraction
# alone), optional exponent. 'NaN', 'inf' and empty text are not numbers.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def encode_gender(gender: Column) -> Column:
    """1 for exactly 'M', 0 for exactly 'F', null for anything else."""
    return (F.when(gender == F.lit("M"), F.lit(1))
            .when(gender == F.lit("F"), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def is_numeric_text(text: Column) -> Column:
    """True when the trimmed text is a plain decimal or scientific number."""
    return F.coalesce(F.trim(text).rlike(NUMERIC_TEXT), F.lit(False))


def lenient_double(c: Column) -> Column:
    """A number, or null when the value is not numeric text; NaN becomes null."""
    as_text = c.cast("string")
    parsed = F.when(is_numeric_text(as_text), F.trim(as_text).try_cast("double"))
    return F.nanvl(parsed, F.lit(None).cast("double"))


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def finite_double_sql(name: str) -> str:
    """SQL for ``lenient_double`` of a numeric column: the value as a double,
    null for NaN and infinities (whose text is not a number)."""
    x = f"CAST({sql_name(name)} AS DOUBLE)"
    return f"CASE WHEN isnan({x}) OR abs({x}) = double('Infinity') THEN NULL ELSE {x} END"


def gender_code_sql(name: str) -> str:
    """SQL for ``encode_gender``: 1 for exactly 'M', 0 for exactly 'F', else null."""
    return f"CAST(CASE WHEN {sql_name(name)} = 'M' THEN 1 WHEN {sql_name(name)} = 'F' THEN 0 END AS INT)"


def null_if_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves to even, as pandas does.

    Spark's ``round`` rounds the decimal text half up (20.05 -> 20.1); scaling
    and ``rint`` rounds the binary value, giving 20.0 like pandas.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def days_between(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(86400e6)
