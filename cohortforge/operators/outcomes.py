"""Death-within-horizon labels.

The horizon runs from hospital admission (not ICU admission), and only the
same admission's in-hospital ``deathtime`` is seen. A negative interval
(death stamped before admission) counts as a death; no death time, or no
matching admission, is label 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.scalars import days_between


def days_to_death(cohort: DataFrame, admissions: DataFrame) -> DataFrame:
    """Cohort rows with ``days_to_death`` (signed, fractional; null without a death)."""
    adm = admissions.select("subject_id", "hadm_id", "admittime", "deathtime")
    return (cohort.join(adm, ["subject_id", "hadm_id"], "left")
            .withColumn("days_to_death", days_between(F.col("admittime"), F.col("deathtime")))
            .drop("admittime", "deathtime"))


def horizon_label(days: str = "days_to_death", horizon: int = presets.MORTALITY_HORIZON_DAYS):
    return F.when(F.col(days) <= F.lit(float(horizon)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def mortality_label(cohort: DataFrame, admissions: DataFrame,
                    horizon: int = presets.MORTALITY_HORIZON_DAYS) -> DataFrame:
    """One row per cohort row: keys, ``days_to_death`` and ``mortality_28day``."""
    d = days_to_death(cohort.select("subject_id", "hadm_id", "stay_id"), admissions)
    return d.select("subject_id", "hadm_id", "stay_id", "days_to_death",
                    horizon_label("days_to_death", horizon).alias("mortality_28day"))


def horizon_labels(cohort: DataFrame, admissions: DataFrame,
                   horizons: Sequence[int] = presets.DEFAULT_HORIZONS) -> DataFrame:
    """One row per cohort row and horizon; a label never falls as the horizon grows."""
    d = days_to_death(cohort.select("subject_id", "hadm_id", "stay_id"), admissions)
    h = F.explode(F.array(*[F.lit(int(x)) for x in sorted(set(horizons))])).alias("horizon_days")
    with_h = d.select("hadm_id", "days_to_death", h)
    label = F.when(F.col("days_to_death") <= F.col("horizon_days").cast("double"), F.lit(1)) \
        .otherwise(F.lit(0)).cast("int")
    return with_h.select("hadm_id", F.col("horizon_days").cast("int"), label.alias("label"))
