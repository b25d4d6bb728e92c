"""The whole mortality study, from raw tables to leaderboard, restartable by stage.

Stages: typed tables, study cohort, feature table, model matrix, leaderboard.
Each stage writes its output as Parquet under the study folder, and a stage
whose output is complete (Spark's ``_SUCCESS`` marker is present) is read
back instead of recomputed. A run stopped part-way therefore resumes at the
first unfinished stage, and a finished run returns its saved leaderboard.
Saved stage outputs also cut the lineage: the model fits read the matrix
from storage, not through the event aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.trained import leaderboard, trained_on
from ..session import output_dir
from ..sources.files import is_complete
from ..sources.tables import CLINICAL_TABLES, Tables, input_tag
from .cohort import study_cohort_of
from .features import feature_table_of

def stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The saved output at ``path``, built and written first when it is not complete."""
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mortality_study_end_to_end(spark: SparkSession, data_dir: str,
                               target: str | None = None) -> DataFrame:
    """Run or resume the study and return its leaderboard (best ROC AUC first).

    Stage outputs go below ``target`` to a folder named after the present files of
    ``data_dir``, so a run never reuses stages of other or older input.
    """
    root = f"{target or output_dir(spark, 'study')}/{input_tag(spark, data_dir)}"
    raw = Tables(spark, data_dir)
    typed_dir = f"{root}/typed"
    for name in CLINICAL_TABLES:
        stage(spark, f"{typed_dir}/{name}.parquet", lambda name=name: raw[name])

    typed = Tables(spark, typed_dir)
    cohort = stage(spark, f"{root}/study_cohort", lambda: study_cohort_of(typed))
    ft = stage(spark, f"{root}/feature_table", lambda: feature_table_of(typed, cohort))

    trained = trained_on(spark, f"{root}/models", lambda: ft)
    trained.train()
    trained.failures().write.mode("overwrite").parquet(f"{root}/leaderboard_failures")
    board = stage(spark, f"{root}/leaderboard", lambda: leaderboard(trained.scores()))
    return board.orderBy(F.desc_nulls_last("auc"), F.asc("model"))
