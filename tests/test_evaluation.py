"""Resampling, importance, later patients, drift and indexed imputation on tables made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortforge.operators import knn_impute


def test_indexed_neighbours_are_nearly_all_the_true_ones(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 3)) @ rng.normal(size=(3, 8)) + 0.1 * rng.normal(size=(6000, 8))
    gaps = rng.choice(6000, 200, replace=False)
    x[gaps, 0] = np.nan
    values = spark.createDataFrame(pd.DataFrame(x, columns=[f"c{j}" for j in range(8)]).reset_index(names="id").astype({"id": "int64"}))
    values = values.select("id", *[F.nanvl(f"c{j}", F.lit(None)).alias(f"c{j}") for j in range(8)])
    got = np.array([r[0] for r in knn_impute.knn_impute(values, "id", [f"c{j}" for j in range(8)], searched=300)
                    .where(F.col("id").isin(gaps.tolist())).orderBy("id").select("c0").collect()])
    donors = np.setdiff1d(np.arange(6000), gaps)
    apart = ((x[np.sort(gaps), None, 1:] - x[None, donors, 1:]) ** 2).sum(2)
    want = x[donors[np.argsort(apart, 1)[:, :5]], 0].mean(1)
    assert np.isfinite(got).all()
    # A mean of five true neighbours is met exactly; one missed neighbour changes it.
    assert np.isclose(got, want).mean() > 0.75
