"""Whitened vectors against numpy. All vectors are made up."""

import importlib

import numpy as np

whitening = importlib.import_module("cohortforge.llm.whitening")
SCHEMA = "vec_id long, vector array<long>"


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 6)) * 100).astype(int) + 1_000_000
    x = np.concatenate([x, x[:1]])
    table = [(i % 1500, v.tolist()) for i, v in enumerate(x)]
    odd = [(-1, None), (-2, []), (-3, [1, None, 3, 4, 5, 6]), (-4, [1, 2])]
    got = whitening.whiten(spark.createDataFrame(table + odd, SCHEMA), 4).toPandas()
    assert len(got) == 4 * len(x) and set(got["n"]) == {len(x)} and got["identity_error"].max() < 1e-9
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:1500, ::-1][:, :4]
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(wide * np.sign((wide * want).sum(0)) - want).max() < 1e-6
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert all(int(d) == deviation[i] for i, d in zip(got["vec_id"], got["deviation"], strict=True))
    share = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(share, values[::-1][:4] / values.sum())


def test_vectors_without_variance_give_no_rows(spark):
    for table in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whiten(spark.createDataFrame(table, SCHEMA)).count() == 0
