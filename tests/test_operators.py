"""Operators on small frames built here, against hand-worked or brute-force answers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions.codes import matched_prefix, prefix_group, starts_with_any
from cohortforge.functions.scalars import (encode_gender, is_numeric_text, lenient_double,
                                           round_half_even)
from cohortforge.operators import metrics, preprocess, profile
from cohortforge.operators.cohort import first_stay_per_admission
from cohortforge.operators.knn_impute import knn_impute
from cohortforge.operators.ranking import running_totals
from cohortforge.ml import trees
from cohortforge.ml.boosting import Ensemble, Stump, boosted_stumps, held_out_aucs, shared_fits
from cohortforge.ml.classifiers import fit_gaussian_nb, product
from cohortforge.ml.classifiers import FAMILIES
from cohortforge import presets


def test_prefix_matching_is_case_sensitive_and_untrimmed(spark):
    df = spark.createDataFrame([("C509",), ("c509",), (" C509",), (None,), ("C27",), ("Z940",),
                                ("B2",), ("D84",)], "code string")
    groups = presets.IMMUNO_CODE_GROUPS
    rows = df.select("code", starts_with_any(F.col("code"), presets.all_immuno_prefixes()).alias("m"),
                     prefix_group(F.col("code"), groups).alias("g"),
                     matched_prefix(F.col("code"), presets.all_immuno_prefixes()).alias("p")).collect()
    got = {r["code"]: (r["m"], r["g"], r["p"]) for r in rows}
    assert got["C509"] == (True, "cancer", "C50")
    assert got["c509"][0] is False and got[" C509"][0] is False and got[None][0] is False
    assert got["C27"][0] is False  # a gap in the cancer ranges
    assert got["Z940"] == (True, "transplant", "Z94")
    assert got["B2"][0] is False
    assert got["D84"] == (True, "immunodeficiency", "D84")
    # Built from the column name as one SQL expression: the same answers.
    by_name = df.select("code", starts_with_any("code", presets.all_immuno_prefixes()).alias("m"),
                        prefix_group("code", groups).alias("g")).collect()
    assert {r["code"]: (r["m"], r["g"]) for r in by_name} == {k: v[:2] for k, v in got.items()}


def test_immuno_prefixes_number_101():
    assert len(presets.all_immuno_prefixes()) == 101


def test_encode_gender_only_exact_values(spark):
    df = spark.createDataFrame([("M",), ("F",), ("m",), (" M",), (None,), ("X",)], "g string")
    got = [r[0] for r in df.select(encode_gender(F.col("g"))).collect()]
    assert got == [1, 0, None, None, None, None]


def test_numeric_text_rule(spark):
    texts = ["12", "-3.5", "+.5", "1e3", " 7 ", "NaN", "inf", "", "___", "1d", "5.", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_numeric_text(F.col("t"))).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, True, False]
    vals = [r[0] for r in df.select(lenient_double(F.col("t"))).collect()]
    assert vals[:5] == [12.0, -3.5, 0.5, 1000.0, 7.0] and vals[9] is None


def test_round_half_even_like_pandas(spark):
    df = spark.createDataFrame([(20.05,), (20.15,), (0.25,), (19.95,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [float(np.round(v, 1)) for v in (20.05, 20.15, 0.25, 19.95)]
    assert got[0] == 20.0


def test_describe_matches_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "x double")
    r = profile.describe(df, ["x"]).collect()[0]
    assert r["count"] == 4 and r["mean"] == pytest.approx(3.75)
    assert r["std"] == pytest.approx(3.095696, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.75, 3.0, 5.0))
    assert (r["min"], r["max"]) == (1.0, 8.0)


def test_describe_against_numpy_with_ties(spark):
    rng = random.Random(7)
    xs = [float(rng.randint(0, 20)) for _ in range(301)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    r = profile.describe(df, ["x"]).collect()[0]
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert r[name] == pytest.approx(float(np.quantile(xs, p)))
    assert r["std"] == pytest.approx(float(np.std(xs, ddof=1)))


def test_running_totals_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, float(i), rng.randint(0, 5)) for g in ("a", "b") for i in range(200)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k double, v int")
    out = running_totals(df, "k", ["v"], partition=["g"], buckets=7).collect()
    for r in out:
        want = sum(v for g, k, v in rows if g == r["g"] and k <= r["k"])
        assert r["cum_v"] == want


def test_running_totals_of_few_rows_join_nothing(spark):
    rows = [(g, float(i % 50), i, i % 7) for g in ("a", "b", None) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k double, id long, v long")
    for part in ([], ["g"]):
        few, many = (running_totals(df, "k", ["v"], part, ["id", "g"], True, buckets) for buckets in (None, 5))
        assert "Join" not in few._jdf.queryExecution().optimizedPlan().toString()
        assert few.columns == many.columns and sorted(map(str, few.collect())) == sorted(map(str, many.collect()))


def test_areas_by_group_equal_those_of_the_whole_table(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 9) / 10, int(g != "c" and rng.random() < 0.4)) for g in "abc" for _ in range(80)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    want = {r["g"]: r["roc_auc"] for r in metrics.auc_table(df, "s", "y", ["g"]).collect()}
    assert {r["g"]: r["roc_auc"] for r in metrics.roc_auc(df, "s", "y", ["g"]).collect()} == want and want["c"] is None


def test_auc_worked_example(spark):
    df = spark.createDataFrame([(0.9, 0), (0.9, 1), (0.6, 1), (0.2, 0)], "s double, y int")
    r = metrics.auc_table(df, "s", "y").collect()[0]
    assert r["roc_auc"] == pytest.approx(0.625)
    assert r["pr_auc"] == pytest.approx(0.666667, abs=1e-6)
    shifted = df.select((F.col("s") * 10 + 3).alias("s"), "y")
    r2 = metrics.auc_table(shifted, "s", "y").collect()[0]
    assert (r2["roc_auc"], r2["pr_auc"]) == pytest.approx((r["roc_auc"], r["pr_auc"]))


def test_auc_brute_force_and_single_class(spark):
    rng = random.Random(11)
    rows = [(float(rng.randint(0, 30)), int(rng.random() < 0.3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.auc_table(df, "s", "y").collect()[0]["roc_auc"] == pytest.approx(want)
    only = df.where("y = 0")
    r = metrics.auc_table(only, "s", "y").collect()[0]
    assert r["roc_auc"] is None and r["pr_auc"] is None


def test_confusion_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (None, 1)], "p int, y int")
    r = metrics.confusion_metrics(df, "p", "y").collect()[0]
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (0, 0, 0, 2)
    assert r["sensitivity"] == 0.0 and r["ppv"] == 0.0 and r["f1"] == 0.0
    assert r["specificity"] == 1.0 and r["npv"] == 1.0 and r["accuracy"] == 1.0


def test_precision_recall_points(spark):
    df = spark.createDataFrame([(0.9, 0), (0.9, 1), (0.6, 1), (0.2, 0)], "s double, y int")
    got = {r["threshold"]: r for r in metrics.precision_recall_points(df, "s", "y").collect()}
    assert (got[0.9]["tp"], got[0.9]["fp"], got[0.9]["recall"]) == (1, 1, 0.5)
    assert (got[0.6]["tp"], got[0.6]["fp"]) == (2, 1)
    assert got[0.2]["precision"] == 0.5 and got[0.2]["recall"] == 1.0


def test_stratified_split_quota_and_determinism(spark):
    rows = [(i, 1 if i < 10 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "stay_id long, label int")
    a = preprocess.stratified_split(df, "stay_id", "label")
    counts = {(r["label"], r["is_test"]): r["count"] for r in a.groupBy("label", "is_test").count().collect()}
    assert counts[(0, True)] == 18 and counts[(1, True)] == 2
    b = preprocess.stratified_split(df.repartition(7), "stay_id", "label")
    assert sorted(a.collect()) == sorted(b.collect())
    assert preprocess.class_test_quota({0: 90, 1: 10}, 0.2) == {0: 18, 1: 2}


def test_stratified_folds_balanced(spark):
    rows = [(i, i % 3 == 0) for i in range(203)]
    df = spark.createDataFrame([(i, int(y)) for i, y in rows], "stay_id long, label int")
    f = preprocess.stratified_folds(df, "stay_id", "label")
    sizes = {}
    for r in f.groupBy("label", "fold").count().collect():
        sizes.setdefault(r["label"], []).append(r["count"])
    for s in sizes.values():
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_standardizer_worked_example(spark):
    df = spark.createDataFrame([(-1.0, 5.0), (0.0, 5.0), (1.0, 5.0), (4.0, None)], "x double, c double")
    stats = preprocess.fit_standardizer(df, ["x", "c"])
    assert stats["x"][0] == pytest.approx(1.0) and stats["x"][1] == pytest.approx(1.870829, abs=1e-6)
    out = preprocess.apply_standardizer(df, stats).collect()
    assert [r["c"] for r in out] == [0.0, 0.0, 0.0, None]


def test_sparse_feature_decision_boundary(spark):
    # 2,000 rows with 400, 401 and 402 missing: 20.0, 20.05 (halves to even: 20.0) and 20.1.
    def col(missing):
        return [None if i < missing else 1.0 for i in range(2000)]
    a, b, c = col(400), col(401), col(402)
    df = spark.createDataFrame(list(zip(a, b, c)), "a double, b double, c double")
    d = {r["feature"]: r for r in preprocess.sparse_feature_decisions(df, ["a", "b", "c"]).collect()}
    assert d["a"]["kept"] and d["b"]["kept"] and not d["c"]["kept"]
    assert d["b"]["pct_missing"] == 20.0


def _brute_knn(x: np.ndarray, k: int) -> np.ndarray:
    n, d = x.shape
    out = x.copy()
    means = np.nanmean(x, axis=0)
    for i in range(n):
        for c in range(d):
            if not np.isnan(x[i, c]):
                continue
            cands = []
            for j in range(n):
                if j == i or np.isnan(x[j, c]):
                    continue
                both = ~np.isnan(x[i]) & ~np.isnan(x[j])
                m = both.sum()
                if m == 0:
                    continue
                dist = math.sqrt(d / m * float(np.sum((x[i, both] - x[j, both]) ** 2)))
                cands.append((dist, j))
            cands.sort()
            out[i, c] = np.mean([x[j, c] for _, j in cands[:k]]) if cands else means[c]
    return out


def test_knn_impute_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n, d = 60, 4
    x = rng.normal(size=(n, d)).round(3)
    x[rng.random(size=(n, d)) < 0.2] = np.nan
    x[0, :] = np.nan  # a row with no values at all: every cell gets the column mean
    rows = [(i, *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(n)]
    cols = [f"c{j}" for j in range(d)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols))
    got = knn_impute(df, "id", cols, k=3).orderBy("id").collect()
    want = _brute_knn(x, 3)
    for i, r in enumerate(got):
        for j, c in enumerate(cols):
            assert r[c] == pytest.approx(want[i, j]), (i, c)


def test_knn_impute_keeps_observed_cells_and_fills_all_gaps(spark):
    rows = [(i, float(i), None if i % 4 == 0 else float(i * 2)) for i in range(80)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    out = knn_impute(df, "id", ["a", "b"], k=5).collect()
    assert len(out) == 80 and all(r["b"] is not None for r in out)
    assert all(r["b"] == r["id"] * 2.0 for r in out if r["id"] % 4 != 0)


def test_first_stay_takes_first_non_null_per_column(spark):
    import datetime as dt
    t = dt.datetime
    rows = [
        (11, 1, 100, None, "B", t(2150, 1, 2), None, 1.0),
        (10, 1, 100, "A", None, t(2150, 1, 2), t(2150, 1, 5), None),
        (12, 1, 100, "C", "C", None, t(2150, 1, 9), 3.0),
    ]
    schema = ("stay_id long, subject_id long, hadm_id long, first_careunit string, "
              "last_careunit string, intime timestamp_ntz, outtime timestamp_ntz, los double")
    r = first_stay_per_admission(spark.createDataFrame(rows, schema)).collect()[0]
    assert r["stay_id"] == 10 and r["first_careunit"] == "A" and r["last_careunit"] == "B"
    assert r["outtime"] == t(2150, 1, 5) and r["los"] == 1.0


def test_gaussian_nb_learns_a_separable_rule(spark):
    rng = random.Random(1)
    rows = [(float(rng.gauss(2.0 * y, 1.0)), y) for y in (0, 1) for _ in range(200)]
    df = spark.createDataFrame(rows, "x double, label int")
    scorer = fit_gaussian_nb(df, ["x"], {"var_smoothing": 1e-9})
    r = metrics.auc_table(scorer.score(df), "probability_", "label").collect()[0]
    assert r["roc_auc"] > 0.8


def test_adaboost_stops_on_a_perfect_stump(spark):
    rows = [(float(i), int(i >= 50)) for i in range(100)]
    df = spark.createDataFrame(rows, "x double, label int")
    scorer = FAMILIES["adaboost"].fit(df, ["x"], {"n_estimators": 10, "learning_rate": 1.0})
    assert len(scorer.model.trees) == 1
    preds = scorer.score(df).select("predicted_", "label").collect()
    assert all(p == y for p, y in preds)


def test_boosting_fits_are_shared_between_numbers_of_rounds():
    fam = FAMILIES["gradient_boosting"]
    groups = shared_fits(fam.grid)
    assert len(groups) == 4 and all(p["n_estimators"] == 200 for p, _ in groups)
    assert sorted(i for _, idx in groups for i in idx) == list(range(len(fam.grid)))
    assert product(a=[1, 2], b=[3]) == [{"a": 1, "b": 3}, {"a": 2, "b": 3}]


def test_duplicate_rows_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "X")], "a int, b string")
    r = profile.duplicate_rows({"t": df}).collect()[0]
    assert (r["rows"], r["distinct_rows"], r["repeated"]) == (4, 3, 1)


def test_missingness_counts_nan_as_missing(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType())])
    df = spark.createDataFrame([(float("nan"), None), (1.0, "a"), (None, "b"), (2.0, "c")], schema)
    got = {r["column_name"]: r for r in profile.missingness(df).collect()}
    assert got["x"]["n_missing"] == 2 and got["x"]["pct_missing"] == 50.0
    assert got["s"]["n_missing"] == 1 and got["s"]["position"] == 2


def test_gaussian_nb_fold_search_equals_one_fit_per_fold(spark):
    import dataclasses

    from cohortforge.ml.tuning import grid_search

    rng = random.Random(7)
    rows = []
    for i in range(80):
        y = 1 if i % 4 == 0 else 0
        x1 = rng.gauss(1.5 * y, 1.0)
        x2 = rng.gauss(-0.7 * y, 2.0)
        rows.append((i, y, round(x1, 1), round(x2, 1), i % 5))
    rows.append((80, 0, 0.0, None, 1))              # a missing cell
    rows.append((81, 1, 1.2, 0.3, 2))               # and an exact copy of the next row
    rows.append((82, 1, 1.2, 0.3, 2))
    rows += [(83 + j, 0, 0.1 * j, 0.0, 5) for j in range(4)]   # held-out rows of one class
    df = spark.createDataFrame(rows, "stay_id long, label int, x1 double, x2 double, fold int")
    fam = FAMILIES["gaussian_nb"]
    fast = grid_search(fam, df, ["x1", "x2"], 6)
    slow = grid_search(dataclasses.replace(fam, fold_search=None), df, ["x1", "x2"], 6)
    assert [r.params_json for r in fast] == [r.params_json for r in slow]
    for a, b in zip(fast, slow):
        assert a.fold_aucs[5] is None and b.fold_aucs[5] is None
        for x, y in zip(a.fold_aucs, b.fold_aucs):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(a.mean_auc, b.mean_auc, rel_tol=1e-9)
        assert a.is_best == b.is_best


@pytest.mark.parametrize("key", ["boosted_trees_depthwise", "boosted_trees_leafwise", "gradient_boosting", "adaboost"])
def test_boosted_families_learn_and_share_fits_between_rounds(spark, key):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    rows = [(*map(float, r), int(r[0] + 0.5 * r[1] > 0.2), i % 2) for i, r in enumerate(x)]
    rows[0] = (None, *rows[0][1:])
    df = spark.createDataFrame(rows, "a double, b double, c double, label int, fold int")
    family = FAMILIES[key]
    grid = [dict(family.grid[0], n_estimators=n, learning_rate=0.1) for n in (40, 10)]
    areas = family.fold_search(df, ["a", "b", "c"], grid, [0, 1])
    assert min(areas.values()) > 0.8
    alone = family.fit(df.where("fold = 1"), ["a", "b", "c"], grid[1]).score(df.where("fold = 0"))
    assert metrics.roc_auc(alone, "probability_", "label").first()[0] > 0.8
    alone = alone.toPandas()
    assert alone["probability_"].between(0, 1).all()
    assert (alone["predicted_"] == (alone["probability_"] >= 0.5)).all()


def test_folds_are_scored_on_all_their_rows(spark):
    rng = random.Random(6)
    df = spark.createDataFrame([(float(rng.randint(0, 1)), rng.random(), int(rng.random() < 0.4), i % 2) for i in range(400)],
                               "a double, b double, label int, fold int")

    models = [(fold, [0], Ensemble([Stump(0, 0, -1.0, 1.0)])) for fold in (0, 1)]
    areas = held_out_aucs(df, ["a", "b"], "label", "fold", [{"n_estimators": 1}], models, [np.array([0.0]), np.array([0.5])])
    for fold in (0, 1):
        assert areas[0, fold] == pytest.approx(metrics.roc_auc(df.where(F.col("fold") == fold), "a", "label").first()[0])


def test_stumps_are_the_best_of_all_by_brute_force(spark):
    rng = np.random.default_rng(4)
    x, y, fold = rng.integers(0, 6, (90, 4)), rng.integers(0, 2, 90), np.arange(90) % 3
    df = spark.createDataFrame([(*map(float, r), int(c), int(f)) for r, c, f in zip(x, y, fold)],
                               "a double, b double, c double, d double, label int, fold int").repartition(3)
    point = {"n_estimators": 12, "learning_rate": 0.5}
    models, _ = boosted_stumps(df, list("abcd"), "label", [(point, 0), (point, None)], fold_col="fold")
    for model, rows in zip(models, (fold != 0, fold >= 0)):
        assert len(model.trees) == 12
        weight = rows / rows.sum()
        for stump in model.trees:
            def missed(feature, cut):
                sides = [x[:, feature] <= cut, x[:, feature] > cut]
                return sum(min(weight[s & (y == 0)].sum(), weight[s & (y == 1)].sum()) for s in sides)

            wrong = (stump.predict(x) > 0) != (y == 1)
            err = weight[wrong].sum()
            assert err == pytest.approx(min(missed(f, c) for f in range(4) for c in range(6)))
            assert abs(stump.below) == pytest.approx(0.5 * math.log((1 - err) / err))
            weight = weight * np.exp(abs(stump.below) * wrong)
            weight /= weight.sum()


def test_boosting_learns_from_every_row(spark):
    df = spark.range(60000).select((F.col("id") % 2).cast("double").alias("a"), F.col("id").cast("double").alias("b"),
                                   F.when(F.col("id") % 100 == 0, 1).otherwise(F.col("id") % 2).cast("int").alias("label"))
    point = {"n_estimators": 1, "learning_rate": 1.0, "max_depth": 1}
    stump = FAMILIES["adaboost"].fit(df, ["a", "b"], point).model.trees[0]
    assert stump.above == pytest.approx(math.log(99), abs=1e-9)
    scored = FAMILIES["gradient_boosting"].fit(df, ["a", "b"], point).score(df)
    low = scored.agg(F.min("probability_")).first()[0]
    share, leaf = 30600 / 60000, 600 / 30000  # of positives, in all rows and where a = 0
    assert low == pytest.approx(1 / (1 + math.exp(-math.log(share / (1 - share)) - (leaf - share) / (share * (1 - share)))), abs=1e-9)


def test_trees_split_as_brute_force_says(spark):
    """Each node's split has the largest gain of all, also when the rows lie in several blocks."""
    rng = np.random.default_rng(5)
    x, fold = rng.integers(0, 7, (300, 3)).astype(float), np.arange(300) % 3
    y = ((x[:, 0] > 3) ^ (x[:, 1] > 2) | (rng.random(300) < 0.1)).astype(int)
    df = spark.createDataFrame([(*r, int(c), int(f)) for r, c, f in zip(x.tolist(), y, fold)], "a double, b double, c double, label int, fold int")
    point = {"n_estimators": 3, "max_depth": 2, "learning_rate": 0.5, "min_rows": 5, "min_weight": 0.5, "penalty": 1.0}
    models, cuts = trees.grow(df, list("abc"), "label", [(point, 1), (point, None)], "fold")
    codes = trees.binned(x, cuts)

    def gain(rows, side, slope):
        sums = [(slope[0][r].sum(), slope[1][r].sum(), r.sum()) for r in (rows & side, rows & ~side, rows)]
        if min(s[2] for s in sums[:2]) < 5 or min(s[1] for s in sums[:2]) < 0.5:
            return 0.0
        low, high, whole = (g * g / (h + 1.0) for g, h, _ in sums)
        return low + high - whole

    for model, rows in zip(models, (fold != 1, fold >= 0)):
        score = np.full(300, math.log(y[rows].sum() / (rows.sum() - y[rows].sum())))
        for tree in model.trees:
            p = 1 / (1 + np.exp(-score))
            slope = (p - y, p * (1 - p))
            for level in range(2):
                place = tree.place(codes, level)
                for node in range(1 << level):
                    at = node + (1 << level) - 1
                    inside = rows & (place == node)
                    best = max(gain(inside, codes[:, f] <= c, slope) for f in range(3) for c in range(7))
                    assert gain(inside, codes[:, tree.feature[at]] <= tree.cut[at], slope) == pytest.approx(best, abs=1e-9)
            leaf = tree.place(codes, 2)
            for node in range(4):
                inside = rows & (leaf == node)
                if inside.any():
                    assert tree.value[node] == pytest.approx(-0.5 * slope[0][inside].sum() / (slope[1][inside].sum() + 1.0))
            score = score + tree.predict(codes)


def test_folds_without_both_classes_inside_and_outside_have_no_area(spark):
    from cohortforge.ml.tuning import grid_search, scorable_folds

    rows = [(float(i % 7), int(i in (3, 4)), i % 4) for i in range(40)]
    two = spark.createDataFrame(rows, "x double, label int, fold int")
    assert scorable_folds(two, 4) == [0, 3]
    one = spark.createDataFrame([(x, int(i == 3), f) for i, (x, _, f) in enumerate(rows)], "x double, label int, fold int")
    for key in ("logistic_regression", "random_forest", "adaboost", "gaussian_nb", "gradient_boosting"):
        results = grid_search(FAMILIES[key], one, ["x"], 4)
        assert all(r.fold_aucs == [None] * 4 and r.mean_auc is None for r in results)
        assert [r.is_best for r in results] == [True] + [False] * (len(results) - 1)
