"""Classification metrics as aggregates over (score, label) rows.

ROC AUC counts tied scores half (the Mann-Whitney statistic). PR AUC is the
trapezoid area under precision against recall over distinct thresholds from
high to low, starting at recall 0 and precision 1; it is not average
precision. Both are null when a class is absent. Rows are first reduced to one
per distinct score, then running counts come from the bucketed helper, so no
single task sorts all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import sql_name
from .ranking import running_totals


def confusion_metrics(df: DataFrame, prediction: str, label: str, partition: Sequence[str] = ()) -> DataFrame:
    """Per partition: tp, fp, fn, tn and six ratios of a 0/1 prediction; null predictions skipped.

    A zero denominator gives 0 for sensitivity, ppv and f1, null for
    specificity and npv.
    """
    p, y = F.col(prediction), F.col(label)
    rows = df.where(p.isNotNull() & y.isNotNull())
    c = rows.groupBy(*partition).agg(
        F.count_if((p == 1) & (y == 1)).cast("long").alias("tp"),
        F.count_if((p == 1) & (y != 1)).cast("long").alias("fp"),
        F.count_if((p != 1) & (y == 1)).cast("long").alias("fn"),
        F.count_if((p != 1) & (y != 1)).cast("long").alias("tn"))
    return c.select(*partition, "tp", "fp", "fn", "tn", *ratio_columns())


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def ratio_columns(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> list[Column]:
    tp_, fp_, fn_, tn_ = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    zero = F.lit(0.0)
    return [
        _div(tp_ + tn_, tp_ + fp_ + fn_ + tn_).alias("accuracy"),
        F.coalesce(_div(tp_, tp_ + fn_), zero).alias("sensitivity"),
        _div(tn_, tn_ + fp_).alias("specificity"),
        F.coalesce(_div(tp_, tp_ + fp_), zero).alias("ppv"),
        _div(tn_, tn_ + fn_).alias("npv"),
        F.coalesce(_div(2 * tp_, 2 * tp_ + fp_ + fn_), zero).alias("f1"),
    ]


def _by_score(df: DataFrame, score: str, label: str, partition: Sequence[str]) -> DataFrame:
    """Positives and negatives per partition and distinct score."""
    y = F.col(label)
    return (df.where(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(*partition, score)
            .agg(F.count_if(y == 1).cast("long").alias("pos"),
                 F.count_if(y != 1).cast("long").alias("neg")))


def _threshold_counts(df: DataFrame, score: str, label: str,
                      partition: Sequence[str]) -> DataFrame:
    """Per partition and distinct score: positives, negatives, running counts and totals."""
    g = _by_score(df, score, label, partition)
    cum = running_totals(g, score, ["pos", "neg"], partition=partition)
    if partition:
        totals = g.groupBy(*partition).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        out = cum.join(F.broadcast(totals), list(partition))
    else:
        totals = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        out = _attach_totals(cum, totals)
    # Rows at or above this threshold (scores are unique within a partition).
    return (out.withColumn("tp", F.col("P") - (F.col("cum_pos") - F.col("pos")))
               .withColumn("fp", F.col("N") - (F.col("cum_neg") - F.col("neg"))))


def _attach_totals(cum: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the one row of totals to every row."""
    return cum.join(F.broadcast(totals))


def _precision(tp: Column, fp: Column) -> Column:
    return F.when(tp + fp == 0, F.lit(1.0)).otherwise(_div(tp, tp + fp))


def auc_table(df: DataFrame, score: str, label: str, partition: Sequence[str] = ()) -> DataFrame:
    """Per partition: n, positives, roc_auc (ties half) and pr_auc (trapezoid from (0, 1))."""
    t = _threshold_counts(df, score, label, partition)
    neg_below = F.col("cum_neg") - F.col("neg")
    prec = _precision(F.col("tp"), F.col("fp"))
    prec_prev = _precision(F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg"))
    both = (F.first("P") > 0) & (F.first("N") > 0)
    agg = t.groupBy(*partition).agg(
        (F.first("P") + F.first("N")).cast("long").alias("n"),
        F.first("P").cast("long").alias("positives"),
        F.when(both, _div(F.sum(F.col("pos") * (neg_below + F.col("neg") / 2.0)),
                          F.first("P").cast("double") * F.first("N").cast("double"))).alias("roc_auc"),
        F.when(both, F.sum(_div(F.col("pos"), F.col("P")) * (prec + prec_prev) / 2.0)).alias("pr_auc"),
    )
    return agg


def roc_auc(df: DataFrame, score: str, label: str, partition: Sequence[str] = ()) -> DataFrame:
    """Per partition: roc_auc as in ``auc_table``, which takes fewer steps alone."""
    cum = running_totals(_by_score(df, score, label, partition), score, ["neg"], partition=partition)
    ones, others = F.sum("pos"), F.sum("neg")
    pairs = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0))
    return cum.groupBy(*partition).agg(
        F.when((ones > 0) & (others > 0), _div(pairs, ones.cast("double") * others.cast("double"))).alias("roc_auc"))


def precision_recall_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score: threshold, tp, fp, precision and recall (null if no positives)."""
    t = _threshold_counts(df, score, label, ())
    return t.select(
        F.col(score).cast("double").alias("threshold"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.when(F.col("P") > 0, _div(F.col("tp"), F.col("P"))).alias("recall"))


def feature_auc_screen(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """ROC AUC and PR AUC of each feature used alone as the score; one row per feature.

    The wide table is stacked into (feature, value, label) rows and every
    feature's curve is computed in the same grouped plan. A feature without
    values still gets a row, with n 0 and null areas.
    """
    wide = df.selectExpr(f"{sql_name(label)} AS _y",
                         *[f"CAST({sql_name(c)} AS DOUBLE) AS {sql_name(c)}" for c in features])
    long = wide.unpivot(["_y"], list(features), "feature", "value").where(F.col("value").isNotNull())
    aucs = auc_table(long, "value", "_y", ["feature"])
    counts = wide.agg(*[F.expr(f"count({sql_name(c)}) AS {sql_name(c)}") for c in features])
    stack = ", ".join(f"'{c}', `{c}`" for c in features)
    present = counts.selectExpr(f"stack({len(features)}, {stack}) as (feature, n_all)")
    out = present.join(aucs, "feature", "left")
    return out.select("feature", F.col("n_all").cast("long").alias("n"),
                      F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                      "roc_auc", "pr_auc")
