"""Metrics on a small scored fixture, plus laws on random scores."""

import math

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import metrics

PAIRS = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.7), (1, 0.6), (1, 0.5), (0, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(PAIRS, "label int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_counts_and_rates(scored):
    cm = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(1, 1): 4, (0, 1): 1, (1, 0): 1, (0, 0): 2}
    r = metrics.threshold_metrics(scored).first()
    assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == pytest.approx((0.75, 0.8, 0.8, 0.8))


def test_report(scored):
    rows = {r["row_name"]: r for r in metrics.classification_report(scored).collect()}
    assert list(sorted(rows)) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert rows["0"]["f1"] == pytest.approx(2 / 3)
    assert rows["macro avg"]["f1"] == pytest.approx(0.733333, abs=1e-6)
    assert rows["weighted avg"]["f1"] == pytest.approx(0.75)
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1"] == 0.75
    assert rows["1"]["support"] == 5 and rows["0"]["support"] == 3


def test_auc_and_curve(scored):
    assert metrics.roc_auc(scored).first()["roc_auc"] == pytest.approx(0.766667, abs=1e-6)
    curve = metrics.roc_curve(scored).collect()
    pts = sorted((r["fp"], r["tp"]) for r in curve)
    assert pts == [(0, 0), (0, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 5), (3, 5)]
    thin = sorted((r["fp"], r["tp"]) for r in metrics.thinned_roc_curve(scored).collect())
    assert thin == [(0, 0), (0, 1), (1, 2), (1, 5), (3, 5)]


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 0.2, 0), (1, 0.9, 1)], "label int, score double, prediction int")
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_auc_matches_pair_count_and_is_rank_invariant(spark):
    df = spark.range(3000).select(
        (F.rand(7) > 0.4).cast("int").alias("label"), F.round(F.rand(8), 2).alias("score")
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    rows = df.collect()
    pos = [r["score"] for r in rows if r["label"] == 1]
    neg = [r["score"] for r in rows if r["label"] == 0]
    neg_sorted = sorted(neg)
    import bisect
    pairs = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos)
    want = pairs / (len(pos) * len(neg))
    got = metrics.roc_auc(df).first()["roc_auc"]
    assert got == pytest.approx(want, rel=1e-12)
    warped = df.withColumn("score", F.exp(F.col("score") * 3) - 5)
    assert metrics.roc_auc(warped).first()["roc_auc"] == pytest.approx(want, rel=1e-12)


def test_grouped_metrics(scored):
    two = scored.withColumn("model", F.lit("a")).unionByName(
        scored.withColumn("model", F.lit("b")).withColumn("prediction", F.lit(1)))
    rows = {r["model"]: r for r in metrics.model_metrics(two).collect()}
    assert rows["a"]["roc_auc"] == pytest.approx(0.766667, abs=1e-6)
    assert rows["b"]["recall"] == 1.0
    curve = metrics.roc_curve(two, by=["model"]).collect()
    assert sum(1 for r in curve if r["model"] == "a") == 8
    last = max((r for r in curve if r["model"] == "a" and r["threshold"] is not None), key=lambda r: -r["threshold"])
    assert (last["fp"], last["tp"], last["fpr"], last["tpr"]) == (3, 5, 1.0, 1.0)
    assert math.isclose(sum(r["n"] for r in metrics.confusion_matrix(two, by=["model"]).collect()), 16)
