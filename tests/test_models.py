"""Classifier invariants and the experiment loops, on generated rows with a planted signal.

These tests use small model settings to stay fast; the registered jobs use the
full-size defaults of ModelSettings.
"""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import metrics, models
from parcelwise.operators.models import MODEL_NAMES, ModelSettings, fit_model, fit_sample, score
from parcelwise.plans.experiment import LAYOUT, Experiment, ExperimentConfig
from parcelwise.plans.features import FEATURE_COLUMNS

SMALL = ModelSettings(rf_trees=8, rf_max_depth=6, gbt_rounds=6, lr_max_iter=60)


@pytest.fixture(scope="module")
def features(spark):
    """Generated feature rows: long promised windows are usually on time."""
    n = 1200
    base = spark.range(n).select(
        F.format_string("o%05d", "id").alias("order_id"),
        F.format_string("c%04d", F.col("id") % 700).alias("customer_id"),
        (F.rand(11) * 30).cast("bigint").alias("time_to_estimated_days"),
        F.rand(12).alias("u"),
        F.col("id"),
    )
    on_time = F.when(F.col("time_to_estimated_days") > 8 + 10 * F.col("u"), 1).otherwise(0)
    cols = {
        "order_purchase_timestamp": F.lit("2022-06-01 10:00:00").cast("timestamp_ntz"),
        "on_time": on_time.cast("int"),
        "total_payment": (F.rand(13) * 200).cast("double"),
        "n_payments": F.lit(1).cast("bigint"),
        "payment_type": F.when(F.col("id") % 5 == 0, None).otherwise(
            F.element_at(F.array(F.lit("boleto"), F.lit("credit_card")), (F.col("id") % 2 + 1).cast("int"))),
        "n_items": F.when(F.col("id") % 17 == 0, None).otherwise(F.lit(1)).cast("bigint"),
        "customer_zip_code_prefix": (F.col("id") % 40 + 1000).cast("int"),
        "avg_seller_customer_km": F.when(F.col("id") % 9 == 0, None).otherwise(F.rand(14) * 900),
        "purchase_hour": (F.col("id") % 24).cast("int"),
    }
    df = base.withColumns(cols)
    for name, dtype in FEATURE_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df.select(*[F.col(n).cast(t) for n, t in FEATURE_COLUMNS]).cache()


@pytest.fixture(scope="module")
def experiment(spark, features):
    folder = os.path.join(tempfile.mkdtemp(prefix="parcelwise-exp-"), "run")
    return Experiment(spark, features, folder, ExperimentConfig(settings=SMALL, parallelism=3))


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_scores_are_probabilities_and_reproducible(spark, experiment, name):
    rows = experiment.rows
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    counts = {r["on_time"]: r["count"] for r in train.groupBy("on_time").count().collect()}
    a = score(fit_model(train, name, LAYOUT, SMALL, counts), test).collect()
    b = score(fit_model(train, name, LAYOUT, SMALL, counts), test).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for r in a:
        assert 0.0 <= r["score"] <= 1.0
        assert r["prediction"] == (1 if r["score"] > 0.5 else 0)
    auc = metrics.roc_auc(spark.createDataFrame(a).withColumnRenamed("on_time", "label")).first()["roc_auc"]
    assert auc > 0.7, auc


def test_only_the_rows_of_a_fit_are_bounded(features):
    rows = features.where("on_time IS NOT NULL")
    bounded = replace(SMALL, max_fit_rows=300)
    assert 200 < fit_sample(rows, rows.count(), bounded).count() < 400
    assert fit_sample(rows, rows.count(), SMALL) is rows
    counts = {r["on_time"]: r["count"] for r in rows.groupBy("on_time").count().collect()}
    model = fit_model(rows, "logistic_regression", LAYOUT, bounded, counts)
    assert score(model, rows).count() == rows.count()


def test_holdout_is_restartable_and_exact_in_size(spark, experiment):
    first = experiment.holdout_metrics().collect()
    again = experiment.holdout_metrics().collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    preds = experiment.test_predictions()
    n_test = experiment.rows.where("split = 'test'").count()
    assert preds.count() == n_test * len(MODEL_NAMES)
    for r in first:
        assert all(0 <= r[m] <= 1 for m in ("accuracy", "precision", "recall", "f1", "roc_auc"))
        assert abs(r["accuracy"] * n_test - round(r["accuracy"] * n_test)) < 1e-9


def test_cross_validation_summary_follows_fold_scores(experiment):
    rows = {r["model"]: r for r in experiment.cross_validate(["logistic_regression"]).collect()}
    scores = rows["logistic_regression"]["fold_f1"]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    mean = sum(scores) / 5
    std = (sum((s - mean) ** 2 for s in scores) / 5) ** 0.5
    assert rows["logistic_regression"]["mean_f1"] == pytest.approx(mean)
    assert rows["logistic_regression"]["std_f1"] == pytest.approx(std, abs=1e-12)


def test_learning_curve_sizes(experiment):
    curve = experiment.learning_curve().collect()
    assert sorted(r["train_size"] for r in curve) == sorted(experiment.curve_sizes())
    for r in curve:
        assert 0 <= r["train_f1"] <= 1 and 0 <= r["validation_f1"] <= 1


def test_fitted_pipelines_describe_every_stage(experiment):
    rows = experiment.fitted_pipelines().collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append((r["stage_index"], r["stage"]))
    assert sorted(by_model) == sorted(MODEL_NAMES)
    for stages in by_model.values():
        names = [s for _, s in sorted(stages)]
        assert names[0] == "MedianScalerModel" and names[-2] == "VectorAssembler" and len(names) == 6


def test_learning_curve_fits_see_their_whole_training_size(spark, features, monkeypatch):
    folder = os.path.join(tempfile.mkdtemp(prefix="parcelwise-exp-"), "run")
    bounded = Experiment(spark, features, folder, ExperimentConfig(settings=replace(SMALL, max_fit_rows=50)))
    seen = []

    def counted(train, n_rows, settings, key="order_id"):
        rows = fit_sample(train, n_rows, settings, key)
        seen.append(rows.count())
        return rows

    monkeypatch.setattr(models, "fit_sample", counted)
    size = bounded.curve_sizes()[-1]
    bounded._curve_task(0, size)()
    assert seen == [size]
