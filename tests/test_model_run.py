"""The whole run on the smallest tables, with small model settings to stay fast."""

import os

from parcelwise import jobs
from parcelwise.operators.models import ModelSettings
from parcelwise.plans.experiment import ExperimentConfig
from parcelwise.session import path_exists
from parcelwise.sources.sinks import read_metrics_csv

SMALL = ExperimentConfig(settings=ModelSettings(rf_trees=6, rf_max_depth=5, gbt_rounds=4, lr_max_iter=50))


def test_run_writes_every_table_and_returns_the_comparison(spark, sf001):
    got = sorted(map(tuple, jobs.delivery_model_run(spark, sf001, SMALL).collect()))
    assert [r[0] for r in got] == ["gradient_boosting", "logistic_regression", "random_forest"]
    for row in got:
        assert all(v is None or 0.0 <= v <= 1.0 for v in row[1:])
    out = jobs.run_folder(spark, sf001, "delivery_model_run", SMALL.key())
    for name in ("order_features", "learning_curve", "cross_validation", "model_comparison"):
        assert path_exists(spark, f"{out}/{name}/_SUCCESS"), name
    for name in ("test_predictions", "evaluation/classification_report", "evaluation/confusion_matrix",
                 "evaluation/roc_curve"):
        for model in ("logistic_regression", "random_forest", "gradient_boosting"):
            assert path_exists(spark, f"{out}/{name}/model={model}"), (name, model)
    assert sorted(map(tuple, read_metrics_csv(spark, f"{out}/model_comparison").collect())) == got
    again = sorted(map(tuple, jobs.delivery_model_run(spark, sf001, SMALL).collect()))
    assert again == got


def test_missing_input_folder_ends_without_output(spark, sf001):
    missing = os.path.join(os.path.dirname(sf001), "no-such-folder")
    assert jobs.delivery_model_run(spark, missing, SMALL).count() == 0
