"""Stored hold-out models and what is done with them, with small model settings to stay fast."""

import os
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelwise import jobs
from parcelwise.operators.models import ModelSettings, fit_model, score
from parcelwise.plans.experiment import LAYOUT, Experiment, ExperimentConfig
from parcelwise.plans.features import open_order_features

SMALL = ModelSettings(rf_trees=5, rf_max_depth=5, gbt_rounds=4, lr_max_iter=40)


@pytest.fixture(scope="module")
def experiment(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="parcelwise-use-"), "run")
    return Experiment(spark, jobs.feature_table(spark, sf001).cache(), folder, ExperimentConfig(settings=SMALL))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_models_score_as_the_fitted_ones_did(experiment):
    written = experiment.holdout()
    for name, model in experiment.fitted_models().items():
        again = score(model, experiment.rows).select("order_id", "prediction", "score")
        assert rows_of(again) == rows_of(written.where(F.col("model") == name).select("order_id", "prediction", "score"))


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_fits_do_not_depend_on_how_rows_are_spread(experiment, name):
    rows = experiment.rows
    counts = {r["on_time"]: r["count"] for r in rows.groupBy("on_time").count().collect()}
    found = [rows_of(score(fit_model(rows.repartition(n), name, LAYOUT, SMALL, counts), rows)) for n in (2, 7)]
    assert found[0] == found[1]
