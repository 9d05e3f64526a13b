"""The three classifiers, fitted with their preprocessing as one MLlib pipeline.

Settings default to the full-size models: a class-balanced L2 logistic
regression (C = 1, up to 1000 iterations), a class-balanced forest of 200
Gini trees on bootstrap samples with about sqrt(features) candidates per split
and up to 30 levels, and 200 rounds of depth-3 log-loss boosting with learning
rate 0.1.

All fits are distributed jobs: the tree learners aggregate split statistics
per partition and only these and the fitted model reach the driver.  MLlib fits
the regression; the trees have their own learners, which read a one-hot block as
one column (:mod:`parcelwise.operators.forest`, :mod:`parcelwise.operators.boosting`).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.boosting import BoostedTrees
from parcelwise.operators.forest import RandomForest
from parcelwise.operators.preprocess import (
    FeatureAssembler,
    FeatureLayout,
    MedianScalerModel,
    category_lists,
    class_weights,
    fitted_parts,
    preprocessing_stages,
    with_class_weights,
)

MODEL_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")


#: Rows that one partition holds while a classifier is fitted.  Each boosting round and tree level is a job of
#: its own, so few rows in many partitions cost more in task starts than in work.
FIT_PARTITION_ROWS = 10_000


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the three classifiers."""

    seed: int = 42
    lr_c: float = 1.0
    lr_max_iter: int = 1000
    lr_tol: float = 1e-6
    rf_trees: int = 200
    rf_max_depth: int = 30
    rf_max_bins: int = 32
    gbt_rounds: int = 200
    gbt_max_depth: int = 3
    gbt_step: float = 0.1
    gbt_max_bins: int = 32
    #: Labelled rows that a classifier is fitted on at most, about: a forest, which the driver
    #: holds, grows with them.  Preprocessing, scores and metrics always cover all rows, and so
    #: do the fits of a learning curve.
    max_fit_rows: int = 1_000_000

    def with_seed(self, seed: int) -> "ModelSettings":
        return replace(self, seed=seed)


def is_weighted(name: str, balanced_forest: bool = True) -> bool:
    """Whether the model trains with balanced class weights."""
    return name == "logistic_regression" or (name == "random_forest" and balanced_forest)


def classifier(name: str, prep: PipelineModel, layout: FeatureLayout, settings: ModelSettings, n_rows: int,
               weights: dict[int, float], label: str = "on_time", weight: str = "weight"):
    """An unfitted classifier over the columns that ``prep`` adds.

    ``weights`` are those of the classes, empty if all rows weigh the same; the regression reads them
    from the column ``weight``.

    Logistic regression: MLlib minimises mean weighted log-loss + regParam/2 * |w|^2
    over unstandardised features; regParam = 1 / (C * sum of weights) turns that
    into the C-form objective.  Balanced weights sum to the row count.
    """
    if name == "logistic_regression":
        est = LogisticRegression(
            regParam=1.0 / (settings.lr_c * max(n_rows, 1)), elasticNetParam=0.0, standardization=False,
            maxIter=settings.lr_max_iter, tol=settings.lr_tol, fitIntercept=True, family="binomial",
            featuresCol=layout.features_col, labelCol=label,
        )
        return est.setWeightCol(weight) if weights else est
    scaler, _ = fitted_parts(prep)
    sizes = {layout.index(c): len(found) for c, found in zip(layout.categorical, category_lists(prep))}
    if name == "random_forest":
        return RandomForest(
            scaler.outputCols, sizes, label, trees=settings.rf_trees, depth=settings.rf_max_depth,
            bins=settings.rf_max_bins, weights=(weights.get(0, 1.0), weights.get(1, 1.0)), seed=settings.seed,
        )
    if name == "gradient_boosting":
        return BoostedTrees(
            scaler.outputCols, sizes, label, rounds=settings.gbt_rounds, depth=settings.gbt_max_depth,
            step=settings.gbt_step, bins=settings.gbt_max_bins,
        )
    raise ValueError(f"unknown model {name!r}")


def fit_preprocessing(train: DataFrame, layout: FeatureLayout, exact_median: bool = True) -> PipelineModel:
    """Fit the preprocessing stages alone on ``train``; several classifiers can share the result."""
    return Pipeline(stages=[*preprocessing_stages(layout, exact_median), FeatureAssembler(layout)]).fit(train)


def repeatable(train: DataFrame, n_rows: int, key: str = "order_id") -> DataFrame:
    """The same rows, placed by ``key`` alone.

    Tree learners sample rows by partition and place, so a fixed layout makes a fit repeatable on
    any number of cores.
    """
    return train.repartition(-(-max(n_rows, 1) // FIT_PARTITION_ROWS), key).sortWithinPartitions(key)


def fit_sample(train: DataFrame, n_rows: int, settings: ModelSettings, key: str = "order_id") -> DataFrame:
    """About ``max_fit_rows`` of the ``n_rows`` training rows, chosen by a seeded hash of their key; all if they are fewer."""
    if n_rows <= settings.max_fit_rows:
        return train
    place = F.pmod(F.xxhash64(F.lit("fit"), F.lit(settings.seed), F.col(key)), F.lit(1 << 30))
    return train.where(place < int(settings.max_fit_rows / n_rows * (1 << 30)))


def fit_with_preprocessing(
    prep: PipelineModel, train: DataFrame, name: str, layout: FeatureLayout, settings: ModelSettings,
    counts: dict[int, int], label: str = "on_time", balanced_forest: bool = True,
) -> PipelineModel:
    """Fit one classifier on ``train`` after a preprocessing model fitted on the same rows.

    The result is one pipeline model, preprocessing followed by the
    classifier.  The classifier sees at most ``settings.max_fit_rows`` rows.
    """
    n_rows = sum(counts.values())
    n_fit = min(n_rows, settings.max_fit_rows)
    weighted = is_weighted(name, balanced_forest)
    data = with_class_weights(train, counts, label) if weighted else train
    clf = classifier(name, prep, layout, settings, n_fit, class_weights(counts) if weighted else {}, label)
    return PipelineModel(stages=[*prep.stages, clf.fit(prep.transform(repeatable(fit_sample(data, n_rows, settings), n_fit)))])


def fit_model(
    train: DataFrame, name: str, layout: FeatureLayout, settings: ModelSettings, counts: dict[int, int],
    label: str = "on_time", balanced_forest: bool = True, exact_median: bool = True,
) -> PipelineModel:
    """Fit preprocessing and one classifier on ``train`` as one pipeline.

    ``counts`` are the training rows per class; balanced weights are derived
    from them, so every statistic comes from the training rows only.
    """
    prep = fit_preprocessing(train, layout, exact_median)
    return fit_with_preprocessing(prep, train, name, layout, settings, counts, label, balanced_forest)


def score(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ("order_id", "on_time")) -> DataFrame:
    """Row-wise scores: class-1 probability and the class it implies (1 exactly when above 0.5)."""
    out = model.transform(rows)
    p1 = vector_to_array(F.col("probability")).getItem(1).cast("double")
    return out.select(*keep, F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"), p1.alias("score"))


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline in a new folder, from which any session can load it with :func:`load_model`."""
    stages = [stage.as_sql() if isinstance(stage, MedianScalerModel) else stage for stage in model.stages]
    PipelineModel(stages=stages).write().save(path)


def load_model(path: str) -> PipelineModel:
    """A pipeline stored by :func:`save_model`; it scores rows exactly as the fitted one did."""
    return PipelineModel.load(path)


def describe_pipeline(model: PipelineModel) -> list[tuple[int, str, str]]:
    """(stage index, stage, detail) for each stage of a fitted preprocessing-plus-classifier unit."""
    rows = []
    for i, stage in enumerate(model.stages):
        kind = type(stage).__name__
        if kind == "MedianScalerModel":
            detail = f"median fill and scaling of {len(stage.medians)} numeric features"
        elif kind == "SQLTransformer":
            detail = "categorical gaps filled with 'missing'"
        elif kind == "StringIndexerModel":
            detail = "; ".join(f"{c}: {len(labels)} categories"
                               for c, labels in zip(stage.getInputCols(), stage.labelsArray))
        elif kind == "OneHotEncoderModel":
            sizes = [n - 1 if stage.getDropLast() else n for n in stage.categorySizes]
            detail = f"one-hot blocks of sizes {sizes}, unseen values as zeros"
        elif kind == "VectorAssembler":
            detail = f"{len(stage.getInputCols())} inputs assembled into one vector"
        elif kind == "LogisticRegressionModel":
            detail = (f"{stage.numFeatures} features, {stage.summary.totalIterations} iterations, "
                      f"regParam {stage.getRegParam():.6g}")
        elif kind in ("RandomForestModel", "BoostedTreesModel"):
            detail = f"{stage.numFeatures} features, {stage.getNumTrees} trees, {stage.totalNumNodes} nodes"
        else:
            detail = ""
        rows.append((i, kind, detail))
    return rows
