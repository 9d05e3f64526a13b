"""Model experiments: hold-out evaluation, cross-validation and the learning curve.

The model rows (features, label, split and fold) are written once as a table
in the run folder and read back, which cuts the feature plan's lineage: every
fit starts from that table, and a lost executor recomputes from files, not
from the raw inputs.

Each fit writes its own result folder (scores, or one F1 row) and is skipped
when that folder is already complete, so a restarted run resumes where it
stopped and never duplicates rows.  Independent fits are submitted from a
small thread pool; each fit is itself a set of distributed MLlib jobs.  The
models fitted on the same rows (the hold-out training rows, or one fold's
training part) share one preprocessing fit.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators import metrics, splits
from parcelwise.operators.models import (
    MODEL_NAMES,
    ModelSettings,
    describe_pipeline,
    fit_model,
    fit_preprocessing,
    fit_with_preprocessing,
    load_model,
    save_model,
    score,
)
from parcelwise.operators.preprocess import FeatureLayout
from parcelwise.plans.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, model_frame
from parcelwise.session import ensure_checkpoint_dir, next_version, path_exists

log = logging.getLogger(__name__)

LAYOUT = FeatureLayout(NUMERIC_FEATURES, CATEGORICAL_FEATURES)

#: Version of the experiment outputs; part of the run folder name, so changed code never reuses old fits.
EXPERIMENT_VERSION = "6"


@dataclass(frozen=True)
class ExperimentConfig:
    """Split, fold and model settings of one experiment."""

    seed: int = 42
    test_fraction: float = 0.2
    n_folds: int = 5
    settings: ModelSettings = field(default_factory=ModelSettings)
    #: Concurrent fits; ``None`` follows the session's default parallelism, capped at 16.
    parallelism: int | None = None
    exact_median: bool = True

    def __post_init__(self) -> None:
        """One seed decides the split, the folds and the models."""
        object.__setattr__(self, "settings", self.settings.with_seed(self.seed))

    def key(self) -> str:
        """A folder name that differs whenever a setting does that can change a result."""
        every = asdict(self)
        del every["parallelism"]
        return f"v{EXPERIMENT_VERSION}-seed{self.seed}-{hashlib.sha1(repr(sorted(every.items())).encode()).hexdigest()[:12]}"


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class Experiment:
    """Hold-out, cross-validation and learning-curve fits over one feature table."""

    def __init__(self, spark: SparkSession, features: DataFrame, work_dir: str, config: ExperimentConfig | None = None):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.features = features
        self.work_dir = work_dir.rstrip("/")
        self.config = config or ExperimentConfig()
        self._rows: DataFrame | None = None
        self._counts: dict[int, int] | None = None
        self._preps: dict[str, object] = {}
        self._prep_locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    # -- shared model rows -------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.work_dir, *parts])

    @property
    def rows(self) -> DataFrame:
        """Model rows with ``split`` and, for training rows, ``fold``; written once, then cached."""
        if self._rows is None:
            target = self.path("model_rows")
            if not _done(self.spark, target):
                cfg = self.config
                frame = model_frame(self.features)
                counts = splits.class_counts(frame, LABEL)
                split = splits.stratified_split(frame, LABEL, "order_id", cfg.test_fraction, cfg.seed, counts)
                quotas = splits.split_quotas(counts, cfg.test_fraction)
                train_counts = {c: tr for c, (tr, _) in quotas.items()}
                folded = splits.stratified_folds(
                    split.where(F.col("split") == "train").select("order_id", LABEL), LABEL, "order_id",
                    cfg.n_folds, cfg.seed, train_counts,
                ).select("order_id", "fold")
                split.join(folded, "order_id", "left").write.mode("overwrite").parquet(target)
            self._rows = self.spark.read.parquet(target).cache()
        return self._rows

    def split_counts(self) -> dict[tuple[str, int], int]:
        """Rows per (split, class), from the written model rows."""
        if self._counts is None:
            got = self.rows.groupBy("split", LABEL).count().collect()
            self._counts = {(r["split"], int(r[LABEL])): int(r["count"]) for r in got}
        return self._counts

    def _class_counts(self, split: str) -> dict[int, int]:
        return {c: n for (s, c), n in self.split_counts().items() if s == split}

    def _workers(self) -> int:
        if self.config.parallelism is not None:
            return max(1, self.config.parallelism)
        return min(16, max(2, self.spark.sparkContext.defaultParallelism))

    def shared_preprocessing(self, key: str, fit_rows: DataFrame):
        """Preprocessing fitted once per fit set and shared by every model fitted on that set."""
        with self._guard:
            lock = self._prep_locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._preps:
                self._preps[key] = fit_preprocessing(fit_rows, LAYOUT, self.config.exact_median)
            return self._preps[key]

    def run(self, tasks: Sequence[Callable[[], None]]) -> None:
        """Run independent fits, several at a time."""
        if self._workers() <= 1 or len(tasks) <= 1:
            for t in tasks:
                t()
            return
        with ThreadPoolExecutor(max_workers=self._workers()) as pool:
            for fut in [pool.submit(t) for t in tasks]:
                fut.result()

    # -- hold-out ----------------------------------------------------------
    def _holdout_task(self, name: str) -> Callable[[], None]:
        target = self.path("scores", f"model={name}")
        described = self.path("pipelines", f"model={name}")

        def task() -> None:
            if _done(self.spark, target) and _done(self.spark, described):
                return
            rows = self.rows
            train = rows.where(F.col("split") == "train")
            prep = self.shared_preprocessing("holdout", train)
            model = fit_with_preprocessing(prep, train, name, LAYOUT, self.config.settings,
                                           self._class_counts("train"))
            scored = score(model, rows, keep=("order_id", LABEL, "split"))
            scored.write.mode("overwrite").parquet(target)
            stored = next_version(self.path("models", f"model={name}"))
            save_model(model, stored)
            stages = self.spark.createDataFrame(describe_pipeline(model), "stage_index int, stage string, detail string")
            stages.withColumn("stored", F.lit(stored)).coalesce(1).write.mode("overwrite").parquet(described)

        return task

    def holdout(self, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
        """Fit each model on the training rows; scores of every model row, with ``model`` and ``split``."""
        self.split_counts()
        self.run([self._holdout_task(m) for m in models])
        scores = self.spark.read.parquet(self.path("scores"))
        return scores.where(F.col("model").isin(list(models)))

    def fitted_pipelines(self, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
        """Per model, one row per stage of its fitted hold-out pipeline: ``model, stage_index, stage, detail``."""
        self.holdout(models)
        described = self.spark.read.parquet(self.path("pipelines")).where(F.col("model").isin(list(models)))
        return described.select("model", "stage_index", "stage", "detail")

    def fitted_models(self, models: Sequence[str] = MODEL_NAMES) -> dict[str, PipelineModel]:
        """The hold-out models, loaded from the shared folder; any that is missing is fitted first."""
        self.holdout(models)
        described = self.spark.read.parquet(self.path("pipelines")).select("model", "stored").distinct().collect()
        return {r["model"]: load_model(r["stored"]) for r in described if r["model"] in models}

    def test_predictions(self, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
        """Test-row predictions per model: ``model, order_id, on_time, prediction, score``."""
        scores = self.holdout(models)
        return scores.where(F.col("split") == "test").select("model", "order_id", LABEL, "prediction", "score")

    def holdout_metrics(self, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
        preds = self.test_predictions(models)
        return metrics.model_metrics(preds, label=LABEL, by=["model"]).select(
            "model", "accuracy", "precision", "recall", "f1", "roc_auc"
        )

    # -- cross-validation --------------------------------------------------
    def _cv_task(self, name: str, fold: int) -> Callable[[], None]:
        target = self.path("cv_scores", f"model={name}", f"fold={fold}")

        def task() -> None:
            if _done(self.spark, target):
                return
            train_rows = self.rows.where(F.col("split") == "train")
            fit_rows = train_rows.where(F.col("fold") != fold)
            held = train_rows.where(F.col("fold") == fold)
            counts = {int(r[LABEL]): int(r["count"]) for r in fit_rows.groupBy(LABEL).count().collect()}
            prep = self.shared_preprocessing(f"fold{fold}", fit_rows)
            model = fit_with_preprocessing(prep, fit_rows, name, LAYOUT, self.config.settings, counts)
            scored = score(model, held)
            metrics.threshold_metrics(scored, label=LABEL).select("f1").write.mode("overwrite").parquet(target)

        return task

    def cross_validate(self, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
        """Per model: F1 on each held-out fold, their mean and population deviation."""
        k = self.config.n_folds
        self.split_counts()
        self.run([self._cv_task(m, f) for m in models for f in range(k)])
        scores = self.spark.read.parquet(self.path("cv_scores")).where(F.col("model").isin(list(models)))
        ordered = F.array_sort(F.collect_list(F.struct(F.col("fold").cast("int").alias("fold"), F.col("f1"))))
        out = scores.groupBy("model").agg(
            ordered.alias("_s"), F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1")
        )
        return out.select("model", F.col("_s.f1").alias("fold_f1"), "mean_f1", "std_f1")

    # -- learning curve ----------------------------------------------------
    def curve_sizes(self) -> list[int]:
        n_train = sum(self._class_counts("train").values())
        return splits.learning_curve_sizes(n_train, self.config.n_folds)

    @property
    def subsets(self) -> DataFrame:
        target = self.path("subsets")
        if not _done(self.spark, target):
            train = self.rows.where(F.col("split") == "train").select("order_id", "fold")
            n_train = sum(self._class_counts("train").values())
            splits.nested_training_subsets(
                train, self.curve_sizes(), "order_id", self.config.n_folds, self.config.seed, n_train
            ).write.mode("overwrite").partitionBy("fold", "train_size").parquet(target)
        return self.spark.read.schema("fold int, train_size bigint, order_id string").parquet(target)

    def _curve_task(self, fold: int, size: int) -> Callable[[], None]:
        target = self.path("curve_scores", f"fold={fold}", f"train_size={size}")

        def task() -> None:
            if _done(self.spark, target):
                return
            members = self.subsets.where((F.col("fold") == fold) & (F.col("train_size") == size)).select("order_id")
            fit_rows = self.rows.join(members, "order_id", "left_semi")
            held = self.rows.where((F.col("split") == "train") & (F.col("fold") == fold))
            counts = {int(r[LABEL]): int(r["count"]) for r in fit_rows.groupBy(LABEL).count().collect()}
            # the number of rows is what the curve shows, so no bound applies
            settings = replace(self.config.settings, max_fit_rows=sum(counts.values()))
            model = fit_model(fit_rows, "random_forest", LAYOUT, settings, counts,
                              balanced_forest=False, exact_median=self.config.exact_median)
            both = score(model, fit_rows).withColumn("part", F.lit("train")).unionByName(
                score(model, held).withColumn("part", F.lit("validation"))
            )
            f1 = metrics.threshold_metrics(both, label=LABEL, by=["part"])
            f1.groupBy().agg(
                F.max(F.when(F.col("part") == "train", F.col("f1"))).alias("train_f1"),
                F.max(F.when(F.col("part") == "validation", F.col("f1"))).alias("validation_f1"),
            ).write.mode("overwrite").parquet(target)

        return task

    def learning_curve(self) -> DataFrame:
        """Mean training and validation F1 of the unweighted forest at each nested training size.

        Each forest is fitted on all rows of its size, whatever ``max_fit_rows`` is, and Spark's driver holds it.
        """
        sizes = self.curve_sizes()
        self.subsets
        self.run([self._curve_task(f, s) for s in sizes for f in range(self.config.n_folds)])
        scores = self.spark.read.parquet(self.path("curve_scores"))
        return scores.groupBy(F.col("train_size").cast("bigint").alias("train_size")).agg(
            F.avg("train_f1").alias("train_f1"), F.avg("validation_f1").alias("validation_f1")
        )
