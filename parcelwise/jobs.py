"""Runnable jobs: one function per query, each taking ``(spark, input_dir)``.

``input_dir`` holds the raw tables as ``<table>.parquet``.  Jobs that write
results put them in a run folder inside the session's shared folder
(``spark.checkpoint.dir``), keyed by a fingerprint of the inputs and the
settings, so reruns on unchanged inputs replace or reuse their own output and
never append to it.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators import baskets, customers, drift, geo, insights, lanes, lateness, metrics, orders, payments, prior, splits
from parcelwise.operators.preprocess import (
    approx_medians,
    class_weights,
    exact_medians,
    flatten_features,
    one_hot_slots,
    preprocessor,
    scaling_stats,
)
from parcelwise.operators.quality import input_quality_report as quality_report
from parcelwise.plans import features as fp
from parcelwise.plans import model_use, rules
from parcelwise.plans.experiment import LAYOUT, Experiment, ExperimentConfig
from parcelwise.session import input_fingerprint, newest_version, next_version, path_exists, shared_folder
from parcelwise.sources.catalog import Catalog, catalog_row_counts, table_path
from parcelwise.sources.sinks import read_metrics_csv, write_metrics_csv, write_partitioned
from parcelwise.streaming.delivered import run_delivered_orders_stream
from parcelwise.streaming.reviews import run_review_wait_stream

log = logging.getLogger(__name__)

#: Purchases before this zone-less instant are the fit rows of the preparation jobs.
FIT_CUTOFF = "2023-01-01 00:00:00"


def _cat(spark: SparkSession, input_dir: str) -> Catalog:
    return Catalog(spark, input_dir)


def run_folder(spark: SparkSession, input_dir: str, *parts: str, tables=fp.FEATURE_TABLES) -> str:
    """The run folder for ``input_dir``: shared folder / runs / input fingerprint / parts."""
    fingerprint = input_fingerprint(spark, [table_path(input_dir, t) for t in tables])
    return shared_folder(spark, "runs", fingerprint, *parts)


# -- orders ---------------------------------------------------------------
def delivered_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return orders.delivered_orders(_cat(spark, input_dir)["store_orders"])


def on_time_label(spark: SparkSession, input_dir: str) -> DataFrame:
    return orders.on_time_label(_cat(spark, input_dir)["store_orders"])


def delivery_delay_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return on_time_label(spark, input_dir).select("order_id", "delivery_delay_days")


def _time_feature(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return orders.order_time_feature(_cat(spark, input_dir)["store_orders"], name)


def time_to_estimated_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return _time_feature(spark, input_dir, "time_to_estimated_days")


def time_to_approved_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    return _time_feature(spark, input_dir, "time_to_approved_hours")


def purchase_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    return _time_feature(spark, input_dir, "purchase_hour")


def purchase_dayofweek(spark: SparkSession, input_dir: str) -> DataFrame:
    return _time_feature(spark, input_dir, "purchase_dayofweek")


# -- payments -------------------------------------------------------------
def payment_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return payments.payment_totals(_cat(spark, input_dir)["order_payments"])


def payment_type_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return payments.payment_type_counts(_cat(spark, input_dir)["order_payments"])


def dominant_payment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    return payments.dominant_payment_type(_cat(spark, input_dir)["order_payments"])


def payment_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return payments.payment_profile(_cat(spark, input_dir)["order_payments"])


def order_payment_sum(spark: SparkSession, input_dir: str) -> DataFrame:
    return payments.order_payment_sums(_cat(spark, input_dir)["order_payments"])


def orders_with_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return customers.orders_with_payment(c["store_orders"], c["order_payments"])


def customer_history(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return customers.customer_history(c["store_orders"], c["order_payments"])


# -- order lines and locations ------------------------------------------------
def items_with_products(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return baskets.items_with_products(c["order_items"], c["products"])


def item_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return baskets.item_volume(c["order_items"], c["products"])


def basket_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return baskets.basket_profile(c["order_items"], c["products"])


def zip_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    return geo.zip_centroids(_cat(spark, input_dir)["geolocation"])


def seller_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return geo.seller_locations(c["sellers"], geo.zip_centroids(c["geolocation"]))


def customer_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return geo.customer_locations(c["customers"], geo.zip_centroids(c["geolocation"]))


def item_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return geo.item_routes(c["order_items"], c["sellers"], c["store_orders"], c["customers"], c["geolocation"])


def route_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    return geo.route_distances(item_routes(spark, input_dir))


def order_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    return geo.order_distance(item_routes(spark, input_dir))


def zip_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return customers.customer_zip_category(_cat(spark, input_dir)["customers"])


# -- insights -----------------------------------------------------------------
def review_scores_by_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return insights.review_scores_by_delay(c["store_orders"], c["order_reviews"])


def on_time_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return insights.on_time_by_category(c["store_orders"], c["order_items"], c["products"], c["category_names"])


def late_review_words(spark: SparkSession, input_dir: str) -> DataFrame:
    cat = _cat(spark, input_dir)
    return insights.late_review_words(cat["store_orders"], cat["order_reviews"])


def seller_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return insights.seller_lateness(c["store_orders"], c["order_items"])


def purchase_time_history(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return prior.purchase_time_history(c["store_orders"], c["order_items"], c["order_payments"])


def lane_delivery_days(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return lanes.lane_delivery_days(c["store_orders"], c["order_items"], c["sellers"], c["customers"])


def promise_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return lanes.promise_backtest(c["store_orders"], c["order_items"], c["sellers"], c["customers"])


def seller_late_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return lateness.seller_late_streaks(c["store_orders"], c["order_items"])


def return_after_late_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    c = _cat(spark, input_dir)
    return lateness.return_after_late_delivery(c["store_orders"], c["customers"])


# -- the feature table --------------------------------------------------------
def feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The order feature table as a lazy plan (not written)."""
    return fp.order_features(_cat(spark, input_dir))


def assemble_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """The joins of payments, baskets, distances, zip prefix and history onto delivered orders, unwritten."""
    return feature_table(spark, input_dir)


#: Version of the feature logic; part of the written feature table's folder name.
FEATURES_VERSION = "2"


def feature_table_path(spark: SparkSession, input_dir: str) -> str:
    return run_folder(spark, input_dir, f"order_features_v{FEATURES_VERSION}")


def write_order_features(spark: SparkSession, input_dir: str) -> str:
    """Write a new version of the feature table, which readers find once it is complete; returns its path.

    Earlier versions stay as they are, for readers that have begun with them and for when a run stops.
    """
    target = next_version(feature_table_path(spark, input_dir))
    feature_table(spark, input_dir).write.parquet(target)
    return target


def order_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write the feature table keyed by ``order_id``; returns the written rows."""
    return spark.read.parquet(write_order_features(spark, input_dir))


def materialized_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """The written feature table for jobs that read the features several times.

    It is written once per input fingerprint and feature version and then
    read back, so a multi-pass job (fitting, splitting) scans Parquet instead
    of re-running the feature plan for every pass.
    """
    found = newest_version(spark, feature_table_path(spark, input_dir))
    return spark.read.parquet(found or write_order_features(spark, input_dir))


def feature_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """The written feature table when one is complete for these inputs and this version, else the plan.

    Single-pass consumers of the features read the table a previous job
    wrote instead of re-running the feature plan, and never write it
    themselves.
    """
    found = newest_version(spark, feature_table_path(spark, input_dir))
    return spark.read.parquet(found) if found else feature_table(spark, input_dir)


def model_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    return fp.model_frame(feature_source(spark, input_dir))


def labelled_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Model rows that carry a label (all of them: the label is never null)."""
    return model_frame(spark, input_dir).dropna(subset=[fp.LABEL])


def feature_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return fp.feature_profile(feature_source(spark, input_dir))


# -- metrics of the fixed score -----------------------------------------------
def fixed_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return rules.estimate_scores(feature_source(spark, input_dir))


def _rate(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return metrics.threshold_metrics(fixed_scores(spark, input_dir)).select(name)


def accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    return _rate(spark, input_dir, "accuracy")


def precision(spark: SparkSession, input_dir: str) -> DataFrame:
    return _rate(spark, input_dir, "precision")


def recall(spark: SparkSession, input_dir: str) -> DataFrame:
    return _rate(spark, input_dir, "recall")


def f1(spark: SparkSession, input_dir: str) -> DataFrame:
    return _rate(spark, input_dir, "f1")


def roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.roc_auc(fixed_scores(spark, input_dir))


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.confusion_matrix(fixed_scores(spark, input_dir))


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.classification_report(fixed_scores(spark, input_dir))


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.roc_curve(fixed_scores(spark, input_dir))


def roc_curve_thinned(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.thinned_roc_curve(fixed_scores(spark, input_dir))


def rule_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return rules.rule_scores(feature_source(spark, input_dir))


def model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.model_metrics(rule_scores(spark, input_dir), by=["model"]).select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def metrics_csv_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the model comparison as a headed CSV (model first) and read it back."""
    path = run_folder(spark, input_dir, "model_comparison_csv")
    write_metrics_csv(model_comparison(spark, input_dir), path)
    return read_metrics_csv(spark, path)


def write_evaluation_tables(scored: DataFrame, folder: str) -> None:
    """Write report, confusion matrix and ROC points per model, each partitioned by model."""
    write_partitioned(metrics.classification_report(scored, by=["model"]), f"{folder}/classification_report")
    write_partitioned(metrics.confusion_matrix(scored, by=["model"]), f"{folder}/confusion_matrix")
    write_partitioned(metrics.roc_curve(scored, by=["model"]), f"{folder}/roc_curve")


def read_evaluation_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for name in ("classification_report", "confusion_matrix", "roc_curve"):
        t = spark.read.parquet(f"{folder}/{name}")
        parts.append(t.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "model", "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def evaluation_table_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Save report, confusion matrix and ROC points of each fixed-score model; count the rows read back."""
    folder = run_folder(spark, input_dir, "rule_evaluation")
    write_evaluation_tables(rule_scores(spark, input_dir), folder)
    return read_evaluation_counts(spark, folder)


# -- catalog and checks -------------------------------------------------------
def load_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return catalog_row_counts(_cat(spark, input_dir).load_all())


def input_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality_report(_cat(spark, input_dir).load_all())


# -- preparation (fit rows: purchases before the cut-off) ---------------------
def _fit_and_apply(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = materialized_features(spark, input_dir)
    cutoff = F.lit(FIT_CUTOFF).cast("timestamp_ntz")
    fit = fp.model_frame(feats.where(F.col("order_purchase_timestamp") < cutoff))
    return fit, fp.model_frame(feats)


def impute_median(spark: SparkSession, input_dir: str) -> DataFrame:
    fit, _ = _fit_and_apply(spark, input_dir)
    return exact_medians(fit, fp.NUMERIC_FEATURES)


def impute_median_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    fit, _ = _fit_and_apply(spark, input_dir)
    return approx_medians(fit, fp.NUMERIC_FEATURES)


def standardize(spark: SparkSession, input_dir: str) -> DataFrame:
    fit, _ = _fit_and_apply(spark, input_dir)
    medians = {r["feature"]: float(r["median"]) for r in exact_medians(fit, fp.NUMERIC_FEATURES).collect()}
    ordered = {c: medians[c] for c in fp.NUMERIC_FEATURES if c in medians}
    stats = scaling_stats(fit, ordered)
    rows = [(c, *stats[c]) for c in ordered]
    return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def impute_constant(spark: SparkSession, input_dir: str) -> DataFrame:
    frame = model_frame(spark, input_dir)
    return frame.select(
        "order_id", *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in fp.CATEGORICAL_FEATURES]
    )


def _fitted_preprocessor(spark: SparkSession, input_dir: str):
    fit, apply = _fit_and_apply(spark, input_dir)
    model = preprocessor(LAYOUT).fit(fit)
    return model, model.transform(apply)


def one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    model, applied = _fitted_preprocessor(spark, input_dir)
    return one_hot_slots(applied, model, LAYOUT)


def preprocess(spark: SparkSession, input_dir: str) -> DataFrame:
    model, applied = _fitted_preprocessor(spark, input_dir)
    return flatten_features(applied, model, LAYOUT)


def balanced_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    fit, _ = _fit_and_apply(spark, input_dir)
    counts = splits.class_counts(fit, fp.LABEL)
    weights = class_weights(counts)
    rows = [(c, counts[c], weights[c]) for c in sorted(counts)]
    return spark.createDataFrame(rows, "on_time int, n bigint, weight double")


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per month since the fit rows' cut-off and feature: how far its values have moved from the fit rows'."""
    feats = materialized_features(spark, input_dir)
    bought = F.col("order_purchase_timestamp")
    month = F.when(bought >= F.lit(FIT_CUTOFF).cast("timestamp_ntz"), F.trunc(bought, "month"))
    rows = fp.model_frame(feats).join(feats.select("order_id", month.alias("month")), "order_id")
    return drift.feature_drift(rows, fp.NUMERIC_FEATURES, fp.CATEGORICAL_FEATURES)


# -- splits ---------------------------------------------------------------
def _experiment(spark: SparkSession, input_dir: str, config: ExperimentConfig | None = None) -> Experiment:
    config = config or ExperimentConfig()
    folder = run_folder(spark, input_dir, "experiments", config.key())
    return Experiment(spark, materialized_features(spark, input_dir), folder, config)


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    return splits.stratified_split(model_frame(spark, input_dir)).select("order_id", fp.LABEL, "split")


def split_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows per (split, class) of the stratified 80/20 split, counted from the assignment itself."""
    assigned = stratified_split(spark, input_dir)
    return assigned.groupBy("split", fp.LABEL).agg(F.count(F.lit(1)).alias("n_rows"))


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = _experiment(spark, input_dir).rows
    return rows.where(F.col("split") == "train").select("order_id", fp.LABEL, "fold")


def nested_training_subsets(spark: SparkSession, input_dir: str) -> DataFrame:
    return _experiment(spark, input_dir).subsets.select("fold", "train_size", "order_id")


# -- models ---------------------------------------------------------------
def _test_predictions(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    preds = _experiment(spark, input_dir).test_predictions([name])
    return preds.select("order_id", fp.LABEL, "prediction", "score")


def logistic_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    return _test_predictions(spark, input_dir, "logistic_regression")


def random_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    return _test_predictions(spark, input_dir, "random_forest")


def gradient_boosting(spark: SparkSession, input_dir: str) -> DataFrame:
    return _test_predictions(spark, input_dir, "gradient_boosting")


def fit_pipeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """The three fitted hold-out units (preprocessing plus classifier), described stage by stage."""
    return _experiment(spark, input_dir).fitted_pipelines()


def score_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every model row scored by each hold-out model (the scores table written by the fits)."""
    scores = _experiment(spark, input_dir).holdout()
    return scores.select("model", "order_id", "prediction", "score")


def holdout_experiment(spark: SparkSession, input_dir: str) -> DataFrame:
    exp = _experiment(spark, input_dir)
    preds = exp.test_predictions()
    scored = preds.withColumnRenamed(fp.LABEL, "label")
    write_evaluation_tables(scored, exp.path("evaluation"))
    return metrics.model_metrics(scored, by=["model"]).select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def cross_validate(spark: SparkSession, input_dir: str) -> DataFrame:
    return _experiment(spark, input_dir).cross_validate()


def learning_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    exp = _experiment(spark, input_dir)
    curve = exp.learning_curve()
    curve.write.mode("overwrite").parquet(exp.path("learning_curve"))
    return spark.read.parquet(exp.path("learning_curve"))


def delivery_model_run(spark: SparkSession, input_dir: str, config: ExperimentConfig | None = None) -> DataFrame:
    """The whole run: features, hold-out, learning curve and cross-validation, every result written.

    Results go to ``runs/<input fingerprint>/delivery_model_run/<settings>/`` in
    the shared folder: the feature table, test predictions, evaluation tables
    per model, the learning curve, cross-validation scores and the model
    comparison CSV.  Returns the comparison read back from that CSV.  A
    missing input folder is logged and the run ends without output.
    """
    schema = "model string, accuracy double, precision double, recall double, f1 double, roc_auc double"
    if not path_exists(spark, input_dir):
        log.error("input folder does not exist: %s", input_dir)
        return spark.createDataFrame([], schema)
    config = config or ExperimentConfig()
    out = run_folder(spark, input_dir, "delivery_model_run", config.key())
    fits = run_folder(spark, input_dir, "experiments", config.key())
    features_path = f"{out}/order_features"
    if not path_exists(spark, f"{features_path}/_SUCCESS"):  # the folder's name tells inputs and settings
        materialized_features(spark, input_dir).write.mode("overwrite").parquet(features_path)
    exp = Experiment(spark, spark.read.parquet(features_path), fits, config)
    preds = exp.test_predictions().withColumnRenamed(fp.LABEL, "label")
    write_partitioned(preds, f"{out}/test_predictions")
    write_evaluation_tables(preds, f"{out}/evaluation")
    exp.learning_curve().write.mode("overwrite").parquet(f"{out}/learning_curve")
    exp.cross_validate().write.mode("overwrite").parquet(f"{out}/cross_validation")
    comparison = metrics.model_metrics(preds, by=["model"]).select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc"
    )
    write_metrics_csv(comparison, f"{out}/model_comparison")
    return read_metrics_csv(spark, f"{out}/model_comparison")


def open_order_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders still on their way, each with its chance to arrive on time by every stored hold-out model."""
    return model_use.score_open_orders(_experiment(spark, input_dir), fp.open_order_features(_cat(spark, input_dir)))


def feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each hold-out model loses on the test rows when one feature's values are shuffled."""
    return model_use.feature_importance(_experiment(spark, input_dir))


def score_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each hold-out model's scores have meant on the test orders."""
    return model_use.score_calibration(_experiment(spark, input_dir))


def walk_forward_backtest(spark: SparkSession, input_dir: str, config: ExperimentConfig | None = None) -> DataFrame:
    """How each classifier would have done per half-year, knowing only what was known when it began.

    The customer's history is that of the moment of purchase, as later orders would give the future away.
    """
    feats = materialized_features(spark, input_dir)
    known = purchase_time_history(spark, input_dir).select(
        "order_id", F.col("customer_prior_orders").alias("customer_n_orders"), F.col("customer_prior_ticket").alias("customer_avg_ticket")
    )
    frame = fp.model_frame(feats).drop("customer_n_orders", "customer_avg_ticket").join(known, "order_id")
    times = feats.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")
    return model_use.WalkForward(_experiment(spark, input_dir, config), frame.join(times, "order_id")).results()


# -- streaming --------------------------------------------------------------
#: Version of the stream's plan; a changed plan starts a new checkpoint instead of reusing old state.
STREAM_VERSION = "2"

#: Files per micro-batch: the available-now trigger drains a large backlog in bounded batches.
STREAM_FILES_PER_BATCH = 1000


def delivered_orders_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drain ``store_orders`` as a stream into the labelled delivered-orders table and return it.

    Progress is kept for the source's path, so a later run reads only files that have come since.
    """
    source = table_path(input_dir, "store_orders")
    folder = shared_folder(spark, "streams", f"delivered_orders_v{STREAM_VERSION}", hashlib.sha1(source.encode()).hexdigest()[:16])
    return run_delivered_orders_stream(
        spark, source, f"{folder}/table", f"{folder}/checkpoint",
        max_files_per_trigger=STREAM_FILES_PER_BATCH,
    )


def review_wait_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drain orders and reviews as streams; per delivered order and review, the days from delivery to answer."""
    sources = [table_path(input_dir, t) for t in ("store_orders", "order_reviews")]
    folder = shared_folder(spark, "streams", f"review_wait_v{STREAM_VERSION}", hashlib.sha1("\n".join(sources).encode()).hexdigest()[:16])
    return run_review_wait_stream(spark, *sources, folder, max_files_per_trigger=STREAM_FILES_PER_BATCH)


_FEATURES_VALUES = ", ".join(f"('{c}', {i})" for i, c in enumerate(fp.NUMERIC_FEATURES))
_FIT_FEATURES = (f"(SELECT * FROM ({fp.ORDER_FEATURES_SQL}) x "
                 f"WHERE order_purchase_timestamp < TIMESTAMP '{FIT_CUTOFF}')")
_FIT_LONG = " UNION ALL ".join(
    f"SELECT order_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM {_FIT_FEATURES} f"
    for c in fp.NUMERIC_FEATURES
)

IMPUTE_MEDIAN_SQL = f"""
SELECT feature, median(value) AS median FROM ({_FIT_LONG}) l WHERE value IS NOT NULL GROUP BY feature
"""

STANDARDIZE_SQL = f"""
WITH l AS ({_FIT_LONG}), med AS ({IMPUTE_MEDIAN_SQL}), s AS (
  SELECT l.feature, avg(coalesce(l.value, med.median)) AS mean,
         stddev_pop(coalesce(l.value, med.median)) AS std
  FROM l JOIN med ON l.feature = med.feature GROUP BY l.feature)
SELECT feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
"""

_MONTH = f"CASE WHEN order_purchase_timestamp >= TIMESTAMP '{FIT_CUTOFF}' THEN CAST(date_trunc('month', order_purchase_timestamp) AS DATE) END"
_DRIFT_ROWS = " UNION ALL ".join(
    f"SELECT {_MONTH} AS month, '{c}' AS feature, {'round(CAST(' + c + ' AS DOUBLE), 6)' if c in fp.NUMERIC_FEATURES else 'NULL'} AS number, "
    f"{'CAST(' + c + ' AS VARCHAR)' if c in fp.CATEGORICAL_FEATURES else 'NULL'} AS word FROM f"
    for c in (*fp.NUMERIC_FEATURES, *fp.CATEGORICAL_FEATURES)
)

FEATURE_DRIFT_SQL = f"""
WITH f AS MATERIALIZED ({fp.ORDER_FEATURES_SQL}), r AS MATERIALIZED ({_DRIFT_ROWS}),
g AS (SELECT month, feature, count(*) AS n_rows, count(number) + count(word) AS n FROM r GROUP BY month, feature),
b AS (SELECT feature, n FROM g WHERE month IS NULL),
numbers AS (
  SELECT g.month, g.feature, v.number,
         (SELECT count(*) FROM r x WHERE x.month = g.month AND x.feature = g.feature AND x.number <= v.number) / g.n
         - (SELECT count(*) FROM r x WHERE x.month IS NULL AND x.feature = g.feature AND x.number <= v.number) / b.n AS gap
  FROM g JOIN b ON g.feature = b.feature AND g.n > 0 AND b.n > 0
  JOIN (SELECT DISTINCT feature, number FROM r WHERE number IS NOT NULL) v ON g.feature = v.feature WHERE g.month IS NOT NULL
),
words AS (
  SELECT g.month, g.feature, v.word,
         (SELECT count(*) FROM r x WHERE x.month = g.month AND x.feature = g.feature AND x.word = v.word) / g.n
         - (SELECT count(*) FROM r x WHERE x.month IS NULL AND x.feature = g.feature AND x.word = v.word) / b.n AS gap
  FROM g JOIN b ON g.feature = b.feature AND g.n > 0 AND b.n > 0
  JOIN (SELECT DISTINCT feature, word FROM r WHERE word IS NOT NULL) v ON g.feature = v.feature WHERE g.month IS NOT NULL
),
d AS (SELECT month, feature, max(abs(gap)) AS distance FROM numbers GROUP BY month, feature
      UNION ALL SELECT month, feature, sum(abs(gap)) / 2 FROM words GROUP BY month, feature)
SELECT g.month, g.feature, g.n_rows, 1 - g.n / g.n_rows AS null_share, d.distance
FROM g LEFT JOIN d ON g.month = d.month AND g.feature = d.feature WHERE g.month IS NOT NULL
"""

BALANCED_WEIGHTS_SQL = f"""
WITH c AS (SELECT on_time, count(*) AS n FROM {_FIT_FEATURES} f GROUP BY on_time)
SELECT CAST(on_time AS INTEGER) AS on_time, n,
       CAST((SELECT sum(n) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * n) AS weight
FROM c
"""

IMPUTE_CONSTANT_SQL = f"""
SELECT order_id, coalesce(payment_type, 'missing') AS payment_type,
       coalesce(customer_zip_code_prefix, 'missing') AS customer_zip_code_prefix
FROM ({fp.MODEL_FRAME_SQL}) m
"""

_FIT_CATEGORIES = f"""
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS slot
FROM (
  SELECT DISTINCT 'payment_type' AS feature, coalesce(payment_type, 'missing') AS category FROM {_FIT_FEATURES} f
  UNION
  SELECT DISTINCT 'customer_zip_code_prefix', coalesce(CAST(customer_zip_code_prefix AS VARCHAR), 'missing')
  FROM {_FIT_FEATURES} f
) d
"""

ONE_HOT_SQL = f"""
WITH a AS (
  SELECT order_id, 'payment_type' AS feature, payment_type AS v FROM ({IMPUTE_CONSTANT_SQL}) x
  UNION ALL
  SELECT order_id, 'customer_zip_code_prefix', customer_zip_code_prefix FROM ({IMPUTE_CONSTANT_SQL}) x
), c AS ({_FIT_CATEGORIES})
SELECT a.order_id, a.feature, c.category, c.slot
FROM a LEFT JOIN c ON a.feature = c.feature AND a.v = c.category
"""

PREPROCESS_SQL = f"""
WITH feats(feature, idx) AS (VALUES {_FEATURES_VALUES}),
stats AS ({STANDARDIZE_SQL}),
med AS ({IMPUTE_MEDIAN_SQL}),
kept AS (
  SELECT f.feature, CAST(row_number() OVER (ORDER BY f.idx) - 1 AS INTEGER) AS position
  FROM feats f JOIN med m ON f.feature = m.feature
),
k AS (SELECT count(*) AS k FROM kept),
npay AS (SELECT count(*) AS n FROM ({_FIT_CATEGORIES}) c WHERE feature = 'payment_type'),
apply_long AS (
  {" UNION ALL ".join(f"SELECT order_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM ({fp.MODEL_FRAME_SQL}) m"
                      for c in fp.NUMERIC_FEATURES)}
),
oh AS ({ONE_HOT_SQL})
SELECT a.order_id, kept.position, (coalesce(a.value, med.median) - stats.mean) / stats.scale AS value
FROM apply_long a JOIN kept ON a.feature = kept.feature JOIN med ON a.feature = med.feature
JOIN stats ON a.feature = stats.feature
UNION ALL
SELECT oh.order_id,
       CAST((SELECT k FROM k) + CASE WHEN oh.feature = 'payment_type' THEN 0 ELSE (SELECT n FROM npay) END
            + oh.slot AS INTEGER),
       1.0
FROM oh WHERE oh.slot IS NOT NULL
"""

SPLIT_SIZES_SQL = f"""
WITH c AS (SELECT on_time, count(*) AS nc FROM ({fp.MODEL_FRAME_SQL}) m GROUP BY on_time),
t AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) * 0.2) AS BIGINT) AS n_test FROM c),
q AS (SELECT c.on_time, c.nc, (t.n - t.n_test) * c.nc // t.n AS base, ((t.n - t.n_test) * c.nc) % t.n AS rem,
             t.n - t.n_test AS n_train FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, on_time) AS rk,
             n_train - sum(base) OVER () AS leftover FROM q),
tr AS (SELECT on_time, nc, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS n_train_c FROM r)
SELECT 'train' AS split, CAST(on_time AS INTEGER) AS on_time, CAST(n_train_c AS BIGINT) AS n_rows FROM tr
UNION ALL
SELECT 'test', CAST(on_time AS INTEGER), CAST(nc - n_train_c AS BIGINT) FROM tr
"""
