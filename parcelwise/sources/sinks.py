"""Result sinks: partitioned tables and the metrics CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.sources.csv import read_csv_strings, write_csv

METRIC_COLUMNS = ("model", "accuracy", "precision", "recall", "f1", "roc_auc")


def write_partitioned(df: DataFrame, path: str, partition_by: str = "model") -> None:
    """Write a table partitioned by ``partition_by``; a rerun replaces only the partitions it writes."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by).parquet(path))


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    """Write the model comparison as a headed CSV, model column first; replaces earlier output."""
    write_csv(metrics.coalesce(1), path, METRIC_COLUMNS)


def read_metrics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the model comparison CSV back by header name."""
    raw = read_csv_strings(spark, path)
    missing = [c for c in METRIC_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"metrics CSV at {path} lacks column(s): {', '.join(missing)}")
    return raw.select(
        F.col("model"), *[F.col(c).cast("double").alias(c) for c in METRIC_COLUMNS[1:]]
    )
