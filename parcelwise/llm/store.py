"""Intermediate tables in the session's shared folder, so that a lost executor costs no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.session import fresh_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder that all executors share, and read it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
