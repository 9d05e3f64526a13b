"""Parquet tables as streams: read what is new, append each result row once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file source watches a folder: a single-file table is read as its folder, filtered by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return source, None


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files under ``source`` as a stream.

    Progress is kept by path: a file that is replaced under the same name is not read again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = _stream_source(spark, source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def drain(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append everything available to the Parquet folder ``sink``, in as many micro-batches as needed, and stop.

    State is kept in RocksDB unless the session names a store of its own.  A query takes its settings
    when it starts, so the session gets its setting back right then.
    """
    spark = stream.sparkSession
    before = spark.conf.get(_PROVIDER, "")
    ours = before.endswith("HDFSBackedStateStoreProvider")
    if ours:
        spark.conf.set(_PROVIDER, ROCKSDB)
    try:
        query = (
            stream.writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if ours:
            spark.conf.set(_PROVIDER, before)
    query.awaitTermination()
