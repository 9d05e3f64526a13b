"""Delivered orders as a stream: one labelled row per delivered order, exactly once.

Orders arrive as files in any batching, late rows and repeated copies
included.  The stream keeps delivered rows, drops repeated ``order_id``s with
streaming de-duplication, labels each order and appends it to a Parquet
folder.  The checkpoint records source offsets and de-duplication state, and
the file sink commits each micro-batch atomically, so a restart after a stop
neither loses nor repeats rows.

No watermark bounds the de-duplication state: copies of an order may arrive
any time later, and a watermark would drop late rows.  The state therefore
holds one key per delivered order; RocksDB keeps it on local disk instead of
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators.orders import with_delivery_label
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.streaming.files import drain, read_stream

def labelled_delivered_stream(orders: DataFrame) -> DataFrame:
    """The streaming plan: delivered rows, first copy of each order, label columns.

    Only the three columns the label needs are read; copies of an order are
    exact, so the first copy seen is the order.
    """
    narrow = orders.select("order_id", "order_estimated_delivery_date", "order_delivered_customer_date")
    delivered = narrow.where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_id").isNotNull())
    unique = delivered.dropDuplicates(["order_id"])
    return with_delivery_label(unique).select("order_id", "delivery_delay_days", "on_time")


def run_delivered_orders_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything available under ``source`` and return the sink's rows.

    The query runs with an available-now trigger, so it drains the source in
    as many micro-batches as the file limit asks for and stops.
    """
    orders = read_stream(spark, source, SCHEMAS["store_orders"], max_files_per_trigger)
    drain(labelled_delivered_stream(orders), sink, checkpoint)
    return spark.read.parquet(sink).select(
        "order_id", F.col("delivery_delay_days").cast("bigint"), F.col("on_time").cast("int")
    )
