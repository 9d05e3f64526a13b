"""How long deliveries waited for their reviews, followed as orders and reviews arrive.

Two streams run one after the other.  The first appends each delivered order once.  The second joins
those orders with the reviews, whichever comes first, and appends each pair once.  A delivery without
a review is known only from what has come so far, so such rows are never written: a reader finds them
as deliveries without a pair.  So a review that comes later takes the row with nulls away.

Reviews and deliveries may come any time late, so no watermark drops them.  The join's state grows with
both tables; it holds only keys, scores and times, in RocksDB on local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import floored_days
from parcelwise.operators.orders import DELIVERED
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.streaming.files import drain, read_stream

_DELIVERIES = f"order_id string, {DELIVERED} timestamp_ntz"
_PAIRS = "order_id string, review_id string, review_score int, wait_days bigint"


def run_review_wait_stream(
    spark: SparkSession, orders: str, reviews: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process what is new in both tables; return each delivered order with each of its reviews, or with nulls.

    ``folder`` keeps results and progress, so a later run goes on where this one ended.
    """
    came = read_stream(spark, orders, SCHEMAS["store_orders"], max_files_per_trigger).select("order_id", DELIVERED)
    delivered = came.where(F.col(DELIVERED).isNotNull() & F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    drain(delivered, f"{folder}/deliveries", f"{folder}/deliveries_progress")

    deliveries = spark.readStream.schema(_DELIVERIES).parquet(f"{folder}/deliveries")
    written = read_stream(spark, reviews, SCHEMAS["order_reviews"], max_files_per_trigger)
    written = written.select("order_id", "review_id", "review_score", "review_answer_timestamp").where("order_id IS NOT NULL")
    pairs = deliveries.join(written.dropDuplicates(["order_id", "review_id"]), "order_id").select(
        "order_id", "review_id", "review_score", floored_days(DELIVERED, "review_answer_timestamp").alias("wait_days")
    )
    drain(pairs, f"{folder}/pairs", f"{folder}/pairs_progress")

    found = spark.read.schema(_PAIRS).parquet(f"{folder}/pairs")
    return spark.read.schema(_DELIVERIES).parquet(f"{folder}/deliveries").select("order_id").join(found, "order_id", "left")


REVIEW_WAIT_SQL = """
SELECT o.order_id, r.review_id, r.review_score,
       CAST(floor((epoch_us(r.review_answer_timestamp) - epoch_us(o.delivered)) / 86400000000.0) AS BIGINT) AS wait_days
FROM (SELECT DISTINCT order_id, order_delivered_customer_date AS delivered FROM store_orders
      WHERE order_delivered_customer_date IS NOT NULL AND order_id IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp FROM order_reviews) r ON r.order_id = o.order_id
"""
