"""Orders: de-duplication, the delivered filter, the on-time label and time features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import floored_days, fractional_hours, hour_of_day, monday_first_weekday

ORDER_KEY = "order_id"
DELIVERED = "order_delivered_customer_date"


def distinct_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows of ``store_orders`` (exact copies count once), optionally narrowed.

    Rows that share an ``order_id`` are exact copies, so the distinct rows of
    any projection that keeps ``order_id`` are the projection of the distinct
    rows: passing ``columns`` lets the Parquet scan read only those columns,
    and the de-duplication stays a key-only hash aggregate.  The rows are
    hash-partitioned on ``order_id`` first, so that one exchange also
    co-locates every order for the order-keyed joins that follow.  Rows
    without an ``order_id`` cannot be keyed and are left out.
    """
    keep = [ORDER_KEY, *[c for c in (columns or orders.columns) if c != ORDER_KEY]]
    keyed = orders.select(*keep).where(F.col(ORDER_KEY).isNotNull())
    return keyed.repartition(ORDER_KEY).dropDuplicates()


def delivered_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct orders with a customer delivery date, whatever their status.

    The filter sits below the de-duplication in the plan and reaches the
    Parquet scan as a pushed ``IsNotNull`` predicate.
    """
    if columns is not None and DELIVERED not in columns:
        columns = [*columns, DELIVERED]
    return distinct_orders(orders.where(F.col(DELIVERED).isNotNull()), columns)


def with_delivery_label(orders: DataFrame) -> DataFrame:
    """Add ``delivery_delay_days`` and ``on_time``.

    The delay is delivered minus estimated in floored days, so a delivery less
    than a day after the estimate is on time.  A missing estimate gives a null
    delay and label 0: the comparison is false, never null.
    """
    delay = floored_days("order_estimated_delivery_date", DELIVERED)
    return orders.withColumn("delivery_delay_days", delay).withColumn(
        "on_time", F.when(F.col("delivery_delay_days") <= 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def on_time_label(orders: DataFrame) -> DataFrame:
    """One row per distinct delivered order: ``order_id, delivery_delay_days, on_time``."""
    narrow = delivered_orders(orders, [ORDER_KEY, "order_estimated_delivery_date"])
    return with_delivery_label(narrow).select(ORDER_KEY, "delivery_delay_days", "on_time")


#: Timestamps each time feature reads.
TIME_FEATURE_INPUTS = {
    "purchase_hour": ["order_purchase_timestamp"],
    "purchase_dayofweek": ["order_purchase_timestamp"],
    "time_to_estimated_days": ["order_purchase_timestamp", "order_estimated_delivery_date"],
    "time_to_approved_hours": ["order_purchase_timestamp", "order_approved_at"],
}


def with_time_features(orders: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Add purchase hour, Monday-first weekday, promised window in days and approval lag in hours."""
    exprs = {
        "purchase_hour": lambda: hour_of_day("order_purchase_timestamp"),
        "purchase_dayofweek": lambda: monday_first_weekday("order_purchase_timestamp"),
        "time_to_estimated_days": lambda: floored_days("order_purchase_timestamp", "order_estimated_delivery_date"),
        "time_to_approved_hours": lambda: fractional_hours("order_purchase_timestamp", "order_approved_at"),
    }
    wanted = list(features) if features is not None else list(exprs)
    return orders.withColumns({name: exprs[name]() for name in wanted})


def order_time_feature(orders: DataFrame, feature: str) -> DataFrame:
    """One row per distinct order (delivered or not) with one time feature."""
    narrow = distinct_orders(orders, TIME_FEATURE_INPUTS[feature])
    return with_time_features(narrow, [feature]).select(ORDER_KEY, feature)


DELIVERED_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM store_orders
WHERE order_delivered_customer_date IS NOT NULL
"""

_FLOOR_DAYS = "CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"

DELIVERY_DELAY_DAYS_SQL = f"""
SELECT order_id,
       {_FLOOR_DAYS.format(start='order_estimated_delivery_date', end='order_delivered_customer_date')}
         AS delivery_delay_days
FROM (SELECT DISTINCT * FROM store_orders) o
WHERE order_delivered_customer_date IS NOT NULL
"""

ON_TIME_LABEL_SQL = f"""
SELECT order_id, delivery_delay_days,
       CAST(CASE WHEN delivery_delay_days <= 0 THEN 1 ELSE 0 END AS INTEGER) AS on_time
FROM ({DELIVERY_DELAY_DAYS_SQL}) d
"""

TIME_TO_ESTIMATED_DAYS_SQL = f"""
SELECT order_id,
       {_FLOOR_DAYS.format(start='order_purchase_timestamp', end='order_estimated_delivery_date')}
         AS time_to_estimated_days
FROM (SELECT DISTINCT * FROM store_orders) o
"""

TIME_TO_APPROVED_HOURS_SQL = """
SELECT order_id,
       CAST(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 3600000000.0
         AS time_to_approved_hours
FROM (SELECT DISTINCT * FROM store_orders) o
"""

PURCHASE_HOUR_SQL = """
SELECT order_id, CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM (SELECT DISTINCT * FROM store_orders) o
"""

PURCHASE_DAYOFWEEK_SQL = """
SELECT order_id, CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek
FROM (SELECT DISTINCT * FROM store_orders) o
"""
