"""Payments: per-order totals, counts by type and the dominant payment type.

Everything here is keyed by ``order_id``.  The payments are hash-partitioned
on it once, while exact copies are removed; every later aggregate and join on
``order_id`` reuses that partitioning, so the whole payment profile costs one
shuffle.  Sums and counts are algebraic, so a hot order is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import safe_ratio

VALUE = "payment_value"
TYPE = "payment_type"


#: Payment columns the payment operators read; with the key they identify a row's copies.
PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_value")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows with a non-null ``order_id``, partitioned on ``order_id``.

    Rows equal in (``order_id``, ``payment_sequential``) are exact copies, so
    the distinct rows of a projection that keeps that key are the projection
    of the distinct rows; the scan reads only these columns and the
    de-duplication stays a key-only hash aggregate.
    """
    keyed = payments.select(*PAYMENT_COLUMNS).where(F.col("order_id").isNotNull())
    return keyed.repartition("order_id").dropDuplicates()


def _type_level(payments: DataFrame) -> DataFrame:
    """Per (order, type): exact value sum, non-null value count and row count."""
    return distinct_payments(payments).groupBy("order_id", TYPE).agg(
        F.sum(VALUE).alias("_sum"),
        F.count(VALUE).alias("_n_values"),
        F.count(F.lit(1)).alias("_n_rows"),
    )


def _dominant(type_col: str = TYPE, count_col: str = "_n_rows") -> F.Column:
    """The type with most rows, ties to the smallest string in binary order.

    ``min`` over ``(-count, type)`` structs is a plain aggregate, so no
    per-order sort or window is needed; rows with a null type are skipped.
    """
    key = F.struct((-F.col(count_col)).alias("neg_n"), F.col(type_col).alias("t"))
    return F.min(F.when(F.col(type_col).isNotNull(), key)).getField("t")


def payment_profile(payments: DataFrame) -> DataFrame:
    """Per order: ``total_payment`` (exact decimal), ``n_payments``, ``payment_mean`` and ``payment_type``.

    The total is 0 when every value is null; the mean is null then.  Rows with
    a null value still count towards their type.
    """
    totals = _type_level(payments).groupBy("order_id").agg(
        F.sum("_sum").alias("_total"),
        F.sum("_n_values").alias("n_payments"),
        _dominant().alias(TYPE),
    )
    return totals.select(
        "order_id",
        F.coalesce(F.col("_total"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_payment"),
        F.col("n_payments").cast("bigint").alias("n_payments"),
        safe_ratio(F.col("_total"), F.col("n_payments"), zero_value=None).alias("payment_mean"),
        TYPE,
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: exact sum, non-null count and mean of its payment values."""
    return payment_profile(payments).select("order_id", "total_payment", "n_payments", "payment_mean")


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per (order, non-null type), rows with a null value included."""
    return (
        distinct_payments(payments)
        .where(F.col(TYPE).isNotNull())
        .groupBy("order_id", TYPE)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dominant_payment_type(payments: DataFrame) -> DataFrame:
    """Per order with a typed payment: the type used by the most payment rows."""
    counts = payment_type_counts(payments)
    return counts.groupBy("order_id").agg(_dominant(TYPE, "n").alias(TYPE))


def order_payment_sums(payments: DataFrame) -> DataFrame:
    """Per order with any payment row: ``order_payment_sum`` (0 when all values are null)."""
    return payment_totals(payments).select("order_id", F.col("total_payment").alias("order_payment_sum"))


_DISTINCT_PAYMENTS = "(SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL)"

PAYMENT_TOTALS_SQL = f"""
SELECT order_id,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS total_payment,
       count(payment_value) AS n_payments,
       CAST(sum(payment_value) AS DOUBLE) / nullif(count(payment_value), 0) AS payment_mean
FROM {_DISTINCT_PAYMENTS} p
GROUP BY order_id
"""

PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT order_id, payment_type, count(*) AS n
FROM {_DISTINCT_PAYMENTS} p
WHERE payment_type IS NOT NULL
GROUP BY order_id, payment_type
"""

DOMINANT_PAYMENT_TYPE_SQL = f"""
SELECT order_id, payment_type FROM (
  SELECT order_id, payment_type,
         row_number() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type) AS rn
  FROM ({PAYMENT_TYPE_COUNTS_SQL}) c
) r WHERE rn = 1
"""

PAYMENT_PROFILE_SQL = f"""
SELECT t.order_id, t.total_payment, t.n_payments, t.payment_mean, d.payment_type
FROM ({PAYMENT_TOTALS_SQL}) t LEFT JOIN ({DOMINANT_PAYMENT_TYPE_SQL}) d ON t.order_id = d.order_id
"""

ORDER_PAYMENT_SUM_SQL = f"""
SELECT order_id, total_payment AS order_payment_sum FROM ({PAYMENT_TOTALS_SQL}) t
"""
