"""Customers: delivered-order history and the categorical zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import zip_category
from parcelwise.operators.orders import delivered_orders
from parcelwise.operators.payments import order_payment_sums


def with_customer(orders: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Add to each order the columns of its customer, of which ``per_customer`` has one row.

    The second join column makes Spark exchange both sides for this join, even if they were grouped by
    customer before; adaptive execution can then split a customer who holds many of the orders.
    """
    spread = F.hash("customer_id").alias("_spread")
    return orders.select("*", spread).join(per_customer.select("*", spread), ["customer_id", "_spread"], "left").drop("_spread")


def orders_with_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each distinct delivered order with its payment sum, null when it has no payment row.

    Both sides are partitioned on ``order_id`` by their de-duplication, so the
    join is a shuffle-free merge of co-located partitions.
    """
    delivered = delivered_orders(orders, ["order_id", "customer_id"]).select("order_id", "customer_id")
    return delivered.join(order_payment_sums(payments), "order_id", "left")


def history_from_paid_orders(paid: DataFrame, ticket_col: str = "order_payment_sum") -> DataFrame:
    """Per customer: delivered orders and mean ticket over those with a payment row.

    Count and mean are partial-aggregated, so a customer with a large share
    of all orders is reduced map-side before the shuffle on ``customer_id``.
    """
    return paid.groupBy("customer_id").agg(
        F.count("order_id").alias("customer_n_orders"),
        F.avg(F.col(ticket_col).cast("double")).alias("customer_avg_ticket"),
    )


def customer_history(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer with a delivered order: ``customer_n_orders`` and ``customer_avg_ticket``.

    Every delivered order counts, earlier and later ones alike, so the two
    features describe the customer's whole history rather than the past only.
    """
    return history_from_paid_orders(orders_with_payment(orders, payments))


def customer_zip_category(customers: DataFrame) -> DataFrame:
    """Per customer: the zip prefix as a categorical string."""
    return customers.select("customer_id", zip_category("customer_zip_code_prefix").alias("zip_category"))


_DELIVERED = "(SELECT DISTINCT * FROM store_orders WHERE order_delivered_customer_date IS NOT NULL)"
_PAY_SUMS = """(SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS order_payment_sum
   FROM (SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL) p GROUP BY order_id)"""

ORDERS_WITH_PAYMENT_SQL = f"""
SELECT o.order_id, o.customer_id, s.order_payment_sum
FROM {_DELIVERED} o LEFT JOIN {_PAY_SUMS} s ON o.order_id = s.order_id
"""

CUSTOMER_HISTORY_SQL = f"""
SELECT customer_id, count(order_id) AS customer_n_orders,
       avg(CAST(order_payment_sum AS DOUBLE)) AS customer_avg_ticket
FROM ({ORDERS_WITH_PAYMENT_SQL}) op
GROUP BY customer_id
"""

ZIP_CATEGORY_SQL = """
SELECT customer_id, CAST(customer_zip_code_prefix AS VARCHAR) AS zip_category FROM customers
"""
