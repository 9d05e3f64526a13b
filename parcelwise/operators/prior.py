"""What was known when an order was placed: its customer's and sellers' deliveries up to that moment.

Purchases and deliveries of each customer and seller form one timeline, and a purchase reads the running
totals of the deliveries before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import safe_ratio
from parcelwise.operators.baskets import distinct_items
from parcelwise.operators.orders import DELIVERED, distinct_orders, with_delivery_label
from parcelwise.operators.payments import order_payment_sums
from parcelwise.operators.ranking import totals_so_far

PURCHASED = "order_purchase_timestamp"

#: Order of events at the same time: purchases, then the deliveries they don't know of yet.
_PURCHASE, _DELIVERY = 0, 1

_FACTS = ("n", "n_late", "n_paid", "paid")


def _known_at_purchase(links: DataFrame, by: list[str]) -> DataFrame:
    """The purchases of ``links``, with each fact totalled over the group's other orders delivered before."""
    events = links.select("*", F.inline(F.array(
        F.struct(F.col(PURCHASED).alias("_time"), F.lit(_PURCHASE).alias("_kind")),
        F.struct(F.col(DELIVERED).alias("_time"), F.lit(_DELIVERY).alias("_kind")),
    ))).where(F.col("_time").isNotNull())
    known = events.withColumns({f"_{c}": F.when(F.col("_kind") == _DELIVERY, F.col(c)).otherwise(0) for c in _FACTS})
    known = totals_so_far(known, by, "_time", ["_kind"], [f"_{c}" for c in _FACTS]).where(F.col("_kind") == _PURCHASE)
    own = F.coalesce(F.col(DELIVERED) < F.col(PURCHASED), F.lit(False))  # an order says nothing about itself
    return known.withColumns({f"_{c}": F.col(f"_{c}_so_far") - F.when(own, F.col(c)).otherwise(0) for c in _FACTS})


def purchase_time_history(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order of any status, the delivery record of its customer and its sellers when it was placed.

    Only other orders delivered strictly before the purchase count.  ``customer_prior_ticket`` is their
    mean payment sum over those with a payment row, null without any.  Counts of several sellers add up,
    and an order counts once per seller, however many lines it has.  Exact copies of rows count once.
    """
    known = with_delivery_label(distinct_orders(orders, ["customer_id", PURCHASED, "order_estimated_delivery_date", DELIVERED]))
    facts = known.join(order_payment_sums(payments), "order_id", "left").select(
        "order_id", "customer_id", PURCHASED, DELIVERED, F.lit(1).alias("n"), (1 - F.col("on_time")).alias("n_late"),
        F.col("order_payment_sum").isNotNull().cast("int").alias("n_paid"), F.coalesce("order_payment_sum", F.lit(0)).alias("paid"),
    )
    sold = distinct_items(items).where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    bought = facts.where(F.col("customer_id").isNotNull()).withColumns({"side": F.lit("customer"), "party": F.col("customer_id")})
    links = bought.unionByName(facts.join(sold, "order_id").withColumn("side", F.lit("seller")).withColumnRenamed("seller_id", "party"))
    asked = _known_at_purchase(links.drop("customer_id"), ["side", "party"])

    def total(side: str, fact: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(f"_{fact}"))), F.lit(0))

    per_order = asked.groupBy("order_id").agg(
        total("customer", "n").alias("customer_prior_orders"), total("customer", "n_late").alias("customer_prior_late"),
        safe_ratio(total("customer", "paid"), total("customer", "n_paid"), zero_value=None).alias("customer_prior_ticket"),
        total("seller", "n").alias("seller_prior_orders"), total("seller", "n_late").alias("seller_prior_late"),
    )
    counts = ("customer_prior_orders", "customer_prior_late", "seller_prior_orders", "seller_prior_late")
    rows = known.select("order_id").join(per_order, "order_id", "left").withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts})
    return rows.select("order_id", *counts[:2], "customer_prior_ticket", *counts[2:])


PURCHASE_TIME_HISTORY_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         coalesce(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) > 0,
                  true) AS late
  FROM store_orders WHERE order_id IS NOT NULL
), p AS (
  SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS paid
  FROM (SELECT DISTINCT * FROM order_payments) d GROUP BY order_id
), s AS (
  SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
), c AS (
  SELECT a.order_id, count(*) AS n, count(*) FILTER (WHERE b.late) AS n_late, avg(p.paid) AS ticket
  FROM o a JOIN o b ON a.customer_id = b.customer_id AND b.order_id <> a.order_id AND b.delivered < a.bought
  LEFT JOIN p ON b.order_id = p.order_id GROUP BY a.order_id
), v AS (
  SELECT a.order_id, count(*) AS n, count(*) FILTER (WHERE b.late) AS n_late
  FROM o a JOIN s x ON a.order_id = x.order_id JOIN s y ON x.seller_id = y.seller_id AND y.order_id <> a.order_id
  JOIN o b ON y.order_id = b.order_id AND b.delivered < a.bought GROUP BY a.order_id
)
SELECT o.order_id, coalesce(c.n, 0) AS customer_prior_orders, coalesce(c.n_late, 0) AS customer_prior_late,
       c.ticket AS customer_prior_ticket, coalesce(v.n, 0) AS seller_prior_orders, coalesce(v.n_late, 0) AS seller_prior_late
FROM o LEFT JOIN c ON o.order_id = c.order_id LEFT JOIN v ON o.order_id = v.order_id
"""
