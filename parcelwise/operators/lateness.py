"""What late deliveries tell: sellers' unbroken runs of them, and whether people come back after one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.columns import MICROS_PER_DAY, micros_between
from parcelwise.operators.baskets import distinct_items
from parcelwise.operators.orders import DELIVERED, delivered_orders, distinct_orders, with_delivery_label
from parcelwise.operators.ranking import totals_so_far

PURCHASED = "order_purchase_timestamp"
#: Days within which people may return, as reported.
WITHIN_DAYS = range(30, 361, 30)


def seller_late_streaks(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller with deliveries: their number, the longest unbroken run of late ones, and the run still going on.

    Late deliveries with as many on-time ones before them form one run, so runs are plain groups of
    (seller, on-time deliveries so far), however many deliveries a seller has.  Deliveries at the same time
    follow the order_id; of equally long runs the earliest counts.
    """
    delivered = with_delivery_label(delivered_orders(orders, ["order_estimated_delivery_date"])).select("order_id", DELIVERED, "on_time")
    sold = distinct_items(items).where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    placed = totals_so_far(delivered.join(sold, "order_id"), ["seller_id"], DELIVERED, ["order_id"], ["on_time"])
    late = F.col("on_time") == 0
    runs = placed.groupBy("seller_id", "on_time_so_far").agg(
        F.count("*").alias("n"), F.count_if(late).alias("length"), F.min(F.when(late, F.col(DELIVERED))).alias("start"), F.max(F.when(late, F.col(DELIVERED))).alias("end"),
    )
    run = F.struct("length", "start", "end")
    per_seller = runs.groupBy("seller_id").agg(
        F.sum("n").alias("n_deliveries"), F.max_by(run, F.struct("length", -F.col("on_time_so_far"))).alias("longest"),
        F.max_by("length", "on_time_so_far").alias("current_streak"),
    )
    return per_seller.select(
        "seller_id", "n_deliveries", F.col("longest.length").alias("longest_streak"), F.col("longest.start").alias("streak_start"),
        F.col("longest.end").alias("streak_end"), "current_streak",
    )


def return_after_late_delivery(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of people whose first delivery was late, or on time, the share that bought again within some days of it.

    A person may have several customer ids.  Only people whose first delivery lies at least that many days
    before the latest purchase of all count, so that everyone had the full time to return.
    """
    known = with_delivery_label(distinct_orders(orders, ["customer_id", PURCHASED, "order_estimated_delivery_date", DELIVERED]))
    latest = known.agg(F.max(PURCHASED)).first()[0]
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person")).where(F.col("person").isNotNull())
    bought = known.join(people, "customer_id").select("person", "order_id", PURCHASED, DELIVERED, "on_time")
    first = bought.where(F.col(DELIVERED).isNotNull()).groupBy("person").agg(F.min(F.struct(DELIVERED, "order_id", "on_time")).alias("first"))
    wait = micros_between("first." + DELIVERED, PURCHASED)
    again = (F.col("order_id") != F.col("first.order_id")) & (wait > 0)
    returned = bought.join(first, "person").groupBy("person", "first").agg(F.min(F.when(again, wait)).alias("wait"))
    time_left = micros_between("first." + DELIVERED, F.lit(latest).cast("timestamp_ntz"))
    spans = returned.select("first.on_time", "wait", time_left.alias("left"), F.explode(F.array(*map(F.lit, WITHIN_DAYS))).alias("within_days"))
    span = F.col("within_days").cast("bigint") * MICROS_PER_DAY
    counted = spans.where(F.col("left") >= span).groupBy("on_time", "within_days").agg(F.count("*").alias("n_people"), F.count_if(F.col("wait") <= span).alias("n_returned"))
    return counted.withColumn("return_share", F.col("n_returned") / F.col("n_people"))


_DELIVERED = """
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         CAST(coalesce(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) <= 0,
                       false) AS INTEGER) AS on_time
  FROM store_orders WHERE order_id IS NOT NULL
"""

SELLER_LATE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT i.seller_id, o.* FROM ({_DELIVERED}) o JOIN order_items i ON o.order_id = i.order_id
           WHERE delivered IS NOT NULL AND seller_id IS NOT NULL),
r AS (SELECT *, sum(on_time) OVER (PARTITION BY seller_id ORDER BY delivered, order_id ROWS UNBOUNDED PRECEDING) AS run FROM d),
g AS (SELECT seller_id, run, count(*) AS n, min(delivered) AS streak_start, max(delivered) AS streak_end FROM r WHERE on_time = 0 GROUP BY seller_id, run),
b AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, run) AS place FROM g),
t AS (SELECT seller_id, count(*) AS n_deliveries, sum(on_time) AS total FROM d GROUP BY seller_id)
SELECT t.seller_id, n_deliveries, coalesce(b.n, 0) AS longest_streak, b.streak_start, b.streak_end, coalesce(g.n, 0) AS current_streak
FROM t LEFT JOIN b ON t.seller_id = b.seller_id AND b.place = 1 LEFT JOIN g ON t.seller_id = g.seller_id AND g.run = t.total
"""

RETURN_AFTER_LATE_DELIVERY_SQL = f"""
WITH o AS ({_DELIVERED}), p AS (SELECT c.customer_unique_id AS person, o.* FROM o JOIN customers c ON o.customer_id = c.customer_id),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY delivered, order_id) AS place FROM p WHERE delivered IS NOT NULL) x
      WHERE place = 1)
SELECT on_time, CAST(d AS INTEGER) AS within_days, count(*) AS n_people, count(*) FILTER (WHERE back) AS n_returned, avg(CAST(back AS INTEGER)) AS return_share
FROM (SELECT f.on_time, d, EXISTS (SELECT 1 FROM p WHERE p.person = f.person AND p.order_id <> f.order_id AND p.bought > f.delivered
                                   AND p.bought <= f.delivered + to_days(CAST(d AS INTEGER))) AS back
      FROM f, range({WITHIN_DAYS.start}, {WITHIN_DAYS.stop}, {WITHIN_DAYS.step}) w(d)
      WHERE f.delivered + to_days(CAST(d AS INTEGER)) <= (SELECT max(bought) FROM o)) x
GROUP BY on_time, d
"""
