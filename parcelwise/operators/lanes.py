"""Delivery lanes: how long parcels take from one state to another, against what was promised.

Exact quantiles of thousands of lanes come from two steps: durations are counted by the hour, which tells in
which hour of a lane each wanted rank lies, and only that hour's durations are put in order.  So a lane
with most of the orders is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, floored_days, micros_between
from parcelwise.operators.baskets import distinct_items
from parcelwise.operators.orders import DELIVERED, delivered_orders, with_delivery_label

PURCHASED = "order_purchase_timestamp"
ESTIMATED = "order_estimated_delivery_date"


def values_at_ranks(rows: DataFrame, by: Sequence[str], value: str, ranks: dict[str, Callable[[Column], Column]], width: int) -> DataFrame:
    """Per group of ``by``, the values at the given 1-based ranks of an integer column, one column each.

    ``ranks`` gives each output name its rank, as a function of the number of values in the group.
    ``width`` is the span of values that one task puts in order.  Null values don't count.
    """
    valued = rows.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(width)).alias("_span"))
    spans = valued.groupBy(*by, "_span").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumns({"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "_all": F.sum("_n").over(group)})
    places = F.array(*[F.struct(F.lit(name).alias("name"), (rank(F.col("_all")) - F.col("_before")).cast("bigint").alias("place")) for name, rank in ranks.items()])
    wanted = spans.select(*by, "_span", F.filter(places, lambda p: p["place"].between(1, F.col("_n"))).alias("_wanted")).where(F.size("_wanted") > 0)
    order = Window.partitionBy(*by, "_span").orderBy("_v")
    found = valued.join(wanted, [*by, "_span"]).withColumn("_place", F.row_number().over(order))
    found = found.select(*by, "_v", F.explode(F.filter("_wanted", lambda p: p["place"] == F.col("_place"))["name"]).alias("_name"))
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in ranks])


def lane_orders(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with their label, once per lane: from each state of their sellers to their customer's."""
    delivered = with_delivery_label(delivered_orders(orders, ["customer_id", PURCHASED, ESTIMATED]))
    from_states = distinct_items(items).select("order_id", "seller_id").join(
        sellers.select("seller_id", "seller_state"), "seller_id"
    ).where(F.col("seller_state").isNotNull()).select("order_id", "seller_state").distinct()
    buyers = customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    return delivered.join(from_states, "order_id").join(buyers, "customer_id")


def lane_delivery_days(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller state and customer state: orders, share on time, and exact quantiles of delivery and promised days.

    Medians of an even count are the mean of the two middle values; nine tenths of a lane's orders took
    ``p90_days`` at most.  Orders without an estimate count for everything but ``median_promised_days``.
    """
    lane = ["seller_state", "customer_state"]
    rows = lane_orders(orders, items, sellers, customers).select(
        *lane, "on_time", micros_between(PURCHASED, DELIVERED).alias("took"), micros_between(PURCHASED, ESTIMATED).alias("promised")
    )
    totals = rows.groupBy(*lane).agg(F.count("*").alias("n_orders"), F.avg(F.col("on_time").cast("double")).alias("on_time_share"))
    spans = rows.select(*lane, F.inline(F.array(*[F.struct(F.lit(c).alias("span"), F.col(c).alias("micros")) for c in ("took", "promised")])))
    at = values_at_ranks(spans, [*lane, "span"], "micros", {
        "low": lambda n: F.floor((n + 1) / 2), "high": lambda n: F.floor((n + 2) / 2), "p90": lambda n: F.ceil(n * 9 / 10),
    }, MICROS_PER_HOUR)
    median = (F.col("low") + F.col("high")) / (2.0 * MICROS_PER_DAY)

    def of(span: str, value: Column) -> Column:
        return F.max(F.when(F.col("span") == span, value))

    quantiles = at.groupBy(*lane).agg(
        of("took", median).alias("median_days"), of("took", F.col("p90") / float(MICROS_PER_DAY)).alias("p90_days"),
        of("promised", median).alias("median_promised_days"),
    )
    return totals.join(quantiles, lane).select(*lane, "n_orders", "on_time_share", "median_days", "p90_days", "median_promised_days")


def promise_backtest(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per quarter, how delivery dates drawn from past deliveries on the same lanes would have done against the shop's own.

    A lane offers the days within which nine tenths of its orders arrived, of those delivered before the
    quarter began.  An order takes the longest offer of its lanes; without one, or without an estimate, it is
    left out.
    """
    lane = ["seller_state", "customer_state"]
    rows = lane_orders(orders, items, sellers, customers).withColumn("quarter", F.trunc(PURCHASED, "quarter"))
    last = rows.agg(F.max("quarter")).first()[0]
    # a delivery counts in every quarter that begins after it
    next_quarter = F.add_months(F.trunc(DELIVERED, "quarter"), 3)
    later = F.when(next_quarter <= F.lit(last), F.sequence(next_quarter, F.lit(last), F.expr("INTERVAL 3 MONTHS")))
    past = rows.select(*lane, micros_between(PURCHASED, DELIVERED).alias("took"), F.explode(later).alias("quarter"))
    offers = values_at_ranks(past, [*lane, "quarter"], "took", {"offer": lambda n: F.ceil(n * 9 / 10)}, MICROS_PER_HOUR)
    known = rows.where(F.col(ESTIMATED).isNotNull()).join(offers, [*lane, "quarter"])
    offered = known.groupBy("quarter", "order_id", PURCHASED, DELIVERED, ESTIMATED, "on_time").agg(F.max("offer").alias("offer"))
    arrival = F.col(PURCHASED) + F.make_dt_interval(secs=(F.col("offer") / 1_000_000).cast("decimal(18,6)"))
    offered = offered.withColumn("date", F.to_date(arrival).cast("timestamp_ntz"))
    days = {name: F.avg(micros_between(PURCHASED, until) / float(MICROS_PER_DAY)).alias(name) for name, until in (("shop_days", ESTIMATED), ("lane_days", "date"))}
    kept = (floored_days("date", DELIVERED) <= 0).cast("double")
    return offered.groupBy("quarter").agg(
        F.count("*").alias("n_orders"), F.avg(F.col("on_time").cast("double")).alias("shop_kept_share"), F.avg(kept).alias("lane_kept_share"), *days.values()
    )


LANE_DELIVERY_DAYS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         order_estimated_delivery_date AS promised
  FROM store_orders WHERE order_delivered_customer_date IS NOT NULL
), l AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state,
         CAST(coalesce(floor((epoch_us(delivered) - epoch_us(promised)) / 86400000000.0) <= 0, false) AS INTEGER) AS on_time,
         (epoch_us(delivered) - epoch_us(bought)) / 86400000000.0 AS days, (epoch_us(promised) - epoch_us(bought)) / 86400000000.0 AS promised_days
  FROM o JOIN order_items i ON o.order_id = i.order_id JOIN sellers s ON i.seller_id = s.seller_id
  JOIN customers c ON o.customer_id = c.customer_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY days) AS place,
         count(*) OVER (PARTITION BY seller_state, customer_state) AS n FROM l
)
SELECT seller_state, customer_state, count(*) AS n_orders, avg(on_time) AS on_time_share, median(days) AS median_days,
       min(days) FILTER (WHERE 10 * place >= 9 * n) AS p90_days, median(promised_days) AS median_promised_days
FROM r GROUP BY seller_state, customer_state
"""

PROMISE_BACKTEST_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         order_estimated_delivery_date AS promised, CAST(date_trunc('quarter', order_purchase_timestamp) AS DATE) AS quarter
  FROM store_orders WHERE order_delivered_customer_date IS NOT NULL
), l AS (
  SELECT DISTINCT o.*, s.seller_state, c.customer_state, epoch_us(delivered) - epoch_us(bought) AS took
  FROM o JOIN order_items i ON o.order_id = i.order_id JOIN sellers s ON i.seller_id = s.seller_id JOIN customers c ON o.customer_id = c.customer_id
), p AS (
  SELECT q.quarter, l.seller_state, l.customer_state, took,
         row_number() OVER (PARTITION BY q.quarter, l.seller_state, l.customer_state ORDER BY took) AS place,
         count(*) OVER (PARTITION BY q.quarter, l.seller_state, l.customer_state) AS n
  FROM l JOIN (SELECT DISTINCT quarter FROM o) q ON l.delivered < q.quarter
), f AS (SELECT quarter, seller_state, customer_state, min(took) AS offer FROM p WHERE 10 * place >= 9 * n GROUP BY ALL),
m AS (SELECT l.order_id, l.quarter, l.bought, l.delivered, l.promised, max(f.offer) AS offer
      FROM l JOIN f ON l.quarter = f.quarter AND l.seller_state = f.seller_state AND l.customer_state = f.customer_state
      WHERE promised IS NOT NULL GROUP BY l.order_id, l.quarter, l.bought, l.delivered, l.promised),
d AS (SELECT *, date_trunc('day', bought + to_microseconds(offer)) AS lane_date FROM m)
SELECT quarter, count(*) AS n_orders, avg(CAST(delivered < promised + INTERVAL 1 DAY AS INTEGER)) AS shop_kept_share,
       avg(CAST(delivered < lane_date + INTERVAL 1 DAY AS INTEGER)) AS lane_kept_share,
       avg((epoch_us(promised) - epoch_us(bought)) / 86400000000.0) AS shop_days, avg((epoch_us(lane_date) - epoch_us(bought)) / 86400000000.0) AS lane_days
FROM d GROUP BY quarter
"""
