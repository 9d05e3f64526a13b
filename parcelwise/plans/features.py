"""The order feature table: one labelled row of 28 columns per delivered order.

Plan shape (exchanges in brackets):

* orders [order_id] -> distinct delivered orders with label and time features
* payments [order_id] -> payment profile, joined to the orders without a shuffle
* per customer [customer_id]: delivered-order history (partial-aggregated),
  joined with the customer's zip prefix and location; each delivered order
  picks its customer's row up in one join of narrow (order, customer) rows
* order lines [order_id] are counted per (order, product) and per (order,
  seller) where they lie; the former meet the products and give the basket
  profile, the latter the sellers' positions and then the order's customer
  position [order_id], so however many lines an order has, the joins see at
  most one row for each of its products and sellers
* final assembly: order-keyed left joins of co-partitioned inputs; lines and
  payments of orders that were never delivered find no order and drop out

Zip centroids have at most one row per zip prefix, and products and sellers
are dimension tables: Spark broadcasts them while their measured size is
under the broadcast threshold and falls back to shuffle joins beyond it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import great_circle_km, zip_category
from parcelwise.operators.baskets import (
    distinct_items,
    lines_per_seller,
    product_profile,
)
from parcelwise.operators.customers import customer_history, history_from_paid_orders, with_customer
from parcelwise.operators.geo import customer_locations, seller_locations, zip_centroids
from parcelwise.operators.orders import delivered_orders, distinct_orders, with_delivery_label, with_time_features
from parcelwise.operators.payments import payment_profile

FEATURE_TABLES = (
    "store_orders",
    "order_payments",
    "order_items",
    "products",
    "sellers",
    "customers",
    "geolocation",
)

FEATURE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_id", "string"),
    ("customer_id", "string"),
    ("order_purchase_timestamp", "timestamp_ntz"),
    ("order_approved_at", "timestamp_ntz"),
    ("order_estimated_delivery_date", "timestamp_ntz"),
    ("order_delivered_customer_date", "timestamp_ntz"),
    ("delivery_delay_days", "bigint"),
    ("on_time", "int"),
    ("total_payment", "double"),
    ("n_payments", "bigint"),
    ("payment_mean", "double"),
    ("payment_type", "string"),
    ("n_items", "bigint"),
    ("n_sellers", "bigint"),
    ("distinct_products", "bigint"),
    ("avg_weight_g", "double"),
    ("total_weight_g", "double"),
    ("avg_volume_cm3", "double"),
    ("total_volume_cm3", "double"),
    ("n_distinct_categories", "bigint"),
    ("avg_seller_customer_km", "double"),
    ("customer_zip_code_prefix", "int"),
    ("customer_n_orders", "bigint"),
    ("customer_avg_ticket", "double"),
    ("purchase_hour", "int"),
    ("purchase_dayofweek", "int"),
    ("time_to_estimated_days", "bigint"),
    ("time_to_approved_hours", "double"),
)

#: The 17 numeric model features, in vector order.
NUMERIC_FEATURES = (
    "total_payment",
    "n_payments",
    "n_items",
    "n_sellers",
    "distinct_products",
    "avg_weight_g",
    "total_weight_g",
    "avg_volume_cm3",
    "total_volume_cm3",
    "n_distinct_categories",
    "avg_seller_customer_km",
    "customer_n_orders",
    "customer_avg_ticket",
    "purchase_hour",
    "purchase_dayofweek",
    "time_to_estimated_days",
    "time_to_approved_hours",
)

#: The two categorical model features, in vector order.
CATEGORICAL_FEATURES = ("payment_type", "customer_zip_code_prefix")

LABEL = "on_time"

MODEL_COLUMNS = (
    "order_id",
    "total_payment",
    "n_payments",
    "payment_type",
    *NUMERIC_FEATURES[2:],
    "customer_zip_code_prefix",
    LABEL,
)


#: Order columns the feature table reads.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_estimated_delivery_date",
    "order_delivered_customer_date",
)


def order_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the 28-column feature table from the seven raw tables.

    Exact copies of order, line and payment rows count once; lines and
    payments of orders that were never delivered are ignored.  Customer
    history covers every delivered order of the customer, later ones
    included, as the feature is defined over the whole history.
    """
    orders = with_delivery_label(delivered_orders(tables["store_orders"], ORDER_COLUMNS))
    return _features_of(orders, tables)


#: Statuses of orders that are no longer on their way.
CLOSED = ("delivered", "canceled", "unavailable")


def open_order_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The same 28 columns for orders still on their way, without a label.

    An order is open without a delivery date and with a status that is none of :data:`CLOSED`.  The
    customer's history is that of their delivered orders, null without any.
    """
    orders = distinct_orders(tables["store_orders"], [*ORDER_COLUMNS, "order_status"])
    orders = orders.where(F.col("order_delivered_customer_date").isNull() & ~F.col("order_status").isin(*CLOSED)).drop("order_status")
    orders = orders.withColumns({"delivery_delay_days": F.lit(None).cast("bigint"), "on_time": F.lit(None).cast("int")})
    return _features_of(orders, tables, customer_history(tables["store_orders"], tables["order_payments"]))


def _features_of(orders: DataFrame, tables: Mapping[str, DataFrame], history: DataFrame | None = None) -> DataFrame:
    """The features of labelled orders; the customers' history is that of these orders unless it is given."""
    orders = with_time_features(orders)
    paid = orders.join(payment_profile(tables["order_payments"]), "order_id", "left")

    centroids = zip_centroids(tables["geolocation"])
    if history is None:
        # a key that is never null adds no filter to this branch, so that both uses of the orders share one scan and shuffle
        customer = F.coalesce("customer_id", F.lit("unknown customer")).alias("customer_id")
        history = history_from_paid_orders(paid.select("order_id", customer, "total_payment"), ticket_col="total_payment")
    places = customer_locations(tables["customers"], centroids).select(
        "customer_id", "customer_zip_code_prefix", "customer_lat", "customer_lng"
    )
    per_customer = history.join(places, "customer_id", "left")
    buyer = with_customer(orders.select("order_id", "customer_id"), per_customer).drop("customer_id")

    lines = distinct_items(tables["order_items"]).select("order_id", "product_id", "seller_id")
    baskets = product_profile(lines, tables["products"])

    sellers_at = lines_per_seller(lines).join(seller_locations(tables["sellers"], centroids), "seller_id", "left")
    routed = buyer.join(sellers_at, "order_id", "left").withColumn(
        "_d", great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    known = F.col("_d").isNotNull()
    per_order = routed.groupBy("order_id").agg(
        F.try_divide(F.sum(F.when(known, F.col("_d") * F.col("_n"))),
                     F.sum(F.when(known, F.col("_n"))).cast("double")).alias("avg_seller_customer_km"),
        F.when(F.count("_n") > 0, F.count("seller_id")).alias("n_sellers"),
        *[F.first(c).alias(c) for c in ("customer_zip_code_prefix", "customer_n_orders", "customer_avg_ticket")],
    )

    assembled = paid.join(baskets, "order_id", "left").join(per_order, "order_id", "left")
    return assembled.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in FEATURE_COLUMNS])


def model_frame(features: DataFrame) -> DataFrame:
    """The 19 model features and the label; columns that reveal the label are left out.

    The zip prefix becomes a categorical string.  Every row has a label, so
    nothing is dropped.
    """
    return model_inputs(features.where(F.col(LABEL).isNotNull())).select(*MODEL_COLUMNS)


def model_inputs(features: DataFrame) -> DataFrame:
    """All columns of the feature table, in the form that models read them."""
    return features.withColumn("customer_zip_code_prefix", zip_category("customer_zip_code_prefix"))


def feature_profile(features: DataFrame) -> DataFrame:
    """One-row profile: rows, late rows, gaps per feature group, distinct zip prefixes."""
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(LABEL) == 0).alias("n_late"),
        F.count_if(F.col("n_payments").isNull()).alias("n_no_payments"),
        F.count_if(F.col("n_items").isNull()).alias("n_no_items"),
        F.count_if(F.col("avg_seller_customer_km").isNull()).alias("n_no_distance"),
        F.count_if(F.col("order_approved_at").isNull()).alias("n_no_approval"),
        F.count_distinct("customer_zip_code_prefix").alias("n_zip_prefixes"),
    )


ORDER_FEATURES_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM store_orders WHERE order_delivered_customer_date IS NOT NULL
), pay AS (
  SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL
), pay_tot AS (
  SELECT order_id, coalesce(sum(payment_value), 0) AS total_payment, count(payment_value) AS n_payments,
         CAST(sum(payment_value) AS DOUBLE) / nullif(count(payment_value), 0) AS payment_mean
  FROM pay GROUP BY order_id
), pay_type AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type) AS rn
    FROM (SELECT order_id, payment_type, count(*) AS n FROM pay WHERE payment_type IS NOT NULL
          GROUP BY order_id, payment_type) c
  ) r WHERE rn = 1
), geo AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
), cust AS (
  SELECT c.customer_id, c.customer_zip_code_prefix, g.lat AS customer_lat, g.lng AS customer_lng
  FROM customers c LEFT JOIN geo g ON c.customer_zip_code_prefix = g.zip
), sel AS (
  SELECT s.seller_id, g.lat AS seller_lat, g.lng AS seller_lng
  FROM sellers s LEFT JOIN geo g ON s.seller_zip_code_prefix = g.zip
), lines AS (
  SELECT i.order_id, i.product_id, i.seller_id, p.product_category_name, p.product_weight_g,
         CAST(p.product_length_cm AS DOUBLE) * p.product_height_cm * p.product_width_cm AS volume_cm3,
         s.seller_lat, s.seller_lng, cu.customer_lat, cu.customer_lng
  FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL) i
  JOIN o ON i.order_id = o.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN sel s ON i.seller_id = s.seller_id
  LEFT JOIN cust cu ON o.customer_id = cu.customer_id
), dist AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS dist_km FROM (
    SELECT *, pow(sin((radians(customer_lat) - radians(seller_lat)) / 2), 2)
              + cos(radians(seller_lat)) * cos(radians(customer_lat))
                * pow(sin((radians(customer_lng) - radians(seller_lng)) / 2), 2) AS a
    FROM lines) h
), basket AS (
  SELECT order_id, count(product_id) AS n_items, count(DISTINCT seller_id) AS n_sellers,
         count(DISTINCT product_id) AS distinct_products, avg(product_weight_g) AS avg_weight_g,
         coalesce(sum(product_weight_g), 0.0) AS total_weight_g, avg(volume_cm3) AS avg_volume_cm3,
         coalesce(sum(volume_cm3), 0.0) AS total_volume_cm3,
         count(DISTINCT product_category_name) AS n_distinct_categories,
         avg(dist_km) AS avg_seller_customer_km
  FROM dist GROUP BY order_id
), hist AS (
  SELECT o.customer_id, count(o.order_id) AS customer_n_orders,
         avg(CAST(t.total_payment AS DOUBLE)) AS customer_avg_ticket
  FROM o LEFT JOIN pay_tot t ON o.order_id = t.order_id GROUP BY o.customer_id
), lab AS (
  SELECT *, CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
                       / 86400000000.0) AS BIGINT) AS delivery_delay_days
  FROM o
)
SELECT l.order_id, l.customer_id, l.order_purchase_timestamp, l.order_approved_at,
       l.order_estimated_delivery_date, l.order_delivered_customer_date, l.delivery_delay_days,
       CAST(CASE WHEN l.delivery_delay_days <= 0 THEN 1 ELSE 0 END AS INTEGER) AS on_time,
       CAST(t.total_payment AS DOUBLE) AS total_payment, t.n_payments, t.payment_mean, pt.payment_type,
       b.n_items, b.n_sellers, b.distinct_products, b.avg_weight_g, b.total_weight_g, b.avg_volume_cm3,
       b.total_volume_cm3, b.n_distinct_categories, b.avg_seller_customer_km,
       cu.customer_zip_code_prefix, h.customer_n_orders, h.customer_avg_ticket,
       CAST(hour(l.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CAST(isodow(l.order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek,
       CAST(floor((epoch_us(l.order_estimated_delivery_date) - epoch_us(l.order_purchase_timestamp))
                  / 86400000000.0) AS BIGINT) AS time_to_estimated_days,
       CAST(epoch_us(l.order_approved_at) - epoch_us(l.order_purchase_timestamp) AS DOUBLE) / 3600000000.0
         AS time_to_approved_hours
FROM lab l
LEFT JOIN pay_tot t ON l.order_id = t.order_id
LEFT JOIN pay_type pt ON l.order_id = pt.order_id
LEFT JOIN basket b ON l.order_id = b.order_id
LEFT JOIN cust cu ON l.customer_id = cu.customer_id
LEFT JOIN hist h ON l.customer_id = h.customer_id
"""

MODEL_FRAME_SQL = f"""
SELECT order_id, total_payment, n_payments, payment_type, n_items, n_sellers, distinct_products,
       avg_weight_g, total_weight_g, avg_volume_cm3, total_volume_cm3, n_distinct_categories,
       avg_seller_customer_km, customer_n_orders, customer_avg_ticket, purchase_hour, purchase_dayofweek,
       time_to_estimated_days, time_to_approved_hours,
       CAST(customer_zip_code_prefix AS VARCHAR) AS customer_zip_code_prefix, on_time
FROM ({ORDER_FEATURES_SQL}) f
"""

FEATURE_PROFILE_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE on_time = 0) AS n_late,
       count(*) FILTER (WHERE n_payments IS NULL) AS n_no_payments,
       count(*) FILTER (WHERE n_items IS NULL) AS n_no_items,
       count(*) FILTER (WHERE avg_seller_customer_km IS NULL) AS n_no_distance,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS n_no_approval,
       count(DISTINCT customer_zip_code_prefix) AS n_zip_prefixes
FROM ({ORDER_FEATURES_SQL}) f
"""
