"""Locations and routes: zip centroids, seller and customer positions, line distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import great_circle_km
from parcelwise.operators.baskets import distinct_items
from parcelwise.operators.customers import with_customer
from parcelwise.operators.orders import delivered_orders


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude per non-null zip prefix.

    Every row counts, copies and outliers included.  The average is
    partial-aggregated before the shuffle, so a busy prefix costs one partial
    row per input split.
    """
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.avg("geolocation_lat").alias("avg_lat"), F.avg("geolocation_lng").alias("avg_lng"))
    )


def _place(df: DataFrame, zip_col: str, centroids: DataFrame, lat: str, lng: str) -> DataFrame:
    located = centroids.select(
        F.col("zip_code_prefix").alias("_zip"), F.col("avg_lat").alias(lat), F.col("avg_lng").alias(lng)
    )
    return df.join(located, df[zip_col] == located["_zip"], "left").drop("_zip")


def seller_locations(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each seller at the centroid of its zip prefix (null when the prefix is unknown)."""
    placed = _place(sellers, "seller_zip_code_prefix", centroids, "seller_lat", "seller_lng")
    return placed.select("seller_id", "seller_lat", "seller_lng")


def customer_locations(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each customer at the centroid of its zip prefix, keeping prefix and state."""
    placed = _place(customers, "customer_zip_code_prefix", centroids, "customer_lat", "customer_lng")
    return placed.select(
        "customer_id", "customer_lat", "customer_lng", "customer_zip_code_prefix", "customer_state"
    )


def item_routes(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per distinct order line: the seller's position and, for delivered orders, the customer's.

    Each order meets its customer before it meets its lines, so lines are
    never shuffled by customer.
    """
    centroids = zip_centroids(geolocation)
    lines = distinct_items(items).select("order_id", "order_item_id", "seller_id")
    buyers = delivered_orders(orders, ["order_id", "customer_id"]).select("order_id", "customer_id")
    places = customer_locations(customers, centroids).select("customer_id", "customer_lat", "customer_lng")
    lines = lines.join(with_customer(buyers, places), "order_id", "left")
    lines = lines.join(seller_locations(sellers, centroids), "seller_id", "left")
    return lines.select(
        "order_id", "order_item_id", "seller_id", "seller_lat", "seller_lng",
        "customer_id", "customer_lat", "customer_lng",
    )


def with_route_distance(routes: DataFrame) -> DataFrame:
    return routes.withColumn(
        "dist_km", great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )


def route_distances(routes: DataFrame) -> DataFrame:
    """Great-circle km from seller to customer for every route row."""
    return with_route_distance(routes).select("order_id", "order_item_id", "dist_km")


def order_distance(routes: DataFrame) -> DataFrame:
    """Per order: mean of the known line distances (a seller with two lines counts twice)."""
    return with_route_distance(routes).groupBy("order_id").agg(F.avg("dist_km").alias("avg_seller_customer_km"))


ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

SELLER_LOCATIONS_SQL = f"""
SELECT s.seller_id, c.avg_lat AS seller_lat, c.avg_lng AS seller_lng
FROM sellers s LEFT JOIN ({ZIP_CENTROIDS_SQL}) c ON s.seller_zip_code_prefix = c.zip_code_prefix
"""

CUSTOMER_LOCATIONS_SQL = f"""
SELECT cu.customer_id, c.avg_lat AS customer_lat, c.avg_lng AS customer_lng,
       cu.customer_zip_code_prefix, cu.customer_state
FROM customers cu LEFT JOIN ({ZIP_CENTROIDS_SQL}) c ON cu.customer_zip_code_prefix = c.zip_code_prefix
"""

ITEM_ROUTES_SQL = f"""
SELECT i.order_id, i.order_item_id, i.seller_id, s.seller_lat, s.seller_lng,
       o.customer_id, cl.customer_lat, cl.customer_lng
FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL) i
LEFT JOIN ({SELLER_LOCATIONS_SQL}) s ON i.seller_id = s.seller_id
LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM store_orders
           WHERE order_delivered_customer_date IS NOT NULL) o ON i.order_id = o.order_id
LEFT JOIN ({CUSTOMER_LOCATIONS_SQL}) cl ON o.customer_id = cl.customer_id
"""

ROUTE_DISTANCES_SQL = f"""
SELECT order_id, order_item_id,
       2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS dist_km
FROM (
  SELECT order_id, order_item_id,
         pow(sin((radians(customer_lat) - radians(seller_lat)) / 2), 2)
         + cos(radians(seller_lat)) * cos(radians(customer_lat))
           * pow(sin((radians(customer_lng) - radians(seller_lng)) / 2), 2) AS a
  FROM ({ITEM_ROUTES_SQL}) r
) h
"""

ORDER_DISTANCE_SQL = f"""
SELECT order_id, avg(dist_km) AS avg_seller_customer_km
FROM ({ROUTE_DISTANCES_SQL}) d
GROUP BY order_id
"""
