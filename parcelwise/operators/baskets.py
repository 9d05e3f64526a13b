"""Order lines: product attributes, package volume and the per-order basket profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import volume_cm3

PRODUCT_ATTRS = (
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


#: Line columns the line operators read; (order_id, order_item_id) identifies a line's copies.
LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id")


def distinct_items(items: DataFrame) -> DataFrame:
    """Distinct order lines with a non-null ``order_id``, partitioned on ``order_id``.

    Lines equal in (``order_id``, ``order_item_id``) are exact copies, so the
    distinct rows of a projection that keeps that key are the projection of
    the distinct lines: the largest table is scanned for four of its columns
    only, and every use of the lines shares one de-duplicating exchange.
    """
    keyed = items.select(*LINE_COLUMNS).where(F.col("order_id").isNotNull())
    return keyed.repartition("order_id").dropDuplicates()


def attach_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join product attributes onto order lines; unknown or null products give nulls.

    Product ids are unique in ``products`` and never null there, so a plain
    equi-join keeps one row per line.  Spark broadcasts the product side when
    its measured size is under the broadcast threshold and shuffles it
    otherwise; a hot product is split by adaptive skew handling.
    """
    attrs = products.select("product_id", *PRODUCT_ATTRS)
    return lines.join(attrs, "product_id", "left")


def items_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct line with its product's category, weight and sides."""
    lines = distinct_items(items).select("order_id", "order_item_id", "product_id", "seller_id")
    return attach_products(lines, products).select(
        "order_id", "order_item_id", "product_id", "seller_id", *PRODUCT_ATTRS
    )


def with_volume(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "volume_cm3", volume_cm3("product_length_cm", "product_height_cm", "product_width_cm")
    )


def item_volume(items: DataFrame, products: DataFrame) -> DataFrame:
    """Package volume in cm³ of each distinct line's product."""
    return with_volume(items_with_products(items, products)).select("order_id", "order_item_id", "volume_cm3")


def product_profile(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: lines, distinct products and categories, weights and volumes.

    Each product meets an order once, with its number of lines there.  Only the categories are then
    left to be counted as distinct values, which Spark does in the one exchange that brings the rows
    back to their orders; several such counts would copy every line for each of them.
    """
    per_product = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    found = with_volume(attach_products(per_product, products))

    def total(value: str) -> F.Column:
        return F.sum(F.col(value) * F.col("_n"))

    def mean(value: str) -> F.Column:
        return F.try_divide(total(value), F.sum(F.when(F.col(value).isNotNull(), F.col("_n"))).cast("double"))

    return found.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(F.col("product_id").isNotNull(), F.col("_n"))), F.lit(0).cast("bigint")).alias("n_items"),
        F.count("product_id").alias("distinct_products"),
        mean("product_weight_g").alias("avg_weight_g"),
        F.coalesce(total("product_weight_g"), F.lit(0.0)).alias("total_weight_g"),
        mean("volume_cm3").alias("avg_volume_cm3"),
        F.coalesce(total("volume_cm3"), F.lit(0.0)).alias("total_volume_cm3"),
        F.count_distinct("product_category_name").alias("n_distinct_categories"),
    )


def lines_per_seller(lines: DataFrame) -> DataFrame:
    """Per order and seller: the number of lines as ``_n``."""
    return lines.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_n"))


BASKET_COLUMNS = (
    "n_items",
    "n_sellers",
    "distinct_products",
    "avg_weight_g",
    "total_weight_g",
    "avg_volume_cm3",
    "total_volume_cm3",
    "n_distinct_categories",
)


def basket_profile(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order present in the lines: counts, distinct counts, weights and volumes."""
    lines = distinct_items(items)
    sellers = lines_per_seller(lines).groupBy("order_id").agg(F.count("seller_id").alias("n_sellers"))
    return product_profile(lines, products).join(sellers, "order_id").select("order_id", *BASKET_COLUMNS)


_DISTINCT_ITEMS = "(SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL)"

ITEMS_WITH_PRODUCTS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
       p.product_category_name, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm
FROM {_DISTINCT_ITEMS} i LEFT JOIN products p ON i.product_id = p.product_id
"""

ITEM_VOLUME_SQL = f"""
SELECT order_id, order_item_id,
       CAST(product_length_cm AS DOUBLE) * product_height_cm * product_width_cm AS volume_cm3
FROM ({ITEMS_WITH_PRODUCTS_SQL}) l
"""

BASKET_PROFILE_SQL = f"""
SELECT order_id,
       count(product_id) AS n_items,
       count(DISTINCT seller_id) AS n_sellers,
       count(DISTINCT product_id) AS distinct_products,
       avg(product_weight_g) AS avg_weight_g,
       coalesce(sum(product_weight_g), 0.0) AS total_weight_g,
       avg(product_length_cm * product_height_cm * product_width_cm) AS avg_volume_cm3,
       coalesce(sum(product_length_cm * product_height_cm * product_width_cm), 0.0) AS total_volume_cm3,
       count(DISTINCT product_category_name) AS n_distinct_categories
FROM ({ITEMS_WITH_PRODUCTS_SQL}) l
GROUP BY order_id
"""
