"""Delivery insights over the tables the feature table does not read: reviews and category names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelwise.operators.baskets import distinct_items
from parcelwise.operators.orders import ON_TIME_LABEL_SQL, on_time_label


def review_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per delivery delay in floored days: reviewed delivered orders, reviews and mean score.

    Reviews are unique rows; an order with two reviews counts once among the
    orders and twice among the reviews.  The delay has few distinct values,
    so the aggregate is partial-aggregated down to a handful of rows per task.
    """
    labels = on_time_label(orders)
    scored = reviews.select("order_id", "review_id", "review_score").where(F.col("order_id").isNotNull())
    joined = labels.join(scored, "order_id", "inner")
    return joined.groupBy("delivery_delay_days").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
    )


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def message_words(text: Column) -> Column:
    """The distinct words of a text: runs of letters and combining marks, in lower case and composed form."""
    return F.array_distinct(F.regexp_extract_all(_composed(F.lower(text)), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))


def late_review_words(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per word of review messages: late and on-time reviews that hold it, and the ratio of its odds in both.

    Each count has half a review added, so words that only one side uses get a finite ratio.  A review counts
    once for each order that it is given for.  Words are counted within tasks before they are shuffled.
    """
    labels = on_time_label(orders).select("order_id", "on_time")
    told = reviews.where("order_id IS NOT NULL AND review_comment_message IS NOT NULL")
    told = told.select("order_id", "review_id", F.col("review_comment_message").alias("message")).distinct().join(labels, "order_id")
    late, on_time = F.count_if(F.col("on_time") == 0), F.count_if(F.col("on_time") == 1)
    total = told.agg(late.alias("late"), on_time.alias("on_time")).first()
    words = told.select("on_time", F.explode(message_words(F.col("message"))).alias("word"))
    counted = words.groupBy("word").agg(late.alias("n_late"), on_time.alias("n_on_time"))

    def odds(n: str, of: int) -> Column:
        return (F.col(n) + 0.5) / (F.lit(of) - F.col(n) + 0.5)

    return counted.withColumn("odds_ratio", odds("n_late", total["late"]) / odds("n_on_time", total["on_time"]))


def on_time_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Per product category: delivered-order lines, distinct orders and the share of lines on time.

    The category is its English name when the stored name matches the lookup
    exactly, else the stored name as it is, else ``'unknown'`` for lines
    without a known product or category.
    """
    labels = on_time_label(orders).select("order_id", "on_time")
    lines = distinct_items(items).select("order_id", "product_id").join(labels, "order_id", "inner")
    named = products.select("product_id", "product_category_name").join(
        categories.select("product_category_name", "product_category_name_english"), "product_category_name", "left"
    )
    with_cat = lines.join(named, "product_id", "left").withColumn(
        "category",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")),
    )
    return with_cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.avg(F.col("on_time").cast("double")).alias("on_time_share"),
    )


def seller_lateness(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: lines of delivered orders, distinct orders and the share of those lines delivered late.

    Counts and the late share are partial-aggregated, and the distinct order
    count is a two-level aggregation on (seller, order), so a seller holding a
    large share of all lines is reduced before the shuffle on ``seller_id``.
    """
    labels = on_time_label(orders).select("order_id", "on_time")
    lines = distinct_items(items).select("order_id", "seller_id").join(labels, "order_id", "inner")
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.avg((1 - F.col("on_time")).cast("double")).alias("late_share"),
    )


_LABELS = """(SELECT order_id,
        CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
                   / 86400000000.0) AS BIGINT) AS delivery_delay_days
 FROM (SELECT DISTINCT * FROM store_orders WHERE order_delivered_customer_date IS NOT NULL) o)"""

REVIEW_SCORES_BY_DELAY_SQL = f"""
SELECT l.delivery_delay_days, count(DISTINCT l.order_id) AS n_orders, count(*) AS n_reviews,
       avg(CAST(r.review_score AS DOUBLE)) AS mean_score
FROM {_LABELS} l JOIN order_reviews r ON l.order_id = r.order_id
GROUP BY l.delivery_delay_days
"""

ON_TIME_BY_CATEGORY_SQL = f"""
WITH lab AS (SELECT order_id, CASE WHEN delivery_delay_days <= 0 THEN 1 ELSE 0 END AS on_time FROM {_LABELS} x),
lines AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items WHERE order_id IS NOT NULL)
SELECT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category,
       count(*) AS n_lines, count(DISTINCT l.order_id) AS n_orders, avg(CAST(lab.on_time AS DOUBLE)) AS on_time_share
FROM lines l JOIN lab ON l.order_id = lab.order_id
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
GROUP BY 1
"""

SELLER_LATENESS_SQL = f"""
WITH lab AS (SELECT order_id, CASE WHEN delivery_delay_days <= 0 THEN 1 ELSE 0 END AS on_time FROM {_LABELS} x),
lines AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items WHERE order_id IS NOT NULL)
SELECT l.seller_id, count(*) AS n_lines, count(DISTINCT l.order_id) AS n_orders,
       avg(CAST(1 - lab.on_time AS DOUBLE)) AS late_share
FROM lines l JOIN lab ON l.order_id = lab.order_id
GROUP BY l.seller_id
"""

LATE_REVIEW_WORDS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS n, on_time, nfc_normalize(lower(review_comment_message)) AS message
           FROM (SELECT DISTINCT order_id, review_id, review_comment_message FROM order_reviews WHERE review_comment_message IS NOT NULL) x
           JOIN ({ON_TIME_LABEL_SQL}) l USING (order_id)),
t AS (SELECT count(*) FILTER (WHERE on_time = 0) AS a, count(*) FILTER (WHERE on_time = 1) AS b FROM r),
w AS (SELECT DISTINCT n, on_time, unnest(regexp_extract_all(message, '[\\p{{L}}\\p{{M}}]+')) AS word FROM r),
c AS (SELECT word, count(*) FILTER (WHERE on_time = 0) AS n_late, count(*) FILTER (WHERE on_time = 1) AS n_on_time FROM w GROUP BY word)
SELECT word, n_late, n_on_time, ((n_late + 0.5) / (a - n_late + 0.5)) / ((n_on_time + 0.5) / (b - n_on_time + 0.5)) AS odds_ratio FROM c, t
"""
