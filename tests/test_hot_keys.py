"""The feature table on skewed tables: one customer, one seller and one order hold large shares.

All rows are generated for the test.
"""

import tempfile

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from parcelwise import jobs
from parcelwise.operators.customers import with_customer
from parcelwise.operators.orders import delivered_orders
from parcelwise.plans.features import ORDER_FEATURES_SQL


@pytest.fixture(scope="module")
def skewed_dir(spark):
    folder = tempfile.mkdtemp(prefix="parcelwise-skew-")
    n_orders = 3000
    ts = lambda days, secs=0: F.expr(f"TIMESTAMP_NTZ '2022-01-01 00:00:00' + make_dt_interval({days}, 0, 0, {secs})")
    orders = spark.range(n_orders).select(
        F.format_string("o%05d", "id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot-customer")).otherwise(F.format_string("c%05d", "id")).alias("customer_id"),
        F.lit("delivered").alias("order_status"),
        ts("id % 300", "id * 37 % 86400").alias("order_purchase_timestamp"),
        F.when(F.col("id") % 50 == 0, None).otherwise(ts("id % 300", "(id * 37 % 86400) + 3600")).alias("order_approved_at"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_carrier_date"),
        F.when(F.col("id") % 40 == 0, None).otherwise(ts("id % 300 + 5 + id % 9", "id % 86400")).alias("order_delivered_customer_date"),
        ts("id % 300 + 10").alias("order_estimated_delivery_date"),
    )
    orders.unionByName(orders.where("order_id < 'o00100'")).write.parquet(f"{folder}/store_orders.parquet")
    lines = spark.range(12000).select(
        F.when(F.col("id") < 2000, F.lit("o00007")).otherwise(F.format_string("o%05d", F.col("id") % n_orders)).alias("order_id"),
        (F.col("id") + 1).cast("int").alias("order_item_id"),
        F.when(F.col("id") % 97 == 0, None).otherwise(F.format_string("p%03d", F.col("id") % 7 * (F.col("id") % 5))).alias("product_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot-seller")).otherwise(F.format_string("s%02d", F.col("id") % 40)).alias("seller_id"),
        ts("1").alias("shipping_limit_date"),
        F.lit(10).cast("decimal(18,2)").alias("price"),
        F.lit(1).cast("decimal(18,2)").alias("freight_value"),
    )
    lines.write.parquet(f"{folder}/order_items.parquet")
    pays = spark.range(5000).select(
        F.format_string("o%05d", F.col("id") % n_orders).alias("order_id"),
        (F.col("id") + 1).cast("int").alias("payment_sequential"),
        F.element_at(F.array(*[F.lit(t) for t in ("boleto", "credit_card", "voucher")]), (F.col("id") % 3 + 1).cast("int")).alias("payment_type"),
        F.lit(1).alias("payment_installments"),
        F.when(F.col("id") % 61 == 0, None).otherwise((F.col("id") % 500).cast("decimal(18,2)")).alias("payment_value"),
    )
    pays.write.parquet(f"{folder}/order_payments.parquet")
    spark.range(40).select(F.format_string("p%03d", "id").alias("product_id"),
                           F.when(F.col("id") % 6 == 0, None).otherwise(F.format_string("cat%d", F.col("id") % 4)).alias("product_category_name"),
                           F.lit(10).alias("product_name_length"), F.lit(10).alias("product_description_length"),
                           F.lit(1).alias("product_photos_qty"), (F.col("id") * 10.0).alias("product_weight_g"),
                           F.lit(10.0).alias("product_length_cm"), F.when(F.col("id") % 4 == 0, None).otherwise(F.lit(5.0)).alias("product_height_cm"),
                           F.lit(2.0).alias("product_width_cm")).write.parquet(f"{folder}/products.parquet")
    sellers = spark.range(40).select(F.format_string("s%02d", "id").alias("seller_id"), (F.col("id") % 10 + 1000).cast("int").alias("seller_zip_code_prefix"),
                                     F.lit("x").alias("seller_city"), F.lit("SP").alias("seller_state"))
    sellers.unionByName(spark.createDataFrame([("hot-seller", 1003, "x", "SP")], sellers.schema)).write.parquet(f"{folder}/sellers.parquet")
    custs = orders.select("customer_id").distinct().select(
        "customer_id", F.col("customer_id").alias("customer_unique_id"),
        (F.abs(F.hash("customer_id")) % 12 + 1000).cast("int").alias("customer_zip_code_prefix"),
        F.lit("y").alias("customer_city"), F.lit("RJ").alias("customer_state"))
    custs.write.parquet(f"{folder}/customers.parquet")
    spark.range(2000).select((F.col("id") % 11 + 1000).cast("int").alias("geolocation_zip_code_prefix"),
                             (-20.0 - F.col("id") % 7).alias("geolocation_lat"), (-45.0 - F.col("id") % 5).alias("geolocation_lng"),
                             F.lit("z").alias("geolocation_city"), F.lit("sp").alias("geolocation_state")).write.parquet(f"{folder}/geolocation.parquet")
    for name, schema in (("order_reviews", "review_id string, order_id string, review_score int, review_comment_title string, "
                                           "review_comment_message string, review_creation_date timestamp_ntz, "
                                           "review_answer_timestamp timestamp_ntz"),
                         ("category_names", "product_category_name string, product_category_name_english string")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_features_on_hot_keys_match_sql(spark, skewed_dir):
    assert_same(jobs.feature_table(spark, skewed_dir), ORDER_FEATURES_SQL, skewed_dir)


def test_hot_customer_history(spark, skewed_dir):
    rows = jobs.feature_table(spark, skewed_dir).where("customer_id = 'hot-customer'")
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.min("customer_n_orders").alias("lo"),
                 F.max("customer_n_orders").alias("hi")).first()
    assert r["n"] == r["lo"] == r["hi"] and r["n"] > 900


def test_a_hot_customer_is_split(spark, skewed_dir):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        orders = delivered_orders(spark.read.parquet(f"{skewed_dir}/store_orders.parquet"), ["order_id", "customer_id"])
        per_customer = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
        joined = with_customer(orders.select("order_id", "customer_id"), per_customer)
        assert len(joined.collect()) == orders.count()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
