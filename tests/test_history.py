"""Purchase-time history, lanes and drift on small made-up rows."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parcelwise import jobs
from parcelwise.operators import drift, lanes, prior

ORDERS = ("order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz, order_delivered_customer_date timestamp_ntz")


def test_history_knows_only_deliveries_before_the_purchase(spark):
    at = lambda day, hour=0: datetime(2022, 1, day, hour)
    orders = spark.createDataFrame([
        ("a", "c", at(1), at(9), at(3, 12)),
        ("b", "c", at(3, 12), at(4), at(9)),  # bought at the moment a arrived
        ("d", "c", at(3, 13), at(9), None),
        ("e", "c", at(20), at(21), at(15)),  # delivered before it was bought, by its dates
        ("f", None, at(21), at(22), None),
    ] * 2, ORDERS)
    items = spark.createDataFrame(
        [(o, i, "p", s) for o, sellers in {"a": "xxy", "b": "y", "d": "xy", "e": "x", "f": "xz"}.items() for i, s in enumerate(sellers)],
        "order_id string, order_item_id int, product_id string, seller_id string",
    )
    payments = spark.createDataFrame([("a", 1, "card", "10.00"), ("e", 1, "card", "7.00")], "order_id string, payment_sequential int, payment_type string, payment_value string")
    payments = payments.withColumn("payment_value", F.col("payment_value").cast("decimal(18,2)"))
    got = {r[0]: tuple(r)[1:] for r in prior.purchase_time_history(orders, items, payments).collect()}
    assert got == {
        "a": (0, 0, None, 0, 0), "b": (0, 0, None, 0, 0), "d": (1, 0, 10.0, 2, 0), "e": (2, 1, 10.0, 1, 0), "f": (0, 0, None, 2, 0),
    }


def test_quantiles_of_a_hot_group_need_only_the_wanted_spans(spark):
    rng = random.Random(4)
    values = {"hot": [rng.randrange(-500, 5000) for _ in range(3001)], "one": [7], "two": [9, -9], "none": [None]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v bigint")
    got = lanes.values_at_ranks(rows, ["g"], "v", {"low": lambda n: F.floor((n + 1) / 2), "last": lambda n: n}, width=100).collect()
    assert {r["g"]: (r["low"], r["last"]) for r in got} == {
        g: (sorted(vs)[(len(vs) + 1) // 2 - 1], max(vs)) for g, vs in values.items() if vs != [None]
    }


def test_drift_of_equal_disjoint_and_missing_values(spark):
    base = [(None, float(i), "a" if i % 2 else "b") for i in range(10)]
    equal = [(date(2023, 1, 1), n, w) for _, n, w in base * 3]
    apart = [(date(2023, 2, 1), n + 100, "new") for _, n, _ in base]
    empty = [(date(2023, 3, 1), None, None)]
    rows = spark.createDataFrame(base + equal + apart + empty, "month date, x double, w string")
    got = {(r["month"].month, r["feature"]): (r["n_rows"], r["null_share"], r["distance"]) for r in drift.feature_drift(rows, ["x"], ["w"]).collect()}
    assert got == {
        (1, "x"): (30, 0.0, 0.0), (1, "w"): (30, 0.0, 0.0), (2, "x"): (10, 0.0, 1.0), (2, "w"): (10, 0.0, 1.0),
        (3, "x"): (1, 1.0, None), (3, "w"): (1, 1.0, None),
    }


def test_a_rerun_leaves_readers_of_the_feature_table_intact(spark, sf001):
    before = jobs.order_features(spark, sf001)
    n = before.count()
    after = jobs.order_features(spark, sf001)
    assert before.inputFiles() != after.inputFiles()
    assert before.exceptAll(after).count() == 0 and before.count() == after.count() == n
    assert sorted(jobs.materialized_features(spark, sf001).inputFiles()) == sorted(after.inputFiles())
