"""The streams of delivered orders and of their reviews: late and repeated rows, and restarts."""

import os
import tempfile
from datetime import datetime

from parcelwise import jobs
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.streaming.delivered import run_delivered_orders_stream
from parcelwise.streaming.reviews import run_review_wait_stream


# The orders below are invented for the test.


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["store_orders"])


def row(oid, delivered, estimate, purchase=datetime(2021, 3, 1)):
    return (oid, "c", "delivered", purchase, None, None, delivered, estimate)


def test_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="parcelwise-stream-")
    src, sink, ckpt = (os.path.join(base, p) for p in ("src", "sink", "ckpt"))
    first = [row("a", datetime(2021, 3, 5), datetime(2021, 3, 4, 12)),
             row("b", None, datetime(2021, 3, 9)),
             row("c", datetime(2021, 3, 10), datetime(2021, 3, 9))]
    _orders(spark, first).coalesce(1).write.mode("append").parquet(src)
    got = run_delivered_orders_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == [("a", 0, 1), ("c", 1, 0)]
    late = [row("a", datetime(2021, 3, 5), datetime(2021, 3, 4, 12)),
            row("d", datetime(2021, 1, 2), None, purchase=datetime(2020, 12, 1))]
    _orders(spark, late).coalesce(1).write.mode("append").parquet(src)
    got = run_delivered_orders_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == [("a", 0, 1), ("c", 1, 0), ("d", None, 0)]
    again = run_delivered_orders_stream(spark, src, sink, ckpt)
    assert again.count() == 3


def test_job_keeps_its_progress_when_files_arrive(spark):
    base = tempfile.mkdtemp(prefix="parcelwise-stream-")
    source = os.path.join(base, "store_orders.parquet")
    _orders(spark, [row("a", datetime(2021, 3, 5), datetime(2021, 3, 4, 12))]).coalesce(1).write.parquet(source)
    assert jobs.delivered_orders_stream(spark, base).count() == 1
    (read,) = [os.path.join(source, f) for f in os.listdir(source) if f.endswith(".parquet")]
    _orders(spark, [row("b", datetime(2021, 3, 5), datetime(2021, 3, 9))]).coalesce(1).write.mode("append").parquet(source)
    os.truncate(read, 0)  # a second reading of the first file would fail
    assert {r["order_id"] for r in jobs.delivered_orders_stream(spark, base).collect()} == {"a", "b"}


def test_reviews_and_deliveries_meet_whichever_comes_first(spark):
    base = tempfile.mkdtemp(prefix="parcelwise-stream-")
    orders, reviews, folder = (os.path.join(base, p) for p in ("orders", "reviews", "out"))

    def arrive(delivered, reviewed):
        rows = [row(oid, day and datetime(2021, 3, day), None) for oid, day in delivered]
        _orders(spark, rows).coalesce(1).write.mode("append").parquet(orders)
        told = [(rid, oid, 4, None, None, datetime(2021, 3, 1), datetime(2021, 3, day)) for rid, oid, day in reviewed]
        spark.createDataFrame(told, SCHEMAS["order_reviews"]).coalesce(1).write.mode("append").parquet(reviews)
        got = run_review_wait_stream(spark, orders, reviews, folder, max_files_per_trigger=1)
        return sorted((r["order_id"], r["review_id"], r["wait_days"]) for r in got.collect())

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    # b's review comes before b is delivered, and one review is given for two orders
    assert arrive([("a", 5), ("a", 5), ("b", None), ("c", 8)], [("r1", "b", 3), ("r2", "c", 10)]) == [("a", None, None), ("c", "r2", 2)]
    want = [("a", "r2", 4), ("a", "r3", 1), ("b", "r1", -1), ("c", "r2", 2)]
    assert arrive([("b", 4), ("c", 8)], [("r3", "a", 6), ("r2", "a", 9), ("r2", "c", 10), ("r4", "unknown", 9)]) == want
    assert arrive([], []) == want
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
