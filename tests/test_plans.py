"""Plan shape of the feature table: no Python UDF, no Cartesian product, pushed filters."""

import pytest

from parcelwise.plans.features import order_features
from parcelwise.sources.catalog import Catalog


@pytest.fixture(scope="module")
def plan(spark, sf01):
    df = order_features(Catalog(spark, sf01))
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian(plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_lines_are_not_copied_for_distinct_counts(plan):
    assert "Expand" not in plan


def test_delivered_filter_reaches_scan(plan):
    assert "PushedFilters: [IsNotNull(order_delivered_customer_date)" in plan


def test_shuffle_joins_reuse_order_partitioning(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = order_features(Catalog(spark, sf01))
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    fresh = sum(1 for line in text.splitlines() if "+- Exchange hashpartitioning(" in line)
    reused = text.count("ReusedExchange")
    assert "CartesianProduct" not in text
    # orders, payments, lines and zip centroids are each shuffled once and reused
    assert reused >= 4, reused
    assert fresh <= 19, fresh
