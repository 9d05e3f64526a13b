"""The feature table on hand-made edge cases: floored days, gaps, ties, unknown keys, history."""

import math

import pytest
from fixtures import edge_tables

from parcelwise.plans.features import FEATURE_COLUMNS, feature_profile, model_frame, order_features

EXPECTED = {
    "delivery_delay_days": {"o1": 0, "o2": 1, "o3": -1, "o5": None},
    "on_time": {"o1": 1, "o2": 0, "o3": 1, "o5": 0},
    "total_payment": {"o1": 100.0, "o2": 50.0, "o3": 0.0, "o5": None},
    "n_payments": {"o1": 3, "o2": 2, "o3": 0, "o5": None},
    "payment_mean": {"o1": 33.333333, "o2": 25.0, "o3": None, "o5": None},
    "payment_type": {"o1": "voucher", "o2": "boleto", "o3": "credit_card", "o5": None},
    "n_items": {"o1": 3, "o2": 1, "o3": 1, "o5": None},
    "n_sellers": {"o1": 2, "o2": 1, "o3": 1, "o5": None},
    "distinct_products": {"o1": 2, "o2": 1, "o3": 1, "o5": None},
    "avg_weight_g": {"o1": 833.333333, "o2": None, "o3": None, "o5": None},
    "total_weight_g": {"o1": 2500.0, "o2": 0.0, "o3": 0.0, "o5": None},
    "avg_volume_cm3": {"o1": 1333.333333, "o2": None, "o3": None, "o5": None},
    "total_volume_cm3": {"o1": 4000.0, "o2": 0.0, "o3": 0.0, "o5": None},
    "n_distinct_categories": {"o1": 2, "o2": 0, "o3": 0, "o5": None},
    "avg_seller_customer_km": {"o1": 217.712465, "o2": 326.568697, "o3": None, "o5": None},
    "customer_zip_code_prefix": {"o1": 1037, "o2": 1037, "o3": 99999, "o5": 20000},
    "customer_n_orders": {"o1": 2, "o2": 2, "o3": 1, "o5": 1},
    "customer_avg_ticket": {"o1": 75.0, "o2": 75.0, "o3": 0.0, "o5": None},
    "purchase_hour": {"o1": 10, "o2": 23, "o3": 0, "o5": 8},
    "purchase_dayofweek": {"o1": 0, "o2": 6, "o3": 3, "o5": 5},
    "time_to_estimated_days": {"o1": 9, "o2": 12, "o3": 9, "o5": None},
    "time_to_approved_hours": {"o1": 1.5, "o2": None, "o3": 0.25, "o5": 0.0},
}


@pytest.fixture(scope="module")
def feature_rows(spark):
    df = order_features(edge_tables(spark))
    return df, {r["order_id"]: r for r in df.collect()}


def test_one_row_per_delivered_order(feature_rows):
    _, rows = feature_rows
    assert sorted(rows) == ["o1", "o2", "o3", "o5"]


def test_schema(feature_rows):
    df, _ = feature_rows
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == list(FEATURE_COLUMNS)


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_edge_values(feature_rows, column):
    _, rows = feature_rows
    for order, want in EXPECTED[column].items():
        got = rows[order][column]
        if want is None or got is None:
            assert got is None and want is None, (order, column, got, want)
        elif isinstance(want, float):
            assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6), (order, column, got, want)
        else:
            assert got == want, (order, column, got, want)


def test_copies_count_once(spark):
    tables = edge_tables(spark)
    doubled = {k: (v.unionByName(v) if k in ("store_orders", "order_items", "order_payments") else v)
               for k, v in tables.items()}
    a = {r["order_id"]: r.asDict() for r in order_features(tables).collect()}
    b = {r["order_id"]: r.asDict() for r in order_features(doubled).collect()}
    assert a == b


def test_null_keys_do_not_group_or_match(spark):
    tables = edge_tables(spark)
    items = tables["order_items"]
    extra = spark.createDataFrame([(None, 9, None, "s1", None, None, None), ("o2", 7, None, "s1", None, None, None)],
                                  items.schema)
    pays = tables["order_payments"]
    extra_pay = spark.createDataFrame([(None, 1, "voucher", 1, None)], pays.schema)
    tables = {**tables, "order_items": items.unionByName(extra), "order_payments": pays.unionByName(extra_pay)}
    rows = {r["order_id"]: r for r in order_features(tables).collect()}
    assert rows["o2"]["n_items"] == 1
    assert rows["o2"]["distinct_products"] == 1
    assert rows["o2"]["total_payment"] == 50.0


def test_model_frame_and_profile(spark, feature_rows):
    df, _ = feature_rows
    frame = model_frame(df)
    assert frame.columns[0] == "order_id" and frame.columns[-1] == "on_time"
    assert dict(frame.dtypes)["customer_zip_code_prefix"] == "string"
    assert {r["customer_zip_code_prefix"] for r in frame.collect()} == {"1037", "99999", "20000"}
    prof = feature_profile(df).first().asDict()
    assert prof == {"n_rows": 4, "n_late": 2, "n_no_payments": 1, "n_no_items": 1, "n_no_distance": 2,
                    "n_no_approval": 1, "n_zip_prefixes": 3}
