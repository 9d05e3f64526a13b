"""Feature preparation: medians, scaling, one-hot, weights, and fit-row isolation."""

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import preprocess
from parcelwise.operators.preprocess import (
    FeatureLayout, approx_medians, class_weights, exact_medians, flatten_features, one_hot_slots, preprocessor,
    scaling_stats,
)


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"]).first()["median"] == 2.5


def test_exact_median_matches_sorting(spark):
    df = spark.range(5001).select((F.rand(3) * 100).cast("int").cast("double").alias("x"),
                                  F.when(F.rand(4) > 0.3, F.rand(5) * 1e6).alias("y"))
    med = {r["feature"]: r["median"] for r in exact_medians(df, ["x", "y"]).collect()}
    for c in ("x", "y"):
        vals = sorted(r[0] for r in df.select(c).collect() if r[0] is not None)
        m = len(vals)
        want = vals[m // 2] if m % 2 else (vals[m // 2 - 1] + vals[m // 2]) / 2
        assert med[c] == pytest.approx(want, rel=1e-15)


def test_medians_rank_few_values(spark, monkeypatch):
    ranked, pick = [], preprocess._middle_values
    monkeypatch.setattr(preprocess, "_middle_values", lambda values: ranked.append(values.count()) or pick(values))
    df = spark.range(50_001).select((F.col("id") * 7919 % 50_001).cast("double").alias("x"), (F.col("id") % 2).alias("y"))
    assert {tuple(r) for r in exact_medians(df, ["x", "y"]).collect()} == {("x", 25_000.0), ("y", 0.0)}
    assert sum(ranked) < 1000


def test_median_beyond_the_estimated_bounds(spark, monkeypatch):
    monkeypatch.setattr(preprocess, "NEAR_MEDIAN", (0.1, 0.5))
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, None)], "x double, y double")
    assert {tuple(r) for r in exact_medians(df, ["x", "y"]).collect()} == {("x", 2.5), ("y", 5.0)}


def test_all_null_column_is_dropped(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    assert [r["feature"] for r in exact_medians(df, ["x", "y"]).collect()] == ["x"]
    assert [r["feature"] for r in approx_medians(df, ["x", "y"]).collect()] == ["x"]


def test_approx_median_rank_bound(spark):
    df = spark.range(20000).select((F.rand(9) * 1000).alias("x"))
    got = approx_medians(df, ["x"]).first()["median_approx"]
    vals = sorted(r[0] for r in df.collect())
    r = vals.index(got) + 1
    assert abs(r - len(vals) / 2) <= 0.001 * len(vals) + 1


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    mean, std, scale = scaling_stats(df, {"x": 2.5})["x"]
    assert (mean, std) == pytest.approx((4.0, 3.535534), abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert scaling_stats(const, {"x": 5.0})["x"] == (5.0, 0.0, 1.0)


def test_one_hot_unseen_is_zero(spark):
    layout = FeatureLayout(("n",), ("c",))
    fit = spark.createDataFrame([("r1", 1.0, "b"), ("r2", 2.0, "a")], "order_id string, n double, c string")
    apply = spark.createDataFrame([("x", 1.0, "a"), ("y", 1.0, "b"), ("z", 1.0, "z"), ("w", None, None)],
                                  "order_id string, n double, c string")
    model = preprocessor(layout).fit(fit)
    out = model.transform(apply)
    vec = {r["order_id"]: r["features"].toArray().tolist() for r in out.collect()}
    assert vec["x"][1:] == [1.0, 0.0] and vec["y"][1:] == [0.0, 1.0] and vec["z"][1:] == [0.0, 0.0]
    assert vec["w"][0] == 0.0
    slots = {r["order_id"]: (r["category"], r["slot"]) for r in one_hot_slots(out, model, layout).collect()}
    assert slots == {"x": ("a", 0), "y": ("b", 1), "z": (None, None), "w": (None, None)}
    flat = sorted((r["order_id"], r["position"], r["value"]) for r in flatten_features(out, model, layout).collect())
    assert ("x", 1, 1.0) in flat and not any(p > 0 for o, p, _ in flat if o == "z")


def test_held_out_rows_do_not_change_the_fit(spark):
    layout = FeatureLayout(("n",), ("c",))
    fit = spark.createDataFrame([("a", 1.0, "p"), ("b", 3.0, "q"), ("c", None, None)], "order_id string, n double, c string")
    other1 = spark.createDataFrame([("d", 100.0, "zz")], "order_id string, n double, c string")
    other2 = spark.createDataFrame([("d", -7.0, "p")], "order_id string, n double, c string")
    model = preprocessor(layout).fit(fit)
    a = model.transform(fit.unionByName(other1)).where("order_id != 'd'").select("order_id", "features").collect()
    b = model.transform(fit.unionByName(other2)).where("order_id != 'd'").select("order_id", "features").collect()
    assert sorted((r[0], tuple(r[1].toArray())) for r in a) == sorted((r[0], tuple(r[1].toArray())) for r in b)


def test_balanced_weights():
    w = class_weights({1: 3, 0: 1})
    assert w[1] == pytest.approx(2 / 3) and w[0] == pytest.approx(2.0)
    assert 3 * w[1] + 1 * w[0] == pytest.approx(4)
