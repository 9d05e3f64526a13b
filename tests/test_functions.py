"""Scalar column functions."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from parcelwise.functions import (
    floored_days, fractional_hours, great_circle_km, monday_first_weekday, safe_ratio, zip_category,
)


def test_floored_days(spark):
    rows = [(datetime(2018, 1, 2, 0, 0, 0), datetime(2018, 1, 1, 23, 59, 59)),
            (datetime(2018, 1, 1, 0, 0, 0), datetime(2018, 1, 1, 23, 59, 59)),
            (datetime(2018, 1, 1), datetime(2018, 1, 3)),
            (datetime(2018, 1, 3), datetime(2018, 1, 1)),
            (datetime(2018, 1, 1), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floored_days("a", "b")).collect()]
    assert got == [-1, 0, 2, -2, None]


def test_fractional_hours_and_weekday(spark):
    df = spark.createDataFrame([(datetime(2018, 1, 1, 10), datetime(2018, 1, 1, 11, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(fractional_hours("a", "b").alias("h"), fractional_hours("b", "a").alias("n"),
                  monday_first_weekday("a").alias("w")).first()
    assert (r["h"], r["n"], r["w"]) == (1.5, -1.5, 0)


def test_great_circle(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)]
    df = spark.createDataFrame(rows, "lat1 double, lng1 double, lat2 double, lng2 double")
    d = [r[0] for r in df.select(great_circle_km("lat1", "lng1", "lat2", "lng2")).collect()]
    assert math.isclose(d[0], 111.194927, abs_tol=1e-6)
    assert math.isclose(d[1], 20015.086796, abs_tol=1e-6)
    assert d[2] is None
    assert d[3] == 0.0


def test_great_circle_is_symmetric(spark):
    df = spark.range(200).select(
        (F.rand(1) * 180 - 90).alias("a"), (F.rand(2) * 360 - 180).alias("b"),
        (F.rand(3) * 180 - 90).alias("c"), (F.rand(4) * 360 - 180).alias("d"),
    )
    out = df.select(great_circle_km("a", "b", "c", "d").alias("x"), great_circle_km("c", "d", "a", "b").alias("y"))
    for r in out.collect():
        assert math.isclose(r["x"], r["y"], rel_tol=1e-12, abs_tol=1e-9)
        assert 0 <= r["x"] <= 20015.09


def test_zip_category_and_ratio(spark):
    df = spark.createDataFrame([(1037,), (None,)], "z int")
    assert [r[0] for r in df.select(zip_category("z")).collect()] == ["1037", None]
    r = spark.range(1).select(safe_ratio(F.lit(1), F.lit(0)).alias("a"), safe_ratio(F.lit(1), F.lit(4)).alias("b")).first()
    assert (r["a"], r["b"]) == (0.0, 0.25)
