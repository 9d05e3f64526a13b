"""How far the values of each model feature have moved since the models were fitted.

Numeric features are compared by the largest gap between two running shares, the Kolmogorov-Smirnov
distance; text features by the share of rows that would have to change.  Both work on counts of
distinct values, added up before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.ranking import bucketed_totals, value_buckets


def _counts(rows: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Per feature and distinct value: rows of the baseline, and an array of (month, rows) of the later months."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), value(F.col(c)).alias("value")) for c in columns])
    long = rows.select("month", F.inline(pairs)).where(F.col("value").isNotNull())
    counted = long.groupBy("feature", "value", "month").agg(F.count("*").alias("n"))
    later = F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "n")))  # one entry a month
    return counted.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).alias("base"), later.alias("later")
    )


def feature_drift(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per month and feature: rows, share of nulls, and the distance of the other values from the baseline's.

    Rows whose ``month`` (a date) is null are the baseline.  Numbers are compared to 6 decimals, text
    exactly.  The distance runs from 0 (equal shares) to 1 (nothing in common), and is null where the
    month or the baseline has no value.
    """
    features = [*numeric, *categorical]
    totals = rows.groupBy("month").agg(F.count("*").alias("n_rows"), *[F.count(c).alias(c) for c in features])
    held = totals.select("month", "n_rows", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_values")) for c in features])))
    months = held.where(F.col("month").isNotNull())
    months = months.join(held.where(F.col("month").isNull()).select("feature", F.col("n_values").alias("n_base")), "feature", "left")

    def share(count: Column, of: str) -> Column:
        return F.try_divide(count.cast("double"), F.col(of))

    # the gap is widest at one of the month's values, or just before one
    numbers = value_buckets(_counts(rows, numeric, lambda c: F.round(c.cast("double"), 6)), "value", ["feature"])
    numbers = bucketed_totals(numbers, "value", ["base"], ["feature"])
    numbers = numbers.select("feature", "value", "_b", "base", "base_before", F.inline("later"))
    numbers = bucketed_totals(numbers, "value", ["n"], ["feature", "month"]).join(months, ["feature", "month"])
    gaps = [
        F.abs(share(F.col("n_before") + n, "n_values") - share(F.col("base_before") + base, "n_base"))
        for n, base in ((F.lit(0), F.lit(0)), (F.col("n"), F.col("base")))
    ]
    numeric_gap = numbers.groupBy("feature", "month").agg(F.max(F.greatest(*gaps)).alias("distance"))

    texts = _counts(rows, categorical, lambda c: c.cast("string")).select("feature", "base", F.inline("later")).join(months, ["feature", "month"])
    # values that the month lacks make up the baseline's remaining share
    now, then = share(F.col("n"), "n_values"), share(F.col("base"), "n_base")
    text_gap = texts.groupBy("feature", "month").agg(((1 + F.sum(F.abs(now - then) - then)) / 2).alias("distance"))

    gaps = numeric_gap.union(text_gap).withColumn("distance", F.least(F.greatest("distance", F.lit(0.0)), F.lit(1.0)))
    return months.join(gaps, ["feature", "month"], "left").select(
        "month", "feature", "n_rows", (1 - F.col("n_values") / F.col("n_rows")).alias("null_share"),
        F.when((F.col("n_values") > 0) & (F.col("n_base") > 0), F.col("distance")).alias("distance"),
    )
