"""Distributed ranks and running totals against brute force."""

import pytest
from pyspark.sql import functions as F

from parcelwise.operators.ranking import running_totals, seeded_rank


def test_running_totals_match_prefix_sums(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).cast("int").alias("g"), (F.rand(21) * 1e6).alias("v"), (F.col("id") % 7).alias("w")
    ).dropDuplicates(["g", "v"])
    got = running_totals(df, "v", ["w"], by=["g"], buckets=37).collect()
    rows = df.collect()
    for g in range(3):
        ordered = sorted((r["v"], r["w"]) for r in rows if r["g"] == g)
        want, acc = {}, 0
        for v, w in ordered:
            want[v] = acc
            acc += w
        have = {r["v"]: r["w_before"] for r in got if r["g"] == g}
        assert have == want


@pytest.mark.parametrize("buckets", [1, 16, 64, 5000])
def test_seeded_rank_follows_the_hash_for_any_number_of_buckets(spark, buckets):
    df = spark.range(3000).select(F.format_string("k%d", "id").alias("key"), (F.col("id") % 2).alias("c"))
    ranked = seeded_rank(df, "key", seed=5, salt="t", by=["c"], buckets=buckets)
    hashed = df.withColumn("h", F.xxhash64(F.lit("5:t"), F.col("key"))).collect()
    got = {r["key"]: r["rank"] for r in ranked.collect()}
    for c in (0, 1):
        members = sorted((r["h"], r["key"]) for r in hashed if r["c"] == c)
        assert [got[key] for _, key in members] == list(range(1, len(members) + 1))
