"""Exact, seeded, partition-independent splits, folds and nested subsets."""

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import splits


@pytest.fixture(scope="module")
def frame(spark):
    return spark.range(1453).select(
        F.format_string("id%05d", "id").alias("order_id"),
        F.when(F.col("id") % 13 == 0, 0).otherwise(1).cast("int").alias("on_time"),
    )


def test_quotas_follow_the_rule():
    assert splits.split_quotas({0: 109, 1: 1345}, 0.2) == {0: (87, 22), 1: (1076, 269)}
    assert splits.split_quotas({0: 1120, 1: 13425}, 0.2) == {0: (896, 224), 1: (10740, 2685)}
    with pytest.raises(ValueError):
        splits.split_quotas({0: 1, 1: 10})


def test_split_sizes_are_exact_and_stable(frame):
    counts = splits.class_counts(frame, "on_time")
    quotas = splits.split_quotas(counts)
    a = splits.stratified_split(frame)
    got = {(r["split"], r["on_time"]): r["count"] for r in a.groupBy("split", "on_time").count().collect()}
    assert got == {**{("train", c): q[0] for c, q in quotas.items()}, **{("test", c): q[1] for c, q in quotas.items()}}
    b = splits.stratified_split(frame.repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = splits.stratified_split(frame, seed=7)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_folds_and_subsets(frame):
    train = splits.stratified_split(frame).where("split = 'train'").select("order_id", "on_time")
    counts = splits.class_counts(train, "on_time")
    folded = splits.stratified_folds(train, counts=counts)
    per = {(r["fold"], r["on_time"]): r["count"] for r in folded.groupBy("fold", "on_time").count().collect()}
    labels = sorted([0] * counts[0] + [1] * counts[1])
    want = {}
    for p, y in enumerate(labels):
        want[(p % 5, y)] = want.get((p % 5, y), 0) + 1
    assert per == want
    again = splits.stratified_folds(train.repartition(3), counts=counts)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, again.collect()))
    n_train = sum(counts.values())
    sizes = splits.learning_curve_sizes(n_train)
    subs = splits.nested_training_subsets(folded, sizes, n_train=n_train).collect()
    by = {}
    for r in subs:
        by.setdefault((r["fold"], r["train_size"]), set()).add(r["order_id"])
    fold_of = {r["order_id"]: r["fold"] for r in folded.collect()}
    for f in range(5):
        t_f = sum(1 for v in fold_of.values() if v != f)
        prev = set()
        for s in sizes:
            members = by.get((f, s), set())
            assert len(members) == min(s, t_f)
            assert prev <= members and all(fold_of[m] != f for m in members)
            prev = members
