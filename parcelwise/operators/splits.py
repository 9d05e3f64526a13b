"""Exact-size, class-stratified splits, folds and nested training subsets.

Sizes follow fixed integer rules, so they are exact and known before any row
moves; which row lands where is decided by a seeded hash of ``order_id``, so
the same data and seed give the same assignment under any partitioning or
row order.  Only per-class counts (a handful of numbers) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.ranking import buckets_for, seeded_rank

#: Fractions of the first fold's training part used by the learning curve.
LEARNING_CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


def _exact(x: float) -> Fraction:
    """A decimal fraction as written (0.2 is exactly 1/5, not the nearest double)."""
    return Fraction(str(x))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class: one small aggregation, at most a few rows to the driver."""
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, tuple[int, int]]:
    """Per class: (train rows, test rows).

    The test set holds ceil(fraction x n) rows.  Training quotas are
    floor(train x n_c / n); leftover places go to the classes with the largest
    fractional parts, ties to the lower label.  A class with fewer than two
    rows cannot be stratified and is an error.
    """
    small = sorted(c for c, n in counts.items() if n < 2)
    if small:
        raise ValueError(f"class(es) {small} have fewer than two rows; cannot stratify")
    n = sum(counts.values())
    n_test = math.ceil(_exact(test_fraction) * n)
    n_train = n - n_test
    if n_test < 1 or n_train < 1:
        raise ValueError(f"test fraction {test_fraction} leaves an empty side for {n} rows")
    shares = {c: Fraction(n_train * k, n) for c, k in counts.items()}
    train = {c: math.floor(s) for c, s in shares.items()}
    leftover = n_train - sum(train.values())
    order = sorted(counts, key=lambda c: (-(shares[c] - train[c]), c))
    for c in order[:leftover]:
        train[c] += 1
    return {c: (train[c], counts[c] - train[c]) for c in sorted(counts)}


def stratified_split(
    df: DataFrame, label: str = "on_time", key: str = "order_id", test_fraction: float = 0.2, seed: int = 42,
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class sizes.

    Within each class rows are ranked in seeded-hash order; the first
    ``test rows`` ranks of the class go to the test set.
    """
    counts = counts if counts is not None else class_counts(df, label)
    quotas = split_quotas(counts, test_fraction)
    ranked = seeded_rank(df, key, seed, "split", by=[label], out="_r", buckets=buckets_for(sum(counts.values())))
    test_quota = F.create_map(*[x for c, (_, t) in quotas.items() for x in (F.lit(c), F.lit(t))])
    split = F.when(F.col("_r") <= F.element_at(test_quota, F.col(label)), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_r")


def split_sizes(counts: dict[int, int], test_fraction: float = 0.2) -> list[tuple[str, int, int]]:
    """(split, class, rows) for the four cells of the stratified split."""
    quotas = split_quotas(counts, test_fraction)
    rows = [("train", c, tr) for c, (tr, _) in quotas.items()]
    rows += [("test", c, te) for c, (_, te) in quotas.items()]
    return rows


def stratified_folds(
    train: DataFrame, label: str = "on_time", key: str = "order_id", n_folds: int = 5, seed: int = 42,
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """Add ``fold`` (0..n_folds-1): class-stratified, shuffled by the seed.

    Training labels listed in ascending order give position p to fold
    p mod n_folds; a row's position is its class offset plus its seeded rank
    within the class.
    """
    counts = counts if counts is not None else class_counts(train, label)
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    ranked = seeded_rank(train, key, seed, "fold", by=[label], out="_r", buckets=buckets_for(running))
    offset = F.create_map(*[x for c, o in offsets.items() for x in (F.lit(c), F.lit(o))])
    pos = F.element_at(offset, F.col(label)) + F.col("_r") - 1
    return ranked.withColumn("fold", F.pmod(pos, F.lit(n_folds)).cast("int")).drop("_r")


def fold_sizes(n_train: int, n_folds: int = 5) -> list[int]:
    """Rows per fold: positions 0..n_train-1 taken modulo the fold count."""
    return [len(range(f, n_train, n_folds)) for f in range(n_folds)]


def learning_curve_sizes(
    n_train: int, n_folds: int = 5, fractions: Sequence[float] = LEARNING_CURVE_FRACTIONS
) -> list[int]:
    """floor(x x |T_0|) for each fraction, T_0 being the training part of fold 0."""
    t0 = n_train - fold_sizes(n_train, n_folds)[0]
    return [math.floor(_exact(x) * t0) for x in fractions]


def nested_training_subsets(
    folded: DataFrame, sizes: Sequence[int], key: str = "order_id", n_folds: int = 5, seed: int = 42,
    n_train: int = 0,
) -> DataFrame:
    """One row per (fold, train_size, key) membership.

    For fold f the training part is every row outside fold f; it is ordered by
    a hash seeded per fold, and subset (f, s) takes its first min(s, |T_f|)
    rows, so smaller subsets lie inside larger ones.  Each row is repeated once
    per training part it belongs to, then once per subset it falls in.
    """
    parts = folded.select(key, F.explode(
        F.filter(F.sequence(F.lit(0), F.lit(n_folds - 1)), lambda f: f != F.col("fold"))
    ).alias("part"))
    ranked = seeded_rank(parts, key, seed, "subset", by=["part"], out="_r", hash_cols=["part"],
                         buckets=buckets_for(n_train))
    size_array = F.array(*[F.lit(int(s)) for s in sorted(set(sizes))])
    member = ranked.select(
        F.col("part").cast("int").alias("fold"),
        F.explode(F.filter(size_array, lambda s: F.col("_r") <= s)).alias("train_size"),
        key,
    )
    return member.select("fold", F.col("train_size").cast("bigint"), key)
