"""Exact ranks and running totals without a global sort or an unpartitioned window.

A window over a whole table, or one partitioned by a binary label, runs in one
or two tasks.  Both helpers here split the ordering into buckets whose order
agrees with the row order, count each bucket, take running offsets over that
small bucket table, and finish with a window inside each bucket:

* :func:`seeded_rank` orders rows by a seeded hash of a key, so the order is a
  reproducible shuffle that does not depend on partitioning or input order;
  the buckets are hash ranges.
* :func:`running_totals` orders rows by a value; the buckets are ranges cut at
  approximate quantiles of that value, which only balance the buckets and
  never affect the exact result.

The bucket table has (groups x buckets) rows, where groups are the few
distinct values of the ``by`` columns (classes, folds, features, models), so it
is broadcast.  Bucket counts grow with the input so that a bucket stays a
modest sort inside one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Target rows per bucket; a bucket is sorted inside one task.
ROWS_PER_BUCKET = 2_000_000


def buckets_for(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of buckets so each holds about ``rows_per_bucket`` rows (at least 16)."""
    return max(16, math.ceil(max(n_rows, 1) / rows_per_bucket))


def seeded_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns, fixed by ``seed`` and ``salt``."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _hash_range(hashed: Column, buckets: int) -> Column:
    """The number of the hash's range among ``buckets`` equal ones, in the order of the hashes."""
    leading = F.shiftright(hashed, 32) + F.lit(1 << 31)
    return F.shiftright(leading * F.lit(buckets), 32).cast("int")


def _offsets(totals: DataFrame, by: Sequence[str], bucket: str, cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *by, bucket, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )


def seeded_rank(
    df: DataFrame,
    key: str,
    seed: int,
    salt: str,
    by: Sequence[str] = (),
    out: str = "rank",
    buckets: int = 64,
    hash_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within its ``by`` group in seeded-hash order.

    ``key`` must be unique within a group.  The order is (hash, key), where the
    hash covers ``seed``, ``salt``, ``hash_cols`` and ``key``; the same data and
    seed give the same ranks under any partitioning and any number of buckets,
    which are equal ranges of the hash.
    """
    by = list(by)
    h = seeded_hash(seed, salt, *hash_cols, key)
    rows = df.withColumn("_h", h).withColumn("_b", _hash_range(F.col("_h"), buckets))
    totals = rows.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(totals, by, "_b", ["_n"])
    w = Window.partitionBy(*by, "_b").orderBy("_h", key)
    ranked = rows.join(F.broadcast(offsets), [*by, "_b"]).withColumn(
        out, (F.col("_off__n") + F.row_number().over(w)).cast("bigint")
    )
    return ranked.drop("_h", "_b", "_off__n")


def _literal_bounds(bounds: dict[object, list[float]], by: Sequence[str]) -> Column:
    """The quantile cut points of each group as a literal array (a map lookup when grouped)."""
    if not by:
        (only,) = bounds.values()
        return F.array(*[F.lit(float(b)) for b in only]) if only else F.array().cast("array<double>")
    pairs: list[Column] = []
    for group, cuts in bounds.items():
        pairs.append(F.lit(group))
        pairs.append(F.array(*[F.lit(float(b)) for b in cuts]) if cuts else F.array().cast("array<double>"))
    return F.element_at(F.create_map(*pairs), F.col(by[0]))


#: Cut points requested per group; the buckets actually used are every k-th of them.
FINE_CUTS = 1024


def value_buckets(
    df: DataFrame, value: str, by: Sequence[str] = (), buckets: int | None = None, out: str = "_b"
) -> DataFrame:
    """Add a bucket number that never decreases as ``value`` grows within a ``by`` group.

    One aggregation returns each group's row count and fine approximate
    quantiles of ``value``; each group keeps enough cut points for buckets of
    about :data:`ROWS_PER_BUCKET` rows (or ``buckets`` when given), so at most
    groups x 1024 numbers reach the driver.  ``by`` may hold one column.
    """
    if len(by) > 1:
        raise ValueError("value_buckets groups by at most one column")
    probs = [i / FINE_CUTS for i in range(1, FINE_CUTS)]
    cuts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.percentile_approx(F.col(value), probs, FINE_CUTS * 20).alias("_cuts"),
    ).collect()
    bounds: dict[object, list[float]] = {}
    for row in cuts:
        group = row[by[0]] if by else None
        wanted = buckets or buckets_for(int(row["_rows"]))
        step = max(1, FINE_CUTS // max(1, wanted))
        fine = [float(v) for v in (row["_cuts"] or []) if v is not None]
        bounds[group] = sorted(set(fine[step - 1::step]))
    if not bounds:
        return df.withColumn(out, F.lit(0))
    lit_bounds = _literal_bounds(bounds, by)
    v = F.col(value).cast("double")
    return df.withColumn(out, F.size(F.filter(lit_bounds, lambda b: b < v)).cast("int"))


def running_totals(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    by: Sequence[str] = (),
    buckets: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """For each ``sums`` column add ``<col><suffix>``: its total over rows earlier in ``order``.

    Rows must be unique in (``by``, ``order``); callers aggregate to distinct
    values first.  "Earlier" means a smaller ``order`` value within the group.
    """
    return bucketed_totals(value_buckets(df, order, by, buckets, out="_b"), order, sums, by, suffix).drop("_b")


def bucketed_totals(rows: DataFrame, order: str, sums: Sequence[str], by: Sequence[str] = (), suffix: str = "_before") -> DataFrame:
    """:func:`running_totals` for rows that already have their bucket as ``_b``; ``by`` may hold any columns."""
    by = list(by)
    totals = rows.groupBy(*by, "_b").agg(*[F.sum(c).alias(c) for c in sums])
    offsets = _offsets(totals, by, "_b", list(sums))
    w = Window.partitionBy(*by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.join(F.broadcast(offsets), [*by, "_b"])
    for c in sums:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out.drop(*[f"_off_{c}" for c in sums])


def totals_so_far(events: DataFrame, by: Sequence[str], time: str, then: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """For each ``sums`` column add ``<col>_so_far``: its total over the group's events up to and with this one.

    Events are in the order of ``time``, a timestamp that is never null, and the columns ``then``.  Each day of
    a group is added up first and opens with the total of the days before it, so a group with a large
    share of all events is spread over as many tasks as it has days.
    """
    by = list(by)
    dated = events.withColumns({"_day": F.to_date(time), "_opening": F.lit(False)})
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = dated.groupBy(*by, "_day").agg(*[F.sum(c).alias(c) for c in sums])
    opening = daily.select(*by, "_day", F.lit(True).alias("_opening"), *[F.sum(c).over(earlier).alias(c) for c in sums])
    rows = dated.unionByName(opening, allowMissingColumns=True)
    so_far = Window.partitionBy(*by, "_day").orderBy(F.desc("_opening"), time, *then).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({f"{c}_so_far": F.sum(c).over(so_far) for c in sums}).where(~F.col("_opening")).drop("_day", "_opening")
