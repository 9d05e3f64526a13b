"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body, or a lambda in it, reads it."""
    return F.get(F.transform(F.array(value), body), 0)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; one empty word if it has none."""
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")


def shingle_hashes(found: Column, length: int) -> Column:
    """A hash for each run of ``length`` words, or one for all words if they are fewer; none for an empty word alone."""
    def runs(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - length, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashed, i + j) for j in range(length)]))

    def hashes(listed: Column) -> Column:
        return F.when(F.get(listed, 0) == "", F.array().cast("array<bigint>")).otherwise(
            bound(F.transform(listed, lambda w: F.xxhash64(w)), runs)
        )

    return bound(found, hashes)


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, of which ``right`` has one row each and ``left`` may have very many.

    A second join column makes Spark exchange both sides for this join even if ``right`` was
    grouped by the key, so adaptive execution can split a key that is frequent in ``left``.  Both
    sides grow with the input, so neither is broadcast through the driver.
    """
    spread = F.hash(key).alias("_spread")
    return left.select("*", spread).join(right.select("*", spread).hint("merge"), [key, "_spread"], how).drop("_spread")
