"""Allow and block rules for URLs, found through hashes of host suffixes and path prefixes.

A rule holds for its host and all subdomains, where the path starts with the rule's.  Each URL is expanded
into the expressions that a rule of the list could have; they meet the rules on a short hash prefix, and
the full digest confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.expressions import spread_join

#: Hexadecimal digits of a digest that are joined on.
PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the column ``url`` of every row: adds host, path, rule (null if none fits) and verdict.

    ``rules`` has host, path and verdict.  The rule with the longest host and path together wins, of two
    such the one with the longer host, then the alphabetically last verdict; ``default`` is the verdict
    where none fits.  A null url, or one without ``://``, has an empty host and path.  Rules with a null
    in any column hold nowhere.  All rows of ``pages`` stay, repeated ones too; its own columns of these
    four names are replaced.

    Only shapes of rules (labels in the host, length of the path) decide how far a URL is expanded, so long
    hosts and paths cost little.  Shapes are few, however many rules there are, and Spark's driver holds them.
    """
    rules = rules.dropna().select(F.translate("host", _UPPER, _LOWER).alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    shapes = rules.select(_labels(F.col("_host")).alias("labels"), F.char_length("_path").alias("length")).distinct().orderBy("labels", "length").collect()
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    def expressions(labels: int, lengths: list[int]) -> Column:
        """Digests of the host's last ``labels`` labels with each path prefix, none if the URL is shorter."""
        suffix = F.substring_index("host", ".", -labels)
        known = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length("path"))
        digests = F.transform(known, lambda n: _digest(suffix, F.substring("path", F.lit(1), n)))
        return F.when(_labels(F.col("host")) >= labels, digests).otherwise(F.array().cast("array<string>"))

    by_labels: dict[int, list[int]] = {}
    for shape in shapes:
        by_labels.setdefault(shape["labels"], []).append(shape["length"])
    every = F.concat(F.array().cast("array<string>"), *[expressions(*shape) for shape in by_labels.items()])
    # URLs of one host and path meet the rules once
    asked = pages.select("host", "path").distinct().withColumn("_url", _digest(F.col("host"), F.col("path")))
    asked = asked.select("_url", F.explode(every).alias("_asked")).withColumn("_short", F.substring("_asked", 1, PREFIX_DIGITS))
    full = _digest(F.col("_host"), F.col("_path"))
    listed = rules.withColumns({"_full": full, "_short": F.substring(full, 1, PREFIX_DIGITS)})
    order = F.struct(F.char_length("_host") + F.char_length("_path"), F.char_length("_host"), "_verdict")
    fits = asked.join(listed, "_short").filter("_asked = _full")
    best = fits.groupBy("_url").agg(F.max_by(F.struct("_host", "_path", "_verdict"), order).alias("_best"))
    judged = spread_join(pages.withColumn("_url", _digest(F.col("host"), F.col("path"))), best, "_url", "left")
    return judged.withColumns({
        "rule": F.concat("_best._host", "_best._path"), "verdict": F.coalesce("_best._verdict", F.lit(default)),
    }).drop("_url", "_best")
