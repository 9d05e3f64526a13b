"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The same fraction holds for every document, so sketches of any two documents, however unequal in
length, or the union of many sketches, can be compared directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.expressions import bound, shingle_hashes, words
from parcelwise.llm.store import written

SHINGLE_WORDS = 5
#: One shingle hash in so many is kept.
KEEP_ONE_IN = 4
#: Text that one sorted group of neighbouring documents holds, about.
GROUP_BYTES = 8 << 20
#: Such groups, about, at most; beyond 8 TB of text they grow instead.
MOST_GROUPS = 1_000_000
#: Ranges of ids that are cut into groups one by one, at most.
MOST_RANGES = 1000


def sketch(text: Column, n_words: int = SHINGLE_WORDS, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The sorted 32-bit hashes that ``text`` keeps.

    Words are lower-cased and split at ASCII white space.  A text of fewer than ``n_words`` words is
    one shingle; without words the sketch is empty.  A short text may have no hash below the threshold.
    Its sketch is then a negative number, made from its smallest hash: it tells such texts apart, but
    says nothing about what they share with others.
    """
    limit = -(1 << 63) + (1 << 64) // keep_one_in

    def kept(shingles: Column) -> Column:
        low = F.filter(shingles, lambda h: h < F.lit(limit))
        least = (F.shiftright(F.array_min(shingles), 33) - (1 << 30)).cast("int")
        return bound(low, lambda found: F.when(
            F.size(found) > 0, F.transform(found, lambda h: h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
        ).otherwise(F.array_compact(F.array(least))))

    return F.sort_array(F.array_distinct(bound(shingle_hashes(words(F.lower(F.coalesce(text, F.lit("")))), n_words), kept)))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two documents taken together."""
    def known(both: Column) -> Column:
        low = F.filter(both, lambda h: h >= 0)
        return F.when(F.size(low) > 0, low).otherwise(F.array_compact(F.array(F.array_min(both))))

    return F.sort_array(bound(F.array_union(a, b), known))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    def share(both: Column) -> Column:
        union = F.size(a) + F.size(b) - both
        return F.when(union == 0, 1.0).otherwise(both / F.greatest(union, F.lit(1)))

    return bound(F.size(F.array_intersect(a, b)), share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too; 1 if ``a`` is empty or equal to ``b``.

    Null if ``a`` has no hash below the threshold, as nothing is known then.
    """
    share = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1))
    return F.when((F.size(a) == 0) | (a == b), 1.0).when(F.get(a, 0) >= 0, share)


def printed(hashes: Column) -> Column:
    """A sketch as text: 8 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def _count_from(falling: Column, value: Column, most: int) -> Column:
    """How many of the ``falling`` numbers, at most ``most``, are at least ``value``: a binary search."""
    steps = [1 << i for i in reversed(range(most.bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, s: F.when(F.get(falling, at + s - 1) >= value, at + s).otherwise(at)
    )


def _literals(numbers: list[int]) -> Column:
    return F.array(*[F.lit(n).cast("long") for n in numbers])


def with_next(documents: DataFrame, columns: list[str], group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: that of the document with the next lower doc_id.

    After the lowest comes the highest.  Rows without a doc_id count as the lowest; equal ids follow
    each other by text.  Documents meet their neighbour in groups of about ``group_bytes`` of text (more
    beyond ``MOST_GROUPS``, and never less than one text); the first row of a group is also lent to the
    group before it.  So texts are shuffled once and never sorted as a whole.

    Groups are cut in two steps, on ids and sizes alone: a bounded number of ranges with about equally
    many rows, then each range where its running size passes a multiple of ``group_bytes``.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    sizes = written(documents.select(order.alias("id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("bytes")), "text_sizes")
    total = sizes.agg(F.sum("bytes").alias("bytes"), F.max("id").alias("top")).first()
    group_bytes = max(group_bytes, (total["bytes"] or 0) // MOST_GROUPS)
    n_ranges = min(MOST_RANGES, (total["bytes"] or 0) // group_bytes + 1)
    shares = [i / n_ranges for i in range(1, n_ranges)]
    inner = sizes.agg(F.percentile_approx("id", shares, 20 * MOST_RANGES).alias("at")).first()["at"] if shares else []
    tops = _literals(sorted({*inner, total["top"] or 0}, reverse=True))

    # group i of a range holds the ids from cuts[i] down to just above cuts[i + 1]
    ranged = sizes.withColumn("range", _count_from(tops, F.col("id"), n_ranges) - 1)
    passed = F.sum("bytes").over(Window.partitionBy("range").orderBy(F.desc("id")))
    groups = ranged.select("range", "id", F.floor(passed / group_bytes).alias("group")).groupBy("range", "group").agg(F.max("id").alias("top"))
    cuts = written(groups.groupBy(F.col("range").alias("_range")).agg(F.sort_array(F.collect_list("top"), asc=False).alias("_cuts")), "cuts")
    counts = {r["_range"]: r["n"] for r in cuts.select("_range", F.size("_cuts").alias("n")).collect()}  # one for each range
    before = [sum(n for r, n in counts.items() if r < at) for at in range(n_ranges + 1)]

    # the cuts are at most MOST_GROUPS + MOST_RANGES numbers, so they can be broadcast
    placed = documents.withColumn("_range", _count_from(tops, order, n_ranges) - 1).join(F.broadcast(cuts), "_range")
    within = _count_from(F.col("_cuts"), order, MOST_GROUPS + MOST_RANGES) - 1

    def dealt(within: Column) -> Column:
        group = F.get(_literals(before), F.col("_range")) + within
        own = F.struct(group.alias("at"), F.lit(False).alias("lent"))
        lent = F.struct(((group + before[-1] - 1) % max(1, before[-1])).alias("at"), F.lit(True).alias("lent"))
        return F.when(order == F.get("_cuts", within), F.array(own, lent)).otherwise(F.array(own))

    placed = placed.withColumn("_groups", bound(within, dealt)).select(*documents.columns, F.explode("_groups").alias("_group"))
    downwards = Window.partitionBy("_group.at").orderBy("_group.lent", F.desc_nulls_last("doc_id"), "text")
    return (
        placed.select("*", *[F.lead(c).over(downwards).alias(f"next_{c}") for c in columns]).filter("NOT _group.lent").drop("_group")
    )


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited form of it, and compare them.

    The edited text has its last half of code points replaced by as many from the start of the next
    document (see :func:`with_next`), or by all of it if that is shorter.  A null text counts as
    empty.  Returns one row for each document: doc_id, n_chars, edited_text, sketch, edited_sketch,
    near_edited and near_next, the resemblance of its sketch to the edited text's and to the next document's.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    return (
        paired.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited_text"), "sketch", "next_sketch")
        .withColumn("edited_sketch", sketch(F.col("edited_text")))
        .withColumn("near_edited", resemblance(F.col("sketch"), F.col("edited_sketch")))
        .withColumn("near_next", resemblance(F.col("sketch"), F.col("next_sketch")))
        .drop("next_sketch")
    )
