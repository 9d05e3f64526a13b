"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band values are computed, and each table key joins one value of either, so the
work for minhashes grows with the square root of the number of tables.  Keys only bring together
clusters of documents that may be alike; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm import chunks, shingles
from parcelwise.llm.components import connected_components
from parcelwise.llm.store import written

#: Band values in each of the two collections.
BANDS = 10
#: Least chance that a pair just alike enough is compared.
RECALL = 0.998
#: Shingles whose documents one task compares, about.
TASK_SHINGLES = 2_000_000


def band_rows(percent: int) -> int:
    """Minhashes in a band value: the most, up to 4, with which a pair at ``percent`` shares a key with a chance of ``RECALL``.

    With 4, a pair at a similarity of 0.85 shares one with a chance of 0.9988 and one at 0.3 of 0.006.
    Below 50 per cent not even 1 is enough, which raises a ValueError.
    """
    for rows in (4, 3, 2, 1):
        if (1 - (1 - (percent / 100) ** rows) ** BANDS) ** 2 >= RECALL:
            return rows
    raise ValueError(f"near duplicates must be at least 50 per cent alike, not {percent}")


def table_keys(sets: np.ndarray, ends: np.ndarray, rows: int, bands: int = BANDS) -> np.ndarray:
    """The ``bands * bands`` table keys of each set, as rows; no set may be empty."""
    values = np.zeros((2 * bands, len(ends) - 1), np.uint64)
    times = shingles.odd_numbers(2 * bands * rows, 2).reshape(2 * bands, rows)
    for band, row in np.ndindex(times.shape):
        least = np.minimum.reduceat(sets * times[band, row], ends[:-1])
        values[band] = shingles.mixed(values[band] + least)
    number = np.arange(bands * bands, dtype=np.uint64)[:, None]
    return shingles.mixed(np.repeat(values[:bands], bands, axis=0) * np.uint64(3) + np.tile(values[bands:], (bands, 1)) + number).T


def joined_roots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join rows that share a key, directly or through others: each row's smallest, and the first place of each key."""
    n, width = keys.shape
    _, first, group = np.unique(keys.ravel(), return_index=True, return_inverse=True)
    root = np.arange(n)
    while True:
        least = np.full(len(first), n)
        np.minimum.at(least, group, np.repeat(root, width))
        new = np.minimum(root, least[group].reshape(n, width).min(axis=1))
        if (new == root).all():
            return root, first
        root = new[new]


def _signatures(length: int, rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unnamed = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        ids = batch.column("doc_id").fill_null(0).to_numpy()
        found = []
        for part in chunks.sliced(iter([batch]), limit=shingles.SLICE_BYTES):
            sets, ends = shingles.shingle_sets(chunks.text_column(part), length)
            full = np.diff(ends) > 0
            bounds = np.append(ends[:-1][full], ends[-1])
            digest = np.zeros((2, len(full)), np.uint64)
            keys = np.zeros((0, BANDS * BANDS), np.uint64)
            if full.any():
                digest[0, full], digest[1, full] = np.add.reduceat(sets, bounds[:-1]), np.bitwise_xor.reduceat(sets, bounds[:-1])
                keys = table_keys(sets, bounds, rows)
            found.append((np.diff(ends), digest, keys))
        if not found:
            continue
        sizes, digest = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found], axis=1)
        full = np.flatnonzero(sizes)
        root, counts, kept = ids.copy(), np.zeros(len(ids), np.int64), np.zeros(0, np.int64)
        if len(full):
            keys = np.concatenate([f[2] for f in found])[~unnamed[full]]
            full = full[~unnamed[full]]
            order = np.argsort(ids[full], kind="stable")  # so that the smallest row has the smallest id
            full, keys = full[order], keys[order]
            at, first = joined_roots(keys)
            root[full] = ids[full[at]]
            # of documents that share a key here, one carries it on
            first.sort()
            counts[full] = np.bincount(first // keys.shape[1], minlength=len(full))
            kept = keys.ravel()[first].view(np.int64)
            owner = np.repeat(full, counts[full])
            kept = kept[np.argsort(owner, kind="stable")]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=unnamed), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest), pa.array(root, mask=unnamed), lists],
            ["doc_id", "n_shingles", "digest", "digest2", "root", "keys"],
        )


def linked(sets: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """The smallest row that each set reaches by links of at least ``percent`` per cent similarity.

    Walks from set to set: shared shingles are counted against the sets not reached yet, whose lists
    shrink as the walk goes on, so a large group of copies is left after a few steps.
    """
    sizes = np.diff(ends)
    n = len(sizes)
    component, fresh = np.full(n, -1), np.ones(n, bool)
    _, shingle = np.unique(sets, return_inverse=True)
    n_shingles = int(shingle.max()) + 1 if len(shingle) else 0
    owner = np.repeat(np.arange(n), sizes)
    by_shingle = np.argsort(shingle, kind="stable")
    listed, under = owner[by_shingle], shingle[by_shingle]
    counts = np.bincount(under, minlength=n_shingles)
    starts, left, built = np.cumsum(counts) - counts, n, n
    for seed in range(n):
        if not fresh[seed]:
            continue
        fresh[seed], component[seed], waiting = False, seed, [seed]
        left -= 1
        while waiting:
            if left * 2 < built:
                keep = fresh[listed]
                listed, under, built = listed[keep], under[keep], left
                counts = np.bincount(under, minlength=n_shingles)
                starts = np.cumsum(counts) - counts
            if not left:
                break
            x = waiting.pop()
            others, _ = chunks.gathered(shingle[ends[x] : ends[x + 1]], starts, counts, listed)
            if len(others) * 8 > n:
                common = np.bincount(others, minlength=n)
                others = np.flatnonzero(common)
                common = common[others]
            else:
                others, common = np.unique(others, return_counts=True)
            alike = others[fresh[others] & (100 * common >= percent * (sizes[x] + sizes[others] - common))]
            fresh[alike], component[alike] = False, seed
            left -= len(alike)
            waiting += alike.tolist()
    return component


def near_duplicates(documents: DataFrame, length: int = 3, percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets are at least ``percent`` (50 or more) per cent alike, and return components.

    A set holds the distinct runs of ``length`` words of the whole text; with fewer words, all of them
    as one; a text without words, or null, has an empty set and no links.  Returns a row for each
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (doc_id is
    component_id).  Rows that share a doc_id count as one document; rows without one have no links, a
    null component_id, and are kept.  Other columns are not read.

    Steps: each task joins its documents that share a key and sends on one of them for each key, so no
    key stays large; keys then join these into clusters that no link leaves; equal sets are compared
    once; clusters too large for a task are compared in pairs of blocks.
    """
    minhashes = band_rows(percent)
    source = documents.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text")
    signed = source.mapInArrow(
        lambda batches: _signatures(length, minhashes, batches),
        "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, root bigint, keys array<bigint>",
    )
    signed = written(signed, "signatures")
    chained = signed.select("root", F.explode("keys").alias("key")).select(
        "root", F.lag("root").over(Window.partitionBy("key").orderBy("root")).alias("other")
    )
    near = chained.filter("root <> other").select(F.col("root").alias("a"), F.col("other").alias("b"))
    same_row = signed.filter("root <> doc_id").select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    clusters = connected_components(near.union(same_row))
    sets = signed.filter("n_shingles > 0").select("doc_id", "n_shingles", "digest", "digest2").join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    groups = sets.groupBy("component", "digest", "digest2").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"))
    groups = written(groups, "equal_sets")

    totals = groups.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("total")).filter("sets > 1")
    totals = totals.withColumn("blocks", F.ceil(F.col("total") / TASK_SHINGLES).cast("int"))
    tasks = max(1, (totals.agg(F.sum("total")).first()[0] or 0) // TASK_SHINGLES * 4)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = groups.join(totals, "component").select(
        F.col("node").alias("doc_id"), own.alias("own"),
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("bucket"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).filter("own <> other OR other = 0 AND own = 0 AND bucket < 0")
    dealt = dealt.select("doc_id", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        batch = table.take(pa.array(order)).combine_chunks().to_batches()
        parts = [shingles.shingle_sets(chunks.text_column(p), length) for p in chunks.sliced(iter(batch), limit=shingles.SLICE_BYTES)]
        sizes = np.concatenate([np.diff(ends) for _, ends in parts])
        found = linked(np.concatenate([s for s, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]), percent)
        moved = found != np.arange(len(found))
        return pa.table({"a": ids[order][moved], "b": ids[order][found[moved]], "whole": np.full(int(moved.sum()), table["bucket"][0].as_py() < 0)})

    # this list grows with the documents, so it is never broadcast
    texts = source.join(dealt.hint("merge"), "doc_id")
    links = written(texts.groupBy("bucket", "low", "high").applyInArrow(compare, "a bigint, b bigint, whole boolean"), "links")
    # a cluster that one task has seen whole is done: each document is linked to the smallest it reaches
    done = links.filter("whole").select(F.col("a").alias("node"), F.col("b").alias("component"))
    components = done.union(connected_components(links.filter("NOT whole").select("a", "b")))
    known = groups.join(components.withColumnRenamed("component", "found"), "node", "left").select(
        "component", "digest", "digest2", F.coalesce("found", "node").alias("component_id")
    )
    member = sets.join(known, ["component", "digest", "digest2"]).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles").join(member, "doc_id", "left")
    rows = rows.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
