"""A trie of the turns that conversations share from their start, with totals for every subtree.

Conversations are dealt to shards in order.  Each shard enumerates its distinct prefix digests, which gives
every one a slot without gaps, scatters counts into flat arrays, and adds them up through the slots of
parents, deepest nodes first.  Totals of shards add up, as each node is counted as distinct in one shard only.

A conversation may be longer than a shard.  Its parts then form paths of their own: small tables, with at
most two rows a shard, carry depths and digests onward and totals back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm import chunks
from parcelwise.llm.expressions import spread_join
from parcelwise.llm.store import written

#: Turns in one shard, about.
SHARD_TURNS = 50_000


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each conversation within a sorted partition."""
    last, done = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        start = np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))
        place = np.arange(len(ids)) - start
        if ids[0] == last:
            place[start == 0] += done
        last, done = ids[-1], int(place[-1]) + 1
        yield batch.append_column("place", pa.array(place))


def in_order(turns: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``conv_id`` (bigint, not null) by ``order``, from 0 on, in a new column ``place``.

    Rows are sorted across the cluster, so one conversation may run over many partitions.  Also adds
    ``part`` (the partition), ``split`` (whether the conversation has other parts) and ``goes_on``
    (whether a later one follows).
    """
    n_parts = max(1, -(-turns.count() // SHARD_TURNS))
    keys = ["conv_id", *order, "_row"]
    # the number of a row only parts equal rows, so that any number of them can be spread
    dealt = turns.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema), "part int", "place bigint"])
    placed = written(dealt.drop("_row").withColumn("part", F.spark_partition_id()).mapInArrow(_placed, schema), "turns_in_order")
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    pieces = pieces.select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"),
        (F.max("part").over(whole) > F.col("part")).alias("goes_on"), (F.count("*").over(whole) > 1).alias("split"),
    ).filter("split")
    # a partition shares its first and its last conversation with others at most
    joined = placed.join(F.broadcast(pieces), ["conv_id", "part"], "left")
    return joined.withColumns({
        "place": F.col("place") + F.coalesce("_before", F.lit(0)), "split": F.coalesce("split", F.lit(False)), "goes_on": F.coalesce("goes_on", F.lit(False)),
    }).drop("_before")


def _slots(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give equal rows of ``columns`` the same slot, from 0 without gaps; also the first place of each."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for column in columns:
        ranked = column[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    new[:1] = True
    slot = np.empty(len(order), np.int64)
    slot[order] = np.cumsum(new) - 1
    return slot, order[new]


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """A column of 16-byte digests as two columns of numbers."""
    data = b"".join(chunk.cast(pa.binary(16)).buffers()[1][16 * chunk.offset : 16 * (chunk.offset + len(chunk))] for chunk in column.chunks)
    return np.frombuffer(data, np.uint64).reshape(-1, 2).T


def _binary(digest: np.ndarray) -> pa.Array:
    return chunks.binary_rows(np.ascontiguousarray(digest.T).ravel(), 2 * np.arange(digest.shape[1] + 1)).cast(pa.binary())


def _nodes(table: pa.Table) -> pa.Table:
    """The distinct prefixes of one shard; those of a conversation with other parts stay apart."""
    table = table.take(pa.array(np.lexsort((table["place"].to_numpy(), table["conv_id"].to_numpy()))))
    conv, split, goes_on = (table[c].to_numpy() for c in ("conv_id", "split", "goes_on"))
    first = np.concatenate([[True], conv[1:] != conv[:-1]])
    start = np.maximum.accumulate(np.where(first, np.arange(len(conv)), 0))
    step = np.stack([table[c].to_numpy().view(np.uint64) for c in ("step", "step2")])
    before = np.stack([table[c].to_numpy().view(np.uint64) for c in ("before", "before2")])
    running = np.bitwise_xor.accumulate(step, axis=1)
    digest = running ^ running[:, start] ^ step[:, start] ^ before
    slot, at = _slots(*digest, np.where(split, conv, 0), split)
    ends = np.flatnonzero(np.append(first[1:], True) & ~goes_on)
    ends = ends[np.argsort(slot[ends], kind="stable")]
    listed = np.concatenate([[0], np.cumsum(np.bincount(slot[ends], minlength=len(at)))])
    return pa.table({
        "part": table["part"].take(pa.array(at)), "split": split[at], "conv_id": conv[at], "depth": table["place"].take(pa.array(at)),
        "node": _binary(digest[:, at]), "parent": _binary((digest ^ step)[:, at]), "n_convs": np.bincount(slot),
        "chars": table["chars"].take(pa.array(at)), "ended": pa.ListArray.from_arrays(pa.array(listed, pa.int32()), pa.array(conv[ends])),
    })


def _summed(table: pa.Table) -> pa.Table:
    """Add up ``saved`` and ``leaves`` over the subtree of every node of one shard."""
    node, parent = _digests(table["node"]), _digests(table["parent"])
    split, depth = table["split"].to_numpy(), table["depth"].to_numpy()
    path = np.where(split, table["conv_id"].to_numpy(), 0)
    slot, _ = _slots(*np.concatenate([node, parent], axis=1), np.tile(path, 2), np.tile(split, 2))
    own = np.full(len(slot), -1)
    own[slot[: len(depth)]] = np.arange(len(depth))
    above = own[slot[len(depth) :]]
    totals = np.stack([table[c].to_numpy() for c in ("saved", "leaves")])
    later = np.stack([table[c].to_numpy() for c in ("later_saved", "later_leaves")])
    paths = np.flatnonzero(split)
    paths = paths[np.argsort(-depth[paths], kind="stable")]
    deepest = paths[np.unique(path[paths], return_index=True)[1]]
    totals[:, deepest] += later[:, deepest]
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, cuts):
        level = level[above[level] >= 0]
        for total in totals:
            np.add.at(total, above[level], total[level])
    return pa.table({"node": table["node"], "saved": totals[0], "leaves": totals[1]})


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's conversation ids, which come in order."""
    node, digest = None, None
    for batch in batches:
        keys, ids = batch.column("node"), batch.column("conv_id").to_numpy()
        listed = keys.to_pylist()
        cuts = [0, *(i for i in range(1, len(listed)) if listed[i] != listed[i - 1]), len(listed)]
        nodes, found = [], []
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            text = ",".join(map(str, ids[start:stop].tolist()))
            if listed[start] == node:
                digest.update(b"," + text.encode())
                continue
            if digest:
                nodes.append(node)
                found.append(digest.hexdigest())
            node, digest = listed[start], hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(found, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _carried(rows: DataFrame, totals: dict[str, tuple], later: bool) -> DataFrame:
    """For conversations with several parts, totals over the earlier (or the ``later``) ones, added to their rows."""
    parts = Window.partitionBy("conv_id").orderBy("part")
    parts = parts.rowsBetween(1, Window.unboundedFollowing) if later else parts.rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.filter("split").groupBy("conv_id", "part").agg(*[how(column).alias(name) for name, (how, column) in totals.items()])
    known = pieces.select("conv_id", "part", F.lit(True).alias("split"), *[how(name).over(parts).alias(name) for name, (how, _) in totals.items()])
    joined = rows.join(F.broadcast(known), ["conv_id", "part", "split"], "left")  # at most two rows a part
    return joined.withColumns({name: F.coalesce(name, F.lit(0)).cast("bigint") for name in totals})


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The trie of all turn sequences with which conversations start, from the root without a turn on.

    ``conversations`` has a row for each turn: conv_id, turn (any type that sorts, null first), role and
    text; a null role or text counts as empty, rows without a conv_id are left out, other columns are not
    read.  Turns of one conversation with the same number, repeated rows included, all count, in an order
    that depends on their content alone.  Conversations in ``members`` (conv_id) count even without turns.
    An empty table gives an empty result.

    Returns a row for each node: conv_id (the smallest that passes), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens of its subtree (code points that a shared prefix spares, summed
    over its nodes), and ends_sha256, the digest of the ids of conversations that end here, in order and
    joined by commas.  That digest reads one node's ids as a stream in one task, without holding them.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")
    ])
    ids = turns.select("conv_id")
    if members is not None:
        ids = ids.union(members.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
    zero = F.lit(0).cast("bigint")
    starts = ids.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *[
        zero.alias(c) for c in ("content", "content2", "chars")
    ])
    hashed = turns.select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64("role", "text").alias("content"),
        F.xxhash64(F.lit(1), "text", "role").alias("content2"), F.char_length("text").cast("bigint").alias("chars"),
    )
    rows = in_order(starts.union(hashed), ["kind", "turn", "content", "content2"]).drop("kind", "turn")
    rows = rows.withColumns({"step": F.xxhash64("place", "content"), "step2": F.xxhash64("content2", "place")}).drop("content", "content2")
    rows = _carried(rows, {"before": (F.bit_xor, "step"), "before2": (F.bit_xor, "step2")}, later=False)
    shards = written(rows.groupBy("part").applyInArrow(
        _nodes, "part int, split boolean, conv_id bigint, depth bigint, node binary, parent binary, n_convs bigint, chars bigint, ended array<bigint>"
    ), "shard_nodes")

    nodes = shards.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("n_convs").alias("n_convs")
    )
    nodes = written(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    counted = spread_join(shards.drop("ended"), nodes.select("node", F.col("conv_id").alias("owner"), "n_children"), "node")
    distinct = (F.col("conv_id") == F.col("owner")).cast("bigint")  # only one shard has the owner's node
    counted = written(counted.select(
        "part", "split", "conv_id", "depth", "node", "parent", ((F.col("n_convs") - distinct) * F.col("chars")).alias("saved"),
        F.when(F.col("n_children") == 0, distinct).otherwise(0).alias("leaves"),
    ), "counted_nodes")
    counted = _carried(counted, {"later_saved": (F.sum, "saved"), "later_leaves": (F.sum, "leaves")}, later=True)
    totals = counted.groupBy("part").applyInArrow(_summed, "node binary, saved bigint, leaves bigint")
    totals = totals.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    ended = shards.select("node", F.explode("ended").alias("conv_id")).repartition("node").sortWithinPartitions("node", "conv_id")
    ended = ended.mapInArrow(_ended, "node binary, ends_sha256 string")
    found = nodes.join(totals, "node").join(ended, "node", "left")
    found = spread_join(found, nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
