"""Near-duplicate embeddings by products of int8 tiles with proven error bounds.

A unit vector is stored as int8 steps; the length of what rounding took off bounds how far any cosine
can be from the product of the steps.  Only these codes are sent to be compared, an eighth of the
vectors.  Vectors of pairs that the bound leaves open follow in full and are compared in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.components import connected_components
from parcelwise.llm.store import written

THRESHOLD = 0.95
#: Multiplications with which a task compares two blocks, at most; this sets how many vectors a block holds.
TASK_PRODUCTS = 1 << 38
#: A table is cut into smaller blocks than that, down to so many vectors, while there are fewer tasks than cores.
LEAST_BLOCK = 4096
#: Partitions for the pairs of blocks, at most; beyond it, some take several pairs, one after another.
MOST_PARTITIONS = 50_000
#: Rows and columns of a tile within a pair of blocks.
TILE = 1024
#: So many products of two int8 numbers sum exactly in single precision.
EXACT = 1 << 24 >> 14
#: Numbers that are turned into codes at once, about.
_SLICE_NUMBERS = 1 << 20


class Codes(NamedTuple):
    """Unit vectors as int8 steps, the size of a step for each, and a bound on the length that rounding took off."""

    steps: np.ndarray
    size: np.ndarray
    lost: np.ndarray

    def rows(self, chosen: slice | np.ndarray) -> Codes:
        return Codes(*(column[chosen] for column in self))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, whatever their magnitude; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None]


def quantised(unit: np.ndarray) -> Codes:
    size = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / size[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - steps * size[:, None], axis=1)
    return Codes(steps, size, lost * (1 + 1e-9) + 1e-12)


def tile_pairs(x: Codes, y: Codes, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine may be ``threshold`` or more, and which of them are sure to be."""
    product = np.zeros((len(x.size), len(y.size)), np.float32 if x.steps.shape[1] <= EXACT else np.float64)
    for at in range(0, x.steps.shape[1], EXACT):
        product += x.steps[:, at : at + EXACT].astype(np.float32) @ y.steps[:, at : at + EXACT].astype(np.float32).T
    # |x.y - x'y'| <= |x'| ey + ex |y'| + ex ey with |x'| <= 1 + ex; one bound for a tile leaves few pairs more
    ex, ey = x.lost.max(), y.lost.max()
    slack = (1 + ex) * ey + ex * (1 + ey) + ex * ey + 1e-6
    least = ((threshold - slack) / x.size)[:, None] / y.size.max() if threshold > slack else np.full((len(x.size), 1), -np.inf)
    i, j = np.nonzero(product >= least.astype(np.float32) * np.float32(1 - 1e-6))
    about, ex, ey = product[i, j] * x.size[i] * y.size[j], x.lost[i], y.lost[j]
    bound = (1 + ex) * ey + ex * (1 + ey) + ex * ey + 1e-6
    possible = about + bound >= threshold
    return i[possible], j[possible], (about - bound >= threshold)[possible]


def block_links(
    codes: Codes, copies: np.ndarray, parting: int, same: bool, threshold: float, unit: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the rows before ``parting`` and those after it, or among all rows if ``same``.

    Without ``unit``, pairs that the codes prove alike count; with it, these full vectors decide on the
    pairs that the codes leave open, and only those count.  Returns, for each row, its links weighted by
    ``copies``, the smallest row that links join it to, and whether any of its pairs is left open.
    """
    total = len(copies)
    links, group, undecided = np.zeros(total, np.int64), np.arange(total), np.zeros(total, bool)

    def root(v: np.ndarray) -> np.ndarray:
        while (group[v] != v).any():
            v = group[v]
        return v

    for a in range(0, total if same else parting, TILE):
        for b in range(a if same else parting, total, TILE):
            left = slice(a, a + TILE if same else min(a + TILE, parting))
            i, j, sure = tile_pairs(codes.rows(left), codes.rows(slice(b, b + TILE)), threshold)
            i, j = i + a, j + b
            if same:
                i, j, sure = i[i < j], j[i < j], sure[i < j]
            if unit is None:
                undecided[i[~sure]] = undecided[j[~sure]] = True
                i, j = i[sure], j[sure]
            else:
                i, j = i[~sure], j[~sure]
                parts = np.array_split(np.arange(len(i)), max(1, len(i) >> 14))
                close = np.concatenate([np.einsum("ij,ij->i", unit[i[p]], unit[j[p]]) >= threshold for p in parts])
                i, j = i[close], j[close]
            for at, other in ((i, j), (j, i)):
                links += np.bincount(at, weights=copies[other], minlength=total).astype(np.int64)
            p, q = root(i), root(j)
            while (apart := p != q).any():
                p, q = np.minimum(p[apart], q[apart]), np.maximum(p[apart], q[apart])
                np.minimum.at(group, q, p)
                p, q = root(p), root(q)
    return links, root(group), undecided


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the codes of each vector, which may differ in length."""
    for batch in batches:
        width = max(batch.column("size").to_pylist(), default=1)
        rows_at_once = max(1, _SLICE_NUMBERS // width)
        for start in range(0, batch.num_rows, rows_at_once):
            part = batch.slice(start, rows_at_once)
            sizes, numbers = part.column("size").to_numpy(), part.column("vector").flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            steps, size, lost = np.zeros(len(numbers), np.int8), np.zeros(len(sizes)), np.zeros(len(sizes))
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                places = ends[rows][:, None] + np.arange(n)
                steps[places], size[rows], lost[rows] = quantised(unit_vectors(numbers[places]))
            steps = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(steps)])
            yield pa.RecordBatch.from_arrays([*part.columns, steps, pa.array(size), pa.array(lost)], [*part.schema.names, "steps", "step_size", "lost"])


def n_blocks(vectors: int, size: int, cores: int) -> int:
    """Blocks for so many vectors of ``size`` numbers: as few as tasks can bear, but enough to keep all cores busy."""
    fewest = -(-vectors // math.isqrt(TASK_PRODUCTS // max(1, size)))
    return max(1, fewest, min(-(-vectors // LEAST_BLOCK), math.isqrt(2 * cores) + 1))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, blocks: int | None = None) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and return every vector's component.

    Equal vectors are compared once and counted as often as they occur.  Vectors that are null, zero, or
    hold null or non-finite numbers, have no links, nor have vectors of different lengths with each
    other.  An empty table gives an empty result; other columns are not read.  Returns vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id reachable) and kept (vec_id is
    component_id).

    Every pair is compared, in pairs of ``blocks`` (see :func:`n_blocks`), so the work grows with the
    square of the distinct vectors.  The codes of a vector are sent once for each block: with 64 numbers,
    once for every 65,000 distinct vectors.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    usable = F.coalesce(F.size("embedding") > 0, F.lit(False)) & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, numbers).alias("vector"))
    distinct = rows.filter("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct = distinct.withColumn("size", F.size("vector")).mapInArrow(
        _coded, "vector array<double>, node bigint, copies bigint, size int, steps binary, step_size double, lost double"
    )
    distinct = written(distinct, "vectors")
    if blocks is None:
        found = distinct.agg(F.count("*").alias("n"), F.max("size").alias("size")).first()
        blocks = n_blocks(found["n"], found["size"] or 1, vectors.sparkSession.sparkContext.defaultParallelism)
    own = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    codes = ["node", "copies", "size", "steps", "step_size", "lost"]
    dealt = distinct.select(*codes, own.alias("own"), other).select(
        *codes, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        low, high, size = (table[c][0].as_py() for c in ("low", "high", "size"))
        order = np.argsort(table["own"].to_numpy(), kind="stable")
        node, own, copies, step_size, lost = (table[c].to_numpy()[order] for c in ("node", "own", "copies", "step_size", "lost"))
        steps = np.frombuffer(b"".join(table["steps"].to_pylist()), np.int8).reshape(-1, size)[order]
        unit = None
        if "vector" in table.column_names:
            unit = unit_vectors(table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size))[order]
        parting = int(np.searchsorted(own, low, side="right"))
        links, group, undecided = block_links(Codes(steps, step_size, lost), copies, parting, low == high, threshold, unit)
        told = (links > 0) | undecided
        n = int(told.sum())
        return pa.table({
            "node": node[told], "linked": links[told], "partner": node[group[told]], "undecided": undecided[told],
            "own": own[told], "low": np.full(n, low, np.int32), "high": np.full(n, high, np.int32),
        })

    result = "node bigint, linked bigint, partner bigint, undecided boolean, own int, low int, high int"
    partitions = min(blocks * (blocks + 1), MOST_PARTITIONS)  # two for each pair, so that few pairs share one
    pairs = dealt.repartition(partitions, "low", "high")
    sure = written(pairs.groupBy("low", "high", "size").applyInArrow(compare, result), "sure_links")
    again = sure.filter("undecided").select("node", "own", "low", "high").join(distinct, "node")
    close = written(again.groupBy("low", "high", "size").applyInArrow(compare, result), "close_links")
    found = sure.union(close).filter("linked > 0")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    totals = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    nodes = distinct.select("vector", "node", "copies").join(totals, "node", "left").join(components, "node", "left")
    known = nodes.select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.col("component_id").isNull()).alias("kept"),
    )
