"""Ranked lexical search: the best documents for each of many queries, over all documents.

Within a task, a query's documents are parted by the set of its terms that they hold: bitmaps of the
documents under each term split a group into those with and those without the next term.  Groups are taken
up by the highest score that they could still reach, until the best documents found so far beat it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm import chunks, shingles
from parcelwise.llm.store import written

#: Query text that is searched for at once, in bytes; more is searched for in turn.
QUERY_BYTES = 4 << 20
#: Documents whose bitmaps are held at once.
BLOCK = 1 << 15
#: A group of at most this many documents is scored rather than parted further.
FEW = 16
#: Bytes that part terms: ASCII signs and control characters; letters, digits and all other characters do not.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class Queries:
    """Terms of a block of queries: the distinct ones by hash, and each query's terms with their repeats."""

    def __init__(self, texts: list[str | None]):
        hashes, ends = shingles.word_hashes(pa.array([t or "" for t in texts], pa.large_string()), BETWEEN)
        self.terms, codes = np.unique(hashes, return_inverse=True)
        self.asked = [np.unique(codes[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]


def _postings(terms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and the query terms it holds with their occurrences."""
    for batch in chunks.sliced(batches, limit=shingles.SLICE_BYTES):
        words, ends = shingles.word_hashes(chunks.text_column(batch), BETWEEN)
        at = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
        known = np.flatnonzero(terms[at] == words) if len(terms) else np.zeros(0, np.int64)
        owner = np.searchsorted(ends, known, side="right") - 1
        held, counts = np.unique(owner * len(terms) + at[known], return_counts=True)
        listed = pa.array(np.searchsorted(held, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(ends)),
            pa.ListArray.from_arrays(listed, pa.array((held % max(1, len(terms))).astype(np.int32))), pa.ListArray.from_arrays(listed, pa.array(counts)),
        ], ["doc_id", "n", "terms", "counts"])


class Block:
    """Postings of some documents by document and, as bitmaps, by term."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_words: int):
        self.ids = batch.column("doc_id").to_numpy()
        terms, counts = batch.column("terms"), batch.column("counts")
        self.ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
        self.terms = terms.flatten().to_numpy()
        tf = counts.flatten().to_numpy()
        length = 25 + 75 * batch.column("n").to_numpy() * n_docs // n_words
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        self.factor = 1_000_000_000 * tf // (1000 * tf + 8 * length[owner])
        order = np.argsort(self.terms, kind="stable")
        self.under, self.owner = self.terms[order], owner[order]
        self.most = np.zeros(int(self.terms.max(initial=-1)) + 1, np.int64)
        np.maximum.at(self.most, self.terms, self.factor)
        self.bits: dict[int, np.ndarray] = {}

    def bitmap(self, term: int) -> np.ndarray:
        """Which documents hold a term."""
        if term not in self.bits:
            held = np.zeros(len(self.ids), bool)
            held[self.owner[slice(*np.searchsorted(self.under, [term, term + 1]))]] = True
            self.bits[term] = np.packbits(held)
        return self.bits[term]

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of documents under the weight of every term, 0 for those not asked for; each holds a term."""
        starts, lengths = self.ends[docs], np.diff(self.ends)[docs]
        first = np.cumsum(lengths) - lengths
        places = np.repeat(starts - first, lengths) + np.arange(int(lengths.sum()))
        return np.add.reduceat(weights[self.terms[places]] * self.factor[places], first)


def best_of(block: Block, terms: np.ndarray, worth: np.ndarray, weights: np.ndarray, k: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``k`` best of ``found`` and a block's documents as (score, -doc_id), lowest first.

    ``worth`` is what one unit of each term's factor adds to a score.
    """
    there = terms < len(block.most)
    terms, worth = terms[there], worth[there]
    most = worth * block.most[terms]
    order = np.argsort(-most, kind="stable")
    order = order[most[order] > 0]
    terms, most = terms[order].tolist(), most[order].tolist()
    after = [*np.cumsum(most[::-1])[::-1].tolist(), 0]
    everyone = np.packbits(np.ones(len(block.ids), bool))
    # highest possible score, its share from terms already decided, number of these, documents
    groups = [(-after[0], 0, 0, 0, everyone)]
    number = 0
    while groups:
        reach, _, sure, decided, docs = heapq.heappop(groups)
        if not reach or len(found) == k and -reach < found[0][0]:
            break
        size = int(np.bitwise_count(docs).sum())
        if decided == len(terms) or size <= FEW:
            listed = np.flatnonzero(np.unpackbits(docs, count=len(block.ids)))
            listed = listed[block.ends[listed + 1] > block.ends[listed]]
            if not len(listed):
                continue
            scores = block.scores(listed, weights)
            keep = scores >= (found[0][0] if len(found) == k else 1)
            found = heapq.nlargest(k, [*found, *zip(scores[keep].tolist(), (-block.ids[listed[keep]]).tolist())])[::-1]
            continue
        held = docs & block.bitmap(terms[decided])
        for part, gain in ((held, most[decided]), (docs ^ held, 0)):
            if part.any():
                number += 1
                heapq.heappush(groups, (-(sure + gain + after[decided + 1]), number, sure + gain, decided + 1, part))
    return found


def _searched(queries: Queries, weights: np.ndarray, n_docs: int, n_words: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best: list[list[tuple[int, int]]] = [[] for _ in queries.asked]
    own = np.zeros(len(weights), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = Block(batch.slice(start, BLOCK), n_docs, n_words)
            for i, (terms, times) in enumerate(queries.asked):
                own[terms] = weights[terms] * times
                best[i] = best_of(block, terms, own[terms], own, k, best[i])
                own[terms] = 0
    rows = [(i, -doc, score) for i, found in enumerate(best) for score, doc in found]
    yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["query", "doc_id", "score"])


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z lower-cased.  A document's
    score adds, for each term of the item, repeats included, the term's weight (rarer terms weigh more)
    times a factor that grows ever more slowly with its occurrences and falls with the text's length, in
    whole numbers.  Only scores above 0 count; equal ones rank by doc_id.  Weights and lengths are taken
    from all documents.

    Null texts have no terms.  Rows without a doc_id are left out; repeated rows count as documents of their
    own, and each row of ``items`` is searched for by itself.  Other columns are not read.  Items are read
    into Spark's driver in blocks of about ``QUERY_BYTES``, with one pass over the documents for each.
    """
    source = documents.filter("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS BIGINT) doc_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    n_blocks = max(1, -(-size // QUERY_BYTES))
    found = None
    for i in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).select("item_id", "text")
        part = _search_block(source, own, k)
        found = part if found is None else found.union(part)
    return found


def _search_block(source: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = source.sparkSession
    rows = items.collect()
    queries = Queries([r["text"] for r in rows])
    terms = queries.terms
    postings = written(
        source.mapInArrow(lambda batches: _postings(terms, batches), "doc_id bigint, n bigint, terms array<int>, counts array<bigint>").filter("n > 0"),
        "postings",
    )
    n_docs, n_words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' own terms
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    best = postings.filter("size(terms) > 0").mapInArrow(
        lambda batches: _searched(queries, weights, n_docs, n_words, k, batches), "query bigint, doc_id bigint, score bigint"
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = best.withColumn("rank", place).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
