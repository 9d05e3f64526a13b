"""Delete passages that later documents repeat from earlier ones.

Documents are aligned in pairs.  Every common passage of enough words is made of its shortest runs of
neighbouring lines that have enough words, and such runs are rare.  So each run leads to the first
document that holds it, whatever other documents hold its single lines, and the work grows with the
number of lines, however many documents share a passage.  The runs that two documents share anchor their
alignment, as in a patience diff; what is aligned goes from the later one.  A passage that stands
elsewhere in the later document crosses the others, so it gets an alignment of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.expressions import bound, spread_join
from parcelwise.llm.shingles import mixed
from parcelwise.llm.store import written

#: Words that a common passage must have to be deleted; shorter ones, such as headings, may repeat.
MIN_WORDS = 10
#: Lines that are worked on at once, about; a document with more is worked on alone.
_SLICE_LINES = 1 << 20


def shortest_runs(words: np.ndarray, owner: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the shortest runs of at least ``min_words`` words from each line on, and up to each line.

    Every line has a word, and a run stays within one ``owner``.  The runs inside any longer run cover it.
    """
    ends = np.cumsum(words)
    begins = ends - words
    lines = np.arange(len(words))
    first = np.concatenate([lines, np.searchsorted(begins, ends - min_words, side="right") - 1])
    last = np.concatenate([np.searchsorted(ends, begins + min_words), lines])
    inside = (first >= 0) & (last < len(words))
    first, last = first[inside], last[inside]
    same = owner[first] == owner[last]
    both = np.unique(first[same] * len(words) + last[same])
    return both // max(1, len(words)), both % max(1, len(words))


def _runs(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.concatenate([[0], np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False))])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _SLICE_LINES, side="right")) - 1)
            part = batch.slice(start, stop - start)
            words = part.column("words").flatten().to_numpy().astype(np.int64)
            lengths = np.diff(ends[start : stop + 1])
            owner = np.repeat(np.arange(len(lengths)), lengths)
            line = np.arange(len(words)) - np.repeat(ends[start:stop] - ends[start], lengths)
            full = words > 0  # blank lines part no passage
            hashes = part.column("hashes").flatten().to_numpy().view(np.uint64)[full]
            owner, line = owner[full], line[full]
            first, last = shortest_runs(words[full], owner, min_words)
            run = np.zeros(len(first), np.uint64)
            more = np.arange(len(first))
            step = 0
            while len(more):
                run[more] = mixed(run[more] + hashes[first[more] + step])
                step += 1
                more = more[first[more] + step <= last[more]]
            rows = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("text_hash").take(rows), pa.array(run.view(np.int64)),
                 pa.array(line[first].astype(np.int32)), pa.array(line[last].astype(np.int32))],
                ["doc_id", "text_hash", "run", "first_line", "last_line"],
            )
            start = stop


def alignments(places: list[int]) -> list[int]:
    """Deal anchors to as few alignments as possible, each with rising ``places`` in the earlier document.

    The anchors come in the order of the later document.  Each goes where the last place is the
    nearest below its own, as in patience sorting; returns the number of each one's alignment.
    """
    tops: list[int] = []  # the negative last place of each alignment, which rises from one to the next
    dealt = []
    for place in places:
        chosen = bisect_right(tops, -place)
        tops[chosen : chosen + 1] = [-place]
        dealt.append(chosen)
    return dealt


_BLOCK = "struct<source:bigint,first_line:int,last_line:int,source_first:int,source_last:int>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each document's anchors with each of their sources, and join neighbouring ones into blocks."""
    for batch in batches:
        anchors = batch.column("anchors")
        fields = anchors.flatten().flatten()
        source, first, last, source_first, source_last = (f.to_numpy().astype(np.int64) for f in fields)
        row = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy())
        order = np.lexsort((-last, source_first, first, source, row))
        # of runs that begin at the same lines, the longest holds the others
        keys = np.stack([row, source, first, source_first])[:, order]
        order = order[np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])[: len(order)]]
        row, source, first, last, source_first, source_last = (x[order] for x in (row, source, first, last, source_first, source_last))
        pair = np.cumsum(np.concatenate([[0], (np.diff(row) != 0) | (np.diff(source) != 0)]))[: len(row)]
        alignment = np.zeros(len(row), np.int64)
        crossing = np.unique(pair[1:][(np.diff(pair) == 0) & (np.diff(source_first) <= 0)])
        for begin, end in zip(np.searchsorted(pair, crossing), np.searchsorted(pair, crossing, side="right")):
            alignment[begin:end] = alignments(source_first[begin:end].tolist())
        order = np.lexsort((first, alignment, pair))
        row, source, first, last, source_first, source_last, pair, alignment = (
            x[order] for x in (row, source, first, last, source_first, source_last, pair, alignment)
        )
        # within an alignment the shortest runs end in the order in which they begin
        apart = (np.diff(pair) != 0) | (np.diff(alignment) != 0) | (first[1:] > last[:-1] + 1) | (np.diff(first - source_first) != 0)
        begins = np.flatnonzero(np.concatenate([[True], apart])[: len(row)])
        last, source_last = (np.maximum.reduceat(x, begins) if len(begins) else x for x in (last, source_last))
        lines = [pa.array(x.astype(np.int32)) for x in (first[begins], last, source_first[begins], source_last)]
        values = pa.StructArray.from_arrays([pa.array(source[begins]), *lines], ["source", "first_line", "last_line", "source_first", "source_last"])
        ends = np.searchsorted(row[begins], np.arange(len(anchors) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "text_hash", "blocks"]
        )


def _lines(text: Column) -> Column:
    """The hash and the number of words of each line, as two arrays."""
    def counted(lines: Column) -> Column:
        words = F.transform(lines, lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, r"\s+"))))
        return F.struct(F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"), words.alias("words"))

    return bound(F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))), counted)


def repeated_blocks(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Which lines of each document stand in one of lower doc_id, and where: doc_id, text_hash, blocks.

    Each block is a stretch of aligned lines, counted from 0: source (the earlier document), first_line and
    last_line, and source_first and source_last, its place there.  Documents without any have no row.
    See :func:`drop_repeated_lines` for what counts.
    """
    named = documents.filter("text IS NOT NULL AND doc_id IS NOT NULL")
    lines = named.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
    runs = lines.select("doc_id", "text_hash", "lines.*").mapInArrow(
        lambda batches: _runs(min_words, batches), "doc_id bigint, text_hash bigint, run bigint, first_line int, last_line int"
    )
    runs = written(runs, "line_runs")
    place = F.struct(F.col("doc_id").alias("source"), F.col("first_line").alias("source_first"), F.col("last_line").alias("source_last"))
    held = runs.groupBy("run").agg(F.min(place).alias("held"), F.max("doc_id").alias("last")).filter("held.source < last").drop("last")
    anchor = F.struct("held.source", "first_line", "last_line", "held.source_first", "held.source_last")
    anchors = spread_join(runs, held, "run").filter("doc_id > held.source").groupBy("doc_id", "text_hash").agg(F.collect_set(anchor).alias("anchors"))
    return anchors.mapInArrow(_blocks, f"doc_id bigint, text_hash bigint, blocks array<{_BLOCK}>")


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete, from each document, passages that a document of lower doc_id has as well.

    A passage is a run of neighbouring lines with at least ``min_words`` words.  Lines are compared
    without white space at their ends; blank lines do not count, and those within a deleted passage
    go with it.  All columns and rows of ``documents`` stay, with a new ``text``, and two are added:
    lines_dropped and words_dropped.  Null texts, and rows without a doc_id, stay as they are; rows
    that share a doc_id count as one document, so they delete nothing from each other.
    """
    stretches = F.transform("blocks", lambda b: F.sequence(b["first_line"], b["last_line"]))
    gone = repeated_blocks(documents, min_words).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.array_sort(F.array_distinct(F.flatten(stretches))).alias("_gone")
    )

    # this list grows with the documents, so it is never broadcast
    rows = documents.join(gone.hint("merge"), (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")

    def parted(split: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
        lost = F.array_join(F.transform("_gone", lambda i: F.get(split, i)), " ")
        return F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n").alias("text"), F.size(F.split(F.btrim(lost), r"\s+")).alias("words")
        )

    rows = rows.withColumn("_parted", F.when(F.col("_gone").isNotNull(), bound(F.split("text", "\n"), parted)))
    return rows.withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.col("_parted.text")),
        "lines_dropped": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")),
        "words_dropped": F.when(F.col("_gone").isNull(), 0).otherwise(F.col("_parted.words")),
    }).drop("_doc", "_hash", "_gone", "_parted")
