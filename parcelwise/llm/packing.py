"""Pack tokenized documents into windows by multiway differencing (Karmarkar and Karp).

Every piece begins as a partition of its own: itself in one window, nothing in the others.  The two
partitions of largest imbalance are merged again and again, the full windows of one with the empty
windows of the other, until a single, nearly equal partition is left.  If its fullest window
exceeds the capacity, the pieces are dealt again into more windows.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from parcelwise.llm import bpe, chunks

CAPACITY = 4096
#: The longest piece that a document is cut into, unless it fills whole windows.
PIECE = 1024
#: Pieces of at most so many tokens are joined with their neighbours before they are dealt.
TINY = 64
#: Tokens that are dealt into windows together, about.
GROUP_TOKENS = 1 << 20
#: How word-end tokenizers cut text: contractions, letters, single digits, other signs; white space goes.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def difference(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Deal pieces into so many windows of nearly equal totals: each piece's window, and the largest total."""
    if windows == 1 or not len(lengths):
        return np.zeros(len(lengths), np.int64), int(lengths.sum())
    # a partition: totals less the smallest, falling, and for each window the tree of its pieces
    states = []
    for i, n in enumerate(lengths.tolist()):
        totals, trees = np.zeros(windows, np.int64), np.full(windows, -1)
        totals[0], trees[0] = n, i
        states.append((-n, i, totals, trees))
    heapq.heapify(states)
    joined: list[np.ndarray] = []  # trees from len(lengths) on: two trees each
    n_trees, order = len(lengths), len(lengths)
    while len(states) > 1:
        _, _, totals, trees = heapq.heappop(states)
        _, _, others, more = heapq.heappop(states)
        totals, more = totals + others[::-1], more[::-1]
        both = (trees >= 0) & (more >= 0)
        new = int(both.sum())
        joined.append(np.stack([trees[both], more[both]], axis=1))
        trees = np.where(trees >= 0, trees, more)
        trees[both] = np.arange(n_trees, n_trees + new)
        n_trees += new
        falling = np.argsort(-totals, kind="stable")
        totals, trees = totals[falling], trees[falling]
        totals -= totals[-1]
        heapq.heappush(states, (-int(totals[0]), order, totals, trees))
        order += 1
    window = np.full(n_trees, -1)
    trees = states[0][3]
    held = trees >= 0
    window[trees[held]] = np.flatnonzero(held)
    pairs = np.concatenate(joined) if joined else np.zeros((0, 2), np.int64)
    for tree in range(n_trees - 1, len(lengths) - 1, -1):
        window[pairs[tree - len(lengths)]] = window[tree]
    window = window[: len(lengths)]
    return window, int(np.bincount(window, weights=lengths, minlength=windows).max())


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Each piece's window, numbered from 0, with at most ``capacity`` in any; a piece of full length is one."""
    limit = min(TINY, capacity // 2)
    tiny = lengths <= limit
    if not tiny.any():
        return pack_parts(lengths, capacity)
    before = np.cumsum(lengths * tiny) - lengths
    # tiny pieces that begin in the same stretch of `limit` tokens stay together, so what is dealt is bounded by tokens
    _, part = np.unique(np.where(tiny, before // limit, -1 - np.arange(len(lengths))), return_inverse=True)
    return pack_parts(np.bincount(part, weights=lengths).astype(np.int64), capacity)[part]


def pack_parts(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Deal parts into as few windows as differencing can: each part's window."""
    window = np.zeros(len(lengths), np.int64)
    whole = lengths == capacity
    window[whole] = np.arange(whole.sum())
    rest = lengths[~whole]
    count = max(1, -(-int(rest.sum()) // capacity))
    while True:
        dealt, fullest = difference(rest, count)
        if fullest <= capacity:
            break
        count += 1
    window[~whole] = dealt + whole.sum()
    return window


def encode_words(vocabulary: bpe.Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode whole texts with a word-end vocabulary: all tokens, and where each text's begin and end.

    Such tokenizers compose and lower-case letters one by one and drop white space.
    """
    codes, offsets, words = chunks.distinct_parts(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
    around = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def folded(found: pa.Array) -> pa.Array:
        listed = found.to_pylist()
        if not unicodedata.is_normalized("NFC", "\n".join(listed)):
            found = pa.array([unicodedata.normalize("NFC", x) for x in listed], found.type)
        return pc.utf8_lower(pc.replace_substring(found, "İ", "i\u0307"))

    def cut(word: str) -> list[str]:
        if not around.search(word.lower()):
            return WORD.findall(word)
        parts = around.split(word)  # special strings count as they are written
        parts[::2] = folded(pa.array(parts[::2], pa.large_string())).to_pylist()
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else WORD.findall(part))]

    low = folded(words)
    low = pc.if_else(pc.match_substring_regex(low, around.pattern), words, low)
    tokens, starts, lengths = bpe.encode_chunks(vocabulary, low, cut)
    flat, at = chunks.gathered(codes, starts, lengths, tokens)
    return flat, at[offsets]


def cut_pieces(doc_tokens: np.ndarray, capacity: int = CAPACITY, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into full windows and, what is left, into pieces of nearly equal length: document, start, length."""
    full, rest = np.divmod(doc_tokens, capacity)
    parts = -(-rest // piece)
    count = full + parts
    doc = np.repeat(np.arange(len(doc_tokens)), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    behind = np.maximum(nth - full[doc], 0)
    share, extra = np.divmod(rest[doc], np.maximum(parts[doc], 1))
    start = np.minimum(nth, full[doc]) * capacity + behind * share + np.minimum(behind, extra)
    return doc, start, np.where(nth < full[doc], capacity, share + (behind < extra))


def pack_batches(
    vocabulary: bpe.Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch], task: int, group_tokens: int = GROUP_TOKENS
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack a task's documents, a group of neighbours at a time."""
    held, n_held, windows = [], 0, 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal held, n_held, windows
        pieces = pa.Table.from_batches(held)
        lengths = pieces["length"].to_numpy()
        window = pack(lengths)
        order = np.argsort(window, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate([[True], window[order][1:] != window[order][:-1]])
        offset = np.empty(len(order), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        pieces = pieces.append_column("sequence_id", pa.array((task << 32) + windows + window)).append_column("offset", pa.array(offset))
        windows += int(window.max()) + 1
        held, n_held = [], 0
        yield from pieces.combine_chunks().to_batches()

    for batch in chunks.sliced(batches, limit=chunks.SLICE_BYTES):
        flat, ends = encode_words(vocabulary, chunks.text_column(batch))
        ends = ends + np.arange(len(ends))
        ids = np.full(ends[-1], end_id, dtype="<u4")
        inner = np.ones(len(ids), bool)
        inner[ends[1:] - 1] = False
        ids[inner] = flat
        doc, start, length = cut_pieces(np.diff(ends))
        cuts = np.append(ends[doc] + start, len(ids))
        rows = pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), chunks.binary_rows(ids, cuts).cast(pa.binary()), pa.array(np.diff(ends)[doc])],
            ["doc_id", "start", "length", "ids", "doc_tokens"],
        )
        total, begin = np.cumsum(length), 0
        while begin < rows.num_rows:
            room = group_tokens - n_held + (total[begin - 1] if begin else 0)
            stop = max(begin + 1, int(np.searchsorted(total, room, side="right")))
            held.append(rows.slice(begin, stop - begin))
            n_held += int(length[begin:stop].sum())
            begin = stop
            if begin < rows.num_rows:
                yield from flush()
    if held:
        yield from flush()


def pack_documents(documents: DataFrame, description: str, end_id: int) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    A document is its tokens under the word-end tokenizer file whose content is ``description``,
    then ``end_id``; a null text is ``end_id`` alone, and repeated rows are packed once each.  Long
    documents fill whole sequences; what is left of them is cut into pieces of at most 1024 tokens.
    Each task packs what it reads, so nothing is shuffled.  Returns a row for each piece: doc_id,
    start (the document's tokens before it), length, ids (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id, and offset in that sequence.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_batches(bpe.vocabulary_of(description), end_id, batches, TaskContext.get().partitionId())

    return documents.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
