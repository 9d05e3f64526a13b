"""Byte-level BPE encoding and decoding through an index of pair occurrences.

The distinct pre-tokens of many documents lie in one array of symbols.  Each pair that a merge rule
names is mapped to all its places there; the rules that occur are applied in ascending rank, each at
all its places at once, and only the pairs beside a merged one move to other lists.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from parcelwise.llm import chunks

#: How byte-level tokenizers cut text: contractions, letters, digits, other signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Signs that are a pre-token of their own behind a word.
_SIGNS = (".", ",", ";", ":", "!", "?")
_NONE = np.int64(1 << 40)
#: Text, or tokens, that are encoded or decoded at once, in bytes; a longer document is worked on alone.
SLICE_BYTES = 2 << 20


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Merge rules, token bytes and special tokens of a tokenizer file with a BPE model."""

    def __init__(self, description: str):
        told = json.loads(description)
        model = told["model"]
        ids, suffix, letters = model["vocab"], model.get("end_of_word_suffix") or "", byte_letters()
        self.size = max([*ids.values(), *[t["id"] for t in told["added_tokens"]]]) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right = (np.array([ids[p[i]] for p in pairs], dtype=np.int64) for i in (0, 1))
        self.made = np.array([ids[a.removesuffix(suffix) + b if suffix else a + b] for a, b in pairs], dtype=np.int64)
        self.left, self.right = left, right
        rank = np.full(self.size, -1)
        rank[self.made] = np.arange(len(pairs))
        if (np.maximum(rank[left], rank[right]) >= np.arange(len(pairs))).any() or len(np.unique(self.made)) < len(pairs):
            raise ValueError("a merge rule uses a token that only a later rule makes")
        codes = left * self.size + right
        self.rank_of = np.argsort(codes)
        self.codes = codes[self.rank_of]
        self.first = np.array([ids.get(c, -1) for c in letters], dtype=np.int64)
        self.last = np.array([ids.get(c + suffix, -1) for c in letters], dtype=np.int64)
        pair = np.arange(1 << 16)
        self.start_ranks = {end: self.ranks(self.first[pair >> 8], (self.last if end else self.first)[pair & 255]) for end in (False, True)}
        byte = {c: b for b, c in enumerate(letters)}
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(byte[c] for c in token.removesuffix(suffix) if c in byte)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        for token, i in self.special.items():
            self.bytes[i] = token.encode()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair, or a number above all ranks."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.rank_of[at], _NONE)


@functools.lru_cache(maxsize=2)
def vocabulary_of(description: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's content, read once in each worker."""
    return Vocabulary(description)


def merge_words(vocabulary: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word by itself: all tokens in a row, and where each word begins and ends."""
    ends = words.cast(pa.large_string()).buffers()[1]
    ends = np.frombuffer(ends, dtype=np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    n = int(ends[-1] - ends[0])
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]] if n else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    full = np.flatnonzero(np.diff(ends))
    symbol = np.full(n + 1, -1, dtype=np.int64)  # the place after all others ends every word
    symbol[:n] = vocabulary.first[data]
    last = ends[1:][full] - 1
    symbol[last] = vocabulary.last[data[last]]
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[last], before[ends[:-1][full]], after[n] = n, n, n

    pair = data[:-1].astype(np.int64) << 8 | data[1:]
    found = np.append(vocabulary.start_ranks[False][pair], _NONE) if n else np.zeros(0, np.int64)
    inner = last[np.diff(ends)[full] > 1] - 1
    found[inner] = vocabulary.start_ranks[True][pair[inner]]
    found[last] = _NONE
    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def file(at: np.ndarray, ranks: np.ndarray) -> None:
        known = ranks < _NONE
        at, ranks = at[known], ranks[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
        for start, stop, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(at[start:stop])

    file(np.arange(n), found)
    while waiting:
        rank = heapq.heappop(waiting)
        listed = places.pop(rank)
        at = listed[0] if len(listed) == 1 else np.concatenate(listed)
        a, b = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
        if a == b and len(at) > 1:  # of overlapping pairs the leftmost goes first
            at = np.unique(at)
            number = np.arange(len(at))
            begins = np.concatenate([[True], after[at[:-1]] != at[1:]])
            at = at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbol[at], symbol[gone] = vocabulary.made[rank], -2
        beyond = after[gone]
        after[at], before[beyond] = beyond, at
        left = before[at]
        beside = np.concatenate([left[symbol[left] != vocabulary.made[rank]], at])
        file(beside, vocabulary.ranks(symbol[beside], symbol[after[beside]]))
    kept = symbol[:n] != -2
    return symbol[:n][kept], np.concatenate([[0], np.cumsum(kept)])[ends]


def encode_chunks(
    vocabulary: Vocabulary, found: pa.Array, cut: Callable[[str], list[str]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode distinct chunks: all tokens in a row, and where each chunk's begin and how many they are.

    ``cut`` gives a chunk's pre-tokens.  The usual chunk, letters with one space before them at most
    and one sign behind them at most, is cut without it.
    """
    core = pc.utf8_rtrim(found, "".join(_SIGNS))
    bare = pc.utf8_ltrim(core, " ")
    whole, trimmed, letters = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (found, core, bare))
    usual = pc.utf8_is_alpha(bare).to_numpy(zero_copy_only=False) & (whole - trimmed <= 1) & (trimmed - letters <= 1)
    signed = usual & (whole > trimmed)
    plain = core.filter(pa.array(usual)).dictionary_encode()
    unusual = found.filter(pa.array(~usual)).to_pylist()
    parts = [[chunk] if chunk in vocabulary.special else cut(chunk) for chunk in unusual]
    other = pa.array(list(itertools.chain.from_iterable(parts)), pa.large_string()).dictionary_encode()

    counts = np.where(signed, 2, 1)
    counts[~usual] = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.cumsum(counts) - counts
    codes = np.empty(int(counts.sum()), np.int64)
    codes[np.repeat(~usual, counts)] = other.indices.to_numpy() + len(plain.dictionary) + len(_SIGNS)
    codes[begins[usual]] = plain.indices.to_numpy()
    sign = pc.index_in(pc.utf8_slice_codeunits(found.filter(pa.array(signed)), -1), pa.array(_SIGNS, pa.large_string()))
    codes[begins[signed] + 1] = sign.to_numpy(zero_copy_only=False) + len(plain.dictionary)
    words = pa.concat_arrays([plain.dictionary, pa.array(_SIGNS, pa.large_string()), other.dictionary])
    tokens, ends = merge_words(vocabulary, words)
    starts, lengths = ends[:-1].copy(), np.diff(ends)
    for text, token in vocabulary.special.items():
        if (i := pc.index(other.dictionary, pa.scalar(text, pa.large_string())).as_py()) >= 0:
            i += len(words) - len(other.dictionary)
            starts[i], lengths[i] = len(tokens), 1
            tokens = np.append(tokens, token)
    tokens, ends = chunks.gathered(codes, starts, lengths, tokens.astype("<u4"))
    return tokens, ends[begins], ends[begins + counts] - ends[begins]


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encode whole texts; yields rows' numbers, their tokens in a row, and where each row begins and ends."""
    for rows, codes, offsets, found in chunks.spaced_chunks(texts, [*vocabulary.special]):
        tokens, starts, lengths = encode_chunks(vocabulary, found, PRE_TOKEN.findall)
        flat, at = chunks.gathered(codes, starts, lengths, tokens)
        yield rows, flat, at[offsets]


def encode_batches(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by ``ids``, the tokens as little-endian unsigned 32-bit integers."""
    for batch in chunks.sliced(batches, limit=limit):
        for rows, flat, ends in encode_texts(vocabulary, chunks.text_column(batch)):
            kept = batch.drop_columns(["text"]).take(pa.array(rows))
            yield kept.append_column("ids", chunks.binary_rows(flat, ends))


def decode_batches(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Add ``decoded``, the text of the column ``ids``; bytes that are no UTF-8 become the replacement character."""
    lengths = np.array([len(b) for b in vocabulary.bytes], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    letters = np.frombuffer(b"".join(vocabulary.bytes), dtype=np.uint8)
    for batch in chunks.sliced(batches, "ids", limit):
        ids = batch.column("ids").cast(pa.large_binary())
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset : ids.offset + len(ids) + 1]
        data = ids.buffers()[2]
        codes = np.frombuffer(data, dtype="<u4")[ends[0] // 4 : ends[-1] // 4] if ends[-1] > ends[0] else np.zeros(0, "<u4")
        flat, at = chunks.gathered(codes, starts, lengths, letters)
        raw = chunks.binary_rows(flat, at[(ends - ends[0]) // 4])
        try:
            text = raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            text = pa.array([x.decode(errors="replace") for x in raw.to_pylist()], pa.large_string())
        yield batch.append_column("decoded", text)


def _as_schema(batch: pa.RecordBatch, columns: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column(n).cast(t) for n, t in columns], [n for n, _ in columns])


def encode(documents: DataFrame, description: str) -> DataFrame:
    """Encode every whole text: doc_id and ``ids``, little-endian unsigned 32-bit integers.

    ``description`` is the content of a tokenizer file with a byte-level BPE model and no
    normalizer.  Its special strings become their own tokens.  A null text counts as empty; equal
    rows stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(description)
        for batch in encode_batches(vocabulary, batches):
            yield _as_schema(batch, [("doc_id", pa.int64()), ("ids", pa.binary())])

    return documents.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, description: str) -> DataFrame:
    """The texts of encoded documents, special tokens included: doc_id, ids and ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(description)
        for batch in decode_batches(vocabulary, batches):
            yield _as_schema(batch, [("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded string")


def round_trip(documents: DataFrame, description: str) -> DataFrame:
    """Encode every whole text and decode it again in the same task: doc_id, ids and ``decoded``.

    The same as :func:`decode` of :func:`encode`, without sending tokens from one Python worker to another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(description)
        for batch in decode_batches(vocabulary, encode_batches(vocabulary, batches)):
            yield _as_schema(batch, [("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    return documents.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded string")
