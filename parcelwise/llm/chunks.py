"""Distinct pieces of many texts, for work that is needed once for each piece and not for each place.

Kernels here take and return Arrow and numpy arrays inside a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a kernel works on at once, in bytes; a longer document is worked on alone.  Kernels need about 40 times as much memory.
SLICE_BYTES = 4 << 20
#: What follows a space that is no cut: nothing or white space, as any tokenizer or Python sees it.
_UNEVEN = r"^(?:$|[\s\x0b\x{85}\p{Z}\x1c-\x1f])"
_BREAK = re.compile(r" (?=\S)")


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A text column with nulls as empty texts."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def sliced(batches: Iterator[pa.RecordBatch], name: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def distinct_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For a list array: each part's number among the distinct ones, where lists begin and end, and the distinct parts."""
    offsets = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), offsets - offsets[0], coded.dictionary


def spaced_chunks(texts: pa.Array, special: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Cut texts before each space that a word follows, and around special strings.

    No byte-level token crosses such a cut.  Yields the rows' numbers, each chunk's number among
    the distinct ones, where rows begin and end, and the distinct chunks.
    """
    codes, offsets, words = distinct_parts(pc.split_pattern(texts, " "))
    first = offsets[:-1]  # even an empty text has one part
    doubtful = pc.match_substring_regex(words, _UNEVEN)
    for text in special:
        doubtful = pc.or_(doubtful, pc.match_substring(words, text))
    doubtful = doubtful.to_numpy(zero_copy_only=False)[codes]
    uneven = np.add.reduceat(doubtful, first) > 0 if len(first) else np.zeros(0, bool)
    rows = np.flatnonzero(~uneven)
    if len(rows):
        lengths = np.diff(offsets)
        codes, offsets = codes[np.repeat(~uneven, lengths)], np.concatenate([[0], np.cumsum(lengths[rows])])
        first = offsets[:-1]
        leading, inverse = np.unique(codes[first], return_inverse=True)
        codes[first] = len(words) + inverse
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(space, words, nothing)
        yield rows, codes, offsets, pa.concat_arrays([spaced, words.take(pa.array(leading))])
    rows = np.flatnonzero(uneven)
    if len(rows):
        around = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        cut = []
        for text in texts.filter(pa.array(uneven)).to_pylist():
            parts = []
            for k, segment in enumerate(around.split(text) if around else [text]):
                first, *rest = _BREAK.split(segment) if k % 2 == 0 else [segment]
                parts += [first, *[" " + x for x in rest]]
            cut.append(parts)
        codes, offsets, chunks = distinct_parts(pa.array(cut, pa.large_list(pa.large_string())))
        yield rows, codes, offsets, chunks


def gathered(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``flat`` one after the other, and where each begins and ends: run ``c`` is ``flat[starts[c]:][:lengths[c]]``."""
    each = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    places = np.repeat(starts[codes] - ends[:-1], each)
    places += np.arange(len(places))
    return flat[places], ends


def binary_rows(flat: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column from the bytes of ``flat``, row i running from item ``ends[i]`` to item ``ends[i + 1]``."""
    offsets = np.ascontiguousarray(ends * flat.itemsize, dtype=np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))])
