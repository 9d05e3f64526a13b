"""Hashed word shingles of many texts at once, straight from Arrow's buffers.

Words are runs of anything but ASCII white space, with A to Z lower-cased.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: Text that one call of :func:`shingle_sets` should hold, so that its arrays stay in the processor's caches.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(32))) | np.uint64(1)


@functools.lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return values, space


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, b, np.uint64))]) for b in (_BASE, inverse))


def word_hashes(texts: pa.Array, between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a large_string array, and where each text's words begin and end.

    ``between`` tells for each of the 256 bytes whether it parts words; if not given, ASCII white space does.
    """
    values, space = _byte_tables()
    space = space if between is None else between
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    n = int(ends[-1] - ends[0])
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    gap = np.ones(n + 1, bool)
    gap[:n] = space[data]
    begins, stops = ~gap[:n], ~gap[:n]
    begins[1:] &= gap[: n - 1]
    stops &= gap[1:]
    inner = ends[(ends > 0) & (ends < n)]  # a text ends its last word
    begins[inner] = ~gap[inner]
    stops[inner - 1] = ~gap[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers(1 << (n - 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * up[:n])])
    return mixed((sums[last] - sums[first]) * down[first]), np.searchsorted(first, ends)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin and end.

    A text with fewer than ``length`` words has all of them as its one shingle; one without words has none.
    """
    words, ends = word_hashes(texts)
    times = odd_numbers(length, 1)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    joined = sum(padded[i : i + len(words)] * times[i] for i in range(length)) if len(words) else words
    n_words = np.diff(ends)
    for i in np.flatnonzero((n_words > 0) & (n_words < length)):
        own = words[ends[i] : ends[i + 1]]
        joined[ends[i]] = (own * times[: len(own)]).sum() + np.uint64(len(own))
    joined = mixed(joined)
    counts = np.where(n_words >= length, n_words - length + 1, np.minimum(n_words, 1))
    sets = [np.unique(joined[a : a + c]) for a, c in zip(ends[:-1].tolist(), counts.tolist())]
    return (np.concatenate(sets) if sets else words), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
