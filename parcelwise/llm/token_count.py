"""Token counts under a sentencepiece BPE model, with a shortcut for whole tokens.

No piece of such a vocabulary runs over the start of a word, so the words of a text are counted one by
one.  Which vocabulary strings come out as one token when they stand alone is proved beforehand, by
encoding each; a word among them counts 1, and only the distinct others are merged.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from parcelwise.llm import chunks

SPACE = "▁"


class WordCounter:
    """Counts the tokens of distinct words; a word begins with the spaces before it."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_control(i) and not self.model.is_byte(i)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or self.model.encode("\n", out_type=str)[:1] != [SPACE]:
            raise ValueError("the vocabulary has pieces that run over the start of a word")
        if any("\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces with line ends")
        #: A line end merges with nothing: words behind it are encoded with one before them, which is taken off again.
        self.guard = len(self.model.encode("\n"))
        spaced = [p for p in pieces if p.startswith(SPACE)]
        alone = [p[1:].replace(SPACE, " ") for p in spaced]
        self.whole = {" " + a for a, ids in zip(alone, self.model.encode(alone)) if a and len(ids) == 1}
        bare = [p for p in pieces if p and not p.startswith(SPACE)]
        self.whole |= {p for p, ids in zip(bare, self.model.encode(["\n" + p for p in bare])) if len(ids) == self.guard + 1}

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, as it stands in a text."""
        parts = [re.split("\n", w) for w in words]
        found = {p for part in parts for p in part}
        known = {p: 1 for p in found & self.whole} | {"": 0}
        rest = [p for p in found if p not in known]
        spaced = [p for p in rest if p[0] == " "]
        bare = [p for p in rest if p[0] != " "]
        known |= {p: len(ids) if p != " " else 1 for p, ids in zip(spaced, self.model.encode([p[1:] for p in spaced]))}
        known |= {p: len(ids) - self.guard for p, ids in zip(bare, self.model.encode(["\n" + p for p in bare]))}
        line_end = self.guard - 1
        return np.fromiter((sum(map(known.__getitem__, p)) + (len(p) - 1) * line_end for p in parts), np.int64, len(parts))


@functools.lru_cache(maxsize=2)
def counter_of(model: bytes) -> WordCounter:
    """The counter of a model file's content, made once in each worker."""
    return WordCounter(model)


def count_texts(counter: WordCounter, texts: pa.Array) -> np.ndarray:
    """Tokens of each whole text."""
    texts = pc.replace_substring(texts, SPACE, " ")  # the model writes spaces so
    codes, offsets, words = chunks.distinct_parts(pc.split_pattern(texts, " "))
    counts = counter.counts([" " + w for w in words.to_pylist()])
    totals = np.concatenate([[0], np.cumsum(counts[codes])])
    totals = np.diff(totals[offsets])
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    totals[empty] = 0
    # several spaces in a row, or spaces before a line end or at the end, may share a piece
    joined = np.flatnonzero(pc.match_substring_regex(texts, "  ").to_numpy(zero_copy_only=False) | pc.starts_with(texts, " ").to_numpy(zero_copy_only=False))
    for row, text in zip(joined.tolist(), texts.take(pa.array(joined)).to_pylist()):
        totals[row] = counter.counts(re.findall(r" +[^ ]*", " " + text)).sum()
    return totals


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8) and n_tokens.

    ``model`` is the content of a sentencepiece BPE model file.  A null text counts as empty;
    repeated rows stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(model)
        for batch in chunks.sliced(batches):
            texts = chunks.text_column(batch)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(count_texts(counter, texts))], ["doc_id", "n_bytes", "n_tokens"])

    return documents.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
