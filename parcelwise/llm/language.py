"""Language identification by the nearest of several centroids for each language.

A text is the vector of its letter trigrams, counted over the whole text, weighted by how few documents
have them and scaled to length 1.  Each language is a few such centres, found by clustering, so
kinds of text within a language keep their own.  A text far from all centres is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm import chunks
from parcelwise.llm.shingles import odd_numbers

#: Trigrams are hashed into so many dimensions.
DIMENSIONS = 1 << 12
CENTRES = 3
#: Distinct labelled texts of each language that its centres are fitted on, about.
SAMPLE = 400
#: A text is rejected below this part of the cosine that all but 1 in 100 sample texts of its nearest language reach.
SLACK = 0.7
UNKNOWN = "und"
_TEXT_BYTES = 1 << 20


class Model(NamedTuple):
    """Weights of the dimensions; each centre, its language, and the least cosine it accepts."""

    weights: np.ndarray
    languages: list[str]
    centres: np.ndarray
    least: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams of bytes, a row for each text; all ASCII signs and digits count as a space."""
    low = pc.utf8_lower(texts)
    ends = np.frombuffer(low.buffers()[1], np.int64)[low.offset : low.offset + len(low) + 1]
    data = np.frombuffer(low.buffers()[2], np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
    letter = np.arange(256, dtype=np.uint32)
    letter[: ord("a")] = letter[ord("z") + 1 : 128] = ord(" ")
    data, ends = letter[data], ends - ends[0]
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(data) > 2:
        code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        place = (code * np.uint32(odd_numbers(1, 3)[0] & np.uint64(0xFFFFFFFF))) >> np.uint32(32 - int(math.log2(DIMENSIONS)))
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if b - a > 2:
                counts[i] = np.bincount(place[a : b - 2], minlength=DIMENSIONS)
    return counts


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted counts scaled to length 1; a text without trigrams stays zero."""
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, centres: int = CENTRES, rounds: int = 10) -> np.ndarray:
    """Centres of unit vectors by spherical k-means, started from vectors that lie far apart."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(centres, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.stack(chosen).T).max(axis=1))])
    found = np.stack(chosen)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ found.T, axis=1)
        found = np.stack([vectors[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return found


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from documents with ``text`` and ``lang``; rows without either are left out.

    Document frequencies cover all rows.  Centres are fitted on about ``sample`` distinct texts of each
    language, chosen by a hash; only these bounded results reach the driver.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS, np.int64)
        for batch in chunks.sliced(batches, limit=_TEXT_BYTES):
            total += (trigram_counts(chunks.text_column(batch)) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["place", "n"])

    distinct = F.count_distinct(F.xxhash64("text")).alias("texts")
    per_language = {r["lang"]: r for r in labelled.groupBy("lang").agg(F.count("*").alias("n"), distinct).collect()}
    if not per_language:
        return Model(np.ones(DIMENSIONS, np.float32), [], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))
    known = labelled.mapInArrow(frequencies, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    weights = np.ones(DIMENSIONS, np.float32)
    total = sum(r["n"] for r in per_language.values())
    for row in known:
        weights[row["place"]] = math.log((1 + total) / (1 + row["n"])) + 0.1

    shares = [F.when(F.col("lang") == lang, min(1.0, sample / r["texts"])) for lang, r in per_language.items()]
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.filter(chance < F.coalesce(*shares)).distinct()

    def centres(table: pa.Table) -> pa.Table:
        texts = table.select(["text"]).combine_chunks().to_batches()
        vectors = np.concatenate([unit_vectors(trigram_counts(chunks.text_column(b)), weights) for b in chunks.sliced(iter(texts), limit=_TEXT_BYTES)])
        vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
        if not len(vectors):
            return pa.table({"lang": pa.array([], pa.string()), "centre": pa.array([], pa.list_(pa.float32())), "least": pa.array([], pa.float64())})
        found = clustered(vectors)
        # each text is part of its own centre, so a few of them say little about how far others lie
        least = float(np.quantile((vectors @ found.T).max(axis=1), 0.01)) * (1 - 1 / len(vectors))
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "centre": list(found.astype(np.float32)), "least": [least] * len(found)})

    rows = chosen.groupBy("lang").applyInArrow(centres, "lang string, centre array<float>, least double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centre"]))
    return Model(
        weights, [r["lang"] for r in rows], np.array([r["centre"] for r in rows], np.float32).reshape(-1, DIMENSIONS), np.array([r["least"] for r in rows])
    )


def identify(documents: DataFrame, model: Model, slack: float = SLACK) -> DataFrame:
    """Add to all columns lang_pred, score (the cosine to the nearest centre) and rejected.

    Columns of ``documents`` with one of these names are replaced.
    A text that is null or has no letter is ``und``, with a score of 0, and rejected; so is every text
    if the model has no language.  Whole texts are read.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    schema = documents.schema
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), "lang_pred string, score double, rejected boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks.sliced(batches, limit=_TEXT_BYTES):
            texts = chunks.text_column(batch)
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.languages)
            cosines = unit_vectors(trigram_counts(texts), model.weights) @ model.centres.T if model.languages else np.zeros((len(texts), 1))
            best = np.argmax(cosines, axis=1)
            score = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            rejected = ~lettered | (score < slack * model.least[best] if model.languages else True)
            batch = batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score))
            yield batch.append_column("rejected", pa.array(rejected))

    return documents.mapInArrow(run, out)
