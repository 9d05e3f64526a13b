"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, documents, folder of the input tables) and decides on every document that the
stage before it has kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import language, line_dedup, near_dup, packing
from parcelwise.session import fresh_folder


def _wrapped(docs: DataFrame) -> DataFrame:
    """The columns that stages read, with all others in one, so that no name clashes with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _unwrapped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language of the labelled ones, or have no letter."""
    found = language.identify(_wrapped(docs), language.fit(docs))
    return _unwrapped(found.filter("NOT rejected"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that earlier documents have; a document with nothing left goes."""
    found = line_dedup.drop_repeated_lines(_wrapped(docs))
    changed = F.col("lines_dropped") > 0
    left = found.filter(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        counted = F.col("_others").withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
        left = left.withColumn("_others", F.when(changed, counted).otherwise(F.col("_others")))
    return _unwrapped(left, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of documents that share four fifths of their five-word shingles, the one with the lowest doc_id.

    Documents are compared as they came first, because an edited copy that has lost its repeated lines
    resembles its original no more; those left are compared as they are now.
    """
    whole = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    whole = whole.join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    for texts in (whole, None):
        found = near_dup.near_duplicates(docs if texts is None else texts, length=5, percent=80)
        # this list grows with the documents, so it is never broadcast
        docs = docs.join(found.filter("NOT kept").select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)
    return docs


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of at most 4096 tokens; see :func:`packing.pack_documents`."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), end_id=49407)  # the vocabulary's end of text


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each result is kept in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
