"""The operators applied to whole tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import (
    bpe,
    fingerprint,
    language,
    lexical_search,
    license_scan,
    line_dedup,
    near_dup,
    packing,
    sharding,
    token_count,
    url_filter,
    vector_dup,
)
from parcelwise.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; ``slot`` is the place in the shard."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), fresh_folder(spark, "llm", "slot_map"), n_shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness."""
    found = fingerprint.fingerprint_edits(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        fingerprint.printed(F.col("sketch")).alias("fingerprint"),
        fingerprint.printed(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded as byte-level BPE tokens and decoded again, as digests."""
    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        description = file.read()
    decoded = bpe.round_trip(_table(spark, folder, "documents"), description)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents, and which have more than 4096."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_count.count_tokens(_table(spark, folder, "documents"), model).withColumn("over_limit", F.col("n_tokens") > 4096)


def packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum for each piece."""
    return _packed(_table(spark, folder, "documents"))


def _packed(documents: DataFrame) -> DataFrame:
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.pack_documents(documents, file.read(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.95 and their component."""
    return vector_dup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their component of texts that share 85 % of their three-word shingles."""
    return near_dup.near_duplicates(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from two thirds of the labelled ones; ``held_out`` marks the others."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.fit(documents.filter(~held_out))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the blocks of lines that earlier documents have."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "lines_dropped", "words_dropped")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that all documents name or quote."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def lexical_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Rules for page URLs: host (with its subdomains), start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow and block."""
    listed = [F.struct(*[F.lit(v).alias(c) for v, c in zip(rule, ("host", "path", "verdict"))]) for rule in URL_RULES]
    rules = spark.range(0, 1, 1, 1).select(F.inline(F.array(*listed)))
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
