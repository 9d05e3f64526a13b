"""BPE, token counts and packing against the tokenizer libraries."""

import tracemalloc

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from parcelwise.llm import bpe, packing, token_count

ODD = [
    None, "", " ", "a", "  a  b ", "x \n y\n\n z  ", "\r\n\t", "a<|endoftext|> b <|ENDOFTEXT|>", "<|endoftext|>", "don't we'll  I'M 12 345x ½²",
    "aaaa aaaaaaa aaaaa", "é À ç é x   y\t\tz \x1c q", "\x85 a \x85 b\xa0c", "日本語 テキスト 😀😀", "ΑΣ ΣΑΣ İI ǅ", "▁a ▁▁ b▁", "</s> <s>a <unk>",
    "ab" * 5000, "word " * 20000, "a" + " " * 50 + "b",
]


def test_bpe_matches_the_library_and_decodes_again(documents, tokenizer):
    description = tokenizer("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(description)
    rows = bpe.decode(bpe.encode(documents(ODD + ODD), description), description).collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        text = ODD[row["doc_id"] % len(ODD)] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text
    assert sorted(map(tuple, rows)) == sorted(map(tuple, bpe.round_trip(documents(ODD + ODD), description).collect()))


def test_token_counts_match_the_library(documents, tokenizer):
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in token_count.count_tokens(documents(ODD), model).collect():
        text = ODD[row["doc_id"]] or ""
        assert (row["n_tokens"], row["n_bytes"]) == (len(library.encode(text)), len(text.encode()))


def test_packing_keeps_every_token_once(documents, tokenizer):
    description = tokenizer("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(description)
    pieces = packing.pack_documents(documents(ODD), description, end_id=2).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        want = library.encode(ODD[doc] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert set(own["doc_tokens"]) == {len(want)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= packing.CAPACITY


def test_differencing_gives_nearly_equal_windows():
    lengths = np.random.default_rng(1).integers(1, 1024, 3000)
    window = packing.pack(lengths)
    totals = np.bincount(window, weights=lengths)
    assert totals.max() <= packing.CAPACITY
    assert len(totals) <= 1.02 * lengths.sum() / packing.CAPACITY + 1
    assert totals.min() > 0.95 * packing.CAPACITY


def test_many_tiny_pieces_are_dealt_in_bounded_memory():
    tracemalloc.start()
    for lengths in (np.ones(1_000_000, np.int64), np.tile([1, 1, 1, 1000, 64], 900)):
        totals = np.bincount(packing.pack(lengths), weights=lengths)
        assert totals.max() <= packing.CAPACITY and len(totals) <= 1.02 * lengths.sum() / packing.CAPACITY + 1
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()


def test_empty_table(documents, tokenizer):
    description = tokenizer("byte_bpe_50k.json").decode()
    assert bpe.decode(bpe.encode(documents([]), description), description).count() == 0
    assert token_count.count_tokens(documents([]), tokenizer("piece_bpe_32k.model")).count() == 0
    assert packing.pack_documents(documents([]), tokenizer("word_bpe_49k.json").decode(), 2).count() == 0
