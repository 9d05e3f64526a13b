"""Near-duplicate texts and vectors, components and line deduplication against brute force."""

import random
import re

import numpy as np
import pytest

from parcelwise.llm import line_dedup, near_dup, vector_dup
from parcelwise.llm.components import connected_components


def components(nodes, links):
    """The smallest node that each reaches."""
    found = {n: n for n in nodes}
    while True:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("task_shingles", [near_dup.TASK_SHINGLES, 2000])
def test_near_duplicates(documents, monkeypatch, task_shingles):
    monkeypatch.setattr(near_dup, "TASK_SHINGLES", task_shingles)
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "two words", "two  WORDS", "two words more"]
    for _ in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        texts += [edited(rng, words, n) for n in (0, 0, 1, 2, 3, 5, 8, 12, 20)]
    texts += [edited(rng, words, rng.randrange(4)) for _ in range(60)] + ["long " * 30000, "long " * 30001]
    sets = [shingles(t, 3) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    want = components(range(len(texts)), links)
    got = near_dup.near_duplicates(documents(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)
    }
    assert near_dup.near_duplicates(documents([])).count() == 0


def test_pairs_at_a_low_threshold_are_found(documents):
    texts = [" ".join([*(f"c{i}_{k}" for k in range(40)), *(f"{side}{i}_{k}" for k in range(20))]) for i in range(60) for side in "ab"]
    got = near_dup.near_duplicates(documents(texts), length=1, percent=50).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(120)}
    with pytest.raises(ValueError):
        near_dup.near_duplicates(documents(texts), percent=49)


def test_documents_without_an_id_are_kept_unlinked(spark):
    rows = [(None, "one two three four"), (4, "one two three four"), (None, None), (9, "one two three four"), (9, "one two three four")]
    for kept in (rows, rows[:1]):
        got = near_dup.near_duplicates(spark.createDataFrame(kept, "doc_id bigint, text string")).collect()
        want = [(None, 2, None, True), (4, 2, 4, True), (None, 0, None, True), (9, 2, 4, False), (9, 2, 4, False)][: len(kept)]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.25, 0.3, 0.3)] * 2
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    alike = unit @ unit.T >= 0.95 - 1e-12
    want = components(range(len(rows)), list(zip(*np.nonzero(alike))))
    for blocks in (None, 1, 4):
        got = vector_dup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), blocks=blocks).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
            i: (int(alike[i].sum()) - 1 if i < len(vectors) else 0, want[i], want[i] == i) for i, _ in rows
        }


def test_pairs_that_codes_leave_open_are_decided_in_full(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=24)
    centre /= np.linalg.norm(centre)
    sideways = rng.normal(size=(150, 24))
    sideways -= np.outer(sideways @ centre, centre)
    sideways /= np.linalg.norm(sideways, axis=1)[:, None]
    cosines = 0.95 + rng.uniform(-1e-4, 1e-4, 150)  # far closer to the threshold than codes can tell
    vectors = np.vstack([centre, cosines[:, None] * centre + np.sqrt(1 - cosines**2)[:, None] * sideways])
    codes = vector_dup.quantised(vectors)
    _, _, sure = vector_dup.tile_pairs(codes.rows(slice(0, 1)), codes.rows(slice(1, None)), 0.95)
    assert len(sure) == 150 and not sure.any()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    alike = vectors @ vectors.T >= 0.95
    for blocks in (1, 3):
        got = {r["vec_id"]: r["n_links"] for r in vector_dup.near_duplicate_vectors(rows, blocks=blocks).collect()}
        assert got == {i: int(alike[i].sum()) - 1 for i in range(151)}


def test_vectors_are_sent_once_for_many_rows():
    assert vector_dup.n_blocks(0, 1, 8) == vector_dup.n_blocks(4096, 64, 8) == 1
    assert vector_dup.n_blocks(50_000, 64, 8) == vector_dup.n_blocks(100_000, 64, 8) == 5
    assert vector_dup.n_blocks(65_536 * 30, 64, 8) == 30


def test_no_vectors_give_no_rows(spark):
    assert vector_dup.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (50, 50), (61, 60)] * 2
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    linked = [x for x in links if x[0] != x[1]]
    assert {r["node"]: r["component"] for r in got} == components({n for x in linked for n in x}, linked)


def test_lines_repeated_by_later_documents_go(documents):
    passage = "\n".join(f"line {i} of a passage that several documents hold word for word" for i in range(5))
    moved = "\n".join(reversed(passage.split("\n")))
    texts = [f"first\n{passage}\nend", f"own start of two\n{passage}\nown end", f"three\n{moved}", "first\nshort lines may repeat\nend", None, "", passage]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(texts, source=["x"] * 7)).collect()}
    assert [got[i]["text"] for i in range(7)] == [texts[0], "own start of two\nown end", "three", texts[3], None, "", ""]
    assert [got[i]["lines_dropped"] for i in range(7)] == [0, 5, 5, 0, 0, 0, 5]
    assert got[1]["words_dropped"] == len(passage.split())
    assert got[0]["source"] == "x"
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def test_passages_go_whose_single_lines_have_earlier_holders(documents):
    lines = [f"part {i} of it" for i in range(6)]
    whole = "\n".join(lines)
    texts = [*(f"{line}\nother text {i}" for i, line in enumerate(lines)), whole, f"own start\n{whole}\nown end", whole]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert [got[i] for i in range(9)] == [*texts[:7], "own start\nown end", ""]


def test_blank_lines_part_no_passage(documents):
    verse = [f"verse {i} of it" for i in range(6)]
    spaced = "\n\n".join(verse)
    texts = [spaced, f"own start\n\n{spaced}\n\nown end", "\n \n\n".join(verse), "\n".join(verse), "verse 1 of it\n\nverse 2 of it"]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert [got[i]["text"] for i in range(5)] == [spaced, "own start\n\n\nown end", "", "", texts[4]]
    assert [got[i]["words_dropped"] for i in range(5)] == [0, 24, 24, 24, 0]


def test_rows_that_share_a_doc_id_lose_only_their_own_repeats(spark):
    passage = "a passage of more than ten words that stands in the first document"
    rows = [(1, passage), (2, f"own\n{passage}"), (2, "own\nother"), (None, passage)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, passage), (1, passage), (2, "own"), (2, "own\nother")]


def test_passages_that_any_earlier_document_has_go(documents):
    rng = random.Random(8)
    known = [" ".join(f"{chr(97 + i)}{k}" for k in range(1 + i % 12)) for i in range(20)]
    texts = []
    for _ in range(60):
        lines = [rng.choice(known) for _ in range(rng.randrange(12))]
        if texts:  # lines of one or two others, in any order
            for _ in range(rng.randrange(3)):
                other = rng.choice(texts).split("\n")
                start = rng.randrange(len(other))
                lines[rng.randrange(len(lines) + 1) : 0] = other[start : start + rng.randrange(8)]
        texts.append("\n".join(x for x in lines if x))

    def passages(text):
        """Each run of lines with at least ten words, and its place."""
        lines = text.split("\n")
        spans = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        return [(tuple(lines[i:j]), i, j) for i, j in spans if len(" ".join(lines[i:j]).split()) >= 10]

    seen, want = set(), []
    for text in texts:
        own = passages(text)
        gone = {k for run, i, j in own if run in seen for k in range(i, j)}
        want.append("\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone))
        seen |= {run for run, _, _ in own}
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert [got[i] for i in range(60)] == want
    for r in line_dedup.repeated_blocks(documents(texts)).collect():
        for b in r["blocks"]:
            own, source = texts[r["doc_id"]].split("\n"), texts[b["source"]].split("\n")
            assert b["source"] < r["doc_id"]
            assert own[b["first_line"] : b["last_line"] + 1] == source[b["source_first"] : b["source_last"] + 1]


def test_aligned_blocks_tell_their_place_in_the_earlier_document(documents):
    lines = [f"line {i} of a passage that several documents hold word for word" for i in range(6)]
    texts = ["\n".join(["start", *lines]), "\n".join([*lines[3:], "own line", *lines[:3]])]
    (row,) = line_dedup.repeated_blocks(documents(texts)).collect()
    assert sorted(map(tuple, row["blocks"])) == [(0, 0, 2, 4, 6), (0, 4, 6, 1, 3)]


def test_anchors_are_dealt_to_few_rising_alignments():
    assert line_dedup.alignments([1, 2, 3]) == [0, 0, 0]
    assert line_dedup.alignments([3, 2, 1]) == [0, 1, 2]
    assert line_dedup.alignments([4, 5, 1, 6, 2, 2]) == [0, 0, 1, 0, 1, 2]
