"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from parcelwise.llm import prefix_trie


def trie(conversations):
    """Nodes of conversations given as {id: list of (role, text)}."""
    members, ended = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ended[tuple(turns)].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ended[node])).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("shard", [prefix_trie.SHARD_TURNS, 15])
def test_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = random.Random(8)
    # invented chat turns
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "how are you", "é😀", "no"]))
    conversations = {i: [turn() for _ in range(rng.randrange(6))] for i in range(40)}
    opening = [("user", "hello"), ("assistant", "hello, what can I do for you")]
    conversations |= {i: opening + [turn() for _ in range(rng.randrange(3))] for i in range(40, 60)}
    long = [("user", f"line {i % 7}") for i in range(90)]
    conversations |= {60: long, 61: long, 62: long[:50], 63: long[:30] + opening, -5: long[:70]}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == trie(conversations)


def test_equal_turn_numbers_and_empty_tables(spark):
    rows = [(c, 1, "user", text) for c in (1, 2) for text in ("a", "b", "b")[:: 1 if c == 1 else -1]]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = prefix_trie.prefix_trie(turns).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in got) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
