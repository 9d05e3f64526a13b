"""Lexical search and URL rules against plain loops over small tables."""

import math
import random
import re
from collections import Counter

import pytest

from parcelwise.llm import lexical_search, url_filter


def counted(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def ranked(texts, query, k):
    docs = [(i, counted(t)) for i, t in enumerate(texts) if counted(t)]
    n_docs, n_words = len(docs), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    found = []
    for i, own in docs:
        length = 25 + 75 * sum(own.values()) * n_docs // n_words
        score = sum(
            times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
            for t, times in counted(query).items() if own[t]
        )
        if score:
            found.append((-score, i))
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k])]


@pytest.mark.parametrize("block, few, query_bytes", [(1 << 15, 16, 4 << 20), (7, 1, 300)])
def test_search_ranks_as_a_loop_over_all_documents_does(spark, documents, monkeypatch, block, few, query_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "FEW", few)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(3)
    words = ["the", "of", "Été", "42", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, weights=[60, 30, 9, 9, *[2] * 60], k=rng.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " .,- ", "the the", "the the", "THE-of_w1/w2", "w3 " * 50_000]
    queries = [None, "", "missing words", "the", "the of w1 w2 w3 w3", "W5,w6;Été 42", " ".join(words), *texts[:8]]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id bigint, text string")
    got = {}
    for r in lexical_search.search(documents(texts, score=texts), items, k=5).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    assert {i: sorted(rows) for i, rows in got.items()} == {i: want for i, q in enumerate(queries) if (want := ranked(texts, q, 5))}


def test_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.search(documents([]), items).count() == 0
    assert lexical_search.search(documents(["a"]), items.limit(0)).count() == 0


RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("a.example.net", "/en", "block"), ("org", "", "block"), ("x.org", "/a", "allow"), (None, "/", "block")]


def verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [
        (len(h + p), len(h), v, h.lower() + p) for h, p, v in RULES if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else "allow"


def test_longest_fitting_rule_decides(spark):
    # made-up addresses
    urls = [
        None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/1?q=/x#y", "http://a.example.net/en/", "http://b.a.example.net/en",
        "http://example.netx/en/", "http://notexample.net/en/", "http://x.org?a", "http://x.org/ab", "http://y.org/a", "http://é.org/a\n/b", "x://y://z.net/",
        "http://" + "a." * 3000 + "net/" + "p/" * 3000, "http://net:80/", "http://.net/",
    ]
    rows = [(u, "old", i) for i, u in enumerate(urls * 2)]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(spark.createDataFrame(rows, "url string, host string, n int"), rules)
    assert sorted(got.columns) == ["host", "n", "path", "rule", "url", "verdict"]
    assert {r["n"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()} == {i: verdict(u) for u, _, i in rows}
    assert got.count() == len(rows)
    pages = spark.createDataFrame(rows, "url string, host string, n int")
    assert url_filter.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow' AND rule IS NULL").count() == len(rows)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
