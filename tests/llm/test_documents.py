"""Sharding, fingerprints, license scans and language identification."""

import random
import re

import pytest
from pyspark.sql import functions as F

from parcelwise.llm import fingerprint, language, license_scan, sharding
from parcelwise.session import fresh_folder


def test_shards_are_even_and_places_have_no_gaps(spark, documents):
    texts = [None, "", *("x" * (i % 97) for i in range(5000))]
    rows = sharding.shard_documents(documents(texts).unionByName(documents(texts[:50])), fresh_folder(spark, "maps"), 4).toPandas()
    assert len(rows) == len(texts) + 50
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 200
    for _, own in rows.groupby("shard"):
        assert sorted(own["position"]) == list(range(len(own)))


def test_a_second_run_edits_the_stored_map(spark, documents):
    folder = fresh_folder(spark, "maps")
    texts = ["x" * (i % 97) for i in range(3000)]
    runs = [sharding.shard_documents(documents(texts), folder, n).toPandas().set_index("doc_id")["shard"] for n in (4, 4, 5)]
    assert sharding.latest_version(spark, folder) == 3
    assert (runs[0].sort_index() == runs[1].sort_index()).mean() > 0.95
    assert (runs[1].sort_index() == runs[2].sort_index()).mean() > 0.7
    assert set(runs[2]) == set(range(5))
    with pytest.raises(ValueError):
        sharding.shard_documents(documents(texts), folder, 4, n_slots=7)
    assert sharding.shard_documents(documents([]), fresh_folder(spark, "maps"), 4).count() == 0


def test_rebalancing_fills_a_new_shard_and_moves_little():
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    old = sharding.rebalance(sharding.even_map(4, 400), sizes, 4)
    new = sharding.rebalance(old, sizes, 5)
    loads = [sum(sizes[s] for s, shard in enumerate(new) if shard == i) for i in range(5)]
    assert max(loads) - min(loads) < 110
    assert sum(a != b for a, b in zip(old, new)) < 400 / 5 + 10  # a fifth must move


def test_a_stored_map_version_is_never_changed(spark):
    folder = fresh_folder(spark, "maps")
    sharding.store_map(spark, folder, 0, [0, 1, 1])
    with pytest.raises(ValueError):
        sharding.store_map(spark, folder, 0, [0, 0, 0])
    assert [r["shard"] for r in sharding.load_map(spark, folder, 0).orderBy("virtual_slot").collect()] == [0, 1, 1]


def test_fingerprints_of_edited_texts(documents):
    texts = [None, "", "one", " ".join(f"é{i}" for i in range(3000)), " ".join(f"b{i}" for i in range(900)), "one", "  "]
    rows = {r["doc_id"]: r for r in fingerprint.fingerprint_edits(documents(texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        assert rows[i]["edited_text"] == text[: len(text) - half] + after[:half]
        assert rows[i]["n_chars"] == len(text)
    assert rows[2]["sketch"] == rows[5]["sketch"] != []
    assert rows[0]["sketch"] == rows[6]["sketch"] == []
    assert 0.25 < rows[4]["near_edited"] < 0.75 and rows[4]["near_next"] == 0
    assert fingerprint.fingerprint_edits(documents([])).count() == 0


def test_neighbours_meet_across_groups(documents):
    rows = fingerprint.with_next(documents([f"text {i}" for i in range(300)]), ["text"], group_bytes=100).collect()
    assert {r["doc_id"]: r["next_text"] for r in rows} == {i: f"text {(i - 1) % 300}" for i in range(300)}


def test_neighbours_of_long_texts_repeated_ids_and_gaps(spark):
    rng = random.Random(5)
    ids = [rng.randrange(10**12) for _ in range(150)] + [7, 7, 7, None, None, -5]
    rows = [(i, rng.choice(["", "short", "long " * rng.randrange(400)]) + str(n)) for n, i in enumerate(ids)]
    down = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = {r[1]: after[1] for r, after in zip(down, down[1:] + down[:1])}
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    for group_bytes in (1, 700, 1 << 20):
        got = fingerprint.with_next(frame, ["text"], group_bytes=group_bytes).collect()
        assert len(got) == len(rows) and {r["text"]: r["next_text"] for r in got} == want


def test_sketches_merge_and_estimate_containment(spark):
    part, rest = " ".join(f"p{i}" for i in range(400)), " ".join(f"r{i}" for i in range(8000))
    whole = F.lit(f"{part} {rest}")
    row = spark.range(1).select(
        fingerprint.containment(fingerprint.sketch(F.lit(part)), fingerprint.sketch(whole)).alias("inside"),
        fingerprint.containment(fingerprint.sketch(F.lit(part)), fingerprint.sketch(F.lit(rest))).alias("outside"),
        fingerprint.merged(fingerprint.sketch(F.lit(part)), fingerprint.sketch(F.lit(rest))).alias("both"), fingerprint.sketch(whole).alias("whole"),
    ).first()
    assert (row["inside"], row["outside"]) == (1.0, 0.0)
    assert set(row["both"]) <= set(row["whole"]) and len(row["whole"]) - len(row["both"]) <= 4


def test_short_passages_in_a_long_text_are_never_taken_for_absent(documents):
    words = [f"w{i}" for i in range(4000)]
    passages = [" ".join(words[i * 70 : i * 70 + 7]) for i in range(50)]
    own, whole = fingerprint.sketch(F.col("text")), fingerprint.sketch(F.lit(" ".join(words)))
    rows = documents(passages).select(
        fingerprint.containment(own, whole).alias("inside"), fingerprint.merged(own, whole).alias("both"), whole.alias("whole"),
        fingerprint.containment(own, own).alias("itself"), fingerprint.printed(own).alias("printed"), fingerprint.merged(own, own).alias("twice"), own.alias("own"),
    ).collect()
    assert {r["inside"] for r in rows} == {1.0, None} and {r["itself"] for r in rows} == {1.0}
    assert all(r["both"] == r["whole"] and r["twice"] == r["own"] for r in rows)
    assert len({r["printed"] for r in rows}) == 50 and all(len(r["printed"]) % 8 == 0 for r in rows)


def test_licenses_are_found_exactly(documents):
    def words(text):
        return re.sub(r"[^a-z0-9]+", " ", text.lower()).split()

    every = [t for texts in license_scan.TEMPLATES.values() for t in texts]
    names = [n for found in license_scan.NAMES.values() for n in found]
    filler = " ".join(f"w{i}" for i in range(50))
    texts = [f"{filler} {t.upper()} {filler}" for t in every + names] + [None, "", filler, "license software licensed", "Released under no License. " * 9000]
    want = set()
    for i, text in enumerate(texts):
        own = words(text or "")
        want |= {(i, n) for n in names if any(own[k : k + len(words(n))] == words(n) for k in range(len(own)))}
        own = {tuple(own[k : k + 5]) for k in range(len(own) - 4)}
        for t in every:
            t_words = words(t)
            parts = {tuple(t_words[k : k + 5]) for k in range(len(t_words) - 4)}
            if len(parts & own) >= 0.8 * len(parts):
                want.add((i, t))
    assert {(r["doc_id"], r["template"]) for r in license_scan.scan_licenses(documents(texts)).collect()} == want
    assert len(want) >= len(every + names)


def test_language_of_held_out_texts(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = language.identify(table.filter(held_out), language.fit(table.filter(~held_out)))
    assert found.columns[: len(table.columns)] == table.columns
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert found.agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.02


def test_texts_without_letters_are_unknown(documents):
    model = language.fit(documents(["some words here", "autres mots ici", None, "no label"], lang=["en", "fr", "en", None]))
    got = [(r["lang_pred"], r["rejected"]) for r in language.identify(documents([None, "", "12 !", "other words here"]), model).orderBy("doc_id").collect()]
    assert got == [("und", True)] * 3 + [("en", False)]
    nothing = language.fit(documents([], lang=[]))
    assert language.identify(documents(["a text"]), nothing).first()["lang_pred"] == "und"


def test_relatives_of_a_license_are_told_apart(documents):
    general = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
    # notices made up for this test from the usual wording
    notices = {
        "licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "licensed under the GNU General Public License, version 3": {"GPL-3.0"},
        general.format("General Public License") + "either version 2 of the License, or (at your option) any later version.": {"GPL", "GPL-2.0"},
        general.format("General Public License"): {"GPL"},
        general.format("Lesser General Public License") + "either version 2.1 of the License, or any later version.": {"LGPL", "LGPL-2.1"},
        general.format("Affero General Public License") + "either version 3 of the License, or any later version.": {"AGPL", "AGPL-3.0"},
        "made available under the terms of the Eclipse Public License 2.0": {"EPL-2.0"},
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work": {"CC0-1.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "# SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1-or-later"},
        "/* spdx-license-identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND 0BSD. */": {"GPL-2.0-only", "MIT", "0BSD"},
        "SPDX-License-Identifier: none of these AND more": {"none"},
        "This package is distributed under the MIT License.": {"MIT"},
        "License: MIT": {"MIT"},
        '{"name": "x", "license": "BSD-3-Clause"}': {"BSD-3-Clause"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"},
        "BSD 3-Clause License": {"BSD-3-Clause"},
        "BSD 2-Clause License": {"BSD-2-Clause"},
        "Text: CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "GNU GPL v3": {"GPL-3.0"},
        "GNU LGPL v2.1 or later": {"LGPL-2.1"},
        "License: see the file beside this one. A license mit einer Klausel, a clause of the lease, a driving license": set(),
    }
    found = license_scan.scan_licenses(documents(list(notices))).collect()
    assert [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(notices))] == list(notices.values())


def test_no_template_holds_enough_of_another_license():
    def parts(text):
        words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    listed = [(name, parts(t)) for name, texts in license_scan.TEMPLATES.items() for t in texts]
    assert all(own for _, own in listed)
    mixed_up = {(a, b) for a, own in listed for b, other in listed if a != b and len(own & other) >= 0.8 * len(other)}
    assert mixed_up == {(a, b) for a, b in mixed_up if a.startswith(b + "-") and b in ("AGPL", "GPL", "LGPL")}


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_texts_of_unlearned_languages_are_rejected(spark, sf01, unlearned):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    other = F.col("lang") == unlearned
    found = language.identify(table.filter(other), language.fit(table.filter(~other)))
    assert found.agg(F.avg(F.col("rejected").cast("int"))).first()[0] > 0.95


def test_languages_of_a_few_much_copied_texts_are_learned(documents):
    names = [f"l{i}" for i in range(12)]
    texts = [f"{chr(97 + i) * 3} {chr(98 + i) * 4} text" for i in range(12)]
    model = language.fit(documents(texts * 40, lang=names * 40), sample=2)
    assert sorted(set(model.languages)) == sorted(names)
