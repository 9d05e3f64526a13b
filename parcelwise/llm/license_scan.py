"""Find license texts and notices in documents.

MinHash bands over short overlapping windows of a document point to the templates that may stand
there; a template counts as found if the document holds enough of its shingles, compared exactly.
Names of licenses are shorter than a shingle, so they have to stand there word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.expressions import bound, shingle_hashes
from parcelwise.llm.store import written


def _gnu(name: str, version: str) -> list[str]:
    return [
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License",
        f"under the terms of the GNU {name} as published by the Free Software Foundation; version {version} of the License",
    ]


def _creative_commons(short: str, name: str, version: str) -> list[str]:
    kind = "International" if version == "4.0" else "Unported"
    return [f"licensed under CC {short} {version}", f"licensed under a Creative Commons {name} {version} {kind} License"]


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
#: Notices and passages by which widely used licenses are recognised.  What tells a license from its
#: relatives, such as a version, stands in more of a template's shingles than a text may lack.
#: AGPL, GPL and LGPL stand for the notices of any version; a version that is named has its own entry.
TEMPLATES = {
    "AGPL": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "Artistic-2.0": ["under the Artistic License 2.0", "under the terms of the Artistic License, version 2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    **{f"CC-{short}-{v}": _creative_commons(short, name, v) for v in ("3.0", "4.0") for short, name in _CREATIVE_COMMONS.items()},
    "CC0-1.0": [
        "CC0 1.0 Universal Public Domain Dedication",
        "licensed under CC0 1.0",
        "released under CC0 1.0",
        "has waived all copyright and related or neighboring rights",
    ],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "the Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "the Eclipse Public License 2.0"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "LGPL": [
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "under the terms of the GNU Library General Public License as published by the Free Software Foundation",
    ],
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": [
        "released under the MIT License",
        "licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "is released under the Unlicense",
        "is licensed under the Unlicense",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software",
    ],
}
#: Short names by which everyday notices call a license.
NAMES = {
    "AGPL-3.0": ["AGPL v3", "AGPLv3", "AGPL 3.0", "AGPL version 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    "BSL-1.0": ["Boost Software License 1.0"],
    **{f"CC-{short}-{v}": [f"CC {short} {v}"] for v in ("3.0", "4.0") for short in _CREATIVE_COMMONS},
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["GPL v2", "GPLv2", "GPL 2.0", "GPL version 2"],
    "GPL-3.0": ["GPL v3", "GPLv3", "GPL 3.0", "GPL version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["LGPL v2.1", "LGPLv2.1", "LGPL 2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["LGPL v3", "LGPLv3", "LGPL 3.0", "LGPL version 3"],
    "MIT": ["MIT License", "MIT licensed"],
    "MPL-2.0": ["MPL 2.0", "MPL v2.0", "Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
}
#: A text with one of the names holds one of these, or the word license.
_NAME_MARKS = ("gpl", "cc by", "cc-by", "cc0", "clause", "mpl")
#: What stands before the license identifiers of a tag, and as the template of a license that a tag names.
TAG = "SPDX-License-Identifier"
_IDENTIFIER = r"\w[\w.+:-]*(?<![.:-])"
_TAGGED = rf"(?i:{TAG}):[ \t]*([( \t]*{_IDENTIFIER}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_IDENTIFIER})*)"
#: The field that names a license in package descriptions and notices, also as the template.
FIELD = "license:"
SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Shingles in a window; windows begin at every second shingle.
WINDOW = 4
#: Bands of one minhash each.  A window that holds one shingle of a template, and three others, shares
#: a band with it with a chance of 1 - (3/4)^24 = 0.999; more common shingles make it likelier.
BANDS = 24


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; all other signs part words."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def telling_words(template: str) -> set[str]:
    """Words of which a text must have one to hold enough of the template's shingles.

    They are in more of its shingles than may be missing.
    """
    found = _words(template)
    shingles = [found[i : i + SHINGLE_WORDS] for i in range(len(found) - SHINGLE_WORDS + 1)]
    chosen: set[str] = set()
    for word in sorted(set(found), key=lambda w: (w not in ("license", "licensed", "software"), -len(w), w)):
        if sum(bool(chosen & {*s}) for s in shingles) > (1 - CONTAINED) * len(shingles):
            break
        chosen.add(word)
    return chosen


def band_values(hashes: Column, step: int) -> Column:
    """The bands of all windows of a shingle list, as structs of band and value."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(step))
    return F.transform(starts, lambda i: F.array(*[F.get(hashes, i + k) for k in range(WINDOW)]))


def with_bands(windows: DataFrame) -> DataFrame:
    """One row for each band of the column ``window``, with ``band`` and the least hash, ``value``."""
    held = [F.get("window", k) for k in range(WINDOW)]
    least = [F.least(*[F.when(h.isNotNull(), F.xxhash64(h, F.lit(band))) for h in held]) for band in range(BANDS)]
    return windows.select("*", F.posexplode(F.array(*least)).alias("band", "value")).drop("window")


def templates(spark: SparkSession, known: dict[str, list[str]]) -> DataFrame:
    """The templates with their shingles: license, template, shingles."""
    listed = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, texts in known.items() for text in texts]
    rows = spark.range(0, 1, 1, 1).select(F.inline(F.array(*listed)))
    return rows.withColumn("shingles", F.array_distinct(shingle_hashes(plain_words(F.col("template")), SHINGLE_WORDS)))


def tagged_licenses(text: Column) -> Column:
    """The distinct identifiers in a text's SPDX tags, as written there; exceptions after WITH are left out."""
    tags = F.regexp_extract_all(text, F.lit(_TAGGED), F.lit(1))
    plain = F.transform(tags, lambda t: F.regexp_replace(t, rf"[ \t]+WITH[ \t]+{_IDENTIFIER}|[()]", ""))
    return F.array_distinct(F.flatten(F.transform(plain, lambda t: F.split(F.btrim(t), r"[ \t]+(?:AND|OR)[ \t]+"))))


def named_licenses(text: Column, names: dict[str, list[str]]) -> Column:
    """The names that stand in a text outside SPDX tags, as structs of license and template.

    Letters' case and punctuation do not count.
    """
    listed = F.array(*[
        F.struct(F.lit(license).alias("license"), F.lit(name).alias("template"), F.lit(f" {' '.join(_words(name))} ").alias("words"))
        for license, found in names.items() for name in found
    ])
    plain = F.concat(F.lit(" "), F.array_join(plain_words(F.regexp_replace(text, _TAGGED, "|")), " "), F.lit(" "))
    held = bound(plain, lambda t: F.filter(listed, lambda n: F.contains(t, n["words"])))
    return F.transform(held, lambda n: F.struct(n["license"].alias("license"), n["template"].alias("template")))


def declared_licenses(text: Column, known: list[str]) -> Column:
    """Which of the ``known`` identifiers stand in a text right after ``license:`` or ``license =``, with or without quotes."""
    found = F.regexp_extract_all(text, F.lit(r"""(?i:\blicense)["']?[ \t]*[:=][ \t]*["']?(\w[\w.+-]*(?<![.-]))"""), F.lit(1))
    return F.array_intersect(found, F.array(*map(F.lit, known)))


def scan_licenses(documents: DataFrame, known: dict[str, list[str]] | None = None, names: dict[str, list[str]] | None = None) -> DataFrame:
    """The licenses that each document names or quotes: doc_id, license, template and contained.

    ``contained`` is the share of the template's five-word shingles in the document, at least 0.8.
    Letters' case and punctuation do not count.  Whole texts are read.  A document without any
    license, or a null text, has no row; a repeated row is reported as often as it occurs.  Short
    ``names`` are reported in the same way.  SPDX tags are read as well: each identifier is a license,
    with ``template`` naming the tag; so are identifiers after ``license:``.  Other columns of
    ``documents`` are not read.
    """
    known, names = known or TEMPLATES, names or NAMES
    needed = sorted({"spdx", "license", *_NAME_MARKS}.union(*(telling_words(t) for texts in known.values() for t in texts)))
    low = F.lower("text")
    may = F.exists(F.array(low), lambda t: F.array_contains(F.array(*[F.contains(t, F.lit(w)) for w in needed]), True))
    hashed = documents.filter("text IS NOT NULL").filter(may).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), shingle_hashes(plain_words(F.col("text")), SHINGLE_WORDS).alias("hashes"),
        tagged_licenses(F.col("text")).alias("tagged"), named_licenses(F.col("text"), names).alias("named"),
        declared_licenses(F.col("text"), sorted({*known, *names})).alias("declared"),
    )
    hashed = written(hashed, "license_candidates")
    table = templates(documents.sparkSession, known)
    wanted = with_bands(table.select("license", "template", F.explode(band_values(F.col("shingles"), 1)).alias("window"))).distinct()
    windows = hashed.select("doc_id", "text_hash", F.explode(bound(F.col("hashes"), lambda h: band_values(h, 2))).alias("window"))
    met = with_bands(windows).join(F.broadcast(wanted), ["band", "value"])  # a few rows for each word of the templates
    met = met.groupBy("doc_id", "text_hash").agg(F.collect_set("template").alias("met"))
    other = met.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "met").distinct()
    pairs = hashed.join(other, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")))
    pairs = pairs.select("doc_id", "hashes", F.explode("met").alias("template")).join(F.broadcast(table), "template")
    contained = F.size(F.array_intersect("shingles", "hashes")) / F.size("shingles")
    found = pairs.select("doc_id", "license", "template", contained.alias("contained")).filter(F.col("contained") >= CONTAINED)
    direct = hashed.select("doc_id", F.explode(F.concat("named", *[
        F.transform(column, lambda n: F.struct(n.alias("license"), F.lit(template).alias("template")))
        for column, template in (("tagged", TAG), ("declared", FIELD))
    ])).alias("found"))
    return found.union(direct.select("doc_id", "found.license", "found.template", F.lit(1.0).alias("contained")))
