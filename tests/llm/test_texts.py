"""Licence statements and languages of texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from memberlens.llm.language import fit_languages, identify_language
from memberlens.llm.licences import NOTICES, PHRASES, scan_licences
from tests.llm.conftest import rows, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrase_places(text: str | None) -> tuple:
    found = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places, labels = [], set()
    for phrase in PHRASES:
        key = phrase.key.split()
        for at in range(len(found)):
            if found[at : at + len(key)] == key:
                places.append(at)
                labels.add(phrase.label)
    return len(found), sorted(places), sorted(labels)


def test_finds_every_phrase(spark):
    draw, texts = random.Random(1), [r[1] for r in rows()]
    parts = ["under the MIT License", "Apache-License, version 2.0", "CC BY-NC 4.0", "cc", "by", "the mit", "license", "É", "under the", "version 2"]
    texts += [" ".join(draw.choices(parts, k=draw.randrange(1, 9))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = scan_licences(df, "text", ["id"]).collect()
    assert {r["row"]["id"]: (r["n_words"], r["phrase_starts"], r["phrase_labels"]) for r in found} == {
        i: phrase_places(t) for i, t in enumerate(texts)
    }
    assert all(set(r["phrase_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1 for r in found)


def test_finds_notices_inside_other_text(spark, no_docs):
    texts = [f"{words(i, 20)}. {t.key.upper()}, {t.rest}; {words(i + 50, 20)}" for i, t in enumerate(NOTICES)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["row"]["id"]: r for r in scan_licences(df, "text", ["id"]).collect()}
    assert all(t.label in found[i]["labels"] and found[i]["score"] == 1 for i, t in enumerate(NOTICES))
    assert scan_licences(no_docs, "text", ["doc_id"]).count() == 0


def test_finds_gpl_notices_of_source_files(spark):
    or_later = """
 * This program is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{stop} either version {version} of the License, or
 * (at your option) any later version.
 */"""
    only = """
# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; version {version} of the License.
"""
    texts = [
        ("gpl-2", or_later.format(mark=";", stop=";", version=2)),
        ("gpl-3", or_later.format(mark=":", stop=",", version=3)),
        ("gpl-2", only.format(version=2)),
        ("gpl-3", only.format(version=3)),
    ]
    found = scan_licences(spark.createDataFrame(texts, "label string, text string"), "text", ["label"]).collect()
    assert len(found) == len(texts)
    assert all(r["labels"] == [r["row"]["label"]] and r["score"] == 1 for r in found)


def test_versions_and_identifiers_decide_the_label(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nint main;": ["mit"],
        "# SPDX-License-Identifier: MIT-0": ["mit-0"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["gpl-2"],
        "SPDX-License-Identifier: Apache-2.0": ["apache-2"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3"],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': ["apache-2"],
        "The Apache Software License, Version 1.1": ["apache-1.1"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["isc"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': ["0bsd"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa"],
        "subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
        # Near misses: another version, another licence, or only talk of one.
        "Licensed under the Apache License, Version 1.1": [],
        "subject to the terms of the Mozilla Public License, v. 1.1": [],
        "GNU General Public License, version 1": [],
        "SPDX-License-Identifier: Apache-1.0": [],
        "The SPDX license list names MIT, ISC and Zlib.": [],
        "Permission to use the pool is hereby granted, with or without fee.": [],
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["row"]["text"]: r["labels"] for r in scan_licences(df, "text", ["text"]).collect()}
    assert found == texts


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen = F.col("doc_id") % 3 == 0
    found = identify_language(docs.filter(unseen), "text", fit_languages(docs.filter(~unseen), "text", "lang", "doc_id"), ["lang"])
    right = found.agg(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_tells_many_languages_apart(spark):
    # Made-up languages of 30 words each.
    draw, texts = random.Random(2), []
    for number in range(150):
        own = words(1000 + number, 30).split()
        texts += [(f"l{number}", " ".join(draw.choices(own, k=60))) for _ in range(3)]
    df = spark.createDataFrame(texts, "lang string, text string")
    filters = fit_languages(df, "text", "lang", "text")
    assert len(filters.languages) == 150
    found = identify_language(df, "text", filters, ["lang"]).collect()
    assert len(found) == len(texts) and all(r["lang_pred"] == r["row"]["lang"] for r in found)


def test_odd_texts_have_no_language(odd_docs, no_docs):
    filters = fit_languages(odd_docs, "text", "lang", "doc_id")
    assert set(filters.languages) == {"en", "de", "fr"}
    found = identify_language(odd_docs, "text", filters, ["text"]).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        letters = any(c.isalpha() for c in r["row"]["text"] or "")
        assert (r["lang_pred"] != "und") == letters and 0 <= r["score"] <= 1
    nothing = fit_languages(no_docs, "text", "lang", "doc_id")
    assert {r["lang_pred"] for r in identify_language(odd_docs, "text", nothing, ["text"]).collect()} == {"und"}
    assert identify_language(no_docs, "text", filters, ["text"]).count() == 0
