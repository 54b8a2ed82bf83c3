"""Find licence statements in texts with an index of rare words and their places.

Each template is indexed under the rarest words of its key phrase, by how
few documents of the corpus have them.  Where a text has such a word, the
template can only begin at one place; places that all rare words agree on are
then checked for the whole key phrase.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters a to z and characters beyond ASCII, after A-Z became lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RARE_WORDS = 3


@dataclass(frozen=True)
class Template:
    """A licence statement: ``key`` must occur word for word, ``rest`` may follow it and raises the score."""

    label: str
    key: str
    rest: str = ""


# Short statements that name a licence.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Sentences from the licences themselves and from their usual notices.  A version that the label names is part of the key.
NOTICES = (
    Template("0bsd", "with or without fee is hereby granted the software is provided as is"),
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("agpl-3", "gnu affero general public license as published by the free software foundation either version 3"),
    Template("agpl-3", "gnu affero general public license as published by the free software foundation version 3"),
    Template("apache-1.1", "apache software license version 1 1"),
    Template("apache-2", "licensed under the apache license version 2 0"),
    Template("artistic-2", "artistic license 2 0"),
    Template("boost", "boost software license version 1 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("bsd-3", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    Template("bsd-4", "all advertising materials mentioning features or use of this software must display the following"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by", "creative commons attribution 4 0 international"),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international"),
    Template("cc-by-sa", "cc by sa", "4 0"),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international"),
    Template("cc0", "cc0 1 0 universal"),
    Template("epl-1", "eclipse public license v1 0"),
    Template("epl-2", "eclipse public license 2 0"),
    Template("epl-2", "eclipse public license v 2 0"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    # Notices at the head of source files name the version behind the publisher.
    Template("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    Template("gpl-2", "gnu general public license as published by the free software foundation version 2"),
    Template("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    Template("gpl-3", "gnu general public license as published by the free software foundation version 3"),
    Template("isc", "with or without fee is hereby granted provided that the above copyright notice and this permission notice"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "of this software and associated documentation files"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors"),
)

# Labels of SPDX identifiers, which source files name in a line of their own.
IDENTIFIERS = {
    "0BSD": "0bsd", "AGPL-3.0": "agpl-3", "Apache-1.1": "apache-1.1", "Apache-2.0": "apache-2", "Artistic-2.0": "artistic-2",
    "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd-3", "BSD-4-Clause": "bsd-4", "BSL-1.0": "boost", "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-SA-4.0": "cc-by-sa", "CC0-1.0": "cc0", "EPL-1.0": "epl-1", "EPL-2.0": "epl-2",
    "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "ISC": "isc", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "MIT": "mit", "MIT-0": "mit-0",
    "MPL-2.0": "mpl-2", "Unlicense": "unlicense", "Zlib": "zlib",
}
NOTICES += tuple(
    Template(label, "spdx license identifier " + name.lower().replace("-", " ").replace(".", " "))
    for name, label in IDENTIFIERS.items()
)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class TemplateIndex:
    """Postings ``word -> (template, place of the word in it)`` for the rarest words of every key phrase."""

    def __init__(self, templates: Sequence[Template], documents_with: Mapping[bytes, int]):
        self.keys = [t.key.encode().split() for t in templates]
        self.rests = [t.rest.encode().split() for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed: list[int] = []
        for number, key in enumerate(self.keys):
            rare = sorted(set(key), key=lambda w: (documents_with.get(w, 0), w))[:RARE_WORDS]
            places = [(word, place) for place, word in enumerate(key) if word in rare]
            self.needed.append(len(places))
            for word, place in places:
                self.postings[word].append((number, place))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(template, first word, share of the template that stands there)``, in order of place."""
        agreed: dict[tuple[int, int], int] = defaultdict(int)
        postings = self.postings
        for at in [i for i, word in enumerate(words) if word in postings]:
            for number, place in postings[words[at]]:
                agreed[number, at - place] += 1
        found = []
        for (number, start), votes in agreed.items():
            key, rest = self.keys[number], self.rests[number]
            end = start + len(key)
            if votes == self.needed[number] and start >= 0 and words[start:end] == key:
                same = sum(a == b for a, b in zip(words[end:], rest))
                found.append((number, start, (len(key) + same) / (len(key) + len(rest))))
        return sorted(found, key=lambda f: f[1:])

    def longest(self, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """Without the templates that only begin a longer one found in the same place, as MIT does in MIT-0."""
        length: dict[int, int] = defaultdict(int)
        for number, start, _ in found:
            length[start] = max(length[start], len(self.keys[number]))
        return [f for f in found if len(self.keys[f[0]]) == length[f[1]]]


def documents_with_words(df: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """Number of documents that have each word of a vocabulary, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for value in batch.column(0):
                for word in vocabulary.intersection(split_words(value.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"]
        )

    rows = df.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def scan_licences(
    df: DataFrame,
    text: str,
    columns: Sequence[str],
    phrases: Sequence[Template] = PHRASES,
    notices: Sequence[Template] = NOTICES,
) -> DataFrame:
    """Find every licence statement in every text.

    Returns ``row`` (a struct of ``columns``), ``n_words``, ``phrase_starts``
    (the first word of every phrase found, counted from 0), ``phrase_labels``,
    ``labels`` (of phrases and notices) and ``score`` (the largest share of a
    template found in one place, 0 without any).  Of notices that begin at the
    same word the longest counts, and of an SPDX expression its first
    identifier.  Labels are distinct and sorted.  A null text has no words;
    repeated rows get equal answers, and an empty table gives an empty one.

    The counts of template words are the only rows on the driver.
    """
    templates = [*phrases, *notices]
    vocabulary = {word for t in templates for word in t.key.encode().split()}
    index = TemplateIndex(templates, documents_with_words(df, text, vocabulary))
    labels, n_phrases = [t.label for t in templates], len(phrases)
    names = ["row", "n_words", "phrase_starts", "phrase_labels", "labels", "score"]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for value in batch.column(1):
                words = split_words(value.as_py())
                places = index.find(words)
                own = [(number, start) for number, start, _ in places if number < n_phrases]
                found = [f for f in places if f[0] < n_phrases] + index.longest([f for f in places if f[0] >= n_phrases])
                results.append((
                    len(words),
                    [start for _, start in own],
                    sorted({labels[number] for number, _ in own}),
                    sorted({labels[number] for number, _, _ in found}),
                    max((share for _, _, share in found), default=0.0),
                ))
            if results:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*results), types))], names
                )

    rows = df.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(
        scan,
        f"row {rows.schema['row'].dataType.simpleString()}, n_words long, phrase_starts array<long>, "
        "phrase_labels array<string>, labels array<string>, score double",
    )
