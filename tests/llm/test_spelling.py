"""Spelling groups against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from memberlens.llm.spelling import spelling_groups, word_counts
from tests.llm.conftest import rows


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[same + 1 :] == (b[same + 1 :] if len(a) == len(b) else b[same:])


def plain(counts: dict[str, int]) -> set[tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(xs, key=lambda x: (-known[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if known[x] >= 5 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), known[w], len(near[w]), known.get(form.get(w))) for w in known}


def test_words_are_counted_as_a_pattern_finds_them(odd_docs, no_docs):
    found = Counter()
    for r in word_counts(odd_docs, "text", ["doc_id", "row"]).collect():
        found[r["row"]["doc_id"], r["word"]] += r["times"]
    wanted = Counter()
    for doc_id, text, *_ in rows():
        wanted.update((doc_id, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert found == wanted
    assert word_counts(no_docs, "text", ["doc_id"]).count() == 0


def test_variants_find_their_form_and_root(spark):
    draw = random.Random(2)
    counts = {"garden": 3000, "gardens": 600, "gardes": 100, "gardesx": 20, "gardesxy": 5, "garten": 600, "short": 900, "rarely": 4}
    for _ in range(300):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(5, 8)))
        counts[word] = draw.choice([4, 5, 6, 25, 26, 150])
    table = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 9, "z"), ("", 9, "z")]
    df = spark.createDataFrame(table, "word string, times long, form string")
    found = spelling_groups(df).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(counts)
    assert ("gardesxy", None, "gardesxy", 5, 1, None) in set(map(tuple, found))
    assert spelling_groups(df.limit(0)).count() == 0
