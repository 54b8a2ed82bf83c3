"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from memberlens.llm import similar
from memberlens.llm.similar import runs_for, similar_groups
from tests.llm.conftest import rows, words


def shingles(text: str | None) -> frozenset:
    found = (text or "").replace("\0", "\\0").split()
    return frozenset(tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))) if found else frozenset()


def expected(documents: list[tuple]) -> dict[int, tuple]:
    """``place -> (class id, links)`` from all pairs."""
    sets = [shingles(text) for _, text in documents]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    found = {}
    for start in links:
        group, new = {start}, {start}
        while new := {j for i in new for j in links[i]} - group:
            group |= new
        ids = [documents[i][0] for i in group if documents[i][0] is not None]
        found[start] = (min(ids, default=None), len(links[start]))
    return found


def near_copies(seed: int, n: int) -> list[tuple]:
    """Made-up texts with chains of copies in which more and more words change."""
    draw, found = random.Random(seed), []
    while len(found) < n:
        text = words(draw.randrange(10**6), draw.choice([3, 4, 30, 80, 150])).split()
        for _ in range(draw.choice([1, 1, 2, 5, 12])):
            found.append((len(found), " ".join(text)))
            for _ in range(draw.choice([0, 1, 1, 2])):
                text[draw.randrange(len(text))] = words(draw.randrange(10**6), 1)
    return found


@pytest.mark.parametrize("bucket_rows", [1000, 4])
def test_finds_all_links(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(similar, "BUCKET_ROWS", bucket_rows)
    documents = near_copies(bucket_rows, 150)
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    found = similar_groups(df, "doc_id", "text", recall=1 - 1e-9).collect()
    assert {r["row"]["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == expected(documents)
    assert sorted(r["row"]["doc_id"] for r in found if r["first"]) == sorted({r["class_id"] for r in found})


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    found = similar_groups(odd_docs, "doc_id", "text").collect()
    wanted = expected([r[:2] for r in rows()])
    assert sorted((str(r["class_id"]), r["n_links"]) for r in found) == sorted((str(c), n) for c, n in wanted.values())
    assert similar_groups(no_docs, "doc_id", "text").count() == 0


def test_more_recall_takes_more_runs():
    assert runs_for(0.9, 0.8) <= runs_for(0.999, 0.8) < runs_for(1 - 1e-9, 0.8)
    assert runs_for(0.999, 0.95) < runs_for(0.999, 0.8)
