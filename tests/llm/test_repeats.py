"""Repeated passages against a search over all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from memberlens.llm import repeats
from tests.llm.conftest import rows, words


def expected(documents: list[tuple], length: int = 50) -> list[tuple]:
    """``(bytes, removed, runs, kept)`` of every document, by looking up every string."""
    texts = [(10**9 if r[0] is None else r[0], (r[1] or "").encode()) for r in documents]
    first: dict[bytes, int] = {}
    for key, text in texts:
        for at in range(len(text) - length + 1):
            own = text[at : at + length]
            first[own] = min(first.get(own, key), key)
    found = []
    for key, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < key:
                gone[at : at + length] = True
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone])) > 0))
        found.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return sorted(found)


def copied(seed: int) -> list[tuple]:
    """Made-up documents that share passages of all lengths around the threshold."""
    draw = random.Random(seed)
    passages = [words(1000 + i, 3 + 3 * i) for i in range(12)] + ["ab" * 60, "a" * 130, "é" * 60, "\0" * 70]
    found = []
    for key in draw.sample(range(1000), 40):
        parts = [words(draw.randrange(10**6), draw.randrange(12)) for _ in range(4)]
        found.append((key, draw.choice(["", " ", "\n"]).join(p + draw.choice(passages) for p in parts)))
    return found


@pytest.mark.parametrize(("seed", "hot_blocks"), [(1, 4096), (2, 4096), (3, 1)])
def test_removes_what_an_earlier_document_has(spark, seed, hot_blocks):
    documents = copied(seed)
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    found = repeats.remove_repeats(df, "doc_id", "text", ["doc_id"], hot_blocks=hot_blocks)
    rows = found.select("n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:3], bytes(r["kept"])) for r in rows) == expected(documents)


def test_rows_between_blocks_and_buckets_keep_their_size():
    """A block sends a row to every bucket, so twelve times the text must not mean twelve times as many buckets."""
    small, large = (1 << repeats.bucket_bits(size) for size in (864 * 10**6, 12 * 864 * 10**6))
    assert large <= 2 * small
    assert all(size / (1 << repeats.bucket_bits(size)) <= repeats.LARGE_BUCKET_BYTES for size in (10**8, 10**9, 10**10, 10**12))


def test_a_short_common_phrase_is_no_shared_key():
    """Made-up texts around one phrase of 18 bytes; no string of 50 bytes can recur in them."""
    texts = [f"{words(2 * i, 12)} as has been said {words(2 * i + 1, 12)}".encode() for i in range(200)]
    block = repeats.Block(b"".join(texts), np.array([len(t) for t in texts]), 50)
    assert len(block.shared_keys()) == len(np.unique(block.keys))


@pytest.mark.parametrize("length", [24, 31, 100])
def test_other_lengths(spark, length):
    documents = copied(4)
    found = repeats.remove_repeats(spark.createDataFrame(documents, "doc_id long, text string"), "doc_id", "text", length=length)
    rows = found.select("n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:3], bytes(r["kept"])) for r in rows) == expected(documents, length)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    found = repeats.remove_repeats(odd_docs, "doc_id", "text")
    got = found.select("n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((*r[:3], bytes(r["kept"])) for r in got) == expected(rows())
    assert found.select("row.*").columns == odd_docs.columns
    assert repeats.remove_repeats(no_docs, "doc_id", "text").count() == 0


def test_common_prefixes_equal_sorted_strings():
    draw = np.random.default_rng(5)
    text = np.concatenate([draw.integers(0, 3, 300), np.zeros(40), draw.integers(0, 2, 60).repeat(3)]).astype(np.uint8)
    data = text.tobytes()
    order, heads = repeats.common_prefixes(text, 24)
    assert [data[i:] for i in order] == sorted(data[i:] for i in range(len(data) + 1))
    groups = np.split(order, heads[1:])
    whole = [{data[i : i + 24] for i in own} for own in groups if max(own) <= len(data) - 24]
    assert all(len(strings) == 1 for strings in whole)
    assert len(whole) == len({data[i : i + 24] for i in range(len(data) - 23)}) - sum(
        1 for own in groups if max(own) > len(data) - 24 and min(own) <= len(data) - 24
    )
