"""Small tables of documents with everything that real ones may hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, row string, length int, kept int"


def words(seed: int, n: int) -> str:
    """Made-up words, repeatable."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n))


def rows() -> list[tuple]:
    """Ordinary texts, a null in every column, empty and very long texts, repeated rows, equal and missing ids."""
    found = [(i, words(i, 60 + i), "en", f"s{i % 3}", 10, "a", "b", 1, 2) for i in range(30)]
    found += [found[3], found[3], (31, None, None, None, None, None, None, None, None), (32, "", "en", "s0", 0, "", "", 0, 0)]
    found += [(33, words(33, 30_000), "en", "s1", 1, "a", "b", 1, 2), (34, found[5][1], "de", None, 1, "a", "b", 1, 2)]
    found += [(None, words(35, 70), "fr", "s2", 1, "a", "b", 1, 2), (None, "\t \n", "fr", "s2", 1, "a", "b", 1, 2)]
    return found + [(4, words(36, 80), "en", "s1", 1, "a", "b", 1, 2), (38, "é" * 200 + " \x00 #", "fr", "s1", 1, "a", "b", 1, 2)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The columns beyond ``n_chars`` have names that operators use themselves."""
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
