"""The best matches against all inner products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from memberlens.llm import search
from memberlens.llm.search import top_k_search


def expected(rows: list[tuple], step: int, k: int) -> list[tuple]:
    vectors = [
        (key, [math.floor(256 * x) for x in v])
        for key, v in rows
        if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for query, own in vectors:
        if query % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), key) for key, v in vectors if key != query)
            found += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [1 << 14, 7])
def test_finds_the_best_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(search, "QUERY_ROWS", 3)
    draw = random.Random(4)
    rows = [(i, [draw.choice([0.0, 0.0, draw.uniform(-1, 1)]) for _ in range(6)]) for i in range(90)]
    rows += [(100 + i, [0.5] * 6) for i in range(30)]  # ties
    rows += [(200, None), (201, [0.1, None]), (202, [float("nan")] * 6), (210, [float("inf"), 1.0]), (None, [1.0]), (220, []), (230, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").repartition(3)
    found = top_k_search(df, "vec_id", "v", F.col("vec_id") % 10 == 0, 5).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10, 5)


def test_repeated_queries_are_answered_once(spark):
    df = spark.createDataFrame([(0, [1.0])] * 3 + [(i, [float(i)]) for i in range(1, 9)], "vec_id long, v array<float>")
    found = top_k_search(df, "vec_id", "v", F.col("vec_id") == 0, 5).collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_few_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, v array<float>")
    found = top_k_search(df, "vec_id", "v", F.col("vec_id") == 0, 5).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 256 * 512)]
    assert top_k_search(df.limit(0), "vec_id", "v", F.lit(True), 5).count() == 0
