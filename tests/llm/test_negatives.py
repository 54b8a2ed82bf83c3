"""Hard negatives against a plain search of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from memberlens.llm import negatives
from memberlens.llm.negatives import hard_negatives, hilbert_index

SCHEMA = "n long, v array<double>, kind int, rank int, id string"


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        index = hilbert_index(points, bits)
        assert sorted(index) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def made_up_rows() -> list[tuple]:
    """Vectors around one centre per label, with equal, short and unusable ones, repeated rows and equal keys."""
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(10)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, 0.4) for c in centres[i % 4]], i % 4) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], 1) for i in range(60)] + rows[:9] + [(7, rows[8][1], 3), (500, [], 2), (501, [0.5], 2)]
    rows += [(600, None, 1), (601, [None, 1.0], 1), (602, [math.nan], 1), (603, [math.inf], 1), (604, [1.0], None), (None, [1.0], 1)]
    return [(*row, 1, "x") for row in rows]


def plain(rows: list[tuple]) -> set[tuple]:
    kept: dict[int, tuple] = {}
    for n, v, label, *_ in rows:
        if n is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        own = (label, [math.floor(256 * x) for x in v])
        kept[n] = min(kept.get(n, own), own)
    found = set()
    for anchor in (n for n in kept if n % 20 == 0):
        label, weights = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(weights, v)), n, other) for n, (other, v) in kept.items() if n != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score]
            found |= {(anchor, positive, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(fit[:10])}
    return found


def test_all_windows_are_filled_as_by_a_plain_search(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for size in (2048, 16):
        monkeypatch.setattr(negatives, "BLOCK_ROWS", size)
        monkeypatch.setattr(negatives, "ANCHOR_ROWS", size)
        found = hard_negatives(df, "n", "v", "kind", F.col("n") % 20 == 0).collect()
        assert len(found) > 500 and len(set(found)) == len(found)
        assert set(map(tuple, found)) == plain(rows)
    assert hard_negatives(df.limit(0), "n", "v", "kind", F.col("n") % 20 == 0).count() == 0
