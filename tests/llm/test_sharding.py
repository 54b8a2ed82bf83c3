"""Every shard has the mixture of the whole, and equal row counts."""

from __future__ import annotations

from collections import Counter

from memberlens.llm.sharding import interleaved_shards


def test_shards_are_equal_in_size_and_mixture(spark):
    sizes = {"a": 700, "b": 200, None: 100}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "id long, source string")
    found = interleaved_shards(df, "id", "source", 7).collect()
    counts = Counter(r["shard"] for r in found)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(n))
        mixture = Counter(r["source"] for r in own)
        assert all(abs(mixture[s] - total / 7) <= 2 for s, total in sizes.items())
    again = interleaved_shards(df.repartition(5), "id", "source", 7).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)
    other = interleaved_shards(df, "id", "source", 7, seed=1).collect()
    assert sorted(map(tuple, found), key=str) != sorted(map(tuple, other), key=str)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    found = interleaved_shards(odd_docs, "doc_id", "source", 4)
    assert sorted(found.columns) == sorted([*odd_docs.columns, "shard"])
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert interleaved_shards(no_docs, "doc_id", "source", 4).count() == 0
    few = interleaved_shards(odd_docs.limit(3), "doc_id", "source", 40).collect()
    assert [r["slot"] for r in few] == [0, 0, 0]
