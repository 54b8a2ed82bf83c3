"""The mix reaches its targets everywhere, not only at its end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlens.llm.mixing import mix_sources, share_targets, word_count
from tests.llm.conftest import rows


def test_what_a_source_cannot_give_is_shared_out():
    targets = share_targets({"a": 10, "b": 100, "c": 1000, "d": 0}, {"a": 3, "b": 1, "c": 2, "d": 5}, 600)
    assert targets == {"a": 20, "b": pytest.approx(580 / 3), "c": pytest.approx(1160 / 3), "d": 0}
    assert share_targets({}, {}, 0) == {}


def test_mix_reaches_its_targets(spark):
    documents = [(i, "abcd"[i % 4] if i % 9 else None, i % 97) for i in range(4000)]
    df = spark.createDataFrame(documents, "id long, source string, size long")
    mixed, mix = mix_sources(df, "source", "size", cycle=(3, 1, 2), block_words=32)
    mixed = mixed.cache()
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 32
    assert mixed.filter("taken > 2 * size").count() == 0
    # The first tenth of the mix has the same proportions as the whole.
    pieces = mix.join(mixed.select("row_id", "source"), "row_id").cache()
    last = pieces.agg(F.max("slot")).first()[0]
    parts = [
        {r["source"]: r["n"] for r in own.groupBy("source").agg(F.sum("length").alias("n")).collect()}
        for own in (pieces.filter(F.col("slot") < last // 10), pieces)
    ]
    shares = [{s: n / sum(part.values()) for s, n in part.items()} for part in parts]
    assert all(abs(shares[0][s] - share) < 0.02 for s, share in shares[1].items())
    again, _ = mix_sources(df.repartition(7), "source", "size", cycle=(3, 1, 2), block_words=32)
    columns = ["id", "taken"]
    assert sorted(map(tuple, again.select(columns).collect())) == sorted(map(tuple, mixed.select(columns).collect()))


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    sized = odd_docs.withColumn("size", word_count("text"))
    assert sorted(r["size"] for r in sized.collect()) == sorted(len((r[1] or "").split(" ")) if r[1] and r[1].strip() else 0 for r in rows())
    found, _ = mix_sources(sized, "source", "size", block_words=16)
    rows_found = found.collect()
    assert len(rows_found) == odd_docs.count()
    assert all(r["taken"] <= 2 * r["size"] for r in rows_found)
    for nothing in (no_docs.withColumn("size", word_count("text")), sized.withColumn("size", F.lit(None).cast("long"))):
        found, mix = mix_sources(nothing, "source", "size")
        assert found.filter("taken > 0").count() == mix.count() == 0
