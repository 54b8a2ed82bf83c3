"""The stages one after the other, and each alone on odd documents."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialise(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns, name
        assert 0.5 * before < (after := docs.count()) <= before
        before = after
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.filter("offset + length > 4096").count() == 0
    assert packed.count() > 0


@pytest.mark.parametrize("number", range(5))
def test_every_stage_takes_odd_documents(spark, odd_docs, no_docs, number):
    _, stage = corpus_pipeline.STAGES[number]
    kept = stage(spark, odd_docs, "")
    assert kept.count() > 0
    if number < 4:
        assert kept.columns == odd_docs.columns
    assert stage(spark, no_docs, "").count() == 0
