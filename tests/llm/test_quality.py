"""Quality measures against a plain Python version, and what the votes make of them."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from memberlens.llm.quality import MEASURES, RULES, fit_votes, score_quality
from tests.llm.conftest import rows, words

WORD = r"[^\x20\x09-\x0D]+"


def measures(text: str | None) -> tuple:
    found = re.findall(WORD, text or "")
    count = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if count[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
    )


def test_measures_equal_a_plain_version(spark):
    texts = [r[1] for r in rows()] + [
        "a b c a b c a b c", "x\n \n\nx\ny\nx", "a a a a a", "one two three", "q w e r q w e", "#*$%&|<> é é\x0bz", "\n\n",
        "a b a b a b\nc d\nc d\n", words(1, 40) + "\n" + words(1, 40),
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scored = score_quality(df).select("row.id", *MEASURES[:5]).collect()
    assert {r[0]: tuple(r[1:]) for r in scored} == {i: measures(t) for i, t in enumerate(texts)}


def test_rules_find_junk_and_keep_prose(spark):
    prose = [". ".join(words(100 * i + k, 9).capitalize() for k in range(12)) + "." for i in range(60)]
    junk = [" ".join(f"{w}***$$$" for w in words(i, 80).split()) for i in range(5)]
    junk += [" ".join(f"{w.upper()}!!" for w in words(i, 80).split()) for i in range(5)]
    df = spark.createDataFrame(list(enumerate(prose + junk)), "id int, text string")
    kept = {r["id"] for r in score_quality(df).filter("kept").select("row.id").collect()}
    assert kept == set(range(60))


def test_labelled_documents_are_told_apart(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "label")
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"), columns=["doc_id"]).filter("NOT base_failed")
    found = scored.join(labels, F.col("row.doc_id") == labels["doc_id"]).groupBy("label").agg(F.avg(F.col("kept").cast("int")))
    shares = {r[0]: r[1] for r in found.collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_votes_of_an_idle_rule_carry_no_weight():
    # Rule 0 is right, rule 1 votes at random, rule 2 agrees with rule 0.
    counts = [((0, 0, 0), 100), ((0, 2, 0), 100), ((2, 0, 2), 400), ((2, 2, 2), 400)]
    model = fit_votes(counts, 3)
    assert model.log_odds((2, 0, 2)) > 0 > model.log_odds((0, 2, 0))
    assert abs(model.good_share - 0.8) < 0.02


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    scored = score_quality(odd_docs)
    assert scored.count() == odd_docs.count()
    assert scored.filter("row.text IS NULL OR row.text = ''").filter("base_failed AND NOT kept").count() == 2
    assert scored.select("row.*").columns == odd_docs.columns
    assert score_quality(no_docs).count() == 0
    assert scored.filter(F.col("quality").isNull()).count() == 0
    assert len(RULES) == len({rule.name for rule in RULES})
