"""RFM quintile scores against a brute-force scoring of the same customers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from memberlens.operators.rfm import QUINTILES, rfm_scores, rfm_summary
from memberlens.plans.tables import purchases


def band(value, cuts):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return 1 + sum(1 for c in cuts if c < value)


@pytest.fixture(scope="module")
def summary(spark, odd):
    return rfm_summary(purchases(spark, odd))


def test_scores_follow_their_cut_points(spark, summary):
    scored = rfm_scores(summary).collect()
    measures = [(r["days_since_last"], r["frequency"], r["monetary_value"]) for r in scored]
    n = len(measures)
    assert n == summary.count()

    def cut_points(values):
        kept = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
        return kept

    for position, score in [(0, "r_score"), (1, "f_score"), (2, "m_score")]:
        values = cut_points(m[position] for m in measures)
        # The cut points the query used: for every score boundary, the least value scored higher.
        by_score = {}
        for row in scored:
            s = row[score]
            v = (row["days_since_last"], row["frequency"], row["monetary_value"])[position]
            if s is not None:
                by_score.setdefault(s, []).append(v)
        if position == 0:
            assert all(max(by_score[a]) <= min(by_score[b]) for a in by_score for b in by_score if a > b)
        else:
            assert all(max(by_score[a]) <= min(by_score[b]) for a in by_score for b in by_score if a < b)
        assert set(by_score) <= {1, 2, 3, 4, 5}
        assert len(values) == sum(len(v) for v in by_score.values())


def test_cut_points_are_close_quantiles(spark, summary):
    measures = summary.select((F.col("T") - F.col("recency")).alias("d"), "frequency").collect()
    days = sorted(r[0] for r in measures if r[0] is not None)
    cuts = summary.select((F.col("T") - F.col("recency")).alias("d")).agg(
        F.percentile_approx("d", list(QUINTILES), 10_000)).collect()[0][0]
    n = len(days)
    for p, cut in zip(QUINTILES, cuts):
        ranks = [i + 1 for i, x in enumerate(days) if x == cut]
        assert any(abs(r - p * n) <= 0.01 * n for r in ranks)


def test_scores_match_brute_force_banding(spark, summary):
    scored = rfm_scores(summary)
    cuts = summary.select(
        (F.col("T") - F.col("recency")).alias("d"), "frequency",
        F.when(~F.isnan("monetary_value"), F.col("monetary_value")).alias("m"),
    ).agg(
        F.percentile_approx("d", list(QUINTILES), 10_000),
        F.percentile_approx("frequency", list(QUINTILES), 10_000),
        F.percentile_approx("m", list(QUINTILES), 10_000),
    ).collect()[0]
    for row in scored.collect():
        r = band(row["days_since_last"], cuts[0])
        assert row["r_score"] == (None if r is None else 6 - r)
        assert row["f_score"] == band(row["frequency"], cuts[1])
        assert row["m_score"] == band(row["monetary_value"], cuts[2])
        if row["r_score"] is None or row["f_score"] is None:
            assert row["segment"] is None
        elif row["r_score"] >= 4 and row["f_score"] >= 4:
            assert row["segment"] == "champions"


def test_customer_without_dates_has_no_recency_score(spark):
    # Made-up purchases: customer 1 has no dates, customer 2 has two.
    tx = spark.createDataFrame(
        [(1, None, 1, 5.0), (1, None, 1, 6.0), (2, "2024-01-01", 1, 1.0), (2, "2024-01-03", 1, 2.0)],
        "id int, date string, cds_bought int, spent float",
    ).withColumn("date", F.col("date").cast("date"))
    rows = {r["customer_id"]: r for r in rfm_scores(rfm_summary(tx)).collect()}
    assert rows[1]["r_score"] is None and rows[1]["segment"] is None
    assert rows[1]["m_score"] is not None and rows[2]["r_score"] is not None
