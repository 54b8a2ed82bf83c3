"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from memberlens.plans import members, purchases, rfm
from memberlens.plans.tables import purchases as purchase_log
from memberlens.plans.tables import standard_members


def test_distinct_customers_per_month_within_five_percent(spark, sf001):
    exact = {
        r[0]: r[1]
        for r in purchase_log(spark, sf001).where("id IS NOT NULL AND date IS NOT NULL")
        .groupBy(F.date_format("date", "yyyy-MM")).agg(F.count_distinct("id")).collect()
    }
    estimate = {r[0]: r[1] for r in purchases.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_members_per_type_within_five_percent(spark, odd):
    exact = {
        r[0]: r[1]
        for r in standard_members(spark, odd).groupBy("membership_type")
        .agg(F.count_distinct("hashed_customer_number")).collect()
    }
    estimate = {r[0]: r[1] for r in members.approx_distinct_members(spark, odd).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def _rank_ok(values: list, p: float, v) -> bool:
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - p * n) <= 0.01 * n for r in ranks)


def test_age_quantiles_within_one_percent_of_rank(spark, odd):
    ages = sorted(r[0] for r in standard_members(spark, odd).where("age IS NOT NULL").select("age").collect())
    got = [(r["p"], r["age"]) for r in members.approx_age_quantiles(spark, odd).orderBy("p").collect()]
    assert [p for p, _ in got] == [0.05, 0.25, 0.5, 0.75, 0.95]
    assert all(_rank_ok(ages, p, v) for p, v in got)
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_monetary_deciles_within_one_percent_of_rank(spark, sf001):
    values = sorted(
        r[0] for r in rfm.rfm_summary(spark, sf001).where("monetary_value IS NOT NULL AND NOT isnan(monetary_value)")
        .select("monetary_value").collect()
    )
    got = [(r["p"], r["value"]) for r in rfm.approx_monetary_quantiles(spark, sf001).orderBy("p").collect()]
    assert len(got) == 9
    assert all(_rank_ok(values, p, v) for p, v in got)


def test_frequent_postcodes(spark, odd):
    codes = standard_members(spark, odd).where("postcode IS NOT NULL")
    m = codes.count()
    shares = {r[0]: r[1] / m for r in codes.groupBy("postcode").count().collect()}
    got = {r[0]: r[1] for r in members.approx_top_postcodes(spark, odd).collect()}
    assert all(code in got for code, s in shares.items() if s >= 0.01)
    assert all(shares[code] >= 0.008 for code in got)
    assert all(abs(got[code] - shares[code]) <= 0.001 for code in got)
