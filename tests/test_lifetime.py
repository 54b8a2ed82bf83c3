"""Purchase and amount models against plain formulas and against their own laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens.operators import lifetime
from memberlens.operators.lifetime import amount_likelihood, expected_purchases, lifetime_forecast, lifetime_value, purchase_likelihood
from memberlens.operators.likelihood import fit
from memberlens.plans.rfm import customer_lifetime_forecast, rfm_summary


def plain_purchases(parameters, x, last, age, days):
    """The forecast by summing over 20,000 values of the probability of leaving."""
    r, alpha, a, b = parameters
    p = (np.arange(20_000) + 0.5) / 20_000
    weight = p ** (a - 1) * (1 - p) ** (b + x - 1)
    shape = r + x
    # Expected purchases of an active customer whose rate is gamma distributed.
    bought = (1 - ((alpha + age) / (alpha + age + p * days)) ** shape) / p
    left = a / (b + x - 1) * ((alpha + age) / (alpha + last)) ** shape
    return (weight @ bought) / weight.sum() / (1 + left)


@pytest.mark.parametrize("parameters", [(0.8, 60.0, 1.5, 2.5), (2.0, 400.0, 1.0, 3.0), (1.2, 5.0, 3.0, 9.0)])
def test_forecast_equals_a_numerical_integral(parameters):
    for x, last, age in [(1, 1, 2), (2, 100, 400), (30, 2000, 2100), (300, 3000, 3001), (5, 0, 900)]:
        found = expected_purchases(parameters, *(np.array([float(v)]) for v in (x, last, age)), 365)[0]
        assert found == pytest.approx(plain_purchases(parameters, x, last, age, 365), rel=2e-3, abs=1e-6)
    busy = expected_purchases(parameters, np.array([1e6]), np.array([3650.0]), np.array([3650.0]), 365)[0]
    assert 0 < busy < 1.1e5


def plain_likelihood(parameters, rows):
    r, alpha, a, b = parameters
    total, g = 0.0, math.lgamma
    for x, last, age in rows:
        active, left = -(r + x) * math.log(alpha + age), math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + last)
        top = max(active, left)
        total += g(r + x) - g(r) + r * math.log(alpha) + g(a + b) + g(b + x) - g(b) - g(a + b + x)
        total += top + math.log(math.exp(active - top) + math.exp(left - top))
    return total


def test_no_other_parameters_are_more_likely(spark, data_root):
    summary = rfm_summary(spark, f"{data_root}/sf0.001").where("recency > 0")
    rows = [(r.frequency, r.recency, r.T) for r in summary.collect()]
    counts = summary.select(*[F.col(c).cast("double") for c in ("frequency", "recency", "T")], F.lit(1.0).alias("rows"))
    found = fit(counts, purchase_likelihood, (1.0, 500.0, 1.0, 2.0))
    best = plain_likelihood(found, rows)
    draw = np.random.default_rng(1)
    for size in (0.003, 0.03, 0.3, 1.0):
        for _ in range(12):
            assert plain_likelihood(found * np.exp(size * draw.standard_normal(4)), rows) < best + 1e-6


def test_amount_parameters_are_found_again(spark):
    draw = np.random.default_rng(4)
    n = draw.integers(2, 12, 20_000)
    mean = draw.gamma(6.0 * n, 1 / draw.gamma(4.0, 1 / 15.0, len(n))) / n
    df = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(n, mean)], "n double, mean double, rows double")
    assert fit(df, amount_likelihood, (1.0, 1.0, 1.0)) == pytest.approx([6, 4, 15], rel=0.1)


def test_every_customer_has_a_row_and_later_purchases_raise_the_forecast(spark, odd):
    summary = rfm_summary(spark, odd)
    found = {r[0]: r[1] for r in customer_lifetime_forecast(spark, odd).collect()}
    rows = summary.collect()
    assert found.keys() == {r.customer_id for r in rows}
    assert all((found[r.customer_id] is None) == (r.T is None) for r in rows)
    groups = {}
    for r in rows:
        if r.T is not None:
            groups.setdefault((r.frequency, r["T"]), []).append((r.recency, found[r.customer_id]))
    assert all(v >= 0 for v in found.values() if v is not None)
    assert all([v for _, v in sorted(own)] == sorted(v for _, v in own) for own in groups.values())
    value = {r[0]: r for r in lifetime_value(summary).collect()}
    for r in rows:
        usable = r.monetary_value is not None and 0 < r.monetary_value < math.inf
        assert (value[r.customer_id].expected_amount is not None) == usable
    assert lifetime_forecast(summary.where("recency = 0")).where("expected_purchases IS NOT NULL").isEmpty()
    assert lifetime.lifetime_value(summary.limit(0)).isEmpty()
