"""What customers will buy and spend, from their RFM summary.

Purchases follow the BG/NBD model: while active, a customer buys at a constant
rate, and after each repeat purchase leaves for good with some probability.
Rates follow a gamma distribution (``r``, ``alpha``) over customers, the
probabilities a beta distribution (``a``, ``b``).  Amounts follow the
gamma-gamma model: a customer's amounts are gamma distributed with shape ``p``
and a rate that itself follows a gamma distribution (``q``, ``g``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.likelihood import fit, log_gamma
from memberlens.session import materialise

SERIES_TERMS = 100_000
SERIES_ERROR = 1e-12


def purchase_likelihood(parameters: np.ndarray, columns: Sequence[np.ndarray]) -> np.ndarray:
    """BG/NBD log-likelihood of customers with ``frequency``, ``recency`` and ``T``."""
    (r, alpha, a, b), (x, last, age) = parameters, columns
    rate = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha)
    leaving = log_gamma(a + b) + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x)
    active = -(r + x) * np.log(alpha + age)
    left = np.log(a) - np.log(b + x - 1) - (r + x) * np.log(alpha + last)
    return rate + leaving + np.logaddexp(active, left)


def expected_purchases(parameters: np.ndarray, x: np.ndarray, last: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
    """Expected purchases in the next ``days`` of customers with the given history.

    The model's formula has a hypergeometric function that overflows for busy
    customers and a division by ``a - 1``.  Euler's transformation leaves a
    series that shrinks faster the more purchases there are, and taking out
    the factor ``a - 1`` keeps the result smooth where it is 0.
    """
    r, alpha, a, b = parameters
    c, z = a + b + x - 1, days / (alpha + age + days)
    term = (a + b - 1 - r) / c * z
    total = term.copy()
    for n in range(1, SERIES_TERMS):
        term = term * (a + b - 1 - r + n) * (a - 1 + n) / ((c + n) * (n + 1)) * z
        total += term
        if np.all(np.abs(term) <= SERIES_ERROR * np.abs(total) * (1 - z)):
            break
    fade = np.log1p(-z)
    power = -fade if a == 1 else -np.expm1((a - 1) * fade) / (a - 1)
    odds_left = np.exp(np.minimum(np.log(a / (b + x - 1)) + (r + x) * np.log((alpha + age) / (alpha + last)), 700))
    return np.maximum(c * (power - np.exp((a - 1) * fade) * total) / (1 + odds_left), 0)


def lifetime_forecast(summary: DataFrame, days: int = 365) -> DataFrame:
    """``customer_id`` and ``expected_purchases`` in the next ``days``, for every row of an RFM summary.

    The model is fitted to the rows with a recency over 0, all weighing the
    same; equal ones are counted first.  The forecast is null without ``T``, or
    if no row can be fitted.
    """
    history = [F.col(c).cast("double").alias(c) for c in ("frequency", "recency", "T")]
    counts = summary.where("recency > 0").select(*history).groupBy("frequency", "recency", "T").agg(F.count(F.lit(1)).alias("rows"))
    counts = materialise(counts, "lifetime-counts")
    if counts.isEmpty():
        return summary.select("customer_id", F.lit(None).cast("double").alias("expected_purchases"))
    age = counts.agg(F.avg("T")).first()[0]
    parameters = fit(counts, purchase_likelihood, (1.0, age / 4, 1.0, 2.0))

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, last, age = (batch[c].to_numpy(zero_copy_only=False) for c in ("frequency", "recency", "T"))
            known = ~np.isnan(age)
            found = np.full(len(age), np.nan)
            if known.any():
                found[known] = expected_purchases(parameters, x[known], last[known], age[known], days)
            yield pa.RecordBatch.from_arrays([batch["customer_id"], pa.array(found, from_pandas=True)], ["customer_id", "expected_purchases"])

    key = summary.schema["customer_id"].dataType.simpleString()
    return summary.select("customer_id", *history).mapInArrow(forecast, f"customer_id {key}, expected_purchases double")


def amount_likelihood(parameters: np.ndarray, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Gamma-gamma log-likelihood of customers with a number of amounts and their mean."""
    (p, q, g), (n, mean) = parameters, columns
    constant = log_gamma(p * n + q) - log_gamma(p * n) - log_gamma(q) + q * np.log(g)
    return constant + (p * n - 1) * np.log(mean) + p * n * np.log(n) - (p * n + q) * np.log(g + n * mean)


def lifetime_value(summary: DataFrame, days: int = 365) -> DataFrame:
    """What every customer of an RFM summary is expected to pay per purchase and in the next ``days``.

    Returns ``customer_id``, ``expected_amount`` and ``expected_value``, the
    amount times the forecast purchases.  The amounts are fitted to the rows
    with a positive, finite ``monetary_value``; other rows have null.
    """
    summary = materialise(summary, "lifetime-summary")
    mean = F.col("monetary_value").cast("double")
    usable = (mean > 0) & (mean < float("inf"))
    amounts = summary.where(usable).select((F.col("frequency") + 1).cast("double").alias("n"), mean.alias("mean"), F.lit(1.0).alias("rows"))
    amounts = materialise(amounts, "lifetime-amounts")
    expected = F.lit(None).cast("double")
    if not amounts.isEmpty():
        p, q, g = fit(amounts, amount_likelihood, (2.0, 3.0, 2 * amounts.agg(F.avg("mean")).first()[0])).tolist()
        n = F.col("frequency") + 1
        expected = F.when(usable, p * (g + n * mean) / (p * n + q - 1))
    forecast = lifetime_forecast(summary, days)
    return summary.select("customer_id", expected.alias("expected_amount")).join(forecast, "customer_id").select(
        "customer_id", "expected_amount", (F.col("expected_amount") * F.col("expected_purchases")).alias("expected_value")
    )
