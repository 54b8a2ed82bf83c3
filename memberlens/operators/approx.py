"""Sketch-based estimates for very large inputs.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge partial sketches, so they scale to
any row count with constant memory per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps a 5%
# error bound at about five standard deviations.
DISTINCT_RSD = 0.01
# Summary size for quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, value: str, by: Sequence[str], output: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ``value`` per group (null keys form a group)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double").alias(output))


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float], output: str,
                     accuracy: int = QUANTILE_ACCURACY, skip_nan: bool = False) -> DataFrame:
    """``(p, output)``: an approximate ``p``-quantile of the non-null values.

    The returned value is present in the data and its rank is within
    ``n / accuracy`` of ``p * n``.  With ``skip_nan`` NaN values are
    left out as well.
    """
    kept = df.where(F.col(value).isNotNull())
    if skip_nan:
        kept = kept.where(~F.isnan(value))
    probs = [float(p) for p in probabilities]
    quantiles = kept.agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return quantiles.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias(output)))
    )


def frequent_values(df: DataFrame, value: str, min_share: float, output: str = "share_estimate") -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with shares.

    The grouped count is exact: with map-side combining each partition
    sends one row per distinct value, which for postcodes, categories and
    similar keys is far smaller than the rows, and an exact share costs no
    more than a sketch's candidate pass would.
    """
    kept = df.where(F.col(value).isNotNull())
    total = kept.agg(F.count(F.lit(1))).scalar()
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    share = (F.col("_cnt") / total).cast("double")
    return counts.where(share >= min_share).select(value, share.alias(output))
