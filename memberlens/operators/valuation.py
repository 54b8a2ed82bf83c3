"""Member value scores from tenure and product holdings.

A score combines several non-negative components per member.  Each
component is put on a log scale (``log1p``: the tenth booking adds less
than the first) and divided by its largest value over all members, so
every component lies in ``[0, 1]`` whatever its unit.  The score is the
weighted mean of the components, times 100.  The maxima come from one
aggregate pass, computed once and attached to every row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.constants import attach_row

# Score bands: a member scoring at least the first bound is "high",
# at least the second "medium", otherwise "low".
HIGH_VALUE = 50.0
MEDIUM_VALUE = 20.0


def value_scores(df: DataFrame, weights: Mapping[str, float], output: str = "value_score") -> DataFrame:
    """Add ``output`` (0 to 100) and ``value_segment`` to ``df``.

    ``weights`` maps component columns to their weights; null components
    count as 0.  A component that is 0 for everyone contributes nothing.
    """
    if not weights or any(w < 0 for w in weights.values()):
        raise ValueError("weights must be non-empty and non-negative")
    total = float(sum(weights.values()))
    scaled = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in weights}
    maxima = df.agg(*[F.max(e).alias(f"_max_{c}") for c, e in scaled.items()])
    with_maxima = attach_row(df, maxima)
    parts = [
        F.coalesce(F.try_divide(e, F.col(f"_max_{c}")), F.lit(0.0)) * (weights[c] / total)
        for c, e in scaled.items()
    ]
    score = F.round(sum(parts[1:], parts[0]) * 100, 4)
    scored = with_maxima.withColumn(output, score).drop(*[f"_max_{c}" for c in weights])
    return scored.withColumn(
        "value_segment",
        F.when(F.col(output) >= HIGH_VALUE, "high").when(F.col(output) >= MEDIUM_VALUE, "medium").otherwise("low"),
    )
