"""Source inventory, duplicate report and repeatable previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct whole rows per named source: ``(source, row_count)``.

    Rows are equal when every value is equal, nulls included; text is
    compared exactly.  Each source is reduced by a hash aggregate over all
    its columns, which combines copies map-side before the shuffle.
    """
    counts = [
        df.distinct().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"), "row_count"
        )
        for name, df in sources.items()
    ]
    return _stack(counts)


def duplicate_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated whole rows per source.

    Returns ``(source, row_count, distinct_rows, duplicates)``; one
    aggregation per source counts each group of copies, then a global
    aggregate sums them.
    """
    reports = []
    for name, df in sources.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        reports.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("source"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("duplicates"),
            )
        )
    return _stack(reports)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; repeatable when ``order_by`` is given.

    Ordering is ascending with nulls first, text by code point.  Spark
    plans ``orderBy(...).limit(n)`` as a top-k that keeps only ``n`` rows
    per partition.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
