"""Running totals over rows in a given order, without one task per group.

A window over a whole group puts the group into one task, and one source
may hold a third of all rows.  Here the order is first cut into buckets:
small sums per bucket give each bucket its start, and a window inside the
bucket does the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BUCKET = 1 << 16
MIN_BUCKET_BITS = 8


def bucket_bits(rows: int) -> int:
    """Bits of a bucket number that leave about ``ROWS_PER_BUCKET`` rows in a bucket."""
    return max(MIN_BUCKET_BITS, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET)))


def shuffle_key(seed: int, *columns: str | Column) -> Column:
    """A repeatable pseudo-random long per row; its order is a seeded shuffle."""
    return F.xxhash64(F.lit(seed), *columns)


def hash_bucket(key: Column, bits: int) -> Column:
    """The highest ``bits`` bits of a uniform long, so that buckets follow its order."""
    return F.shiftright(key, 64 - bits)


def running_total(
    df: DataFrame,
    name: str,
    bucket: Column,
    order: Sequence[str],
    groups: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add ``name``: the total weight of the rows before each row in its group.

    ``bucket`` must not decrease along ``order``.  Without ``weight`` each
    row counts 1, which makes the total a rank from 0.  Null group values
    form a group of their own.  ``df`` is read twice.
    """
    keyed = df.withColumns({"_bucket": bucket, "_weight": F.lit(1).cast("long") if weight is None else weight})
    before = Window.partitionBy(*[f"_g{i}" for i in range(len(groups))]).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = (
        keyed.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_bucket").alias("_b"))
        .agg(F.sum("_weight").alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.withColumn("_inside", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
    same = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return ranked.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_inside")).alias(name))
