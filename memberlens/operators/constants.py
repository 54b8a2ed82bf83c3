"""Attaching whole-table statistics (a one-row result) to every row.

A global statistic such as a maximum, a pair of bounds or a list of cut
points is a one-row aggregate.  It is packed into one struct and attached
as a scalar subquery: Spark computes it once, before the stage that uses
it, and hands every task the value, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` (a global aggregate) added to every row."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.withColumn("_row", packed).select("*", "_row.*").drop("_row")
