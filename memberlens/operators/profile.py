"""Column profiles: schema, missing values, category distributions, top-k.

Every statistic over many columns is one aggregate pass: the per-column
expressions share a single scan and a single (tiny) global shuffle, and
``unpivot`` turns the one wide result row into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _per_column(df: DataFrame, exprs: dict[str, Column], name: str) -> DataFrame:
    """One aggregate pass over ``df``; one output row per named expression.

    The result also carries ``row_count``, counted in the same pass.
    """
    wide = df.agg(
        *[e.alias(f"c{i}") for i, e in enumerate(exprs.values())],
        F.count(F.lit(1)).alias("row_count"),
    )
    names = [F.lit(c) for c in exprs]
    cells = F.array(*[F.struct(n.alias("column_name"), F.col(f"c{i}").alias(name))
                      for i, n in enumerate(names)])
    return wide.select(F.inline(cells), "row_count")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, with_row_count: bool = False) -> DataFrame:
    """``(column_name, null_count)``: rows where each column is null or NaN.

    Empty text is a value, not a missing one.  ``with_row_count`` adds the
    table's row count, taken in the same pass.
    """
    cols = list(columns or df.columns)
    counts = _per_column(df, {c: F.count_if(_missing(df, c)) for c in cols}, "null_count")
    return counts if with_row_count else counts.drop("row_count")


def schema_profile(df: DataFrame, nulls: DataFrame | None = None) -> DataFrame:
    """``(position, column_name, dtype, non_null, row_count)`` per column.

    ``position`` counts from 0 in table order; ``dtype`` is Spark's type
    name; ``non_null`` leaves out nulls and NaN.  ``nulls`` can pass the
    table's :func:`null_counts` with row count, if they are known already.
    """
    nulls = null_counts(df, with_row_count=True) if nulls is None else nulls
    counts = nulls.withColumn("non_null", F.col("row_count") - F.col("null_count"))
    types = F.create_map(*[x for c, t in df.dtypes for x in (F.lit(c), F.lit(t))])
    positions = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i))])
    return counts.select(
        positions[F.col("column_name")].cast("int").alias("position"),
        "column_name",
        types[F.col("column_name")].alias("dtype"),
        F.col("non_null").cast("long").alias("non_null"),
        "row_count",
    )


def _long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (column, value) cell of the named string columns, with the columns in ``keep``."""
    return df.select(*keep, *[F.col(c).cast("string") for c in columns]).unpivot(
        list(keep), list(columns), "column_name", "value"
    )


def category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column, null listed once if present."""
    return _long(df, columns).distinct()


def category_counts(df: DataFrame, columns: Sequence[str], count_name: str = "members_count",
                    weight: str | None = None) -> DataFrame:
    """``(column_name, value, count)`` over non-null values of each column.

    ``weight`` names a column that says how many rows each row stands for.
    """
    return (
        _long(df, columns, [weight] if weight else [])
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(count_name))
    )


def category_order(counts: DataFrame, count_name: str = "members_count") -> DataFrame:
    """Rank values within each column by descending count.

    Ties go to the value that sorts first by code point; positions start
    at 1 and have no gaps.  The window runs over the small counts table,
    never over raw rows.
    """
    w = Window.partitionBy("column_name").orderBy(F.col(count_name).desc(), F.col("value").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def top_values(df: DataFrame, column: str, k: int = 20, count_name: str = "members_count",
               output: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` with counts.

    Ties are broken by the value that sorts first.  Spark plans the
    ``orderBy(...).limit(k)`` as a top-k that keeps ``k`` rows per
    partition, so only the grouped counts are shuffled.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    top = counts.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k)
    return top.withColumnRenamed(column, output) if output else top


def count_by(df: DataFrame, keys: Sequence[str], count_name: str = "members_count",
             drop_null_keys: bool = True, ordered: bool = False) -> DataFrame:
    """Row counts per key combination; rows with a null key are dropped.

    With ``ordered`` the result comes back sorted by the keys, as cohort
    tables are read; the sort runs over the small grouped table.
    """
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.orderBy(*keys) if ordered else counted
