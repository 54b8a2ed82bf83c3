"""Histograms, box statistics and outliers, computed exactly.

Everything starts from ``(group, value, count)``: a hash aggregate with
map-side combining, so a value held by a third of all rows is one row
after it.  Those counts are checkpointed, so the input is computed once
however many passes read them.  Ranks are running sums of those counts.  They are computed as a
distributed prefix sum: the counts are range-partitioned on
``(group, value)``, each partition sums its own slice, and a small table of
per-partition totals (one row per partition and group) supplies the
offset every slice starts from.  No step ever puts a whole group, let alone
the whole table, into one task, so a continuous measure with a distinct
value per row works as well as an age with a hundred distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from memberlens.operators.constants import attach_row
from memberlens.session import work_dir

BOX_COLUMNS = ["n", "min", "whisker_low", "q1", "median", "q3", "whisker_high", "max"]
QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
WHISKER_IQR = 1.5


def rank_position(n: Column, p: float, method: str = "hazen") -> Column:
    """1-based (fractional) rank of the ``p``-quantile among ``n`` values.

    ``hazen`` puts it at ``n*p + 0.5``, the rule box plots conventionally
    use; ``type7`` at ``(n - 1)*p + 1``, the rule of Spark's ``percentile``
    and of most spreadsheets.  The rank is clamped to ``1..n``.
    """
    if method == "hazen":
        h = n.cast("double") * p + 0.5
    elif method == "type7":
        h = (n.cast("double") - 1) * p + 1
    else:
        raise ValueError(f"unknown quantile method {method!r}; use 'hazen' or 'type7'")
    return F.least(F.greatest(h, F.lit(1.0)), n.cast("double"))


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), count_name: str = "count",
                 weight: str | None = None) -> DataFrame:
    """``(by..., value, count)`` over rows where the value and keys are present.

    Nulls are left out, and so is NaN in a floating-point column, since it
    has no place in an ordering.  ``weight`` names a column that says how
    many rows each row stands for.
    """
    keys = list(by)
    kept = df.dropna(subset=keys + [value])
    if isinstance(df.schema[value].dataType, (FloatType, DoubleType)):
        kept = kept.where(~F.isnan(value))
    return kept.groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(count_name))


def settled_counts(df: DataFrame, value: str, by: Sequence[str] = (), count_name: str = "count",
                   settle: bool = True, weight: str | None = None) -> DataFrame:
    """:func:`value_counts`, computed once and checkpointed.

    The counts feed several branches (ranks, whiskers, outliers, bounds);
    checkpointing them to the session's checkpoint folder means the input,
    however expensive, is computed exactly once, and a lost executor costs
    a re-read of the small counts rather than a re-run of the input.  Pass
    ``settle=False`` when the input is already a written table, cheap to
    read again.
    """
    counts = value_counts(df, value, by, count_name, weight)
    if not settle:
        return counts
    work_dir(df.sparkSession)
    return counts.checkpoint()


def _on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join a per-group table onto ``left``; attach the one row when ungrouped."""
    if keys:
        return left.join(right, keys)
    return attach_row(left, right)


def cumulative_counts(counts: DataFrame, value: str, by: Sequence[str] = (), count: str = "count") -> DataFrame:
    """Attach ``_cum`` (rows with a value up to this one) and ``_n`` (group rows).

    ``counts`` holds one row per group and distinct value.  The table is
    range-partitioned on ``(by..., value)``, so every partition holds a
    contiguous slice of each group's ordering; a running sum inside the
    slice plus the totals of the slices before it gives the rank.  The
    per-slice totals table has at most one row per partition and group.
    """
    keys = list(by)
    sliced = counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = sliced.withColumn("_local", F.sum(count).over(inside))
    # A slice's total is its last running sum.  Taking it from ``running``
    # itself means both sides of the join below see the same slice ids.
    totals = running.groupBy("_part", *keys).agg(F.max("_local").alias("_slice"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *keys,
        F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_slice").over(Window.partitionBy(*keys)).alias("_n"),
    )
    joined = running.join(offsets, ["_part", *keys])
    return joined.select(
        *keys, value, count, (F.col("_offset") + F.col("_local")).alias("_cum"), "_n"
    )


def quartiles(ranked: DataFrame, value: str, by: Sequence[str] = (), count: str = "count",
              method: str = "hazen") -> DataFrame:
    """Per group: ``n``, ``q1``, ``median`` and ``q3`` from :func:`cumulative_counts`.

    A quantile interpolates linearly between the values at the floor and
    the ceiling of its rank; the value at rank ``r`` is the one whose rank
    range ``(_cum - count, _cum]`` holds ``r``.  One aggregate pass picks all
    six values.
    """
    keys = list(by)
    v, cum, cnt, n = F.col(value), F.col("_cum"), F.col(count), F.col("_n")

    def at_rank(r: Column) -> Column:
        return F.max(F.when((cum - cnt < r) & (cum >= r), v)).cast("double")

    aggs = [F.max(n).alias("n")]
    for name, p in QUARTILES:
        h = rank_position(n, p, method)
        aggs += [
            at_rank(F.floor(h)).alias(f"_{name}_lo"),
            at_rank(F.ceil(h)).alias(f"_{name}_hi"),
            F.max(h - F.floor(h)).alias(f"_{name}_frac"),
        ]
    picked = ranked.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[
            (F.col(f"_{name}_lo") + F.col(f"_{name}_frac") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
            for name, _ in QUARTILES
        ],
    )


def _fences(quarts: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quarts.withColumns(
        {"_low_fence": F.col("q1") - WHISKER_IQR * iqr, "_high_fence": F.col("q3") + WHISKER_IQR * iqr}
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), method: str = "hazen",
              settle: bool = True, weight: str | None = None) -> DataFrame:
    """Box-plot statistics of ``value``, overall or per group.

    Columns: the keys, then ``n, min, whisker_low, q1, median, q3,
    whisker_high, max``.  Quartiles use ``method`` (see
    :func:`rank_position`); the whiskers are the furthest values within 1.5
    interquartile ranges of the box.  Null values, NaN and null keys are
    left out; without keys there is always exactly one row.  ``settle``
    and ``weight`` are passed to :func:`settled_counts`.
    """
    keys = list(by)
    counts = settled_counts(df, value, keys, settle=settle, weight=weight)
    quarts = _fences(quartiles(cumulative_counts(counts, value, keys), value, keys, method=method))
    v = F.col(value)
    joined = _on(counts, quarts, keys)
    spread = joined.groupBy(*keys).agg(
        F.min(v).alias("min"),
        F.min(F.when(v >= F.col("_low_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_high_fence"), v)).alias("whisker_high"),
        F.max(v).alias("max"),
    )
    stats = quarts.join(spread, keys) if keys else attach_row(quarts, spread)
    return stats.select(*keys, *BOX_COLUMNS)


def box_outliers(df: DataFrame, value: str, by: Sequence[str] = (), method: str = "hazen",
                 count_name: str = "members_count", settle: bool = True, weight: str | None = None) -> DataFrame:
    """Distinct values beyond the whiskers, with their row counts."""
    keys = list(by)
    counts = settled_counts(df, value, keys, settle=settle, weight=weight)
    quarts = _fences(quartiles(cumulative_counts(counts, value, keys), value, keys, method=method))
    v = F.col(value)
    whiskers = _on(counts, quarts, keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_low_fence"), v)).alias("_whisker_low"),
        F.max(F.when(v <= F.col("_high_fence"), v)).alias("_whisker_high"),
    )
    outside = _on(counts, whiskers, keys).where(
        (v < F.col("_whisker_low")) | (v > F.col("_whisker_high"))
    )
    return outside.select(*keys, v, F.col("count").alias(count_name))


def histogram(df: DataFrame, value: str, bins: int = 30, count_name: str = "members_count",
              start: float | None = None, width: float | None = None, settle: bool = True,
              weight: str | None = None) -> DataFrame:
    """Equal-width histogram of ``value``; empty bins are omitted.

    By default there are ``bins`` bins between the least and greatest
    value: a value's bin is ``floor((x - lo) * bins / (hi - lo))``, capped
    at ``bins - 1`` so the maximum falls in the last bin, and every value
    is in bin 0 when ``hi = lo``.  With ``start`` and ``width`` the edges
    are round instead: bin ``floor((x - start) / width)`` runs from
    ``start + bin * width`` to the next edge, and ``bins`` is not used.

    Values are counted per distinct value first, and ``lo`` and ``hi``
    come from those counts as one global aggregate attached to every row,
    so only small tables are shuffled.
    """
    counts = settled_counts(df, value, (), "_cnt", settle=settle, weight=weight)
    x = F.col(value)
    if start is not None or width is not None:
        if start is None or width is None or width <= 0:
            raise ValueError("give both start and a positive width")
        binned = counts.withColumn("bin", F.floor((x - F.lit(start)) / F.lit(width)).cast("int"))
        per_bin = binned.groupBy("bin").agg(F.sum("_cnt").cast("long").alias(count_name))
        return per_bin.select(
            "bin",
            (F.lit(float(start)) + F.col("bin") * F.lit(float(width))).alias("lower"),
            (F.lit(float(start)) + (F.col("bin") + 1) * F.lit(float(width))).alias("upper"),
            count_name,
        )
    if bins < 1:
        raise ValueError("bins must be at least 1")
    bounds = counts.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    span = hi - lo
    raw_bin = F.floor((x - lo) * bins / span)
    binned = attach_row(counts, bounds).withColumn(
        "bin", F.when(span == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    )
    per_bin = binned.groupBy("bin", "_lo", "_hi").agg(F.sum("_cnt").cast("long").alias(count_name))
    return per_bin.select(
        "bin",
        (lo + F.col("bin") * span / bins).cast("double").alias("lower"),
        (lo + (F.col("bin") + 1) * span / bins).cast("double").alias("upper"),
        count_name,
    )


def value_histogram(df: DataFrame, value: str, count_name: str) -> DataFrame:
    """One row per distinct non-null value with its row count."""
    return value_counts(df, value, (), count_name)
