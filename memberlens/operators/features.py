"""Label encoding of categories and the Pearson correlation matrix."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from memberlens.operators.profile import category_values


def fit_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit one label encoder per column: ``(column_name, label, code)``.

    Non-null labels sorted by code point get 0, 1, 2, ...; null, when the
    column holds one, takes the next code.  The window runs over the
    distinct labels only.
    """
    labels = category_values(df, columns).withColumnRenamed("value", "label")
    order = Window.partitionBy("column_name").orderBy(F.col("label").asc_nulls_last())
    return labels.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def encode_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each encoded column's values by their codes.

    Other columns pass unchanged and the input is not modified.  A value
    the encoder has not seen gets a null code.  Each column is one null-safe
    left join, broadcast or shuffled by the measured size of ``labels``.
    """
    names = labels.select("column_name").where(F.col("column_name").isin(df.columns)).distinct().collect()
    out = df
    for column in sorted(r["column_name"] for r in names):
        codes = labels.where(F.col("column_name") == column).select(
            F.col("label").alias("_label"), F.col("code").cast("int").alias("_code")
        )
        out = out.join(codes, F.col(column).eqNullSafe(F.col("_label")), "left")
        out = out.withColumn(column, F.col("_code")).drop("_label", "_code")
    return out


def _integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (ByteType, ShortType, IntegerType, LongType))


def _pair_cells(cols: list[str], pair_value) -> list:
    cells = []
    for i, j in combinations_with_replacement(range(len(cols)), 2):
        corr = pair_value(i, j)
        cells.append(F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"), corr.alias("corr")))
        if i != j:
            cells.append(F.struct(F.lit(cols[j]).alias("column_a"), F.lit(cols[i]).alias("column_b"), corr.alias("corr")))
    return cells


def _exact_integer_correlations(df: DataFrame, cols: list[str], weight: str | None) -> DataFrame:
    """Pearson correlations of integer columns from exact integer sums.

    Per pair, over the rows where both are present: ``n``, the sums of
    ``x``, ``y``, ``x*x``, ``y*y`` and ``x*y`` as 38-digit decimals, all
    exact.  ``n*sxy - sx*sy`` and the two variances are then exact too,
    a constant column is recognised by a variance of exactly zero, and the
    one rounding happens in the final division, so the result does not
    depend on how rows are partitioned.
    """
    whole = "decimal(38,0)"
    aggs = []
    rows = (F.lit(1) if weight is None else F.col(weight)).cast(whole)
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    for i, j in pairs:
        a, b = F.col(cols[i]), F.col(cols[j])
        both = a.isNotNull() & b.isNotNull()
        x, y = F.when(both, a.cast(whole)), F.when(both, b.cast(whole))
        aggs += [
            F.sum(F.when(both, rows)).alias(f"n_{i}_{j}"),
            F.sum(x * rows).alias(f"sx_{i}_{j}"),
            F.sum(y * rows).alias(f"sy_{i}_{j}"),
            F.sum(x * x * rows).alias(f"sxx_{i}_{j}"),
            F.sum(y * y * rows).alias(f"syy_{i}_{j}"),
            F.sum(x * y * rows).alias(f"sxy_{i}_{j}"),
        ]
    sums = df.agg(*aggs)

    def pair_value(i: int, j: int):
        n, sx, sy, sxx, syy, sxy = (F.col(f"{m}_{i}_{j}") for m in ("n", "sx", "sy", "sxx", "syy", "sxy"))
        var_x = n * sxx - sx * sx
        var_y = n * syy - sy * sy
        cov = n * sxy - sx * sy
        defined = (n >= 2) & (var_x > 0) & (var_y > 0)
        value = F.lit(1.0) if i == j else cov.cast("double") / F.sqrt(var_x.cast("double") * var_y.cast("double"))
        return F.when(defined, F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))

    return sums.select(F.inline(F.array(*_pair_cells(cols, pair_value))))


def correlation_matrix(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns``.

    Each pair uses its own rows, those where both values are non-null.
    ``corr`` is null when fewer than two such rows exist or either column
    is constant on them, and exactly 1 on a defined diagonal.  All pairs
    come from one aggregate pass.  Integer columns (ages, years, codes)
    use exact integer sums; other columns use ``regr_sxx``, ``regr_syy``
    and ``regr_sxy`` (numerically stable co-moments).  ``corr`` itself is
    avoided because it fails on a constant column under ANSI mode.

    ``weight`` names a column that says how many rows each row stands for;
    it needs integer columns.
    """
    cols = list(columns)
    if all(_integral(df, c) for c in cols):
        return _exact_integer_correlations(df, cols, weight)
    if weight:
        raise ValueError("weighted correlations need integer columns")
    aggs = []
    for i, j in combinations_with_replacement(range(len(cols)), 2):
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        aggs += [
            F.regr_count(a, b).alias(f"n_{i}_{j}"),
            F.regr_sxx(a, b).alias(f"sxx_{i}_{j}"),
            F.regr_syy(a, b).alias(f"syy_{i}_{j}"),
            F.regr_sxy(a, b).alias(f"sxy_{i}_{j}"),
        ]
    moments = df.agg(*aggs)

    def pair_value(i: int, j: int):
        n, sxx, syy, sxy = (F.col(f"{m}_{i}_{j}") for m in ("n", "sxx", "syy", "sxy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy))
        return F.when(defined, F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))

    return moments.select(F.inline(F.array(*_pair_cells(cols, pair_value))))
