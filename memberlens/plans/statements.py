"""Builders of DuckDB statements that state what some queries return.

The statements are independent restatements of a query's result, used to
test the Spark plans: they sort each group's values into a list and index
it, where the Spark plans compute ranks as distributed running sums.
"""

from __future__ import annotations

from collections.abc import Sequence


def box_statistics_sql(source: str, value: str, group: str | None = None) -> str:
    """Box statistics of ``value`` over the rows of ``source`` (a query).

    Quartiles at rank ``n*p + 0.5`` clamped to ``1..n`` and interpolated
    linearly; whiskers the furthest values within 1.5 interquartile ranges.
    Nulls, NaN and rows with a null ``group`` are left out.
    """
    key = f"{group}, " if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    keep = f"{value} IS NOT NULL AND NOT isnan({value})" + (f" AND {group} IS NOT NULL" if group else "")

    def at(h: str) -> str:
        lo, hi = f"xs[CAST(floor({h}) AS BIGINT)]", f"xs[CAST(ceil({h}) AS BIGINT)]"
        return f"CAST({lo} + ({h} - floor({h})) * ({hi} - {lo}) AS DOUBLE)"

    return f"""
WITH src AS ({source}),
s AS (SELECT {key}list_sort(list({value})) AS xs, count(*) AS n FROM src WHERE {keep} {group_by}),
h AS (
  SELECT {key}xs, n,
         greatest(1, least(n, n * 0.25 + 0.5)) AS h1,
         greatest(1, least(n, n * 0.5 + 0.5)) AS h2,
         greatest(1, least(n, n * 0.75 + 0.5)) AS h3
  FROM s
),
q AS (SELECT {key}xs, n, {at('h1')} AS q1, {at('h2')} AS median, {at('h3')} AS q3 FROM h)
SELECT {key}CAST(n AS BIGINT) AS n, xs[1] AS min,
       list_min(list_filter(xs, lambda x: x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       q1, median, q3,
       list_max(list_filter(xs, lambda x: x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       xs[-1] AS max
FROM q
"""


def correlation_sql(source: str, columns: Sequence[str]) -> str:
    """Pearson correlation of every ordered pair of integer ``columns`` over ``source``.

    Each pair uses the rows where both are non-null, with exact integer
    sums; null when fewer than two such rows or either column is constant
    on them; 1 on a defined diagonal.
    """
    cells = []
    for a in columns:
        for b in columns:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            x = f"CASE WHEN {both} THEN CAST({a} AS HUGEINT) END"
            y = f"CASE WHEN {both} THEN CAST({b} AS HUGEINT) END"
            n = f"CAST(count(*) FILTER (WHERE {both}) AS HUGEINT)"
            var_x = f"({n} * sum({x} * {x}) - sum({x}) * sum({x}))"
            var_y = f"({n} * sum({y} * {y}) - sum({y}) * sum({y}))"
            cov = f"({n} * sum({x} * {y}) - sum({x}) * sum({y}))"
            defined = f"{n} >= 2 AND {var_x} > 0 AND {var_y} > 0"
            value = "1.0" if a == b else (
                f"CAST({cov} AS DOUBLE) / sqrt(CAST({var_x} AS DOUBLE) * CAST({var_y} AS DOUBLE))"
            )
            cells.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CAST(CASE WHEN {defined} THEN greatest(-1.0, least(1.0, {value})) END AS DOUBLE) AS corr FROM src"
            )
    return f"WITH src AS ({source})\n" + "\nUNION ALL ".join(cells)
