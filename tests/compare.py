"""Run a DuckDB statement over a folder of Parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

# Floats are matched to this relative tolerance: engines sum in different
# orders, so means and correlations differ in their last bits.
REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` with every ``<name>.parquet`` in ``data_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(data_dir)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{entry}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "NaN" if math.isnan(v) else f"{v:.5e}"))
        else:
            key.append((2, repr(v)))
    return tuple(key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def normalised(rows: Iterable[tuple]) -> list[tuple]:
    """Rows in a canonical order, values made comparable across engines."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def differences(df: DataFrame, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between ``df`` and ``sql``; empty when equal."""
    columns, expected_rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {columns}")
        return problems
    actual = normalised(tuple(r) for r in df.collect())
    expected = normalised(expected_rows)
    if len(actual) != len(expected):
        problems.append(f"{len(actual)} rows from Spark, {len(expected)} expected")
    for got, want in zip(actual, expected):
        if len(problems) > limit:
            break
        if not all(_same(g, w) for g, w in zip(got, want)):
            problems.append(f"  got {got}\n  want {want}")
    return problems
