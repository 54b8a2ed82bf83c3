"""Parquet scans and the sink: parts, declared schemas, nanosecond times."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from memberlens.sources.inventory import preview, source_inventory
from memberlens.sources.parquet import read_declared, read_nanos, read_parts, read_source, write_table


def test_parts_aligned_by_name_other_files_ignored(spark, scratch):
    pq.write_table(pa.table({"a": [1, 2], "b": ["x", "y"]}), f"{scratch}/p1.parquet")
    pq.write_table(pa.table({"b": ["z"], "a": [3]}), f"{scratch}/p2.parquet")
    pq.write_table(pa.table({"a": [4]}), f"{scratch}/p3.parquet")
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write("not a part\n")
    os.makedirs(f"{scratch}/old")
    pq.write_table(pa.table({"a": [99], "b": ["old"]}), f"{scratch}/old/p0.parquet")
    df = read_parts(spark, scratch).select("a", "b")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "x"), (2, "y"), (3, "z"), (4, None)]


def test_declared_parts_are_widened(spark, scratch):
    pq.write_table(pa.table({"k": ["a"], "v": pa.array([1], pa.int32())}), f"{scratch}/p1.parquet")
    pq.write_table(pa.table({"v": pa.array([2.5], pa.float64()), "k": ["b"]}), f"{scratch}/p2.parquet")
    df = read_parts(spark, scratch, "k string, v double, w string")
    assert sorted(tuple(r) for r in df.collect()) == [("a", 1.0, None), ("b", 2.5, None)]


def test_single_file_and_folder_read_alike(spark, scratch):
    pq.write_table(pa.table({"a": [1, 2]}), f"{scratch}/one.parquet")
    os.makedirs(f"{scratch}/many.parquet")
    pq.write_table(pa.table({"a": [1]}), f"{scratch}/many.parquet/x.parquet")
    pq.write_table(pa.table({"a": [2]}), f"{scratch}/many.parquet/y.parquet")
    one = sorted(r[0] for r in read_source(spark, f"{scratch}/one.parquet").collect())
    many = sorted(r[0] for r in read_source(spark, f"{scratch}/many.parquet").collect())
    assert one == many == [1, 2]


def test_declared_schema_fills_a_missing_column(spark, scratch):
    pq.write_table(pa.table({"id": pa.array([1], pa.int32())}), f"{scratch}/t.parquet")
    df = read_declared(spark, f"{scratch}/t.parquet", "id int, spent float")
    assert [tuple(r) for r in df.collect()] == [(1, None)]


def test_nanosecond_times_round_down_to_microseconds(spark, scratch):
    nanos = pa.array([1704067200123456789, -1, None], pa.int64()).cast(pa.timestamp("ns"))
    pq.write_table(pa.table({"id": [1, 2, 3], "date": nanos}), f"{scratch}/n.parquet")
    rows = read_nanos(spark, f"{scratch}/n.parquet", ["date"]).orderBy("id").collect()
    assert dict(read_nanos(spark, f"{scratch}/n.parquet", ["date"]).dtypes)["date"] == "timestamp_ntz"
    assert rows[0]["date"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert rows[1]["date"] == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert rows[2]["date"] is None


def test_two_writes_leave_only_the_second(spark, scratch):
    path = f"{scratch}/out"
    write_table(spark.createDataFrame([(1,), (2,)], "a int"), path)
    write_table(spark.createDataFrame([(3,)], "a int"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [3]


def test_inventory_counts_distinct_rows_exactly(spark):
    # Made-up rows differing only in case and white space stay distinct.
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None), ("a ", None)], "s string, n int")
    assert source_inventory({"t": df}).collect()[0]["row_count"] == 3


def test_preview_is_ordered_with_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "s string")
    assert [r[0] for r in preview(df, 3, ["s"]).collect()] == [None, "B", "a"]


@pytest.mark.parametrize("n", [0, 1])
def test_preview_of_small_tables(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "s int")
    assert preview(df, 5, ["s"]).count() == n
