"""Streaming jobs over files that arrive in several batches, with restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from memberlens.operators.rfm import rfm_summary
from memberlens.streaming import jobs
from memberlens.streaming.updates import run_to_end

D = dt.date
SCHEMA = "id int, date date, cds_bought int, spent float"

# Made-up purchases in two deliveries: the second holds rows older than the
# first (late rows), a customer's second row, a repeat and a later date.
FIRST = [
    (1, D(2024, 1, 10), 1, 10.0),
    (1, D(2024, 1, 20), 1, 20.0),
    (2, D(2024, 1, 15), 1, 5.0),
    (None, D(2024, 1, 25), 1, 1.0),
    (3, None, 1, None),
]
SECOND = [
    (1, D(2024, 1, 1), 1, 30.0),
    (2, D(2024, 1, 5), 1, 7.0),
    (2, D(2024, 1, 5), 1, 7.0),
    (3, None, 1, 4.0),
    (4, D(2024, 2, 1), 1, None),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run(start, spark, source, folder, **kw):
    run_to_end(start(spark, source, f"{folder}/out", f"{folder}/checkpoint", max_files_per_trigger=1, **kw))


def test_rfm_stream_equals_batch_after_late_rows_and_restart(spark, scratch):
    source, folder = f"{scratch}/in", f"{scratch}/job"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(source)
    run(jobs.start_rfm_stream, spark, source, folder)
    first = rows(jobs.read_rfm_stream(spark, f"{folder}/out"))
    assert first == rows(rfm_summary(spark.createDataFrame(FIRST, SCHEMA)))

    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run(jobs.start_rfm_stream, spark, source, folder)
    both = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    assert rows(jobs.read_rfm_stream(spark, f"{folder}/out")) == rows(rfm_summary(both))

    run(jobs.start_rfm_stream, spark, source, folder)
    assert rows(jobs.read_rfm_stream(spark, f"{folder}/out")) == rows(rfm_summary(both))


def test_daily_spend_stream_counts_late_rows_once(spark, scratch):
    source, folder = f"{scratch}/in", f"{scratch}/job"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(source)
    run(jobs.start_daily_spend_stream, spark, source, folder)
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run(jobs.start_daily_spend_stream, spark, source, folder)
    run(jobs.start_daily_spend_stream, spark, source, folder)
    got = {r["date"]: (r["purchases"], r["amount"]) for r in jobs.read_daily_spend_stream(spark, f"{folder}/out").collect()}
    assert got == {
        D(2024, 1, 1): (1, 30.0), D(2024, 1, 5): (2, 14.0), D(2024, 1, 10): (1, 10.0),
        D(2024, 1, 15): (1, 5.0), D(2024, 1, 20): (1, 20.0), D(2024, 1, 25): (1, 1.0),
        D(2024, 2, 1): (1, None),
    }


MEMBER_SCHEMA = jobs.MEMBER_SCHEMA
# Made-up member rows; the second delivery repeats a row of the first.
MEMBERS_1 = [("a", "exlid", None, 30, "1000AA", "2004-03-01", "Online", "blauw"),
             ("a", "exlid", None, 30, "1000AA", "2004-03-01", "Online", "blauw"),
             ("b", None, None, None, None, None, None, None)]
MEMBERS_2 = [("a", "exlid", None, 30, "1000AA", "2004-03-01", "Online", "blauw"),
             ("b", None, None, None, None, None, None, None),
             ("b", "Exlid", None, None, None, None, None, None)]


def test_member_dedup_stream_writes_each_row_once(spark, scratch):
    source, folder = f"{scratch}/in", f"{scratch}/job"
    spark.createDataFrame(MEMBERS_1, MEMBER_SCHEMA).coalesce(1).write.parquet(source)
    run(jobs.start_member_dedup_stream, spark, source, folder)
    spark.createDataFrame(MEMBERS_2, MEMBER_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run(jobs.start_member_dedup_stream, spark, source, folder)
    run(jobs.start_member_dedup_stream, spark, source, folder)
    out = jobs.read_member_dedup_stream(spark, f"{folder}/out")
    assert out.count() == 3
    assert rows(out) == rows(spark.createDataFrame(MEMBERS_1 + MEMBERS_2, MEMBER_SCHEMA).distinct())


BOOKING_SCHEMA = jobs.BOOKING_SCHEMA
T = dt.datetime
# Made-up bookings; booking 1 arrives twice, in different deliveries.
BOOKINGS_1 = [(1, "k", T(2024, 3, 1, 10), "Wintersport", "p"), (2, "k", T(2024, 3, 2), None, "p"),
              (3, None, None, "Wintersport", None)]
BOOKINGS_2 = [(1, "k", T(2024, 3, 1, 10), "Wintersport", "p"), (4, "k", T(2024, 2, 1), "Wintersport", "q"),
              (5, "m", T(2024, 3, 9), "wintersport", "q")]


def test_booking_counts_stream_counts_bookings_once(spark, scratch):
    source, folder = f"{scratch}/in", f"{scratch}/job"
    spark.createDataFrame(BOOKINGS_1, BOOKING_SCHEMA).coalesce(1).write.parquet(source)
    run(jobs.start_booking_counts_stream, spark, source, folder)
    spark.createDataFrame(BOOKINGS_2, BOOKING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run(jobs.start_booking_counts_stream, spark, source, folder)
    got = {(r[0], r[1]): r[2] for r in jobs.read_booking_counts_stream(spark, f"{folder}/out").collect()}
    assert got == {("2024-03", "Wintersport"): 1, ("2024-03", None): 1, ("2024-02", "Wintersport"): 1,
                   ("2024-03", "wintersport"): 1}


@pytest.mark.parametrize("query", [jobs.rfm_summary_stream, jobs.daily_spend_stream])
def test_rerun_over_same_table_does_not_double_count(spark, sf001, query):
    first = rows(query(spark, sf001))
    assert rows(query(spark, sf001)) == first


def test_results_are_plain_tables_with_a_row_per_key(spark, scratch):
    from memberlens.streaming.updates import newest_version, result_writer

    path = f"{scratch}/job"
    write = result_writer(path, ["k"])
    # Made-up updates: each batch carries the new value of the keys it touched.
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1), (None, 5)], [("b", 3), (None, 6)]]
    latest = {}
    for number, updates in enumerate(batches):
        write(spark.createDataFrame(updates, "k string, v int"), number)
        latest.update(dict(updates))
        assert newest_version(spark, path) == number
        plain = spark.read.parquet(f"{path}/result/version={number}")
        assert rows(plain) == sorted(latest.items(), key=repr)
    assert sorted(p.name for p in Path(path, "result").iterdir()) == ["version=2", "version=3"]


def test_a_batch_stopped_while_publishing_is_written_again(spark, scratch):
    from memberlens.streaming.updates import newest_version, result_writer

    path = f"{scratch}/job"
    write = result_writer(path, ["k"], publish=lambda state: state.selectExpr("k", "v * 10 AS v"))
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)

    def fail(state):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        result_writer(path, ["k"], publish=fail)(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert newest_version(spark, path) == 0
    write(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    write(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert rows(spark.read.parquet(f"{path}/result/version=1")) == [("a", 20), ("b", 10)]


@pytest.mark.parametrize("query", [
    jobs.rfm_summary_stream, jobs.daily_spend_stream, jobs.member_dedup_stream, jobs.booking_counts_stream,
])
def test_a_replaced_file_starts_afresh_and_a_new_one_resumes(spark, scratch, query):
    tables = {"cd_purchases": (SCHEMA, FIRST, SECOND), "member_extract": (MEMBER_SCHEMA, MEMBERS_1, MEMBERS_2),
              "travel_bookings": (BOOKING_SCHEMA, BOOKINGS_1, BOOKINGS_2)}

    def deliver(number, mode):
        for name, (schema, *deliveries) in tables.items():
            part = spark.createDataFrame(deliveries[number], schema).coalesce(1)
            part.write.mode(mode).parquet(f"{scratch}/{mode}/{name}.parquet")

    def runs():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("streams/*/*/run-*")))

    deliver(1, "ignore")
    second = rows(query(spark, f"{scratch}/ignore"))
    deliver(0, "overwrite")
    before = runs()
    first = rows(query(spark, f"{scratch}/overwrite"))
    deliver(1, "overwrite")
    assert rows(query(spark, f"{scratch}/overwrite")) == second != first
    assert runs() == before + 2
    deliver(0, "append")
    query(spark, f"{scratch}/append")
    deliver(1, "append")
    query(spark, f"{scratch}/append")
    assert runs() == before + 3


def test_a_dead_query_stops_the_others(spark, scratch):
    def fail(batch, number):
        raise RuntimeError("made to fail")

    source = spark.readStream.format("rate").load().writeStream
    healthy = source.format("noop").option("checkpointLocation", f"{scratch}/a").start()
    dead = source.foreachBatch(fail).option("checkpointLocation", f"{scratch}/b").start()
    with pytest.raises(Exception, match="made to fail"):
        run_to_end([healthy, dead])
    assert not healthy.isActive


@pytest.mark.parametrize("start,read,columns", [
    (jobs.start_rfm_stream, jobs.read_rfm_stream, ["customer_id", "recency", "T", "frequency", "monetary_value"]),
    (jobs.start_daily_spend_stream, jobs.read_daily_spend_stream, ["date", "purchases", "amount"]),
    (jobs.start_member_dedup_stream, jobs.read_member_dedup_stream, [c.split()[0] for c in MEMBER_SCHEMA.split(", ")]),
    (jobs.start_booking_counts_stream, jobs.read_booking_counts_stream, ["booking_month", "reiscategorie", "bookings"]),
])
def test_stream_over_a_source_with_no_files_yet_is_empty(spark, scratch, start, read, columns):
    import os

    source, folder = f"{scratch}/in", f"{scratch}/job"
    os.makedirs(source)
    run(start, spark, source, folder)
    result = read(spark, f"{folder}/out")
    assert result.columns == columns
    assert result.count() == 0


def test_late_file_with_an_old_modification_time_still_counts(spark, scratch):
    import glob
    import os

    source, folder = f"{scratch}/in", f"{scratch}/job"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(source)
    run(jobs.start_daily_spend_stream, spark, source, folder)
    late = f"{scratch}/late"
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.parquet(late)
    for path in glob.glob(f"{late}/*.parquet"):
        target = f"{source}/late-{os.path.basename(path)}"
        os.rename(path, target)
        os.utime(target, (86400, 86400))
    run(jobs.start_daily_spend_stream, spark, source, folder)
    got = sum(r["purchases"] for r in jobs.read_daily_spend_stream(spark, f"{folder}/out").collect())
    assert got == sum(1 for r in FIRST + SECOND if r[1] is not None)


def test_member_dedup_stream_with_a_hot_row(spark, scratch):
    source, folder = f"{scratch}/in", f"{scratch}/job"
    hot = MEMBERS_1[0]
    # Made-up delivery: one member row repeated many times, plus two others.
    spark.createDataFrame([hot] * 3000 + MEMBERS_1[2:], MEMBER_SCHEMA).repartition(4).write.parquet(source)
    run(jobs.start_member_dedup_stream, spark, source, folder)
    spark.createDataFrame([hot] * 500 + MEMBERS_2, MEMBER_SCHEMA).repartition(2).write.mode("append").parquet(source)
    run(jobs.start_member_dedup_stream, spark, source, folder)
    out = jobs.read_member_dedup_stream(spark, f"{folder}/out")
    assert out.count() == 3
    assert rows(out) == rows(spark.createDataFrame(MEMBERS_1 + MEMBERS_2, MEMBER_SCHEMA).distinct())


def test_booking_counts_stream_with_a_hot_booking(spark, scratch):
    source, folder = f"{scratch}/in", f"{scratch}/job"
    hot = BOOKINGS_1[0]
    # Made-up deliveries: one booking repeated many times in both.
    spark.createDataFrame([hot] * 2000 + BOOKINGS_1[1:], BOOKING_SCHEMA).repartition(3).write.parquet(source)
    run(jobs.start_booking_counts_stream, spark, source, folder)
    spark.createDataFrame([hot] * 700 + BOOKINGS_2, BOOKING_SCHEMA).repartition(2).write.mode("append").parquet(source)
    run(jobs.start_booking_counts_stream, spark, source, folder)
    got = {(r[0], r[1]): r[2] for r in jobs.read_booking_counts_stream(spark, f"{folder}/out").collect()}
    assert got == {("2024-03", "Wintersport"): 1, ("2024-03", None): 1, ("2024-02", "Wintersport"): 1,
                   ("2024-03", "wintersport"): 1}
