"""Lapses, matches and visits: rows arrive in any order, and jobs stop and go on."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import duckdb

from memberlens.streaming import jobs
from memberlens.streaming.updates import run_to_end


def halves(spark, frame, folder: str):
    """Write a shuffled half of the rows, repeats among them, then the other half when asked again."""
    rows = frame.collect()
    random.Random(3).shuffle(rows)
    for part in (rows[: len(rows) // 2], rows[len(rows) // 2 :] + rows[:5]):
        spark.createDataFrame(part, frame.schema).coalesce(2).write.mode("append").parquet(folder)
        yield


def test_visits_join_when_late_events_arrive(spark, scratch):
    start, draw = dt.datetime(2024, 1, 1), random.Random(8)
    rows = [(i, start + dt.timedelta(minutes=draw.randrange(2000)), draw.choice([1, 2, 2, None]), "view", 1.0, None) for i in range(300)]
    rows += [(900, start, 9, "a", None, None), (901, start + dt.timedelta(minutes=30), 9, "a", None, None), (902, None, 1, "a", None, None)]
    rows += [(903, start + dt.timedelta(minutes=60, microseconds=1), 9, "a", None, None), (900, start, 9, "b", None, None)]
    for _ in halves(spark, spark.createDataFrame(rows, jobs.EVENT_SCHEMA), f"{scratch}/in"):
        run_to_end(jobs.start_event_sessions_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"))
    wanted = []
    for ts, user in sorted((ts, user) for _, ts, user, *_ in set(rows) if ts and user):
        last = next((v for v in reversed(wanted) if v[0] == user), None)
        if last and ts - last[2] <= dt.timedelta(minutes=30):
            last[2:] = [ts, last[3] + 1]
        else:
            wanted.append([user, ts, ts, 1])
    assert sorted(map(tuple, jobs.read_event_sessions_stream(spark, f"{scratch}/out").collect())) == sorted(map(tuple, wanted))


def test_late_purchases_take_lapses_back(spark, odd, scratch):
    purchases = spark.read.parquet(f"{odd}/cd_purchases.parquet")
    for _ in halves(spark, purchases, f"{scratch}/in"):
        run_to_end(jobs.start_lapse_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"))
    wanted = duckdb.sql(f"""
        WITH d AS (SELECT DISTINCT id, date FROM '{odd}/cd_purchases.parquet' WHERE id IS NOT NULL AND date IS NOT NULL),
        n AS (SELECT *, lead(date) OVER (PARTITION BY id ORDER BY date) AS again FROM d)
        SELECT * FROM n WHERE coalesce(again, (SELECT max(date) FROM '{odd}/cd_purchases.parquet')) - date > 365
    """).fetchall()
    found = [tuple(r) for r in jobs.read_lapse_stream(spark, f"{scratch}/out").collect()]
    assert len(found) > 50 and Counter(found) == Counter(wanted)


def test_matches_are_written_once_whichever_side_is_late(spark, odd, scratch):
    bookings, policies = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("travel_bookings", "insurance_policies"))
    members = [r[0] for r in bookings.select("hashed_klantnummer").distinct().limit(20).collect()]
    more = [(m, "p", dt.date(2015, 1, 1) + dt.timedelta(7 * i), None) for m in members for i in range(60)]
    policies = policies.union(spark.createDataFrame(more, jobs.POLICY_SCHEMA))
    for _ in zip(halves(spark, bookings, f"{scratch}/b"), halves(spark, policies, f"{scratch}/p")):
        run_to_end(jobs.start_booking_policy_stream(spark, f"{scratch}/b", f"{scratch}/p", f"{scratch}/out", f"{scratch}/state"))
    wanted = duckdb.sql(f"""
        SELECT boekingsnummer, product, startdatum, einddatum
        FROM (SELECT DISTINCT * FROM '{scratch}/b/*.parquet') b JOIN (SELECT DISTINCT * FROM '{scratch}/p/*.parquet') p USING (hashed_klantnummer)
        WHERE startdatum - CAST(boekingsdatum AS DATE) BETWEEN 0 AND 90
    """).fetchall()
    found = [tuple(r) for r in jobs.read_booking_policy_stream(spark, f"{scratch}/out").collect()]
    assert len(found) > 20 and Counter(found) == Counter(wanted)
