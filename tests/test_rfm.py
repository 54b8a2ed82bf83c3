"""RFM rules on small hand-made purchase logs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from memberlens.operators.rfm import analysis_date, rfm_summary
from memberlens.plans.rfm import run_rfm_summary, run_rfm_summary_elapsed

D = dt.date
T = dt.datetime

# Made-up purchases covering the edge cases: a row with no customer sets
# the analysis date, a same-day repeat, null dates and amounts, a refund,
# a one-time buyer and a customer with no dates at all.
TX_EDGE = [
    (1, D(2024, 1, 1), 1, 10.0),
    (1, D(2024, 1, 11), 2, 20.0),
    (1, D(2024, 1, 31), 3, 60.0),
    (2, D(2024, 2, 10), 1, 5.0),
    (3, D(2024, 1, 15), 1, 8.0),
    (3, D(2024, 1, 15), 1, 8.0),
    (4, D(2024, 1, 5), 1, None),
    (4, None, 1, 30.0),
    (4, D(2024, 1, 25), 1, -10.0),
    (5, None, 1, None),
    (5, None, 1, None),
    (None, D(2024, 3, 1), 1, 99.0),
    (None, D(2024, 2, 1), 1, 1.0),
]
TX_SCHEMA = "id int, date date, cds_bought int, spent float"


@pytest.fixture()
def tx(spark):
    return spark.createDataFrame(TX_EDGE, TX_SCHEMA)


def by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_calendar_summary_edge_rows(tx):
    rows = by_customer(rfm_summary(tx))
    assert set(rows) == {1, 3, 4, 5}
    assert rows[1] == dict(customer_id=1, recency=30, T=60, frequency=2, monetary_value=30.0)
    assert rows[3] == dict(customer_id=3, recency=0, T=46, frequency=1, monetary_value=8.0)
    assert rows[4] == dict(customer_id=4, recency=20, T=56, frequency=2, monetary_value=10.0)
    assert rows[5] == dict(customer_id=5, recency=None, T=None, frequency=1, monetary_value=None)


def test_summary_types(tx):
    types = dict(rfm_summary(tx).dtypes)
    assert types == {"customer_id": "int", "recency": "int", "T": "int", "frequency": "bigint",
                     "monetary_value": "double"}


def test_analysis_date_counts_every_row(tx):
    row = analysis_date(tx).collect()[0]
    assert row["analysis_date"] == D(2024, 3, 1)
    assert row["input_rows"] == len(TX_EDGE)


# Made-up timed purchases: 23:00 to 01:00 the next day, a NaN amount.
TX_TIME = [
    (1, T(2024, 1, 1, 23), float("nan")),
    (1, T(2024, 1, 2, 1), 10.0),
    (2, T(2024, 1, 5, 12), 7.0),
]
TX_TIME_SCHEMA = "id int, date timestamp_ntz, spent double"


def test_calendar_and_elapsed_days_differ_near_midnight(spark):
    tx = spark.createDataFrame(TX_TIME, TX_TIME_SCHEMA)
    calendar = by_customer(rfm_summary(tx, days="calendar", skip_nan=False))[1]
    elapsed = by_customer(rfm_summary(tx, days="elapsed", skip_nan=True))[1]
    assert (calendar["recency"], calendar["T"], calendar["frequency"]) == (1, 4, 1)
    assert math.isnan(calendar["monetary_value"])
    assert (elapsed["recency"], elapsed["T"], elapsed["frequency"]) == (0, 3, 1)
    assert elapsed["monetary_value"] == 10.0


def test_rules_agree_on_midnight_times(spark, tx):
    timed = tx.selectExpr("id", "cast(date as timestamp_ntz) as date", "cast(spent as double) as spent")
    calendar = by_customer(rfm_summary(tx))
    elapsed = by_customer(rfm_summary(timed, days="elapsed", skip_nan=True))
    assert calendar == elapsed


def test_empty_log_gives_empty_summary_with_schema(spark):
    empty = spark.createDataFrame([], TX_SCHEMA)
    result = rfm_summary(empty)
    assert result.collect() == []
    assert result.columns == ["customer_id", "recency", "T", "frequency", "monetary_value"]


def test_laws_on_real_log(spark, sf001):
    from memberlens.plans.rfm import rfm_summary as query

    df = query(spark, sf001)
    bad = df.where("recency < 0 OR recency > T OR frequency < 1").count()
    assert bad == 0


def test_repartitioning_changes_nothing(spark, sf001):
    from memberlens.plans.tables import purchases

    tx = purchases(spark, sf001)
    first, *others = [
        sorted(map(tuple, rfm_summary(df).collect())) for df in (tx, tx.repartition(3), tx.repartition(17, "date"))
    ]
    for other in others:
        assert [r[:4] for r in other] == [r[:4] for r in first]
        assert [r[4] or 0 for r in other] == pytest.approx([r[4] or 0 for r in first], rel=1e-9, abs=1e-9, nan_ok=True)


def test_amounts_of_any_size_are_averaged(spark):
    # Made-up amounts: below a cent, beyond any currency, infinite and not a number.
    amounts = {1: [0.004, 0.004], 2: [1e17, 3e17], 3: [float("inf"), 1.0], 4: [float("nan"), 1.0], 5: [None, None], 6: [None, 7.5]}
    rows = [(key, amount) for key, own in amounts.items() for amount in own]
    tx = spark.createDataFrame(rows, "id int, spent double").withColumn("date", F.lit("2024-01-01").cast("date"))
    means = {r["customer_id"]: r["monetary_value"] for r in rfm_summary(tx).collect()}
    assert means.pop(4) != means.get(4)  # NaN
    assert means == {1: 0.004, 2: 2e17, 3: float("inf"), 5: None, 6: 7.5}
    assert {r["customer_id"]: r["monetary_value"] for r in rfm_summary(tx, skip_nan=True).collect()}[4] == 1.0


def test_batch_job_writes_once_and_replaces(spark, tx, scratch):
    source = f"{scratch}/purchases"
    tx.write.parquet(source)
    output = f"{scratch}/rfm"
    assert run_rfm_summary(spark, source, output) == len(TX_EDGE)
    assert run_rfm_summary(spark, source, output) == len(TX_EDGE)
    assert spark.read.parquet(output).count() == 4


def test_elapsed_job_parses_text_times_strictly(spark, scratch):
    schema = "id bigint, date string, cds_bought int, spent double"
    good = f"{scratch}/good"
    # Made-up timed purchases stored with their times as text.
    spark.createDataFrame([(1, "2024-01-01 23:00:00", 1, 1.0), (1, "2024-01-02 01:00:00", 1, 3.0)],
                          schema).write.parquet(good)
    assert run_rfm_summary_elapsed(spark, good, f"{scratch}/good_out") == 2
    row = spark.read.parquet(f"{scratch}/good_out").collect()[0]
    assert (row["recency"], row["T"], row["monetary_value"]) == (0, 0, 2.0)

    bad = f"{scratch}/bad"
    # Made-up rows: the second time is not a timestamp.
    spark.createDataFrame([(1, "2024-01-01 10:00:00", 1, 1.0), (1, "not a time", 1, 2.0)],
                          schema).write.parquet(bad)
    with pytest.raises(Exception, match="not a valid timestamp"):
        run_rfm_summary_elapsed(spark, bad, f"{scratch}/bad_out")


def test_day_rules_ignore_the_session_time_zone(spark):
    from memberlens.functions.dates import days_between, epoch_micros

    # Made-up times around the 2021 spring daylight-saving change in New York,
    # one inside the skipped hour.
    rows = [(T(2021, 3, 13, 12), T(2021, 3, 14, 12)), (T(2021, 3, 14, 2, 30), T(2021, 3, 15, 2, 15)),
            (T(1969, 12, 31, 23, 59, 59, 999999), T(1970, 1, 1)), (T(2024, 1, 1, 23), T(2024, 1, 2, 1))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Australia/Lord_Howe"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(days_between("s", "e", "elapsed"), days_between("s", "e", "calendar"),
                                     epoch_micros("s")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert [tuple(r)[:2] for r in results[0]] == [(1, 1), (0, 1), (0, 1), (0, 1)]
    assert results[0][2][2] == -1
