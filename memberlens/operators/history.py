"""Events of a key in time: the last one before a moment, how long contracts last, and orders that recur."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.operators.standardise import deduplicate
from memberlens.session import materialise


def last_before(moments: DataFrame, events: DataFrame, period: Callable[[Column], Column] = F.year) -> DataFrame:
    """``(key, time, event)``: for every moment of a key its last event strictly before.

    ``moments`` has ``key`` and ``time``, ``events`` also a ``value``.  ``event``
    is a struct of ``time`` and ``value``, or null; of several events at one time
    the smallest non-null value counts.  Null keys and times match nothing and
    are left out; repeated rows change nothing.

    Rows are merged in order within a key's ``period``, and each period hands its
    last event on to the next, so that a key with a large part of all rows is
    spread over as many tasks as it has periods.
    """
    known = events.where("key IS NOT NULL AND time IS NOT NULL").groupBy("key", "time").agg(F.min("value").alias("value"))
    asked = moments.select("key", "time").where("key IS NOT NULL AND time IS NOT NULL").distinct()
    merged = known.select("key", "time", F.struct("time", "value").alias("event"), F.lit(False).alias("asked")).unionByName(
        asked.withColumns({"event": F.lit(None), "asked": F.lit(True)})
    )
    merged = materialise(merged.withColumn("period", period(F.col("time"))), "history-merged")
    # An event at the moment itself sorts behind it, as it is not before it.
    inside = Window.partitionBy("key", "period").orderBy("time", F.desc("asked")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    handed = merged.groupBy("key", "period").agg(F.max("event.time").alias("last"), F.max_by("event", "event.time").alias("event"))
    handed = handed.select("key", "period", F.last("event", ignorenulls=True).over(before).alias("handed"))
    own = merged.withColumn("event", F.last("event", ignorenulls=True).over(inside)).where("asked")
    return own.join(handed, ["key", "period"]).select("key", "time", F.coalesce("event", "handed").alias("event"))


def booking_last_trip(bookings: DataFrame, trips: DataFrame, key: str = "hashed_klantnummer") -> DataFrame:
    """Every booking's last golf trip by the same member that started on an earlier day.

    One row per ``boekingsnummer`` with ``golf_product``, ``golf_start`` and
    ``days_since``, all null without such a trip.
    """
    booked = bookings.groupBy("boekingsnummer").agg(F.min(F.struct(key, F.col("boekingsdatum").cast("date").alias("time"))).alias("row"))
    booked = booked.select("boekingsnummer", F.col(f"row.{key}").alias("key"), "row.time")
    started = trips.select(F.col(key).alias("key"), F.col("startdatum").alias("time"), F.col("product").alias("value"))
    return booked.join(last_before(booked, started), ["key", "time"], "left").select(
        "boekingsnummer",
        F.col("event.value").alias("golf_product"),
        F.col("event.time").alias("golf_start"),
        F.datediff("time", "event.time").alias("days_since"),
    )


def policy_survival(policies: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long policies last, per product and number of days.

    Policies are censored at the analysis date, the latest start of all rows:
    one that has no end by then still runs.  Rows without a product or start,
    and those that end before they start, are left out; repeated rows count once.
    One row per product and duration at which a policy ended, with the policies
    ``at_risk``, those that ``ended`` and the share that lasts longer.

    Policies are counted per duration first, so a window holds one row per day.
    """
    rows = deduplicate(policies)
    today = policies.agg(F.max("startdatum")).scalar()
    usable = rows.where("product IS NOT NULL AND startdatum IS NOT NULL AND (einddatum IS NULL OR einddatum >= startdatum)")
    over = F.coalesce(F.col("einddatum") <= F.col("today"), F.lit(False))
    lengths = usable.withColumn("today", today).select(
        "product", over.alias("over"), F.datediff(F.when(over, F.col("einddatum")).otherwise(F.col("today")), "startdatum").alias("days")
    )
    counts = lengths.groupBy("product", "days").agg(F.count(F.lit(1)).alias("policies"), F.count_if("over").alias("ended"))
    longer = Window.partitionBy("product").orderBy(F.desc("days"))
    shorter = Window.partitionBy("product").orderBy("days")
    return (
        counts.withColumn("at_risk", F.sum("policies").over(longer))
        .where("ended > 0")
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
        .select("product", "days", "at_risk", "ended", "survival")
    )


def frequent_sequences(taken: DataFrame, one_in: int = 200) -> DataFrame:
    """Orders of two or more items that at least one in ``one_in`` keys follow.

    ``taken`` has ``key``, ``item`` and ``day``.  A key follows a sequence if it
    took the items in that order, each on a later day than the one before.
    Returns ``sequence`` and ``members``, the number of keys.  Rows with a null
    are ignored and repeats change nothing.

    Sequences grow by one item a round.  For each key only the earliest day on
    which it completes a sequence matters, so a key has one row per sequence,
    however often it took the items; sequences that too few follow are not
    continued.
    """
    days = taken.select("key", "item", "day").dropna().groupBy("key", "item").agg(F.sort_array(F.collect_set("day")).alias("days"))
    days = materialise(days, "sequence-days")
    least = F.lit(days.select("key").distinct().count() / one_in)
    items = days.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("item")
    days = materialise(days.join(items, "item", "left_semi"), "sequence-items")
    reached = days.select("key", F.array("item").alias("sequence"), F.get("days", F.lit(0)).alias("day"))
    found = None
    while True:
        later = F.filter("days", lambda d: d > F.col("day"))
        longer = reached.join(days, "key").select("key", F.concat("sequence", F.array("item")).alias("sequence"), F.get(later, F.lit(0)).alias("day"))
        longer = materialise(longer.where("day IS NOT NULL"), "sequence-reached")
        counts = longer.groupBy("sequence").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= least)
        counts = materialise(counts, "sequence-counts")
        found = counts if found is None else found.unionByName(counts)
        if counts.isEmpty():
            return found
        reached = longer.join(counts, "sequence", "left_semi")
