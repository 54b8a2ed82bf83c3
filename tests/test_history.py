"""Events in time, stored deliveries and audience summaries against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from memberlens.operators.audiences import audience_overlap, audience_summaries
from memberlens.operators.history import frequent_sequences, last_before
from memberlens.plans import products
from memberlens.plans.tables import raw_members
from memberlens.sources.deliveries import read_delivery, read_history, take_delivery
from tests.compare import differences

DAY = dt.date(2019, 12, 1)


@pytest.mark.parametrize("query", ["booking_last_golf_trip", "policy_survival"])
def test_queries_equal_their_sql_on_odd_tables(spark, odd, query):
    assert not differences(getattr(products, query)(spark, odd), odd, getattr(products, f"{query.upper()}_SQL"))


def test_last_event_is_found_across_years_also_for_a_frequent_key(spark):
    draw = random.Random(1)
    keys = [None, "a", "b"] + ["often"] * 3

    def row():
        return draw.choice(keys), draw.choice([None] + [DAY + dt.timedelta(draw.randrange(1500)) for _ in range(30)])

    events = [(*row(), draw.choice([None, "x", "y"])) for _ in range(300)]
    moments = [row() for _ in range(900)]
    found = last_before(spark.createDataFrame(moments, "key string, time date"), spark.createDataFrame(events, "key string, time date, value string"))
    wanted = {}
    for key, time in moments:
        if key and time:
            days = [t for k, t, _ in events if k == key and t and t < time]
            last = max(days, default=None)
            wanted[key, time] = last and (last, min((v for k, t, v in events if (k, t) == (key, last) and v), default=None))
    assert {(r.key, r.time): r.event and tuple(r.event) for r in found.collect()} == wanted


def test_sequences_are_those_that_enough_keys_follow(spark):
    draw = random.Random(7)
    rows = [(f"k{draw.randrange(40)}", draw.choice("abcd"), DAY + dt.timedelta(draw.randrange(9))) for _ in range(160)]
    rows += rows[:20] + [(None, "a", DAY), ("k1", None, DAY), ("k1", "a", None)]
    found = {tuple(r.sequence): r.members for r in frequent_sequences(spark.createDataFrame(rows, "key string, item string, day date"), 8).collect()}
    days = defaultdict(set)
    for key, item, day in rows:
        if key and item and day:
            days[key].add((day, item))
    counts = Counter()
    for own in days.values():
        follow = {((), dt.date.min)}
        reached = set()
        while follow:
            follow = {(s + (i,), d) for s, end in follow for d, i in own if d > end}
            reached |= {s for s, _ in follow}
        counts.update(reached)
    assert found == {s: n for s, n in counts.items() if len(s) > 1 and 8 * n >= len(days)}
    assert max(map(len, found)) > 2


def test_deliveries_can_be_read_back_and_taken_again(spark, odd, scratch):
    members = raw_members(spark, odd)
    parts = {DAY: members.where("leeftijd < 60"), DAY + dt.timedelta(9): members.where("leeftijd > 30 OR leeftijd IS NULL"), DAY + dt.timedelta(30): members}
    for date, part in parts.items():
        take_delivery(spark, scratch, part, date)
    history = read_history(spark, scratch, members.schema)
    before = Counter(map(tuple, history.collect()))
    for date, part in parts.items():
        assert Counter(map(tuple, read_delivery(history, date).collect())) == Counter(map(tuple, part.distinct().collect()))
    take_delivery(spark, scratch, members, date)
    assert Counter(map(tuple, read_history(spark, scratch, members.schema).collect())) == before
    assert any(n[-1] for n in before) and len(before) > members.distinct().count()
    with pytest.raises(ValueError):
        take_delivery(spark, scratch, members, DAY)


def test_overlaps_are_within_their_error(spark):
    rows = spark.range(200_000).selectExpr("'all' AS kind", "IF(id % 3 = 0, 'third', 'rest') AS name", "CAST(id AS string) AS key")
    others = spark.range(150_000, 400_000).selectExpr("'late' AS kind", "'x' AS name", "CAST(id AS string) AS key")
    found = {r.name: r for r in audience_overlap(audience_summaries(rows.union(rows)), audience_summaries(others)).collect()}
    for name, size, both in (("third", 66_667, 16_667), ("rest", 133_333, 33_333)):
        either = size + 250_000 - both
        assert abs(found[name].either_estimate - either) < 0.03 * either
        assert abs(found[name].both_estimate - both) < 0.03 * either
