"""Property tests: exact statistics against brute force on random inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from memberlens.operators.distributions import box_stats, histogram

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def hazen(xs: list, p: float) -> float:
    n = len(xs)
    h = min(max(n * p + 0.5, 1.0), float(n))
    lo, hi = xs[math.floor(h) - 1], xs[math.ceil(h) - 1]
    return lo + (h - math.floor(h)) * (hi - lo)


def brute_box(values: list) -> dict:
    xs = sorted(values)
    q1, median, q3 = hazen(xs, 0.25), hazen(xs, 0.5), hazen(xs, 0.75)
    iqr = q3 - q1
    return {
        "n": len(xs), "min": xs[0], "max": xs[-1], "q1": q1, "median": median, "q3": q3,
        "whisker_low": min(x for x in xs if x >= q1 - 1.5 * iqr),
        "whisker_high": max(x for x in xs if x <= q3 + 1.5 * iqr),
    }


rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-50, 150))),
    min_size=1, max_size=300,
)


@SETTINGS
@given(rows)
def test_grouped_box_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "g string, x int").repartition(5)
    got = {r["g"]: r.asDict() for r in box_stats(df, "x", ["g"]).collect()}
    groups = {}
    for g, x in data:
        if g is not None and x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, values in groups.items():
        expected = brute_box(values)
        for key, value in expected.items():
            assert math.isclose(got[g][key], value, rel_tol=1e-12, abs_tol=1e-12), (g, key)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=400))
def test_ungrouped_box_of_floats_matches_brute_force(spark, data):
    df = spark.createDataFrame([(x,) for x in data], "x double").repartition(7)
    got = box_stats(df, "x").collect()[0].asDict()
    kept = [x for x in data if x is not None and not math.isnan(x)]
    if not kept:
        assert got["n"] == 0
        return
    for key, value in brute_box(kept).items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=300),
       st.integers(1, 40))
def test_histogram_counts_sum_to_non_null_rows(spark, data, bins):
    df = spark.createDataFrame([(x,) for x in data], "x int")
    result = histogram(df, "x", bins=bins).collect()
    present = [x for x in data if x is not None]
    assert sum(r["members_count"] for r in result) == len(present)
    assert all(0 <= r["bin"] < bins for r in result)
    if present:
        lo, hi = min(present), max(present)
        for r in result:
            members = [x for x in present if (0 if hi == lo else min(math.floor((x - lo) * bins / (hi - lo)), bins - 1)) == r["bin"]]
            assert len(members) == r["members_count"]


def test_box_is_exact_when_groups_span_many_slices(spark):
    import random

    settings_before = {k: spark.conf.get(k) for k in (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "48")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        rng = random.Random(11)
        data = [(rng.choice("abc"), rng.gauss(0, 1) * (25 if rng.random() < 0.05 else 1)) for _ in range(20000)]
        got = {r["g"]: r.asDict() for r in box_stats(spark.createDataFrame(data, "g string, x double"), "x", ["g"]).collect()}
        for g in "abc":
            expected = brute_box([x for h, x in data if h == g])
            for key, value in expected.items():
                assert math.isclose(got[g][key], value, rel_tol=1e-12), (g, key)
    finally:
        for key, value in settings_before.items():
            spark.conf.set(key, value)


def brute_corr(pairs: list) -> float | None:
    kept = [(x, y) for x, y in pairs if x is not None and y is not None]
    n = len(kept)
    if n < 2:
        return None
    sx = sum(x for x, _ in kept)
    sy = sum(y for _, y in kept)
    var_x = n * sum(x * x for x, _ in kept) - sx * sx
    var_y = n * sum(y * y for _, y in kept) - sy * sy
    if var_x <= 0 or var_y <= 0:
        return None
    cov = n * sum(x * y for x, y in kept) - sx * sy
    return max(-1.0, min(1.0, cov / math.sqrt(float(var_x) * float(var_y))))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-100, 100)),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.integers(1900, 2024))), min_size=1, max_size=200))
def test_integer_correlations_match_brute_force_and_partitioning(spark, data):
    from memberlens.operators.features import correlation_matrix

    df = spark.createDataFrame(data, "a int, b int, c int")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    again = {(r[0], r[1]): r[2] for r in correlation_matrix(df.repartition(7), ["a", "b", "c"]).collect()}
    assert got == again
    columns = {"a": 0, "b": 1, "c": 2}
    for (p, q), value in got.items():
        expected = brute_corr([(row[columns[p]], row[columns[q]]) for row in data])
        if p == q and expected is not None:
            expected = 1.0
        if expected is None:
            assert value is None
        else:
            assert math.isclose(value, expected, rel_tol=1e-12, abs_tol=1e-12), (p, q)


def test_checkpointed_and_direct_counts_agree(spark):
    import random

    rng = random.Random(5)
    data = [(rng.choice(["a", "b", None]), rng.choice([None, rng.randint(-20, 90)])) for _ in range(3000)]
    df = spark.createDataFrame(data, "g string, x int")
    for settle in (True, False):
        boxes = sorted(tuple(r) for r in box_stats(df, "x", ["g"], settle=settle).collect())
        bins = sorted(tuple(r) for r in histogram(df, "x", 30, settle=settle).collect())
        if settle:
            expected = (boxes, bins)
        else:
            assert (boxes, bins) == expected
