"""Profile, valuation and quality jobs, and laws that tie queries together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlens.plans import members, products, profile, quality, valuation
from memberlens.plans.tables import raw_members, standard_members


def test_member_profile_holds_every_section(spark, odd):
    df = profile.member_profile(spark, odd)
    assert df.columns == profile.PROFILE_COLUMNS
    sections = {r[0] for r in df.select("section").distinct().collect()}
    assert sections == set(profile.PROFILE_KEYS)
    box = {r["metric"]: r["value"] for r in df.where("section = 'age_box'").collect()}
    expected = members.age_box(spark, odd).collect()[0].asDict()
    assert box == {k: float(v) for k, v in expected.items()}


def test_written_profile_tables(spark, odd, scratch):
    written = profile.write_member_profile(spark, odd, scratch)
    assert set(written) == set(profile.PROFILE_KEYS)
    single = {
        "top_postcodes": members.top_postcodes, "correlation_matrix": members.correlation_matrix,
        "cohort_month": members.cohort_month, "cohort_year_type": members.cohort_year_type,
        "age_histogram": members.age_histogram, "age_box_by_type": members.age_box_by_type,
        "category_order": profile.category_order, "schema_profile": profile.schema_profile,
        "null_counts": profile.null_counts, "label_codes": members.label_codes,
    }
    for name, query in single.items():
        table, wanted = spark.read.parquet(f"{scratch}/{name}"), query(spark, odd)
        assert sorted(map(str, table.collect())) == sorted(map(str, wanted.select(table.columns).collect())), name


def test_valuation_scores_every_member_once(spark, odd):
    scores = valuation.member_valuation(spark, odd)
    keys = raw_members(spark, odd).select("hashed_klantnummer").distinct().count()
    assert scores.count() == keys
    assert scores.select("hashed_customer_number").distinct().count() == keys
    bounds = scores.agg(F.min("value_score"), F.max("value_score")).collect()[0]
    assert 0 <= bounds[0] <= bounds[1] <= 100
    assert scores.where("value_segment NOT IN ('high', 'medium', 'low')").count() == 0


def test_valuation_rewards_holdings(spark, odd):
    scores = valuation.member_valuation(spark, odd)
    idle = scores.where("travel_bookings = 0 AND golf_trips = 0 AND insurance_policies = 0 AND tenure_years IS NULL")
    assert idle.where("value_score <> 0").count() == 0
    busy = scores.orderBy(F.desc("travel_bookings")).first()
    assert busy["value_score"] > 0


def test_quarantine_and_strict_check(spark, odd, scratch):
    rows = quality.check_join_dates(spark, odd, f"{scratch}/quarantine")
    invalid = quality.join_date_quality(spark, odd).agg(F.sum("rows")).collect()[0][0]
    assert rows == invalid > 0
    with pytest.raises(quality.InvalidJoinDates):
        quality.check_join_dates(spark, odd, f"{scratch}/quarantine", strict=True)


def test_report_sources_returns_inventory(spark, odd):
    inventory = {r[0]: r[1] for r in quality.report_sources(spark, odd).collect()}
    assert set(inventory) == {"member_extract", "travel_bookings", "golf_trips", "insurance_policies"}


def test_invalid_dates_equal_the_nulls_parsing_adds(spark, odd):
    members_df = standard_members(spark, odd)
    raw = raw_members(spark, odd).distinct()
    added = members_df.where("join_date IS NULL").count() - raw.where("eerste_verenigingsdatum IS NULL").count()
    assert quality.join_date_quality(spark, odd).agg(F.sum("rows")).collect()[0][0] == added


def test_unmapped_values_equal_the_nulls_recoding_adds(spark, odd):
    raw = raw_members(spark, odd).distinct()
    got = {r[0]: r[1] for r in quality.unmapped_values(spark, odd).groupBy("column_name").agg(F.sum("rows")).collect()}
    std = standard_members(spark, odd)
    pairs = {"membership_type": "lidsoort", "cardcolor": "kaartkleur", "membership_channel": "lidmaatschapskanaal"}
    for column, raw_column in pairs.items():
        extra = std.where(F.col(column).isNull()).count() - raw.where(F.col(raw_column).isNull()).count()
        assert got.get(column, 0) == extra


def test_cohort_laws(spark, odd):
    years = {r[0]: r[1] for r in members.cohort_year(spark, odd).collect()}
    for query, column in [(members.cohort_year_type, "membership_type"),
                          (members.cohort_year_channel, "membership_channel"),
                          (members.cohort_year_cardcolor, "cardcolor")]:
        summed = query(spark, odd).groupBy("year_joined").agg(F.sum("members_count")).collect()
        assert all(total <= years[year] for year, total in summed)
    months = members.cohort_month(spark, odd).agg(F.sum("members_count")).collect()[0][0]
    assert months == standard_members(spark, odd).count()


def test_activity_counts_each_member_key_once(spark, odd):
    activity = products.member_activity_summary(spark, odd)
    assert activity.count() == activity.select("hashed_customer_number").distinct().count()
    assert activity.where("travel_bookings < 0 OR golf_trips < 0 OR insurance_policies < 0").count() == 0


def test_household_flags(spark, odd):
    households = members.household_sizes(spark, odd)
    keys = {r[0] for r in standard_members(spark, odd).select("hashed_customer_number").distinct().collect()}
    for row in households.collect():
        assert row["main_found"] == (row["hashed_main_customer_number"] in keys)


def test_policy_overlap_counts_first_and_last_day(spark):
    import datetime as dt

    from memberlens.operators.activity import policy_overlap

    day = dt.date
    # Made-up policies: two that meet, one still running, one that ends before it starts, and missing values.
    policies = spark.createDataFrame(
        [("a", "car", day(2024, 1, 10), day(2024, 1, 20)), ("a", "car", day(2024, 1, 20), day(2024, 2, 1)),
         ("b", "car", day(2024, 1, 10), None), ("b", "car", day(2024, 1, 10), None), ("c", "home", day(2024, 2, 1), day(2024, 1, 1)),
         (None, "car", day(2024, 1, 1), None), ("a", None, day(2024, 1, 1), None), ("c", "Car", None, None)],
        "hashed_klantnummer string, product string, startdatum date, einddatum date",
    )
    travel = spark.createDataFrame(
        [("a", dt.datetime(2024, 2, 1, 23, 59)), ("b", dt.datetime(2024, 1, 9, 23, 59)), ("c", dt.datetime(2024, 1, 15)),
         (None, dt.datetime(2024, 1, 15)), ("b", None)],
        "hashed_klantnummer string, boekingsdatum timestamp_ntz",
    )
    golf = spark.createDataFrame([("a", day(2024, 1, 10)), ("b", day(2030, 1, 1))], "hashed_klantnummer string, startdatum date")
    found = {r[0]: tuple(r[1:]) for r in policy_overlap(policies, travel, golf).collect()}
    assert found == {"car": (2, 1, 2), "home": (0, 0, 0), "Car": (0, 0, 0)}
