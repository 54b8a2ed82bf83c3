"""Batch jobs and the command line: written tables read back as the queries return them."""

from __future__ import annotations

from pathlib import Path

from memberlens.__main__ import main
from memberlens.plans import members, products, rfm
from memberlens.plans.tables import TRAVEL


def same_rows(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_standard_members_round_trip(spark, odd, scratch):
    uncovered = members.write_standard_members(spark, odd, f"{scratch}/members", f"{scratch}/unmapped")
    assert uncovered == spark.read.parquet(f"{scratch}/unmapped").count() > 0
    assert same_rows(spark.read.parquet(f"{scratch}/members"), members.standardise_members(spark, odd))


def test_kept_label_codes_encode_like_fresh_ones(spark, odd, scratch):
    members.write_label_codes(spark, odd, f"{scratch}/codes")
    assert same_rows(members.encode_with_codes(spark, odd, f"{scratch}/codes"), members.encode_labels(spark, odd))


def test_standard_extract_round_trip(spark, odd, scratch):
    products.write_standard_extract(spark, odd, TRAVEL, f"{scratch}/travel")
    assert same_rows(spark.read.parquet(f"{scratch}/travel"), products.standardise_travel_bookings(spark, odd))


def test_command_line_jobs(spark, odd, scratch):
    assert main(["rfm-summary", f"{odd}/cd_purchases.parquet", f"{scratch}/rfm"]) == 0
    assert same_rows(spark.read.parquet(f"{scratch}/rfm"), rfm.rfm_summary(spark, odd))
    assert main(["standardise-extract", "golf", odd, f"{scratch}/golf"]) == 0
    assert same_rows(spark.read.parquet(f"{scratch}/golf"), products.standardise_golf_trips(spark, odd))
    assert main(["check-join-dates", odd, f"{scratch}/quarantine"]) == 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0


def test_standard_members_with_a_json_dictionary(spark, odd, scratch):
    import json

    from memberlens.plans.tables import dictionary
    from tests.test_members import as_document

    translation = dictionary(spark, odd)
    with open(f"{scratch}/translation.json", "w", encoding="utf-8") as f:
        json.dump(as_document(translation), f)
    assert main(["standardise-members", odd, f"{scratch}/members", "--dictionary-json", f"{scratch}/translation.json"]) == 0
    assert same_rows(spark.read.parquet(f"{scratch}/members"), members.standardise_members(spark, odd))


def test_stream_command_processes_present_files(spark, scratch):
    from memberlens.streaming import jobs

    # Made-up purchases delivered as one file.
    rows = [(1, None, 1, 2.5), (1, None, 1, 1.0), (2, None, 1, 3.0)]
    spark.createDataFrame(rows, "id int, date date, cds_bought int, spent float").write.parquet(f"{scratch}/in")
    assert main(["stream", "rfm", f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", "--once"]) == 0
    result = jobs.read_rfm_stream(spark, f"{scratch}/out").collect()
    assert [(r["customer_id"], r["frequency"], r["monetary_value"]) for r in result] == [(1, 1, 1.75)]


def test_remaining_commands(spark, odd, scratch):
    from memberlens.plans import profile

    assert main(["label-codes", odd, f"{scratch}/codes"]) == 0
    assert same_rows(spark.read.parquet(f"{scratch}/codes"), members.label_codes(spark, odd))
    assert main(["member-profile", odd, f"{scratch}/profile"]) == 0
    assert same_rows(spark.read.parquet(f"{scratch}/profile/cohort_year"), members.cohort_year(spark, odd))
    assert sorted(p.name for p in Path(f"{scratch}/profile").iterdir()) == sorted(profile.PROFILE_KEYS)
    assert main(["source-inventory", odd]) == 0


def test_uncovered_values_are_reported_before_the_table_is_written(spark, odd, scratch, caplog, monkeypatch):
    import logging
    import os

    from memberlens.plans import members as member_plans

    output = f"{scratch}/members"
    seen_before_write = []
    original = member_plans.log.warning

    def warning(*args, **kwargs):
        seen_before_write.append(os.path.exists(output))
        original(*args, **kwargs)

    monkeypatch.setattr(member_plans.log, "warning", warning)
    with caplog.at_level(logging.WARNING, logger="memberlens.plans.members"):
        uncovered = member_plans.write_standard_members(spark, odd, output)
    assert uncovered > 0
    assert seen_before_write and not any(seen_before_write)
    assert "not in the dictionary" in caplog.text
