"""Quality reports on small hand-made member extracts."""

from __future__ import annotations

import pytest

from memberlens.functions.translate import Dictionary
from memberlens.operators.activity import household_sizes
from memberlens.operators.quality import date_quality, key_conflicts, unmapped_values
from memberlens.operators.standardise import MEMBER_RAW_COLUMNS, standardise_members

SCHEMA = ", ".join(f"{c} {'int' if c == 'leeftijd' else 'string'}" for c in MEMBER_RAW_COLUMNS)
RENAMES = {"hashed_klantnummer": "hashed_customer_number", "lidsoort": "membership_type",
           "hashed_hoofdlid_klantnummer": "hashed_main_customer_number", "leeftijd": "age",
           "postcode_6p": "postcode", "eerste_verenigingsdatum": "join_date",
           "lidmaatschapskanaal": "membership_channel", "kaartkleur": "cardcolor"}
RECODINGS = {"membership_type": {"exlid": "former_member", "partnerlid": "partner_member"},
             "membership_channel": {"Online": "online"},
             "cardcolor": {"goud": "gold"}}
ENTRIES = [("columns", None, a, b) for a, b in RENAMES.items()]
ENTRIES += [("values", column, a, b) for column, own in RECODINGS.items() for a, b in own.items()]
PLACEHOLDER = "0" * 32
# Made-up member rows: repeats, case and white-space variants of category
# values, a placeholder main-member key, a key with two versions and odd dates.
ROWS = [
    ("a", "exlid", PLACEHOLDER, 30, "1000AA", "2004-03-01", "Online", "goud"),
    ("a", "exlid", PLACEHOLDER, 30, "1000AA", "2004-03-01", "Online", "goud"),
    ("a", "exlid", PLACEHOLDER, 31, "1000AA", "2004-03-01", "Online", "Goud"),
    ("b", "partnerlid", "a", 32, "1000AA", " 2004-03-20 ", "Online ", "goud"),
    ("c", "Exlid", "a", 33, "1000 AA", "", "online", None),
    ("d", None, "zz", None, None, "onbekend", None, "goud"),
    ("e", "exlid", "zz", 35, "1000aa", "2021-02-29", "Online", "goud"),
    ("f", "exlid", None, 36, "2000BB", "onbekend", "Online", "goud"),
]


@pytest.fixture(scope="module")
def dictionary(spark):
    return Dictionary(spark.createDataFrame(ENTRIES, "section string, column_name string, source_text string, target_text string"))


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_unmapped_values_compare_exactly(raw, dictionary):
    got = {(r[0], r[1]): r[2] for r in unmapped_values(raw, dictionary).collect()}
    assert got == {("membership_type", "Exlid"): 1, ("membership_channel", "Online "): 1,
                   ("membership_channel", "online"): 1, ("cardcolor", "Goud"): 1}


def test_invalid_dates_per_distinct_text(raw):
    got = {r[0]: r[1] for r in date_quality(raw).collect()}
    assert got == {"": 1, "onbekend": 2, "2021-02-29": 1}


def test_key_conflicts_count_distinct_versions(raw):
    assert {r[0]: r[1] for r in key_conflicts(raw).collect()} == {"a": 2}


def test_households_flag_placeholder_and_missing_mains(raw, dictionary):
    members = standardise_members(raw, dictionary)
    got = {r[0]: (r[1], r[2]) for r in household_sizes(members).collect()}
    assert got == {PLACEHOLDER: (2, False), "a": (2, True), "zz": (2, False)}
