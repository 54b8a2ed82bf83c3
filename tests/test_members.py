"""Member standardisation and profile statistics on a small hand-made extract."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from memberlens.functions.translate import load_dictionary, translate_columns
from memberlens.operators.distributions import box_outliers, box_stats, histogram
from memberlens.operators.features import correlation_matrix, encode_labels, fit_labels
from memberlens.operators.profile import category_counts, category_order, count_by, null_counts, top_values
from memberlens.operators.standardise import (
    CATEGORY_COLUMNS,
    MEMBER_RAW_COLUMNS,
    add_join_date_parts,
    standardise_members,
    translate_members,
)
from memberlens.sources.inventory import duplicate_report

# Made-up member rows: a repeated row, an unmapped type ('overig'), a
# colour in the wrong case ('Goud'), a missing age, postcode and date, an
# unparseable date and an age outlier.
MEMBERS_EDGE = [
    ("a", "exlid", None, 30, "1000AA", "2004-03-01", "Online", "blauw"),
    ("a", "exlid", None, 30, "1000AA", "2004-03-01", "Online", "blauw"),
    ("b", "partnerlid", "a", 32, "1000AA", "2004-03-20", "Winkels", "zilver"),
    ("c", "exlid", None, 34, "2000BB", "1999-12-31", "Onbekend", "platina"),
    ("d", "overig", None, 36, "2000BB", "2004-07-04", "Online", "Goud"),
    ("e", "jongerenlid", "c", None, "3000CC", "not-a-date", "LSC", "blauw"),
    ("f", "levenslid", None, 99, None, "1899-01-01", "DM/Overig", "platina"),
    ("g", "exlid", None, 38, "4000DD", None, "ALC/WW", "brons"),
]
MEMBER_SCHEMA = ", ".join(
    f"{c} {'int' if c == 'leeftijd' else 'string'}" for c in MEMBER_RAW_COLUMNS
)


@pytest.fixture(scope="module")
def dictionary(spark, data_root):
    return load_dictionary(spark.read.parquet(f"{data_root}/sf0.001/translations.parquet"))


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(MEMBERS_EDGE, MEMBER_SCHEMA)


@pytest.fixture(scope="module")
def translated(raw, dictionary):
    return translate_members(raw, dictionary)


@pytest.fixture(scope="module")
def members(raw, dictionary):
    return standardise_members(raw, dictionary)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_deduplication_report(raw):
    row = duplicate_report({"members": raw}).collect()[0]
    assert (row["row_count"], row["distinct_rows"], row["duplicates"]) == (8, 7, 1)


def test_recoding_nulls_unmapped_values(members):
    d = members.where("hashed_customer_number = 'd'").collect()[0]
    assert d["membership_type"] is None
    assert d["cardcolor"] is None
    assert d["membership_channel"] == "online"


def test_null_counts_before_and_after_parsing(translated, members):
    before = as_dict(null_counts(translated), "column_name", "null_count")
    assert before["hashed_main_customer_number"] == 5
    assert before["membership_type"] == before["age"] == before["postcode"] == before["cardcolor"] == 1
    assert before["join_date"] == 1
    after = as_dict(null_counts(members, ["join_date"]), "column_name", "null_count")
    assert after["join_date"] == 2


def test_category_counts_and_order(translated):
    counts = category_counts(translated, CATEGORY_COLUMNS)
    types = {r["value"]: r["members_count"] for r in counts.where("column_name = 'membership_type'").collect()}
    assert types == {"former_member": 3, "life_member": 1, "partner_member": 1, "youth_member": 1}
    order = {r["value"]: r["position"]
             for r in category_order(counts).where("column_name = 'membership_type'").collect()}
    assert order == {"former_member": 1, "life_member": 2, "partner_member": 3, "youth_member": 4}


def test_cohorts(members):
    assert as_dict(count_by(members, ["year_joined"]), "year_joined", "members_count") == {1899: 1, 1999: 1, 2004: 3}
    months = as_dict(count_by(members, ["year_month_joined"]), "year_month_joined", "members_count")
    assert months == {"1899-01": 1, "1999-12": 1, "2004-03": 2, "2004-07": 1, "NaT": 2}
    pairs = {(r[0], r[1]): r[2] for r in count_by(members, ["year_joined", "membership_type"]).collect()}
    assert pairs == {(1899, "life_member"): 1, (1999, "former_member"): 1,
                     (2004, "former_member"): 1, (2004, "partner_member"): 1}


def test_age_histogram(members):
    bins = {r["bin"]: r["members_count"] for r in histogram(members, "age", 30).collect()}
    assert bins == {0: 2, 1: 1, 2: 1, 3: 1, 29: 1}
    first = histogram(members, "age", 30).where("bin = 0").collect()[0]
    assert first["lower"] == 30.0 and math.isclose(first["upper"], 30 + 69 / 30)


def test_box_statistics_hazen_and_type7(members):
    box = box_stats(members, "age").collect()[0]
    assert (box["n"], box["min"], box["max"]) == (6, 30, 99)
    assert (box["q1"], box["median"], box["q3"]) == (32.0, 35.0, 38.0)
    assert (box["whisker_low"], box["whisker_high"]) == (30, 38)
    seven = box_stats(members, "age", method="type7").collect()[0]
    assert (seven["q1"], seven["median"], seven["q3"]) == (32.5, 35.0, 37.5)
    assert as_dict(box_outliers(members, "age"), "age", "members_count") == {99: 1}


def test_first_quartile_of_small_sets(spark):
    for values, q1 in [([1], 1.0), ([1, 2], 1.0), ([1, 2, 3], 1.25), ([1, 2, 3, 4], 1.5)]:
        df = spark.createDataFrame([(v,) for v in values], "x int")
        assert box_stats(df, "x").collect()[0]["q1"] == q1


def test_box_of_no_rows_is_one_row(spark):
    row = box_stats(spark.createDataFrame([], "x int"), "x").collect()
    assert len(row) == 1 and row[0]["n"] == 0 and row[0]["median"] is None


def test_top_postcodes_tie_break(members):
    top = [(r[0], r[1]) for r in top_values(members, "postcode", k=3).collect()]
    assert top == [("1000AA", 2), ("2000BB", 2), ("3000CC", 1)]


def test_label_codes_put_null_last(members):
    labels = fit_labels(members, CATEGORY_COLUMNS).where("column_name = 'membership_type'")
    codes = {r["label"]: r["code"] for r in labels.collect()}
    assert codes == {"former_member": 0, "life_member": 1, "partner_member": 2, "youth_member": 3, None: 4}


def test_encoding_keeps_other_columns_and_input(members):
    encoded = encode_labels(members, fit_labels(members, CATEGORY_COLUMNS))
    assert encoded.columns == members.columns
    assert dict(encoded.dtypes)["membership_type"] == "int"
    assert encoded.where("membership_type IS NULL").count() == 0
    assert dict(members.dtypes)["membership_type"] == "string"


def test_correlations_of_counted_rows_equal_those_of_all_rows(members):
    encoded = encode_labels(members, fit_labels(members, CATEGORY_COLUMNS))
    columns = ["age", "year_joined", "membership_type"]
    counted = encoded.union(encoded).groupBy(*columns).count()
    weighted = correlation_matrix(counted, columns, weight="count")
    plain = correlation_matrix(encoded.union(encoded), columns)
    assert sorted(map(tuple, weighted.collect())) == sorted(map(tuple, plain.collect()))


def test_correlations(members):
    encoded = encode_labels(members, fit_labels(members, CATEGORY_COLUMNS))
    corr = {(r[0], r[1]): r[2] for r in
            correlation_matrix(encoded, ["age", "year_joined", "membership_type"]).collect()}
    assert round(corr[("age", "year_joined")], 6) == -0.996968
    assert round(corr[("age", "membership_type")], 6) == -0.031966
    assert corr[("age", "year_joined")] == corr[("year_joined", "age")]
    assert corr[("age", "age")] == 1.0


def test_constant_column_has_null_correlation_and_one_bin(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    corr = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None and corr[("b", "b")] is None and corr[("a", "a")] == 1.0
    assert [(r["bin"], r["members_count"]) for r in histogram(df, "b", 30).collect()] == [(0, 3)]


def test_join_date_parsing_rules(spark):
    # Made-up join-date texts around the parsing rules.
    texts = ["2021-02-28", "2021-02-29", " 2004-03-01 ", "", "onbekend", "01-03-2004", "1677-09-21",
             "1677-09-22", "2262-04-11", "2262-04-12", "9999-12-31", "0001-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "join_date string")
    parsed = [r["join_date"] for r in add_join_date_parts(df).collect()]
    midnight = dt.datetime
    assert parsed == [midnight(2021, 2, 28), None, midnight(2004, 3, 1), None, None, None, None,
                      midnight(1677, 9, 22), midnight(2262, 4, 11), None, None, None, None]


def test_renames_are_simultaneous(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert translate_columns(df, {"a": "b", "b": "c", "z": "y"}).columns == ["b", "c"]


def test_unlike_parts_are_aligned(raw, dictionary):
    columns = [c for c in reversed(raw.columns) if c != "kaartkleur"]
    found = standardise_members(raw.select(*columns).withColumn("extra", F.lit(1)), dictionary)
    whole = standardise_members(raw, dictionary)
    assert found.columns == [*whole.columns[:8], "extra", *whole.columns[8:]]
    assert found.where("cardcolor IS NOT NULL").count() == 0
    assert found.schema["age"].dataType == whole.schema["age"].dataType


def test_deduplication_is_idempotent(raw):
    once = raw.distinct()
    assert once.distinct().count() == once.count()


def test_histogram_with_round_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 4, 5, 9, 10, 23, None]], "x int")
    got = [(r["bin"], r["lower"], r["upper"], r["members_count"]) for r in
           histogram(df, "x", start=0, width=5).orderBy("bin").collect()]
    assert got == [(0, 0.0, 5.0, 2), (1, 5.0, 10.0, 2), (2, 10.0, 15.0, 1), (4, 20.0, 25.0, 1)]
    with pytest.raises(ValueError):
        histogram(df, "x", start=0)


def test_cohorts_come_back_in_key_order(spark, data_root):
    from memberlens.plans.members import cohort_year

    years = [r[0] for r in cohort_year(spark, f"{data_root}/sf0.001").collect()]
    assert years == sorted(years)


def test_strict_and_lenient_datetime_parsing(spark):
    from memberlens.functions.dates import parse_datetime

    # Made-up time texts: valid, impossible, in a far year, and missing.
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("2021-02-29 00:00:00",), ("9999-12-31",), (None,)], "t string")
    lenient = [r[0] for r in df.select(parse_datetime("t", strict=False)).collect()]
    assert lenient == [dt.datetime(2024, 1, 1, 10), None, None, None]
    with pytest.raises(Exception, match="not a valid timestamp"):
        df.select(parse_datetime("t", strict=True)).collect()
    ok = df.where("t LIKE '2024%' OR t IS NULL").select(parse_datetime("t", strict=True)).collect()
    assert [r[0] for r in ok] == [dt.datetime(2024, 1, 1, 10), None]


def as_document(dictionary) -> dict:
    """The JSON layout of a dictionary."""
    document = {"datasources_columns": {}, "column_values": {}}
    for r in dictionary.entries.collect():
        own = document["datasources_columns"] if r["section"] == "columns" else document["column_values"].setdefault(r["column_name"], {})
        own[r["source_text"]] = r["target_text"]
    return document


def test_json_dictionary_reads_like_the_table(spark, data_root, scratch):
    import json

    from memberlens.functions.translate import load_dictionary_json

    table = load_dictionary(spark.read.parquet(f"{data_root}/sf0.001/translations.parquet"))
    with open(f"{scratch}/translations.json", "w", encoding="utf-8") as f:
        json.dump(as_document(table), f, indent=4)
    loaded = load_dictionary_json(spark, f"{scratch}/translations.json")
    assert as_document(loaded) == as_document(table)
