"""Connected groups of links, and the households that members form."""

from __future__ import annotations

import duckdb

from memberlens.operators import groups
from memberlens.operators.groups import connected_groups
from memberlens.plans.members import member_households


def test_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (200, 200)]
    found = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100, 200: 200}


def test_a_sorted_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    plain = groups.materialise
    monkeypatch.setattr(groups, "materialise", lambda df, name: written.append(name) or plain(df, name))
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = connected_groups(chain).collect()
    assert len(found) == 1001 and {r["group"] for r in found} == {0}
    assert written.count("group-moves") <= 15


def test_households_follow_links_through_every_step(spark, odd):
    found = {r[0]: (r[1], r[2]) for r in member_households(spark, odd).collect()}
    pairs = duckdb.sql(f"SELECT DISTINCT hashed_klantnummer, hashed_hoofdlid_klantnummer FROM '{odd}/member_extract.parquet'").fetchall()
    household = {key: {key} for key, _ in pairs}
    for key, main in pairs:
        if main in household and household[main] is not household[key]:
            household[key] |= household[main]
            for member in household[key]:
                household[member] = household[key]
    assert found == {key: (min(own), len(own)) for key, own in household.items()}
    assert any(size > 1 for _, size in found.values())
