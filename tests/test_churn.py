"""Churn scores against a fit by Newton's method."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from memberlens.operators.churn import churn_scores
from memberlens.plans.members import member_churn_score, standardise_members


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_equal_the_maximum_likelihood_fit(spark, data_root, folder):
    rows = standardise_members(spark, f"{data_root}/{folder}").toPandas()
    rows = rows[rows.membership_type.notna()]
    left = (rows.membership_type == "former_member").to_numpy(float)
    numbers = [rows[c].astype(float).fillna(rows[c].astype(float).mean()) for c in ("age", "year_joined")]
    numbers = [(n - n.mean()) / n.std() for n in numbers]
    dummies = [pd.get_dummies(rows[c].fillna("missing"), drop_first=True, dtype=float) for c in ("membership_channel", "cardcolor")]
    x = np.column_stack([np.ones(len(rows)), *numbers, *dummies])
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x + 1e-9 * np.eye(len(weights))) @ (x.T @ (left - p))
    rows = rows.assign(p=1 / (1 + np.exp(-x @ weights)))[left == 0]
    wanted = rows.groupby("hashed_customer_number").p.mean().to_dict()
    found = {r[0]: r[1] for r in member_churn_score(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == wanted.keys()
    assert max(abs(found[k] - wanted[k]) for k in wanted) < 0.002


def test_scores_in_a_session_that_observed_metrics(spark, data_root):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert member_churn_score(spark, f"{data_root}/sf0.001").count() > 0


def test_everyone_stays_where_nobody_left(spark):
    rows = spark.createDataFrame([(1, "in", 30, "a"), (2, "in", None, None), (2, "in", 50, "b")], "id int, status string, age int, kind string")
    found = churn_scores(rows, "id", "status", "out", ["age"], ["kind"]).collect()
    assert {r[0]: r[1] for r in found} == {1: 0.0, 2: 0.0}
    assert churn_scores(rows.limit(0), "id", "status", "out", ["age"], ["kind"]).count() == 0
