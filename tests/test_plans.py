"""Physical plans: no Python in the hot path, pushed filters, few shuffles."""

from __future__ import annotations

import pytest

from memberlens.plans import members, products, purchases, quality, rfm


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [rfm.rfm_summary, rfm.rfm_summary_elapsed, rfm.rfm_monetary_box, members.age_box_by_type,
     members.correlation_matrix, members.encode_labels, purchases.purchase_cohort_retention,
     products.member_activity_summary, quality.unmapped_values],
)
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_rfm_summary_is_one_shuffle_with_pruned_scan(spark, sf001):
    df = rfm.rfm_summary(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("Exchange SinglePartition") == 1
    assert "PushedFilters: [IsNotNull(id)]" in text
    assert "ReadSchema: struct<id:int,date:date,spent:float>" in text
    assert "ReadSchema: struct<date:date>" in text
    assert "cds_bought" not in text


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(purchases.top_customers_by_purchases(spark, sf001))


def test_box_statistics_never_window_the_whole_table_in_one_partition(spark, sf001):
    plan = plan_of(rfm.rfm_monetary_box(spark, sf001))
    assert "rangepartitioning" in plan
    assert "Window [sum(count" in plan
