"""Member valuation: a value-to-the-club score per member.

Per distinct member key the job gathers tenure (years since the earliest
join date, up to the latest join date in the extract, so the result does
not depend on the day it runs) and product holdings (travel bookings,
golf trips, insurance policies and running policies), and scores them
with :func:`memberlens.operators.valuation.value_scores`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.activity import member_activity
from memberlens.operators.valuation import value_scores
from memberlens.plans.tables import GOLF, INSURANCE, TRAVEL, load, standard_members
from memberlens.session import materialise

# Weight of each component in the score.
VALUE_WEIGHTS = {
    "tenure_years": 0.30,
    "travel_bookings": 0.25,
    "insurance_policies": 0.20,
    "open_policies": 0.15,
    "golf_trips": 0.10,
}


def member_join_span(members: DataFrame) -> DataFrame:
    """Per member key: membership type and earliest and latest join date.

    When a member's rows disagree, the type that sorts first is kept.
    """
    return members.groupBy("hashed_customer_number").agg(
        F.min("membership_type").alias("membership_type"),
        F.min("join_date").alias("first_joined"),
        F.max("join_date").alias("last_joined"),
    )


def with_tenure(per_member: DataFrame) -> DataFrame:
    """Add ``tenure_years``: from each member's earliest join date to the latest of all members.

    The reference date is the latest join date in the table, a one-row
    scalar subquery, so the result does not depend on the day it runs; the
    tenure is null without a join date.
    """
    as_of = per_member.agg(F.max("last_joined")).scalar()
    tenure = F.round(F.months_between(as_of.cast("date"), F.col("first_joined").cast("date")) / 12, 2)
    return per_member.withColumn("tenure_years", F.greatest(tenure, F.lit(0.0)))


def member_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value score (0 to 100) and band per member, with the components behind it."""
    spans = materialise(member_join_span(standard_members(spark, data_dir)), "member-join-spans")
    activity = member_activity(
        spans.select(F.col("hashed_customer_number").alias("hashed_klantnummer")),
        load(spark, data_dir, TRAVEL),
        load(spark, data_dir, GOLF),
        load(spark, data_dir, INSURANCE),
        open_end="einddatum",
    )
    joined = spans.join(activity, "hashed_customer_number", "left")
    # The per-member table is read several times (reference date, maxima,
    # scores); it is written once so the extracts are read and deduplicated
    # only once.
    profile = with_tenure(materialise(joined, "member-value-inputs"))
    scored = value_scores(profile, VALUE_WEIGHTS)
    return scored.select(
        "hashed_customer_number",
        "membership_type",
        "first_joined",
        "tenure_years",
        "travel_bookings",
        "golf_trips",
        "insurance_policies",
        "open_policies",
        "value_score",
        "value_segment",
    )
