"""Member activity across the product extracts, and household structure.

The product extracts (travel bookings, golf trips, insurance policies)
refer to members by key without enforcement.  Activity is counted with
one shuffle: each deduplicated source is projected to ``(key, kind)``
rows, the sources are stacked, and a single hash aggregate on the key
counts every kind at once.  Keys are aggregated before any join, so a key
shared by many rows is one row by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.groups import connected_groups
from memberlens.operators.standardise import deduplicate
from memberlens.session import materialise

ACTIVITY_COLUMNS = ["travel_bookings", "golf_trips", "insurance_policies"]


def member_activity(
    members: DataFrame,
    travel: DataFrame,
    golf: DataFrame,
    insurance: DataFrame,
    key: str = "hashed_klantnummer",
    booking: str = "boekingsnummer",
    open_end: str | None = None,
) -> DataFrame:
    """Per distinct member key: travel bookings, golf trips and policies held.

    Travel counts distinct booking numbers; golf and insurance count
    distinct whole rows.  Members with no products get 0; product rows
    whose key is null or matches no member are ignored.  With
    ``open_end`` (the policies' end-date column) an ``open_policies``
    column counts the policies that have no end date, i.e. are running.
    """
    is_open = F.col(open_end).isNull() if open_end else F.lit(False)
    kinds = [
        members.select(key).distinct().select(key, F.lit("member").alias("_kind"), F.lit(False).alias("_open")),
        travel.where(F.col(key).isNotNull()).select(key, booking).distinct()
        .select(key, F.lit("travel_bookings").alias("_kind"), F.lit(False).alias("_open")),
        deduplicate(golf).where(F.col(key).isNotNull())
        .select(key, F.lit("golf_trips").alias("_kind"), F.lit(False).alias("_open")),
        deduplicate(insurance).where(F.col(key).isNotNull())
        .select(key, F.lit("insurance_policies").alias("_kind"), is_open.alias("_open")),
    ]
    stacked = kinds[0]
    for part in kinds[1:]:
        stacked = stacked.unionByName(part)
    extra = [F.count_if(F.col("_open")).alias("open_policies")] if open_end else []
    per_key = stacked.groupBy(key).agg(
        F.max(F.col("_kind") == "member").alias("_is_member"),
        *[F.count_if(F.col("_kind") == kind).alias(kind) for kind in ACTIVITY_COLUMNS],
        *extra,
    )
    return per_key.where("_is_member").select(
        F.col(key).alias("hashed_customer_number"), *ACTIVITY_COLUMNS, *[e for e in ["open_policies"] if open_end]
    )


def household_sizes(members: DataFrame, key: str = "hashed_customer_number",
                    main_key: str = "hashed_main_customer_number") -> DataFrame:
    """Dependent rows per main-member key, flagging keys that match no member.

    ``dependents`` counts the rows naming the key; ``main_found`` is true
    when the key occurs as a member key.  One pass: every row contributes
    its main-member key as a dependent link and its own key as a known
    member, and a single aggregate on the key combines both, map-side
    first, so a placeholder key named by a third of all rows is cheap.
    """
    links = F.array(
        F.struct(F.col(main_key).alias("_key"), F.lit(1).alias("_dependent"), F.lit(False).alias("_member")),
        F.struct(F.col(key).alias("_key"), F.lit(0).alias("_dependent"), F.lit(True).alias("_member")),
    )
    per_key = members.select(F.inline(links)).where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.sum("_dependent").cast("long").alias("dependents"), F.max("_member").alias("main_found")
    )
    return per_key.where(F.col("dependents") > 0).select(
        F.col("_key").alias(main_key), "dependents", "main_found"
    )


def households(members: DataFrame, key: str = "hashed_klantnummer",
               main_key: str = "hashed_hoofdlid_klantnummer") -> DataFrame:
    """``(key, household, members)``: members joined through main-member keys, in any number of steps.

    ``household`` is the smallest key of the group and ``members`` its size.  A
    main-member key that is null or no member's own key links nobody, so a
    placeholder that many members share joins none of them.  Repeated rows
    change nothing.
    """
    keys = members.select(key).distinct()
    links = members.select(F.col(key).alias("a"), F.col(main_key).alias("b")).where("b IS NOT NULL AND a != b").distinct()
    links = links.join(keys.select(F.col(key).alias("b")), "b", "left_semi")
    placed = keys.join(connected_groups(links), F.col(key) == F.col("node"), "left").select(
        key, F.coalesce("group", key).alias("household")
    )
    sizes = placed.groupBy("household").agg(F.count(F.lit(1)).alias("members"))
    return placed.join(sizes, "household").select(key, "household", "members")


def product_counts(extract: DataFrame, product: str = "product", open_end: str | None = None,
                   count_name: str = "trips") -> DataFrame:
    """Distinct rows per non-null product (case-sensitive).

    With ``open_end``, also counts rows where that end-date column is null
    (``open_policies``: policies still running).
    """
    rows = deduplicate(extract).where(F.col(product).isNotNull())
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if open_end:
        aggs.append(F.count_if(F.col(open_end).isNull()).alias("open_policies"))
    return rows.groupBy(product).agg(*aggs)


def durations(extract: DataFrame, start: str = "startdatum", end: str = "einddatum",
              output: str = "duration_days") -> DataFrame:
    """Deduplicated rows with both dates, plus calendar days from start to end.

    Negative durations (an end before the start) are kept as they are.
    """
    rows = deduplicate(extract).where(F.col(start).isNotNull() & F.col(end).isNotNull())
    return rows.withColumn(output, F.datediff(F.col(end), F.col(start)).cast("int"))


def policy_overlap(policies: DataFrame, travel: DataFrame, golf: DataFrame, key: str = "hashed_klantnummer") -> DataFrame:
    """Per insurance product, members who travelled or golfed while a policy of it ran.

    ``(product, members, travel_members, golf_members)``.  A policy runs from
    ``startdatum`` to ``einddatum``, both included, or on if that is null.
    Policies without a member or start, and those that end before they start,
    cover nothing.  Repeated rows change nothing, and every product is listed.

    Trips become one row per member and day and policies one per member,
    product and period before the two meet, so copies cost nothing.
    """
    end = F.coalesce("einddatum", F.lit("9999-12-31").cast("date"))
    periods = policies.where("product IS NOT NULL AND startdatum IS NOT NULL").select(
        key, "product", F.col("startdatum").alias("_from"), end.alias("_to")
    ).where("_from <= _to").distinct()
    days = travel.select(key, F.col("boekingsdatum").cast("date").alias("_day"), F.lit(True).alias("_travel")).unionByName(
        golf.select(key, F.col("startdatum").alias("_day"), F.lit(False).alias("_travel"))
    ).where("_day IS NOT NULL")
    days = days.groupBy(key, "_day").agg(F.max("_travel").alias("_travel"), F.max(~F.col("_travel")).alias("_golf"))
    covered = periods.join(days, key).where(F.col("_day").between(F.col("_from"), F.col("_to")))
    members = covered.groupBy("product", key).agg(F.max("_travel").alias("_travel"), F.max("_golf").alias("_golf"))
    counts = members.groupBy("product").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("_travel").alias("travel_members"), F.count_if("_golf").alias("golf_members")
    )
    return policies.select("product").where("product IS NOT NULL").distinct().join(counts, "product", "left").fillna(0)


def product_affinity(holdings: DataFrame) -> DataFrame:
    """How often two products are held by the same member, and how much oftener than by chance.

    ``holdings`` has ``key``, ``source`` and ``product``; rows with a null
    hold nothing and repeats change nothing.  One row per pair held together,
    the first by source and text as ``a``: members with each, with both, and
    ``lift``, the share with both over the product of the single shares.

    Members with the same products are counted together before pairs are
    formed, so pairs grow with the number of different baskets, not of members.
    """
    held = holdings.dropna().distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("source", "product"))).alias("basket"))
    baskets = materialise(held.groupBy("basket").agg(F.count(F.lit(1)).alias("members")), "product-baskets")
    single = baskets.select(F.explode("basket").alias("item"), "members").groupBy("item").agg(F.sum("members").alias("members"))
    pairs = F.expr(
        "flatten(transform(basket, (a, i) -> transform(slice(basket, i + 2, size(basket)), b -> struct(a, b))))"
    )
    both = baskets.select(F.explode(pairs).alias("pair"), "members").groupBy("pair.a", "pair.b").agg(
        F.sum("members").alias("members_both")
    )
    first, second = (single.select(F.col("item").alias(side), F.col("members").alias(f"members_{side}")) for side in "ab")
    everyone = baskets.agg(F.sum("members")).scalar()
    lift = F.col("members_both") * everyone.cast("double") / (F.col("members_a").cast("double") * F.col("members_b"))
    return both.join(first, "a").join(second, "b").select(
        F.col("a.source").alias("source_a"), F.col("a.product").alias("product_a"),
        F.col("b.source").alias("source_b"), F.col("b.product").alias("product_b"),
        "members_a", "members_b", "members_both", lift.alias("lift"),
    )
