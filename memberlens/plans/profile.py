"""Member profile: schema, missing values, category distributions and the full report.

The column profiles describe the member table after translation but
before the join date is parsed, so unparseable dates still count as
present there.  :func:`member_profile` computes every statistic of the
report from one written copy of the standardised table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.distributions import BOX_COLUMNS, box_outliers, box_stats, histogram
from memberlens.operators.features import fit_labels
from memberlens.operators.profile import (
    category_counts as counts_of,
    category_order as order_of,
    category_values as values_of,
    null_counts as nulls_of,
    schema_profile as schema_of,
)
from memberlens.operators.standardise import CATEGORY_COLUMNS, add_join_date_parts
from memberlens.plans.members import TRANSLATED_MEMBERS_SQL, count_correlations
from memberlens.plans.tables import member_values, translated_members
from memberlens.session import materialise

PROFILE_COLUMNS = ["section", "item", "metric", "value"]

# DuckDB statement of missing values per standardised member column.
NULL_COUNTS_SQL = f"""
WITH m AS ({TRANSLATED_MEMBERS_SQL})
SELECT 'hashed_customer_number' AS column_name, count(*) FILTER (WHERE hashed_customer_number IS NULL) AS null_count FROM m
UNION ALL SELECT 'membership_type', count(*) FILTER (WHERE membership_type IS NULL) FROM m
UNION ALL SELECT 'hashed_main_customer_number', count(*) FILTER (WHERE hashed_main_customer_number IS NULL) FROM m
UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL) FROM m
UNION ALL SELECT 'postcode', count(*) FILTER (WHERE postcode IS NULL) FROM m
UNION ALL SELECT 'join_date', count(*) FILTER (WHERE join_date IS NULL) FROM m
UNION ALL SELECT 'membership_channel', count(*) FILTER (WHERE membership_channel IS NULL) FROM m
UNION ALL SELECT 'cardcolor', count(*) FILTER (WHERE cardcolor IS NULL) FROM m
"""

# DuckDB statement of the distinct values of the three category columns.
CATEGORY_VALUES_SQL = f"""
WITH m AS ({TRANSLATED_MEMBERS_SQL})
SELECT DISTINCT 'membership_type' AS column_name, membership_type AS value FROM m
UNION ALL SELECT DISTINCT 'membership_channel', membership_channel FROM m
UNION ALL SELECT DISTINCT 'cardcolor', cardcolor FROM m
"""

# DuckDB statement of member rows per category value.
CATEGORY_COUNTS_SQL = f"""
WITH m AS ({TRANSLATED_MEMBERS_SQL})
SELECT 'membership_type' AS column_name, membership_type AS value, count(*) AS members_count
FROM m WHERE membership_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'membership_channel', membership_channel, count(*) FROM m WHERE membership_channel IS NOT NULL GROUP BY 2
UNION ALL SELECT 'cardcolor', cardcolor, count(*) FROM m WHERE cardcolor IS NOT NULL GROUP BY 2
"""

# DuckDB statement of the category values ranked by row count.
CATEGORY_ORDER_SQL = f"""
WITH c AS ({CATEGORY_COUNTS_SQL})
SELECT column_name, value, members_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY members_count DESC, value ASC) AS INTEGER) AS position
FROM c
"""

# DuckDB statement of position, type and non-null count per column.
SCHEMA_PROFILE_SQL = f"""
WITH m AS ({TRANSLATED_MEMBERS_SQL}), n AS (SELECT count(*) AS row_count FROM m)
SELECT CAST(position AS INTEGER) AS position, column_name, dtype, non_null, row_count FROM (
  SELECT 0 AS position, 'hashed_customer_number' AS column_name, 'string' AS dtype, count(hashed_customer_number) AS non_null FROM m
  UNION ALL SELECT 1, 'membership_type', 'string', count(membership_type) FROM m
  UNION ALL SELECT 2, 'hashed_main_customer_number', 'string', count(hashed_main_customer_number) FROM m
  UNION ALL SELECT 3, 'age', 'int', count(age) FROM m
  UNION ALL SELECT 4, 'postcode', 'string', count(postcode) FROM m
  UNION ALL SELECT 5, 'join_date', 'string', count(join_date) FROM m
  UNION ALL SELECT 6, 'membership_channel', 'string', count(membership_channel) FROM m
  UNION ALL SELECT 7, 'cardcolor', 'string', count(cardcolor) FROM m
) CROSS JOIN n
"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each standard member column."""
    return schema_of(translated_members(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per standard member column, before join-date parsing."""
    return nulls_of(translated_members(spark, data_dir))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct translated values of each category column, null listed once."""
    return values_of(member_values(spark, data_dir), CATEGORY_COLUMNS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per non-null value of each category column."""
    return counts_of(translated_members(spark, data_dir), CATEGORY_COLUMNS)


def category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values ranked by descending row count within their column."""
    return order_of(category_counts(spark, data_dir))


# How many member rows a counted row stands for.
ROWS = "rows"
# Box statistics of age in the profile: overall and per category column.
AGE_BOX_SECTIONS = {
    "age_box": None,
    "age_box_by_type": "membership_type",
    "age_box_by_cardcolor": "cardcolor",
    "age_box_by_channel": "membership_channel",
}
# Join cohorts in the profile and the keys each one counts by.
COHORT_SECTIONS = {
    "cohort_year": ["year_joined"],
    "cohort_month": ["year_month_joined"],
    "cohort_year_type": ["year_joined", "membership_type"],
}


def _age_boxes(members: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """All age box sections and the overall outliers from one computation.

    Every counted row is repeated once per section, tagged with the section
    and its group value (the category, or ``all`` overall), and a single
    grouped box computation covers all of them: one aggregation, one
    ranking and one whisker pass instead of one per section.
    """
    tags = [
        F.struct(F.lit(section).alias("_section"),
                 (F.lit("all") if column is None else F.col(column)).alias("_group"))
        for section, column in AGE_BOX_SECTIONS.items()
    ]
    tagged = members.select("age", ROWS, F.inline(F.array(*tags)))
    keys = ["_section", "_group"]
    boxes = box_stats(tagged, "age", keys, settle=False, weight=ROWS)
    sections = {}
    for section, column in AGE_BOX_SECTIONS.items():
        rows = boxes.where(F.col("_section") == section)
        if column is None:
            sections[section] = rows.select(*BOX_COLUMNS)
        else:
            sections[section] = rows.select(F.col("_group").alias(column), *BOX_COLUMNS)
    outliers = box_outliers(tagged.where(F.col("_section") == "age_box"), "age", keys, settle=False, weight=ROWS)
    return sections, outliers.select("age", "members_count")


def _cohorts(members: DataFrame) -> dict[str, DataFrame]:
    """All cohort sections from one aggregation over grouping sets.

    A group whose key is null is dropped afterwards, which gives the same
    counts as dropping null keys before grouping.
    """
    columns = sorted({c for keys in COHORT_SECTIONS.values() for c in keys})
    sets = [[F.col(c) for c in keys] for keys in COHORT_SECTIONS.values()]
    counted = members.groupingSets(sets, *columns).agg(
        F.sum(ROWS).alias("members_count"), F.grouping_id().alias("_set")
    )
    sections = {}
    for section, keys in COHORT_SECTIONS.items():
        set_id = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)
        present = [F.col(k).isNotNull() for k in keys]
        condition = F.col("_set") == set_id
        for p in present:
            condition = condition & p
        sections[section] = counted.where(condition).select(*keys, "members_count")
    return sections


def profile_tables(translated: DataFrame) -> dict[str, DataFrame]:
    """Every table of the member profile, from the translated member rows.

    ``translated`` holds the distinct, renamed and recoded rows with the
    join date still text.  It is read twice: for the missing values of every
    column, and to count its rows per combination of age, join month and
    categories and per postcode.  Both results are small and written once, and
    every table comes from them.
    """
    nulls = materialise(nulls_of(translated, with_row_count=True), "profile-nulls")
    features = ["age", "year_joined", "year_month_joined", *CATEGORY_COLUMNS]
    sets = [[F.col(c) for c in features], [F.col("postcode")]]
    counted = add_join_date_parts(translated).groupingSets(sets, *features, "postcode").agg(
        F.count(F.lit(1)).alias(ROWS), F.grouping("postcode").alias("_features")
    )
    counted = materialise(counted, "profile-counts")
    members = counted.where("_features = 1").select(*features, ROWS)
    postcodes = counted.where("_features = 0 AND postcode IS NOT NULL")
    counts = counts_of(members, CATEGORY_COLUMNS, weight=ROWS)
    boxes, outliers = _age_boxes(members)
    return {
        "schema_profile": schema_of(translated, nulls),
        "null_counts": nulls.drop("row_count"),
        "category_values": values_of(members, CATEGORY_COLUMNS),
        "category_counts": counts,
        "category_order": order_of(counts),
        **_cohorts(members),
        "age_histogram": histogram(members, "age", bins=30, settle=False, weight=ROWS),
        **boxes,
        "age_outliers": outliers,
        "label_codes": fit_labels(members, CATEGORY_COLUMNS),
        "correlation_matrix": count_correlations(members, ROWS),
        "top_postcodes": postcodes.orderBy(F.desc(ROWS), "postcode").limit(20).select(
            "postcode", F.col(ROWS).alias("members_count")
        ),
    }


def _long(section: str, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (item, metric) cell of a profile table."""
    metrics = [c for c in table.columns if c not in keys]
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit("all")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return table.select(F.lit(section).alias("section"), item.alias("item"), F.inline(cells))


# Key columns of each profile table; the other columns are its measures.
PROFILE_KEYS: Mapping[str, Sequence[str]] = {
    "schema_profile": ["column_name", "dtype"],
    "null_counts": ["column_name"],
    "category_values": ["column_name", "value"],
    "category_counts": ["column_name", "value"],
    "category_order": ["column_name", "value"],
    "cohort_year": ["year_joined"],
    "cohort_month": ["year_month_joined"],
    "cohort_year_type": ["year_joined", "membership_type"],
    "age_histogram": ["bin"],
    "age_box": [],
    "age_box_by_type": ["membership_type"],
    "age_box_by_cardcolor": ["cardcolor"],
    "age_box_by_channel": ["membership_channel"],
    "age_outliers": ["age"],
    "label_codes": ["column_name", "label"],
    "correlation_matrix": ["column_a", "column_b"],
    "top_postcodes": ["postcode"],
}


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole member profile as one long table ``(section, item, metric, value)``.

    ``section`` names the statistic (for example ``age_box_by_type``),
    ``item`` its key values joined by ``|`` and ``metric`` the measure.  A table with no measure (the distinct
    category values) lists its items with metric ``present``.
    """
    parts = []
    for section, table in profile_tables(translated_members(spark, data_dir)).items():
        keys = PROFILE_KEYS[section]
        if len(keys) == len(table.columns):
            table = table.withColumn("present", F.lit(1))
        parts.append(_long(section, table, keys))
    return reduce(DataFrame.unionByName, parts)


# Profile sections written at the same time; each is its own Spark job.
CONCURRENT_WRITES = 4


def write_member_profile(spark: SparkSession, data_dir: str, output_dir: str) -> list[str]:
    """Write every profile table as Parquet under ``output_dir/<section>``.

    The sections are independent jobs, submitted a few at a time
    so small ones share the cluster instead of queueing.  Returns the
    sections written.
    """
    tables = profile_tables(translated_members(spark, data_dir))
    target = output_dir.rstrip("/")

    def write(section: str) -> str:
        tables[section].write.mode("overwrite").parquet(f"{target}/{section}")
        return section

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        return list(pool.map(write, tables))


__all__ = [
    "category_counts",
    "category_order",
    "category_values",
    "member_profile",
    "null_counts",
    "profile_tables",
    "schema_profile",
    "write_member_profile",
]
