"""Queries over the travel, golf and insurance extracts, and member activity.

Product extracts are counted in distinct rows: a booking or policy that
was delivered twice is one booking or policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import year_month
from memberlens.operators.activity import durations, member_activity, product_counts
from memberlens.operators.activity import policy_overlap as overlap
from memberlens.operators.activity import product_affinity as affinity
from memberlens.operators.distributions import box_stats, value_histogram
from memberlens.operators.audiences import audience_overlap as overlap_of_audiences
from memberlens.operators.audiences import audience_summaries
from memberlens.operators.history import booking_last_trip, frequent_sequences
from memberlens.operators.history import policy_survival as survival
from memberlens.operators.profile import count_by, top_values
from memberlens.operators.standardise import deduplicate
from memberlens.plans.statements import box_statistics_sql
from memberlens.plans.tables import GOLF, INSURANCE, MEMBERS, TRAVEL, load, member_values, standard_extract
from memberlens.session import materialise
from memberlens.sources.parquet import write_table

# DuckDB statement of the members who travelled or golfed while insured, per product.
POLICY_OVERLAP_SQL = """
WITH d AS (
  SELECT hashed_klantnummer AS k, CAST(boekingsdatum AS DATE) AS day, true AS travel FROM travel_bookings
  UNION ALL SELECT hashed_klantnummer, startdatum, false FROM golf_trips
), c AS (
  SELECT p.product, p.hashed_klantnummer AS k, d.travel FROM insurance_policies p JOIN d
    ON d.k = p.hashed_klantnummer AND d.day >= p.startdatum AND (p.einddatum IS NULL OR d.day <= p.einddatum)
)
SELECT p.product, count(DISTINCT c.k) AS members, count(DISTINCT c.k) FILTER (WHERE c.travel) AS travel_members,
       count(DISTINCT c.k) FILTER (WHERE NOT c.travel) AS golf_members
FROM (SELECT DISTINCT product FROM insurance_policies WHERE product IS NOT NULL) p LEFT JOIN c USING (product)
GROUP BY p.product
"""

# DuckDB statement of the pairs of products that the same members hold.
PRODUCT_AFFINITY_SQL = """
WITH h AS (
  SELECT hashed_klantnummer AS k, 'travel' AS source, reiscategorie AS product FROM travel_bookings
  UNION SELECT hashed_klantnummer, 'golf', product FROM golf_trips
  UNION SELECT hashed_klantnummer, 'insurance', product FROM insurance_policies
), d AS (SELECT * FROM h WHERE k IS NOT NULL AND product IS NOT NULL),
s AS (SELECT source, product, count(*) AS n FROM d GROUP BY ALL),
b AS (SELECT x.source AS sa, x.product AS pa, y.source AS sb, y.product AS pb, count(*) AS n
      FROM d x JOIN d y ON x.k = y.k AND (x.source < y.source OR (x.source = y.source AND x.product < y.product)) GROUP BY ALL)
SELECT sa AS source_a, pa AS product_a, sb AS source_b, pb AS product_b, a.n AS members_a, c.n AS members_b,
       b.n AS members_both, b.n * (SELECT count(DISTINCT k) FROM d)::DOUBLE / (a.n::DOUBLE * c.n) AS lift
FROM b JOIN s a ON a.source = sa AND a.product = pa JOIN s c ON c.source = sb AND c.product = pb
"""

# DuckDB statement of every booking's last golf trip on an earlier day.
BOOKING_LAST_GOLF_TRIP_SQL = """
WITH b AS (SELECT DISTINCT boekingsnummer, hashed_klantnummer AS k, CAST(boekingsdatum AS DATE) AS day FROM travel_bookings),
m AS (SELECT b.boekingsnummer, b.day, max(g.startdatum) AS golf_start FROM b LEFT JOIN golf_trips g
      ON g.hashed_klantnummer = b.k AND g.startdatum < b.day GROUP BY ALL)
SELECT m.boekingsnummer, min(g.product) AS golf_product, m.golf_start, CAST(m.day - m.golf_start AS INTEGER) AS days_since
FROM m JOIN b USING (boekingsnummer) LEFT JOIN golf_trips g ON g.hashed_klantnummer = b.k AND g.startdatum = m.golf_start
GROUP BY m.boekingsnummer, m.golf_start, m.day
"""

# DuckDB statement of the Kaplan-Meier estimate of policy length per product.
POLICY_SURVIVAL_SQL = """
WITH t AS (SELECT max(startdatum) AS today FROM insurance_policies),
p AS (SELECT product, coalesce(einddatum <= today, false) AS over,
             CASE WHEN einddatum <= today THEN einddatum ELSE today END - startdatum AS days
      FROM (SELECT DISTINCT * FROM insurance_policies), t
      WHERE product IS NOT NULL AND startdatum IS NOT NULL AND (einddatum IS NULL OR einddatum >= startdatum)),
c AS (SELECT product, days, count(*) AS n, count(*) FILTER (WHERE over) AS ended FROM p GROUP BY ALL),
r AS (SELECT product, days, ended, CAST(sum(n) OVER (PARTITION BY product ORDER BY days DESC) AS BIGINT) AS at_risk FROM c)
SELECT product, CAST(days AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY product ORDER BY days) AS survival
FROM r WHERE ended > 0
"""

# DuckDB statement of distinct bookings per booking month.
BOOKING_COHORT_MONTH_SQL = """
SELECT coalesce(strftime(boekingsdatum, '%Y-%m'), 'NaT') AS booking_month, count(*) AS bookings_count
FROM (SELECT DISTINCT * FROM travel_bookings) GROUP BY 1
"""

# DuckDB statement of distinct bookings per travel category.
TRAVEL_CATEGORY_COUNTS_SQL = """
SELECT reiscategorie, count(*) AS bookings
FROM (SELECT DISTINCT * FROM travel_bookings) WHERE reiscategorie IS NOT NULL GROUP BY 1
"""

# DuckDB statement of the twenty products with the most distinct bookings.
TRAVEL_TOP_PRODUCTS_SQL = """
SELECT reisproduct, count(*) AS bookings
FROM (SELECT DISTINCT * FROM travel_bookings) WHERE reisproduct IS NOT NULL GROUP BY 1
ORDER BY bookings DESC, reisproduct ASC LIMIT 20
"""

# DuckDB statement of policies and running policies per insurance product.
INSURANCE_PRODUCT_COUNTS_SQL = """
SELECT product, count(*) AS policies, count(*) FILTER (WHERE einddatum IS NULL) AS open_policies
FROM (SELECT DISTINCT * FROM insurance_policies) WHERE product IS NOT NULL GROUP BY 1
"""

# DuckDB statement of trips per golf product.
GOLF_PRODUCT_COUNTS_SQL = """
SELECT product, count(*) AS trips
FROM (SELECT DISTINCT * FROM golf_trips) WHERE product IS NOT NULL GROUP BY 1
"""

# DuckDB statement of distinct golf trips per length in days.
GOLF_TRIP_DURATION_HISTOGRAM_SQL = """
SELECT CAST(einddatum - startdatum AS INTEGER) AS duration_days, count(*) AS trips
FROM (SELECT DISTINCT * FROM golf_trips)
WHERE startdatum IS NOT NULL AND einddatum IS NOT NULL GROUP BY 1
"""

# DuckDB statement of the box statistics of policy length per product.
INSURANCE_DURATION_BOX_SQL = box_statistics_sql(
    """
    SELECT product, CAST(einddatum - startdatum AS INTEGER) AS duration_days
    FROM (SELECT DISTINCT * FROM insurance_policies)
    WHERE startdatum IS NOT NULL AND einddatum IS NOT NULL
    """,
    "duration_days",
    "product",
)

# DuckDB statement of travel bookings, golf trips and policies per member.
MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT hashed_klantnummer AS k FROM member_extract),
t AS (SELECT hashed_klantnummer AS k, count(DISTINCT boekingsnummer) AS n
      FROM travel_bookings WHERE hashed_klantnummer IS NOT NULL GROUP BY 1),
g AS (SELECT hashed_klantnummer AS k, count(*) AS n
      FROM (SELECT DISTINCT * FROM golf_trips) WHERE hashed_klantnummer IS NOT NULL GROUP BY 1),
i AS (SELECT hashed_klantnummer AS k, count(*) AS n
      FROM (SELECT DISTINCT * FROM insurance_policies) WHERE hashed_klantnummer IS NOT NULL GROUP BY 1)
SELECT m.k AS hashed_customer_number, coalesce(t.n, 0) AS travel_bookings,
       coalesce(g.n, 0) AS golf_trips, coalesce(i.n, 0) AS insurance_policies
FROM m LEFT JOIN t ON m.k = t.k LEFT JOIN g ON m.k = g.k LEFT JOIN i ON m.k = i.k
"""

# DuckDB statements of the three standardised product extracts.
STANDARDISE_TRAVEL_BOOKINGS_SQL = """
SELECT DISTINCT boekingsnummer, hashed_klantnummer AS hashed_customer_number,
       boekingsdatum AS booking_date, reiscategorie, reisproduct
FROM travel_bookings
"""
STANDARDISE_GOLF_TRIPS_SQL = """
SELECT DISTINCT hashed_klantnummer AS hashed_customer_number, product,
       startdatum AS start_date, einddatum AS end_date
FROM golf_trips
"""
STANDARDISE_INSURANCE_POLICIES_SQL = """
SELECT DISTINCT hashed_klantnummer AS hashed_customer_number, product,
       startdatum AS start_date, einddatum AS end_date
FROM insurance_policies
"""


def standardise_travel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct travel bookings with English column names; values unchanged."""
    return standard_extract(spark, data_dir, TRAVEL)


def standardise_golf_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct golf trips with English column names; values unchanged."""
    return standard_extract(spark, data_dir, GOLF)


def standardise_insurance_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct insurance policies with English column names; values unchanged."""
    return standard_extract(spark, data_dir, INSURANCE)


def write_standard_extract(spark: SparkSession, data_dir: str, name: str, output_path: str) -> None:
    """Standardise one product extract and write it as Parquet, replacing earlier output."""
    write_table(standard_extract(spark, data_dir, name), output_path)


def booking_cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct travel bookings per booking month, ``NaT`` for a missing date."""
    bookings = deduplicate(load(spark, data_dir, TRAVEL)).select(
        year_month(F.col("boekingsdatum")).alias("booking_month")
    )
    return count_by(bookings, ["booking_month"], "bookings_count")


def travel_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct travel bookings per travel category, compared exactly."""
    return count_by(deduplicate(load(spark, data_dir, TRAVEL)), ["reiscategorie"], "bookings")


def travel_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty travel products with the most distinct bookings."""
    return top_values(deduplicate(load(spark, data_dir, TRAVEL)), "reisproduct", k=20, count_name="bookings")


def insurance_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and running policies (no end date) per insurance product."""
    return product_counts(load(spark, data_dir, INSURANCE), open_end="einddatum", count_name="policies")


def golf_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct golf trips per golf product."""
    return product_counts(load(spark, data_dir, GOLF), count_name="trips")


def golf_trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct golf trips per trip length in calendar days (negative kept)."""
    return value_histogram(durations(load(spark, data_dir, GOLF)), "duration_days", "trips")


def insurance_duration_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of ended policies' length in days, per product."""
    return box_stats(durations(load(spark, data_dir, INSURANCE)).where(F.col("product").isNotNull()),
                     "duration_days", ["product"])


def member_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel bookings, golf trips and insurance policies per distinct member key."""
    return member_activity(
        load(spark, data_dir, MEMBERS),
        load(spark, data_dir, TRAVEL),
        load(spark, data_dir, GOLF),
        load(spark, data_dir, INSURANCE),
    )


def policy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurance product, the members who booked travel or golf while a policy ran."""
    return overlap(load(spark, data_dir, INSURANCE), load(spark, data_dir, TRAVEL), load(spark, data_dir, GOLF))


def _holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key``, ``source``, ``product`` and ``day`` of every row of the three product extracts."""
    sources = {
        "travel": (TRAVEL, "reiscategorie", "boekingsdatum"),
        "golf": (GOLF, "product", "startdatum"),
        "insurance": (INSURANCE, "product", "startdatum"),
    }
    travel, golf, insurance = (
        load(spark, data_dir, table).select(
            F.col("hashed_klantnummer").alias("key"),
            F.lit(source).alias("source"),
            F.col(product).alias("product"),
            F.col(day).cast("date").alias("day"),
        )
        for source, (table, product, day) in sources.items()
    )
    return travel.union(golf).union(insurance)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of travel, golf and insurance products that the same members hold."""
    return affinity(_holdings(spark, data_dir).drop("day"))


def product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which at least one in 200 members took travel, golf and insurance products."""
    return frequent_sequences(_holdings(spark, data_dir).select("key", F.concat_ws(":", "source", F.col("product")).alias("item"), "product", "day")
                              .where("product IS NOT NULL").drop("product"))


def booking_last_golf_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every travel booking's last golf trip before it by the same member."""
    return booking_last_trip(load(spark, data_dir, TRAVEL), load(spark, data_dir, GOLF))


def policy_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the policies of each insurance product last, those still running included."""
    return survival(load(spark, data_dir, INSURANCE))


SEGMENT_COLUMNS = ("membership_type", "membership_channel", "cardcolor")


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated members of each segment who hold each product, from one stored summary per segment and product."""
    members = member_values(spark, data_dir)
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in SEGMENT_COLUMNS]))
    segments = members.select(F.col("hashed_customer_number").alias("key"), kinds.alias("of")).select("of.*", "key")
    holders = _holdings(spark, data_dir).select(F.col("source").alias("kind"), F.col("product").alias("name"), "key")
    found = overlap_of_audiences(*(materialise(audience_summaries(rows), "audience-summaries") for rows in (segments, holders)))
    return found.toDF("segment_column", "segment", "source", "product", "either_estimate", "both_estimate")
