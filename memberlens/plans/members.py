"""Queries over the standardised member table: cohorts, ages, codes, households.

Each query takes the session and the folder holding the tables, builds
the standardised member table lazily (repeats removed, names and values
translated, join date parsed) and returns its own lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.translate import load_dictionary_json, translate_columns
from memberlens.operators.activity import households
from memberlens.operators.activity import household_sizes as household_table
from memberlens.operators.approx import approx_distinct, approx_quantiles, frequent_values
from memberlens.operators.churn import churn_scores
from memberlens.operators.distributions import box_outliers, box_stats, histogram
from memberlens.operators.features import correlation_matrix as correlations
from memberlens.operators.features import encode_labels as encode
from memberlens.operators.features import fit_labels
from memberlens.operators.profile import count_by, top_values
from memberlens.operators.quality import unmapped_values
from memberlens.operators.standardise import CATEGORY_COLUMNS, deduplicate
from memberlens.operators.standardise import standardise_members as standardise
from memberlens.plans.statements import box_statistics_sql, correlation_sql
from memberlens.plans.tables import dictionary, member_values, raw_members, standard_members, translated_members
from memberlens.session import materialise
from memberlens.sources.parquet import write_table

log = logging.getLogger(__name__)

# Variables of the member correlation matrix: age, join year and the
# three category codes.
CORRELATION_COLUMNS = ["age", "year_joined", "membership_type", "membership_channel", "cardcolor"]
AGE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Postcodes holding at least this share of member rows are reported.
POSTCODE_MIN_SHARE = 0.01


# DuckDB statement of the translated member table before date parsing;
# the dictionary is read from the translations table.
TRANSLATED_MEMBERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM member_extract),
v AS (SELECT column_name, source_text, target_text FROM translations WHERE section = 'values')
SELECT r.hashed_klantnummer AS hashed_customer_number,
       (SELECT target_text FROM v WHERE column_name = 'membership_type' AND source_text = r.lidsoort) AS membership_type,
       r.hashed_hoofdlid_klantnummer AS hashed_main_customer_number,
       r.leeftijd AS age, r.postcode_6p AS postcode, r.eerste_verenigingsdatum AS join_date,
       (SELECT target_text FROM v WHERE column_name = 'membership_channel' AND source_text = r.lidmaatschapskanaal) AS membership_channel,
       (SELECT target_text FROM v WHERE column_name = 'cardcolor' AND source_text = r.kaartkleur) AS cardcolor
FROM r
"""

# DuckDB statement of the standardised member table: join date parsed when
# the trimmed text is a real yyyy-MM-dd date between 1677-09-22 and 2262-04-11.
STANDARDISE_MEMBERS_SQL = rf"""
WITH m AS ({TRANSLATED_MEMBERS_SQL}),
t AS (SELECT *, regexp_replace(join_date, '^\s+|\s+$', '', 'g') AS trimmed FROM m),
p AS (
  SELECT * EXCLUDE (join_date, trimmed),
         CASE WHEN regexp_full_match(trimmed, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND try_strptime(trimmed, '%Y-%m-%d') BETWEEN TIMESTAMP '1677-09-22' AND TIMESTAMP '2262-04-11'
              THEN try_strptime(trimmed, '%Y-%m-%d') END AS join_date
  FROM t
)
SELECT hashed_customer_number, membership_type, hashed_main_customer_number, age, postcode, join_date,
       membership_channel, cardcolor, CAST(year(join_date) AS INTEGER) AS year_joined,
       CAST(month(join_date) AS INTEGER) AS month_joined,
       coalesce(strftime(join_date, '%Y-%m'), 'NaT') AS year_month_joined
FROM p
"""


def _count_sql(keys: str) -> str:
    """Member rows per ``keys``, rows with a null key left out."""
    present = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL})
SELECT {keys}, count(*) AS members_count FROM s WHERE {present} GROUP BY {keys}
"""


# DuckDB statements of the member cohorts.
COHORT_YEAR_SQL = _count_sql("year_joined")
COHORT_MONTH_SQL = _count_sql("year_month_joined")
COHORT_YEAR_TYPE_SQL = _count_sql("year_joined, membership_type")
COHORT_YEAR_CHANNEL_SQL = _count_sql("year_joined, membership_channel")
COHORT_YEAR_CARDCOLOR_SQL = _count_sql("year_joined, cardcolor")
JOIN_MONTH_COUNTS_SQL = _count_sql("month_joined")

# DuckDB statement of the thirty-bin age histogram.
AGE_HISTOGRAM_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL}),
a AS (SELECT age FROM s WHERE age IS NOT NULL),
b AS (SELECT min(age) AS lo, max(age) AS hi FROM a),
x AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((age - lo) * 30 / (hi - lo)), 29) END AS INTEGER) AS bin,
         lo, hi
  FROM a CROSS JOIN b
)
SELECT bin, CAST(lo + bin * (hi - lo) / 30 AS DOUBLE) AS lower,
       CAST(lo + (bin + 1) * (hi - lo) / 30 AS DOUBLE) AS upper, count(*) AS members_count
FROM x GROUP BY bin, lo, hi
"""

# DuckDB statements of the age box statistics, overall and per category.
AGE_BOX_SQL = box_statistics_sql(STANDARDISE_MEMBERS_SQL, "age")
AGE_BOX_BY_TYPE_SQL = box_statistics_sql(STANDARDISE_MEMBERS_SQL, "age", "membership_type")
AGE_BOX_BY_CARDCOLOR_SQL = box_statistics_sql(STANDARDISE_MEMBERS_SQL, "age", "cardcolor")
AGE_BOX_BY_CHANNEL_SQL = box_statistics_sql(STANDARDISE_MEMBERS_SQL, "age", "membership_channel")

# DuckDB statement of the ages beyond the whiskers of the overall box.
AGE_OUTLIERS_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL}),
box AS ({AGE_BOX_SQL}),
c AS (SELECT age, count(*) AS members_count FROM s WHERE age IS NOT NULL GROUP BY age)
SELECT c.age, c.members_count FROM c CROSS JOIN box
WHERE c.age < box.whisker_low OR c.age > box.whisker_high
"""

# DuckDB statement of the label codes: values in code-point order, null last.
LABEL_CODES_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL}),
v AS (
  SELECT DISTINCT 'membership_type' AS column_name, membership_type AS label FROM s
  UNION ALL SELECT DISTINCT 'membership_channel', membership_channel FROM s
  UNION ALL SELECT DISTINCT 'cardcolor', cardcolor FROM s
)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY label ASC NULLS LAST) - 1 AS INTEGER) AS code
FROM v
"""

# DuckDB statement of the member table with category codes.
ENCODE_LABELS_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL}), l AS ({LABEL_CODES_SQL})
SELECT s.hashed_customer_number, t.code AS membership_type, s.hashed_main_customer_number, s.age, s.postcode,
       s.join_date, c.code AS membership_channel, k.code AS cardcolor, s.year_joined, s.month_joined,
       s.year_month_joined
FROM s
LEFT JOIN l t ON t.column_name = 'membership_type' AND t.label IS NOT DISTINCT FROM s.membership_type
LEFT JOIN l c ON c.column_name = 'membership_channel' AND c.label IS NOT DISTINCT FROM s.membership_channel
LEFT JOIN l k ON k.column_name = 'cardcolor' AND k.label IS NOT DISTINCT FROM s.cardcolor
"""

# DuckDB statement of the correlation matrix over the encoded member table.
CORRELATION_MATRIX_SQL = correlation_sql(ENCODE_LABELS_SQL, CORRELATION_COLUMNS)

# DuckDB statement of the twenty postcodes with the most member rows.
TOP_POSTCODES_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL})
SELECT postcode, count(*) AS members_count FROM s WHERE postcode IS NOT NULL
GROUP BY postcode ORDER BY members_count DESC, postcode ASC LIMIT 20
"""

# DuckDB statement of the dependents per main-member key.
HOUSEHOLD_SIZES_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL}),
d AS (SELECT hashed_main_customer_number, count(*) AS dependents FROM s
      WHERE hashed_main_customer_number IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT hashed_customer_number FROM s)
SELECT d.hashed_main_customer_number, d.dependents, k.hashed_customer_number IS NOT NULL AS main_found
FROM d LEFT JOIN k ON k.hashed_customer_number = d.hashed_main_customer_number
"""

# DuckDB statement of the distinct raw member rows with standard column names.
RENAMED_MEMBERS_SQL = """
SELECT DISTINCT hashed_klantnummer AS hashed_customer_number, lidsoort AS membership_type,
       hashed_hoofdlid_klantnummer AS hashed_main_customer_number, leeftijd AS age, postcode_6p AS postcode,
       eerste_verenigingsdatum AS join_date, lidmaatschapskanaal AS membership_channel, kaartkleur AS cardcolor
FROM member_extract
"""

# DuckDB statement of the parsed join date and its parts per member row.
JOIN_DATE_PARTS_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL})
SELECT hashed_customer_number, join_date, year_joined, month_joined, year_month_joined FROM s
"""


def deduplicated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw member rows with whole-row repeats removed (nulls equal)."""
    return deduplicate(raw_members(spark, data_dir))


def renamed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw member rows with the dictionary's column names; values untouched."""
    raw = raw_members(spark, data_dir)
    return translate_columns(deduplicate(raw), dictionary(spark, data_dir).renames(raw.columns))


def recoded_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member rows renamed and recoded; the join date is still text."""
    return translated_members(spark, data_dir)


def join_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member row: the parsed join date, its year, month and ``yyyy-MM`` label."""
    return standard_members(spark, data_dir).select(
        "hashed_customer_number", "join_date", "year_joined", "month_joined", "year_month_joined"
    )


def standardise_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised member table, one row per distinct raw row."""
    return standard_members(spark, data_dir)


def write_standard_members(spark: SparkSession, data_dir: str, output_path: str,
                           unmapped_path: str | None = None, dictionary_json: str | None = None) -> int:
    """Standardise the member extract and write it as Parquet, replacing earlier output.

    The dictionary is the ``translations`` table of ``data_dir``, or the
    JSON document at ``dictionary_json`` when given.  Before the table is
    written, the raw category values the dictionary does not cover (which
    standardisation turns into null) are counted and logged per column,
    and written to ``unmapped_path`` when given.  Returns the number of
    distinct uncovered values.
    """
    translation = load_dictionary_json(spark, dictionary_json) if dictionary_json else dictionary(spark, data_dir)
    raw = raw_members(spark, data_dir)
    uncovered = unmapped_values(raw, translation)
    if unmapped_path:
        write_table(uncovered, unmapped_path)
        uncovered = spark.read.parquet(unmapped_path)
    per_column = uncovered.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows")
    ).collect()
    for row in per_column:
        log.warning("%s: %d raw values (%d rows) are not in the dictionary and become null",
                    row["column_name"], row["values"], row["rows"])
    write_table(standardise(raw, translation), output_path)
    return sum(row["values"] for row in per_column)


def write_label_codes(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Fit the category label codes and keep them as a Parquet table for later encoding."""
    write_table(label_codes(spark, data_dir), output_path)


def encode_with_codes(spark: SparkSession, data_dir: str, codes_path: str) -> DataFrame:
    """Encode the member table with label codes fitted earlier and kept at ``codes_path``."""
    return encode(standard_members(spark, data_dir), spark.read.parquet(codes_path))


def cohort_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per join year; rows without a join date are left out."""
    return count_by(standard_members(spark, data_dir), ["year_joined"], ordered=True)


def cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per ``yyyy-MM`` join month, missing dates counted under ``NaT``."""
    return count_by(standard_members(spark, data_dir), ["year_month_joined"], ordered=True)


def _cohort_by(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    return count_by(standard_members(spark, data_dir), ["year_joined", category], ordered=True)


def cohort_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per join year and membership type."""
    return _cohort_by(spark, data_dir, "membership_type")


def cohort_year_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per join year and joining channel."""
    return _cohort_by(spark, data_dir, "membership_channel")


def cohort_year_cardcolor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per join year and card colour."""
    return _cohort_by(spark, data_dir, "cardcolor")


def join_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality of joining: member rows per calendar month, all years together."""
    return count_by(standard_members(spark, data_dir), ["month_joined"], ordered=True)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width age bins between the youngest and oldest member."""
    return histogram(standard_members(spark, data_dir), "age", bins=30)


def age_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of age over all member rows."""
    return box_stats(standard_members(spark, data_dir), "age")


def age_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of age per membership type."""
    return box_stats(standard_members(spark, data_dir), "age", ["membership_type"])


def age_box_by_cardcolor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of age per card colour."""
    return box_stats(standard_members(spark, data_dir), "age", ["cardcolor"])


def age_box_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of age per joining channel."""
    return box_stats(standard_members(spark, data_dir), "age", ["membership_channel"])


def age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages beyond the whiskers of the overall age box, with their row counts."""
    return box_outliers(standard_members(spark, data_dir), "age")


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code per value of each category column; null takes the last code."""
    return fit_labels(member_values(spark, data_dir), CATEGORY_COLUMNS)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table with the three categories replaced by their codes.

    The codes are fitted on the three category columns alone and written to
    the shared work folder, a row per value; then one pass encodes the table.
    """
    labels = materialise(label_codes(spark, data_dir), "label-codes")
    return encode(standard_members(spark, data_dir), labels)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of age, join year and the three category codes.

    Member rows are first counted per combination of the five columns; codes
    and correlations come from these counts.
    """
    return count_correlations(standard_members(spark, data_dir))


def count_correlations(members: DataFrame, weight: str | None = None) -> DataFrame:
    """The correlation matrix of standard member rows, or of counted ones, read once."""
    counts = members.groupBy(*CORRELATION_COLUMNS).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("rows"))
    counts = materialise(counts, "correlation-counts")
    labels = materialise(fit_labels(counts, CATEGORY_COLUMNS), "correlation-labels")
    encoded = encode(counts, labels)
    return correlations(encoded, CORRELATION_COLUMNS, weight="rows")


def top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty postcodes with the most member rows; ties to the smaller code."""
    return top_values(standard_members(spark, data_dir), "postcode", k=20)


def household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependent rows per main-member key, flagging keys that match no member."""
    return household_table(standard_members(spark, data_dir))


def member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household of every member, found through main-member keys, and its size."""
    return households(raw_members(spark, data_dir)).withColumnRenamed("hashed_klantnummer", "hashed_customer_number")


# Translated membership type of members who have left the club.
FORMER_MEMBER_TYPE = "former_member"

# DuckDB statement of the share of former members per join year.
MEMBER_CHURN_BY_COHORT_SQL = f"""
WITH s AS ({STANDARDISE_MEMBERS_SQL})
SELECT year_joined, count(*) AS members_count,
       count(*) FILTER (WHERE membership_type = '{FORMER_MEMBER_TYPE}') AS former_members,
       CAST(count(*) FILTER (WHERE membership_type = '{FORMER_MEMBER_TYPE}') AS DOUBLE) / count(*) AS former_share
FROM s WHERE year_joined IS NOT NULL GROUP BY year_joined
"""


def member_churn_by_cohort(spark: SparkSession, data_dir: str, former: str = FORMER_MEMBER_TYPE) -> DataFrame:
    """Per join year: member rows, rows of former members and their share.

    Shows which joining cohorts have left the club.  Rows without a join
    year are left out; a row whose type did not translate counts as a
    member row that is not a former member.
    """
    members = standard_members(spark, data_dir).where(F.col("year_joined").isNotNull())
    counted = members.groupBy("year_joined").agg(
        F.count(F.lit(1)).alias("members_count"),
        F.count_if(F.col("membership_type") == former).alias("former_members"),
    )
    share = (F.col("former_members") / F.col("members_count")).cast("double").alias("former_share")
    return counted.select("year_joined", "members_count", "former_members", share).orderBy("year_joined")


def member_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each current member is to become a former member."""
    return churn_scores(
        standard_members(spark, data_dir), "hashed_customer_number", "membership_type", FORMER_MEMBER_TYPE,
        ["age", "year_joined"], ["membership_channel", "cardcolor"],
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quantiles (5th, 25th, 50th, 75th and 95th percentile)."""
    quantiles = approx_quantiles(standard_members(spark, data_dir), "age", AGE_QUANTILES, "age")
    return quantiles.select("p", F.col("age").cast("int").alias("age"))


def approx_top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes holding at least one percent of member rows, with their shares."""
    return frequent_values(standard_members(spark, data_dir), "postcode", POSTCODE_MIN_SHARE)


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct member keys per membership type (null is a group)."""
    return approx_distinct(
        member_values(spark, data_dir), "hashed_customer_number", ["membership_type"], "members_estimate"
    )
