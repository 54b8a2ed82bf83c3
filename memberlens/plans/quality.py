"""Source inventory and data-quality reports on the raw club extracts.

These run on the raw extracts, before anything is renamed or recoded, so
a data team can see what standardisation will drop, merge or null out.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators.quality import date_quality, invalid_dates, key_conflicts, unmapped_values as uncovered_values
from memberlens.operators.standardise import MEMBER_RAW_COLUMNS, deduplicate
from memberlens.plans.tables import CLUB_EXTRACTS, MEMBERS, dictionary, load, raw_members
from memberlens.sources.inventory import duplicate_report as repeats_of, preview, source_inventory as inventory_of
from memberlens.sources.parquet import write_table

log = logging.getLogger(__name__)

JOIN_DATE_TEXT = "eerste_verenigingsdatum"

# DuckDB statement of the invalid join-date texts and their distinct rows.
JOIN_DATE_QUALITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM member_extract),
t AS (SELECT eerste_verenigingsdatum AS raw_text,
             regexp_replace(eerste_verenigingsdatum, '^\\s+|\\s+$', '', 'g') AS s FROM r
      WHERE eerste_verenigingsdatum IS NOT NULL)
SELECT raw_text, count(*) AS rows FROM t
WHERE NOT (regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND coalesce(try_strptime(s, '%Y-%m-%d') BETWEEN TIMESTAMP '1677-09-22' AND TIMESTAMP '2262-04-11', false))
GROUP BY raw_text
"""

# DuckDB statement of raw category values the dictionary does not cover.
UNMAPPED_VALUES_SQL = """
WITH r AS (SELECT DISTINCT * FROM member_extract),
v AS (SELECT column_name, source_text FROM translations WHERE section = 'values'),
c AS (
  SELECT 'membership_type' AS column_name, lidsoort AS raw_value FROM r
  UNION ALL SELECT 'cardcolor', kaartkleur FROM r
  UNION ALL SELECT 'membership_channel', lidmaatschapskanaal FROM r
)
SELECT c.column_name, c.raw_value, count(*) AS rows FROM c
WHERE c.raw_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.column_name = c.column_name AND v.source_text = c.raw_value)
GROUP BY 1, 2
"""

# DuckDB statement of member keys held by more than one distinct raw row.
MEMBER_KEY_CONFLICTS_SQL = """
SELECT hashed_klantnummer AS hashed_customer_number, count(*) AS versions
FROM (SELECT DISTINCT * FROM member_extract) GROUP BY 1 HAVING count(*) >= 2
"""

# DuckDB statement of the repeated whole rows per raw extract.
DUPLICATE_REPORT_SQL = """
SELECT source, row_count, distinct_rows, row_count - distinct_rows AS duplicates FROM (
  SELECT 'member_extract' AS source, (SELECT count(*) FROM member_extract) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM member_extract)) AS distinct_rows
  UNION ALL SELECT 'travel_bookings', (SELECT count(*) FROM travel_bookings),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM travel_bookings))
  UNION ALL SELECT 'golf_trips', (SELECT count(*) FROM golf_trips),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM golf_trips))
  UNION ALL SELECT 'insurance_policies', (SELECT count(*) FROM insurance_policies),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_policies))
)
"""

# DuckDB statement of the distinct rows per raw extract.
SOURCE_INVENTORY_SQL = """
SELECT 'member_extract' AS source, count(*) AS row_count FROM (SELECT DISTINCT * FROM member_extract)
UNION ALL SELECT 'travel_bookings', count(*) FROM (SELECT DISTINCT * FROM travel_bookings)
UNION ALL SELECT 'golf_trips', count(*) FROM (SELECT DISTINCT * FROM golf_trips)
UNION ALL SELECT 'insurance_policies', count(*) FROM (SELECT DISTINCT * FROM insurance_policies)
"""

# DuckDB statement of the distinct raw member rows.
DISTINCT_MEMBERS_SQL = """
SELECT DISTINCT * FROM member_extract
"""

# DuckDB statement of the first five distinct raw member rows.
SOURCE_PREVIEW_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM member_extract)
ORDER BY hashed_klantnummer ASC NULLS FIRST, lidsoort ASC NULLS FIRST,
         hashed_hoofdlid_klantnummer ASC NULLS FIRST, leeftijd ASC NULLS FIRST,
         postcode_6p ASC NULLS FIRST, eerste_verenigingsdatum ASC NULLS FIRST,
         lidmaatschapskanaal ASC NULLS FIRST, kaartkleur ASC NULLS FIRST
LIMIT 5
"""


def join_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct join-date text that is not a valid date, with its distinct rows."""
    return date_quality(raw_members(spark, data_dir), JOIN_DATE_TEXT)


class InvalidJoinDates(ValueError):
    """Raised by a strict check when some join-date text does not parse."""


def check_join_dates(spark: SparkSession, data_dir: str, quarantine_path: str, strict: bool = False) -> int:
    """Write member rows with an invalid join date to a quarantine table.

    The quarantine table holds the distinct raw rows whose join-date text is
    present but not a valid date in range, written as Parquet and replacing
    earlier output.  Returns the number of quarantined rows; with
    ``strict`` it raises :class:`InvalidJoinDates` when there are any.
    """
    bad = invalid_dates(raw_members(spark, data_dir), JOIN_DATE_TEXT)
    write_table(bad, quarantine_path)
    rows = spark.read.parquet(quarantine_path).count()
    if rows:
        log.warning("%d member rows have an invalid join date; quarantined in %s", rows, quarantine_path)
        if strict:
            raise InvalidJoinDates(f"{rows} member rows have an invalid join date (see {quarantine_path})")
    return rows


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category values the dictionary does not cover, with their distinct rows."""
    return uncovered_values(raw_members(spark, data_dir), dictionary(spark, data_dir))


def member_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member keys still held by two or more distinct raw rows."""
    return key_conflicts(raw_members(spark, data_dir))


def _extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in CLUB_EXTRACTS}


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each raw club extract."""
    return repeats_of(_extracts(spark, data_dir))


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows of each raw club extract."""
    return inventory_of(_extracts(spark, data_dir))


def report_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a five-row preview of each raw extract and return the inventory.

    Each extract is read from its folder of Parquet parts.  The preview is
    ordered by every column, so it is the same on every run.
    """
    extracts = _extracts(spark, data_dir)
    for name, df in extracts.items():
        rows = preview(deduplicate(df), 5, df.columns).collect()
        log.info("%s preview:\n%s", name, "\n".join(str(r.asDict()) for r in rows))
    inventory = inventory_of(extracts)
    for row in inventory.collect():
        log.info("%s: %d distinct rows", row["source"], row["row_count"])
    return inventory


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five distinct raw member rows, ordered by all columns."""
    members = load(spark, data_dir, MEMBERS)
    return preview(deduplicate(members), 5, [c for c in MEMBER_RAW_COLUMNS if c in members.columns])
