"""Data-quality checks on raw member extracts.

Each check runs on the deduplicated raw rows, so counts are in distinct
rows, and reports what standardisation would otherwise silently turn into
nulls or merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import parse_date_text
from memberlens.functions.translate import Dictionary, translate_columns
from memberlens.operators.standardise import deduplicate


def invalid_dates(raw: DataFrame, column: str = "eerste_verenigingsdatum") -> DataFrame:
    """Distinct raw rows whose date text is present but does not parse."""
    return deduplicate(raw).where(F.col(column).isNotNull() & parse_date_text(F.col(column)).isNull())


def date_quality(raw: DataFrame, column: str = "eerste_verenigingsdatum") -> DataFrame:
    """``(raw_text, rows)``: each distinct invalid date text and its distinct rows."""
    return invalid_dates(raw, column).groupBy(F.col(column).alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def unmapped_values(raw: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Raw category values the dictionary does not cover.

    ``(column_name, raw_value, rows)`` where ``column_name`` is the standard
    name and ``rows`` the distinct raw rows holding the value; these are the
    values recoding would turn into null.
    """
    rows = translate_columns(deduplicate(raw), dictionary.renames(raw.columns))
    columns = dictionary.recoded(rows.columns)
    held = rows.select(*columns).unpivot([], columns, "column_name", "raw_value").where("raw_value IS NOT NULL")
    counted = held.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    covered = dictionary.recodings.select("column_name", F.col("source_text").alias("raw_value"))
    return counted.join(covered, ["column_name", "raw_value"], "left_anti")


def key_conflicts(raw: DataFrame, key: str = "hashed_klantnummer",
                  output: str = "hashed_customer_number") -> DataFrame:
    """Keys that occur in two or more distinct raw rows, with their count."""
    versions = deduplicate(raw).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return versions.where(F.col("versions") >= 2).select(F.col(key).alias(output), "versions")
