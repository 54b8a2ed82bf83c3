"""Standardisation of raw member and product extracts.

Raw extracts arrive with Dutch column names and category values, whole
rows repeated, and free-text join dates.  Standardising removes repeated
rows first (so rows that differ only in an unmapped value are not merged),
then renames columns and recodes categories from the dictionary, and
finally parses the join date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import parse_date_text, year_month
from memberlens.functions.translate import Dictionary, translate_columns, translate_values

# Raw member columns in extract order and their categorical subset.
MEMBER_RAW_COLUMNS = [
    "hashed_klantnummer",
    "lidsoort",
    "hashed_hoofdlid_klantnummer",
    "leeftijd",
    "postcode_6p",
    "eerste_verenigingsdatum",
    "lidmaatschapskanaal",
    "kaartkleur",
]
AGE_RAW = "leeftijd"
CATEGORY_COLUMNS = ["membership_type", "membership_channel", "cardcolor"]
MEMBER_KEY = "hashed_customer_number"
MAIN_MEMBER_KEY = "hashed_main_customer_number"
JOIN_DATE = "join_date"


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop whole-row repeats; nulls compare equal, text compares exactly.

    Planned as a hash aggregate over all columns, so copies are combined
    in each partition before the shuffle and a very common row costs no
    more than a rare one.
    """
    return df.distinct()


def align_members(raw: DataFrame) -> DataFrame:
    """The raw member columns in their fixed order, absent ones null, and any others after them."""
    known = [
        F.col(c) if c in raw.columns else F.lit(None).cast("int" if c == AGE_RAW else "string").alias(c)
        for c in MEMBER_RAW_COLUMNS
    ]
    return raw.select(*known, *[c for c in raw.columns if c not in MEMBER_RAW_COLUMNS])


def translate_members(raw: DataFrame, dictionary: Dictionary, distinct: bool = True) -> DataFrame:
    """Rename and recode raw member rows; the join date is still text.

    Repeated rows are dropped first, unless the caller needs only values
    that repeats cannot change.
    """
    rows = align_members(raw)
    renamed = translate_columns(deduplicate(rows) if distinct else rows, dictionary.renames(rows.columns))
    return translate_values(renamed, dictionary)


def add_join_date_parts(members: DataFrame, join_date: str = JOIN_DATE) -> DataFrame:
    """Parse the join date and derive year, month and year-month label.

    The parsed date is a ``timestamp_ntz`` at midnight, or null for text
    that is not a real ``yyyy-MM-dd`` date in the supported range.
    ``year_month_joined`` is ``NaT`` for a missing date so every row lands
    in a monthly bucket.
    """
    parsed = members.withColumn(join_date, parse_date_text(F.col(join_date)))
    return parsed.withColumns(
        {
            "year_joined": F.year(join_date),
            "month_joined": F.month(join_date),
            "year_month_joined": year_month(F.col(join_date)),
        }
    )


def standardise_members(raw: DataFrame, dictionary: Dictionary) -> DataFrame:
    """The standard member table: one row per distinct raw row.

    Translated rows can repeat (two raw rows that differ only in values
    the dictionary does not cover), which is intended: the member was
    delivered twice.
    """
    return add_join_date_parts(translate_members(raw, dictionary))


def standardise_extract(raw: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Deduplicate a product extract and rename its columns; values unchanged."""
    return translate_columns(deduplicate(raw), dictionary.renames(raw.columns))
