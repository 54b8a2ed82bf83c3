"""Locating and loading the club's extracts and the shop's purchase logs.

Every job takes the folder that holds the tables.  A table is either one
Parquet file ``<name>.parquet`` or a folder of that name holding Parquet
parts; both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.functions.translate import Dictionary, load_dictionary
from memberlens.operators.standardise import (
    add_join_date_parts,
    standardise_extract,
    translate_members,
)
from memberlens.sources.parquet import read_declared, read_source

# Declared schemas of the two purchase logs: every field nullable.
PURCHASES_SCHEMA = "id int, date date, cds_bought int, spent float"
TIMED_PURCHASES_SCHEMA = "id bigint, date timestamp_ntz, cds_bought int, spent double"

MEMBERS = "member_extract"
TRAVEL = "travel_bookings"
GOLF = "golf_trips"
INSURANCE = "insurance_policies"
TRANSLATIONS = "translations"
PURCHASES = "cd_purchases"
TIMED_PURCHASES = "cd_purchase_times"

# The four raw club extracts, in the order reports list them.
CLUB_EXTRACTS = (MEMBERS, TRAVEL, GOLF, INSURANCE)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in its files."""
    return read_source(spark, table_path(data_dir, name))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated purchase log, read with its declared nullable schema."""
    return read_declared(spark, table_path(data_dir, PURCHASES), PURCHASES_SCHEMA)


def timed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timed purchase log, read with its declared nullable schema."""
    return read_declared(spark, table_path(data_dir, TIMED_PURCHASES), TIMED_PURCHASES_SCHEMA)


def dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """The translation dictionary kept beside the extracts."""
    return load_dictionary(load(spark, data_dir, TRANSLATIONS))


def raw_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member extract as delivered: raw column names, repeats included."""
    return load(spark, data_dir, MEMBERS)


def translated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member rows, renamed and recoded; join date still raw text."""
    return translate_members(raw_members(spark, data_dir), dictionary(spark, data_dir))


def member_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed and recoded member rows with repeats, for results that repeats cannot change."""
    return translate_members(raw_members(spark, data_dir), dictionary(spark, data_dir), distinct=False)


def standard_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised member table (join date parsed, year and month added)."""
    return add_join_date_parts(translated_members(spark, data_dir))


def standard_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A product extract with repeats removed and English column names."""
    return standardise_extract(load(spark, data_dir, name), dictionary(spark, data_dir))
