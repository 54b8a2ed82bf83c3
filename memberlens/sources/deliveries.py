"""A stored history of successive deliveries of the same extract.

Each delivery adds a version of the history table; a version builds on the
newest one before its date, so taking in the latest delivery again writes the
same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.streaming.updates import newest_version, publish_version, read_result

VALIDITY = "valid_from date, valid_to date"


def history_schema(delivery: StructType) -> StructType:
    return StructType([*delivery.fields, *StructType.fromDDL(VALIDITY).fields])


def merge_delivery(history: DataFrame, delivery: DataFrame, date: dt.date) -> DataFrame:
    """The history with a later delivery taken in.

    A row that the delivery still holds stays valid, one that it lacks ends on
    its date, and a new or returning row starts then.  Rows are compared as a
    whole, nulls being equal, and repeats count once.
    """
    columns, day = delivery.columns, F.lit(date)
    current = history.where("valid_to IS NULL").select(*columns, "valid_from", F.lit(False).alias("_held"))
    held = delivery.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_held"))
    rows = current.unionByName(held).groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("_held").alias("_held"))
    merged = rows.select(*columns, F.coalesce("valid_from", day).alias("valid_from"), F.when(~F.col("_held"), day).alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(merged)


def take_delivery(spark: SparkSession, path: str, delivery: DataFrame, date: dt.date) -> None:
    """Take one delivery into the history stored at ``path``; only the latest one can be taken in again."""
    version, newest = date.toordinal(), newest_version(spark, path)
    if newest is not None and newest > version:
        raise ValueError(f"a delivery later than {date} is already in the history")
    schema = history_schema(delivery.schema)
    publish_version(merge_delivery(read_result(spark, path, schema, below=version), delivery, date), path, version)


def read_history(spark: SparkSession, path: str, delivery: StructType) -> DataFrame:
    """The history so far: the columns of the deliveries, ``valid_from`` and ``valid_to``."""
    return read_result(spark, path, history_schema(delivery))


def read_delivery(history: DataFrame, date: dt.date) -> DataFrame:
    """The rows that were valid on a date."""
    valid = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return history.where(valid).drop("valid_from", "valid_to")
