"""Parquet scans and the Parquet sink.

All scans are lazy: Spark pushes filters and column pruning of the
caller's later operators down into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EPOCH_NTZ = "1970-01-01 00:00:00"
NANOS_PER_MICRO = 1000


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in its files."""
    return spark.read.parquet(path)


def read_declared(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with a declared, nullable schema.

    A declared schema selects and names columns; a column the files lack
    reads as null.  It is not a cast: stored types must match the
    declaration (a long cannot be read as an int).
    """
    return spark.read.schema(schema).parquet(path)


def _part_glob(folder: str) -> str:
    return folder.rstrip("/") + "/*.parquet"


def read_parts(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """Read every ``*.parquet`` part directly inside ``folder`` as one table.

    Other files and subfolders are ignored.  Parts are aligned by column
    name and missing columns are null.  With a declared ``schema`` this is one
    scan that looks at no part in advance, and a part may store a narrower
    type (an int where a double is declared).  Without one Spark merges the
    schemas of all parts, whose types must then agree.
    """
    pattern = _part_glob(folder)
    if schema is not None:
        return spark.read.schema(schema).parquet(pattern)
    return spark.read.option("mergeSchema", "true").parquet(pattern)


def is_single_file(df: DataFrame, path: str) -> bool:
    """True when ``df``, read from ``path``, is one file rather than a folder.

    Uses the scan's file listing, so it runs no job.
    """
    tail = path.rstrip("/").split("/")[-2:]
    return any(f.rstrip("/").split("/")[-2:] == tail for f in df.inputFiles())


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a table stored either as one Parquet file or as a folder of parts.

    A single file is read directly.  A folder is read with
    :func:`read_parts`: parts aligned by column name, other files and
    subfolders ignored.
    """
    direct = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    if is_single_file(direct, path):
        return direct
    return read_parts(spark, path)


def nanos_to_timestamp_ntz(nanos: Column) -> Column:
    """Nanoseconds since 1970-01-01 as a ``timestamp_ntz``, rounded down.

    Integer floor division keeps every digit (dividing through a double
    would not) and rounds negative values down as well, so -1 ns is
    1969-12-31 23:59:59.999999.  The arithmetic is on ``timestamp_ntz``, so
    the session time zone plays no part.
    """
    whole = (nanos - F.pmod(nanos, F.lit(NANOS_PER_MICRO))).cast("long")
    micros = F.call_function("div", whole, F.lit(NANOS_PER_MICRO).cast("long"))
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def read_nanos(spark: SparkSession, path: str, nanos_columns: Sequence[str]) -> DataFrame:
    """Read Parquet whose timestamps are stored with nanosecond precision.

    Spark's Parquet reader rejects nanosecond timestamps unless
    ``spark.sql.legacy.parquet.nanosAsLong`` is on, in which case it hands
    them over as raw longs.  This turns the flag on for the session and
    converts the listed columns to ``timestamp_ntz`` (microseconds).
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    return df.withColumns({c: nanos_to_timestamp_ntz(F.col(c)) for c in nanos_columns})


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    Spark's overwrite writes through a job commit, so a rerun after a
    failed write leaves exactly one complete result.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
