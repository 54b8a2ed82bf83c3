"""Translation dictionary: column renames and category recodings.

The dictionary is a table with one row per entry: ``section`` is
``columns`` (rename ``source_text`` to ``target_text``) or ``values`` (in
standard column ``column_name``, recode ``source_text`` to ``target_text``).
It can also be kept as one JSON document (see :func:`load_dictionary_json`).
Lookups are exact and case-sensitive, and no two entries share section,
column and source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dictionary:
    """The entries of a translation dictionary; only renames ever reach the driver."""

    entries: DataFrame

    def renames(self, columns: Iterable[str]) -> dict[str, str]:
        """``{raw column: standard column}`` for those of ``columns`` that have an entry."""
        wanted = self.entries.where((F.col("section") == "columns") & F.col("source_text").isin(list(columns)))
        return {r["source_text"]: r["target_text"] for r in wanted.select("source_text", "target_text").collect()}

    @property
    def recodings(self) -> DataFrame:
        """``(column_name, source_text, target_text)`` for every recoded value."""
        return self.entries.where("section = 'values'").select("column_name", "source_text", "target_text")

    def recoded(self, columns: Iterable[str]) -> list[str]:
        """Those of ``columns`` whose values are recoded, in their order."""
        columns = list(columns)
        found = self.recodings.where(F.col("column_name").isin(columns)).select("column_name").distinct().collect()
        return sorted((r["column_name"] for r in found), key=columns.index)


def load_dictionary(translations: DataFrame) -> Dictionary:
    """The dictionary kept in a translation table."""
    return Dictionary(translations.select("section", "column_name", "source_text", "target_text"))


# Layout of a dictionary kept as a JSON document: renames under
# "datasources_columns", recodings per standard column under "column_values".
DICTIONARY_JSON_SCHEMA = (
    "datasources_columns map<string,string>, column_values map<string,map<string,string>>"
)


def load_dictionary_json(spark: SparkSession, path: str) -> Dictionary:
    """Read a dictionary kept as one JSON document.

    The document maps raw column names to standard ones under
    ``datasources_columns`` and, under ``column_values``, each standard
    column to its ``{raw value: standard value}`` recodings.  It is read
    through Spark, so it may live wherever the data does.
    """
    document = spark.read.schema(DICTIONARY_JSON_SCHEMA).option("multiLine", "true").json(path)
    if (found := document.count()) != 1:
        raise ValueError(f"expected one dictionary document in {path}, found {found}")
    columns = document.select(F.explode("datasources_columns").alias("source_text", "target_text"))
    values = document.select(F.explode("column_values").alias("column_name", "recodings"))
    values = values.select("column_name", F.explode("recodings").alias("source_text", "target_text"))
    return load_dictionary(
        columns.withColumns({"section": F.lit("columns"), "column_name": F.lit(None).cast("string")}).unionByName(
            values.withColumn("section", F.lit("values"))
        )
    )


def translate_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns listed in ``renames``; others keep their names.

    Renames are simultaneous and case-sensitive, so ``{a: b, b: c}`` on
    columns ``a, b`` gives ``b, c``.  Entries for absent columns are ignored.
    """
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def translate_values(df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Recode the category columns that ``dictionary`` has values for.

    A value equal to a dictionary entry becomes its translation; any other
    value, case and white-space variants included, becomes null.  Entries
    for absent columns are ignored.  Each column is one left join on its
    value, broadcast or shuffled by the dictionary's measured size.
    """
    translated = df
    for column in dictionary.recoded(df.columns):
        entries = dictionary.recodings.where(F.col("column_name") == column).select(
            F.col("source_text").alias("_source"), F.col("target_text").alias("_target")
        )
        translated = translated.join(entries, F.col(column) == F.col("_source"), "left")
        translated = translated.withColumn(column, F.col("_target")).drop("_source", "_target")
    return translated
