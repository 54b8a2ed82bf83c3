"""Stored summaries of audiences, from which the overlap of any two can be estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries of a theta sketch as a power of two; the error is about one part in
# the root of that, 0.8 % here, of the keys in either audience.
SKETCH_SIZE = 14


def audience_summaries(members: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``kind``, ``name``, ``summary``: one sketch of the distinct keys of every audience.

    ``members`` has ``kind``, ``name`` and ``key``; rows with a null belong to no
    audience and repeats change nothing.  A sketch has a bounded size whatever the
    audience's, and sketches of parts of an audience can be united.
    """
    return members.dropna().groupBy("kind", "name").agg(F.theta_sketch_agg("key", size).alias("summary"))


def audience_overlap(first: DataFrame, second: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated keys in either and in both of every pair of audiences from two tables of summaries.

    Every audience of ``first`` meets every one of ``second``, as every pair is asked for.
    """
    pairs = first.select(F.struct("*").alias("a")).join(second.select(F.struct("*").alias("b")), F.lit(True))
    either = F.theta_sketch_estimate(F.theta_union("a.summary", "b.summary", size))
    both = F.theta_sketch_estimate(F.theta_intersection("a.summary", "b.summary"))
    return pairs.select("a.kind", "a.name", F.col("b.kind").alias("other_kind"), F.col("b.name").alias("other_name"),
                        either.cast("double").alias("either_estimate"), both.cast("double").alias("both_estimate"))
