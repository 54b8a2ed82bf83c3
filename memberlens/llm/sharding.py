"""Cut a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.order import bucket_bits, hash_bucket, running_total, shuffle_key
from memberlens.session import materialise


def interleaved_shards(
    df: DataFrame, key: str, source: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Give every row a shard and a slot, each shard with the mixture of the whole.

    Proportional stratified interleaving: the rows of each source are
    shuffled by a seeded hash of ``key`` and ranked; rank ``r`` of ``n`` rows
    becomes the fraction ``(r + 1/2) / n``.  Sorted by that fraction, the
    sources are spread evenly along one line, which is cut into ``n_shards``
    pieces whose row counts differ by one at most.

    Returns the columns of ``df`` with ``shard`` (from 0) and ``slot`` (the
    place in the shard, gapless from 0), which replace input columns of the
    same name.  A null source is a source of its own; rows with equal or
    null keys are ordered by their other columns, and which of two wholly
    equal rows comes first makes no difference.  An empty table gives an
    empty one; with fewer rows than shards some shards stay empty.

    ``df`` is written once to the shared work folder, so pass the columns
    that the shards need, not texts that can be joined later by key.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    tie = shuffle_key(seed + 1, *df.columns)
    rows = materialise(
        df.select(
            F.struct("*").alias("row"),
            F.col(source).cast("string").alias("source"),
            F.when(F.col(key).isNull(), tie).otherwise(shuffle_key(seed, key)).alias("h"),
            tie.alias("tie"),
        ),
        "shard-rows",
    )
    total = rows.count()
    bits = bucket_bits(total)
    ranks = running_total(rows, "rank", hash_bucket(F.col("h"), bits), ["h", "tie"], ["source"])
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n"))
    placed = materialise(
        ranks.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
            "row", "h", "tie", ((F.col("rank") + 0.5) / F.col("n")).alias("fraction")
        ),
        "shard-fractions",
    )
    line = running_total(
        placed, "place", F.floor(F.col("fraction") * (1 << bits)), ["fraction", "h", "tie"]
    )
    # Shard s holds the places from floor(s * total / n_shards) on.
    shard = F.expr(f"((place + 1) * {n_shards} - 1) div {max(total, 1)}")
    start = F.expr(f"(shard * {total}) div {n_shards}")
    kept = [f"row.`{c}`" for c in df.columns if c.lower() not in ("shard", "slot")]
    return (
        line.withColumn("shard", shard)
        .withColumn("slot", F.col("place") - start)
        .select(*kept, F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )
