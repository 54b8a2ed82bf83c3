"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source, in shuffled order, are cut into blocks of equal
size.  Slot ``i`` of the mix belongs to the source whose share of the unit
interval holds the ``i``-th point of the golden-ratio sequence, so every
stretch of the mix, short or long, has the target proportions.  The ``r``-th
slot of a source takes its ``r``-th block, starting over after the last.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.llm.order import bucket_bits, hash_bucket, running_total, shuffle_key
from memberlens.session import materialise

GOLDEN = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio
SLOTS_PER_CHUNK = 1 << 16


def word_count(text: str) -> Column:
    """Words between white space (space and the control characters 9 to 13); 0 for null."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words).cast("long")


def share_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, max_repeats: float = 2.0
) -> dict[str | None, float]:
    """Divide ``total`` words by weight; no source gives more than ``max_repeats`` times its size.

    What a source cannot give is shared out among the others by weight,
    until no target is above its limit.
    """
    targets: dict[str | None, float] = {}
    open_sources = set(sizes)
    while open_sources:
        left = total - sum(targets.values())
        weight = sum(weights[s] for s in open_sources)
        shares = {s: left * weights[s] / weight for s in open_sources}
        full = {s for s in open_sources if shares[s] > max_repeats * sizes[s]}
        if not full:
            return targets | shares
        targets |= {s: max_repeats * sizes[s] for s in full}
        open_sources -= full
    return targets


def _schedule(spark: SparkSession, slots: Sequence[int]) -> DataFrame:
    """``(slot, sid, rank)``: ``slots[sid]`` slots of every source, in golden-ratio order.

    Ranks come from counts per chunk of slots, so no task sees more than a
    chunk of one source.  The few slots by which a source falls short of its
    number follow at the end, and those beyond its number are left out.
    """
    total = sum(slots)
    ends = [min((int(c) << 64) // total, (1 << 64) - 1) for c in np.cumsum(slots, dtype=object)]
    bounds = np.array(ends[:-1], dtype=np.uint64)
    limits = np.asarray(slots, dtype=np.int64)

    def owners(chunk: int) -> np.ndarray:
        first = chunk * SLOTS_PER_CHUNK
        index = np.arange(first, min(first + SLOTS_PER_CHUNK, total), dtype=np.uint64)
        return np.searchsorted(bounds, index * np.uint64(GOLDEN), side="right")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch["id"]:
                n = np.bincount(owners(chunk), minlength=len(limits))
                yield pd.DataFrame({"chunk": chunk, "sid": np.flatnonzero(n), "n": n[n > 0]})

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, sids, before in zip(batch["chunk"], batch["sids"], batch["befores"]):
                own = owners(chunk)
                order = np.argsort(own, kind="stable")
                first = np.searchsorted(own[order], np.arange(len(limits)))
                start = np.zeros(len(limits), dtype=np.int64)
                start[sids] = before
                rank = np.empty(len(own), dtype=np.int64)
                rank[order] = np.arange(len(own)) - first[own[order]] + start[own[order]]
                keep = rank < limits[own]
                slot = chunk * SLOTS_PER_CHUNK + np.flatnonzero(keep)
                yield pd.DataFrame({"slot": slot, "sid": own[keep], "rank": rank[keep]})

    chunks = spark.range(-(-total // SLOTS_PER_CHUNK))
    counts = materialise(chunks.mapInPandas(count, "chunk long, sid int, n long"), "mix-chunks")
    before = Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .groupBy("chunk")
        .agg(F.collect_list("sid").alias("sids"), F.collect_list("before").alias("befores"))
    )
    drawn = {r["sid"]: r["n"] for r in counts.groupBy("sid").agg(F.sum("n").alias("n")).collect()}
    short = [(s, r) for s, n in enumerate(slots) for r in range(drawn.get(s, 0), n)]
    late = [(total + i, s, r) for i, (s, r) in enumerate(short)]
    drawn_slots = starts.mapInPandas(number, "slot long, sid int, rank long")
    return drawn_slots.unionByName(spark.createDataFrame(late, "slot long, sid int, rank long"))


def mix_sources(
    df: DataFrame,
    source: str,
    size: str,
    weights: Mapping[str | None, float] | None = None,
    cycle: Sequence[float] = (1,),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = 256,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``total_share`` times all words and say what it takes from each row.

    ``weights`` gives each source's weight; without it the sources, sorted by
    code point with null last, take the weights of ``cycle`` in turn.
    Returns two tables.  The first has the columns of ``df`` with ``row_id``,
    ``source_size``, ``target`` (both of the row's source) and ``taken``, the
    words that the mix takes from the row, repeats counted; these replace
    input columns of the same name.  The second is the mix itself, one row
    for each piece: ``slot`` (its place in the mix), ``row_id``, ``start`` and
    ``length`` in words.

    A null source is a source of its own; a null size counts as 0; empty
    rows are never taken; repeated rows are rows of their own; an empty
    table gives empty ones.  One row per source reaches the driver, as a mix
    has to name a weight for each.  ``df`` is written once to the shared work
    folder, so pass sizes rather than texts.
    """
    spark = df.sparkSession
    tie = shuffle_key(seed, *df.columns)
    rows = materialise(
        df.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col(source).cast("string").alias("source"),
            F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
            tie.alias("h"),
        ),
        "mix-rows",
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found = {r["source"]: (r["size"], r["n"]) for r in totals}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = {s: found[s][0] for s in names}
    given = weights or {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    targets = share_targets(sizes, given, total_share * sum(sizes.values()), max_repeats)
    blocks = [-(-sizes[s] // block_words) for s in names]
    slots = [round(targets[s] / max(sizes[s], 1) * b) for s, b in zip(names, blocks)]
    sources = spark.createDataFrame(
        [(i, s, sizes[s], float(targets[s]), b) for i, (s, b) in enumerate(zip(names, blocks))],
        "sid int, name string, source_size long, target double, blocks long",
    )
    bits = bucket_bits(sum(n for _, n in found.values()))
    order, bucket = ["h", "row_id"], hash_bucket(F.col("h"), bits)
    sized = rows.select("row_id", "source", "size", "h")
    placed = running_total(sized, "first", bucket, order, ["source"], F.col("size")).join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    )
    # Block b of a source begins at word floor(b * source_size / blocks).
    first_block = "((first + 1) * blocks - 1) div source_size"
    last_block = "((first + size) * blocks - 1) div source_size"
    cut = (
        placed.filter("size > 0")
        .withColumn("block", F.expr(f"explode(sequence({first_block}, {last_block}))"))
        .withColumn("from", F.expr("greatest(first, (block * source_size) div blocks)"))
        .withColumn("to", F.expr("least(first + size, ((block + 1) * source_size) div blocks)"))
        .select("sid", "block", "row_id", (F.col("from") - F.col("first")).alias("start"), (F.col("to") - F.col("from")).alias("length"))
    )
    if sum(slots):
        turns = _schedule(spark, slots).join(sources.select("sid", "blocks"), "sid")
        mix = turns.withColumn("block", F.expr("rank % blocks")).join(cut, ["sid", "block"]).select("slot", "row_id", "start", "length")
    else:
        mix = cut.select(F.lit(0).cast("long").alias("slot"), "row_id", "start", "length").limit(0)
    taken = mix.groupBy("row_id").agg(F.sum("length").alias("taken"))
    added = ("row_id", "source_size", "target", "taken")
    kept = [f"row.`{c}`" for c in df.columns if c.lower() not in added]
    result = (
        rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .join(taken, "row_id", "left")
        .select(*kept, "row_id", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
    return result, mix
