"""Find all texts that share most of their five-word shingles.

Chosen-path join: sets are split by tokens that they share.  At every node of
a tree two places of the minhash signature are chosen, and sets with the same
token there go on together.  Similar sets stay together more often than not,
others part quickly; small buckets are compared in full.  Independent runs are
added until a pair at the threshold is missed with less than the allowed
probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.shingles import SIGNATURE, shingle_sets
from memberlens.operators.groups import connected_groups
from memberlens.session import materialise

BRANCHES = 2
BUCKET_ROWS = 1000
COLUMNS_AT_ONCE = 1 << 12
NO_PATH = np.iinfo(np.int64).max


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``, however deep the trees are."""
    missed = 0.0
    for _ in range(100):
        missed = (1 - similarity * (1 - missed)) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(missed))


def _choices(path: Column) -> list[Column]:
    """The buckets that a set goes to from ``path``, by its tokens at the places chosen there."""
    steps = [F.xxhash64(path, F.lit(branch)) for branch in range(BRANCHES)]
    return [F.xxhash64(step, F.get("signature", F.pmod(step, F.lit(SIGNATURE)).cast("int"))) for step in steps]


def _buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """``(path, node, members)``: the buckets of all runs in which sets meet.

    Buckets with more than ``BUCKET_ROWS`` sets are split on, unless one of
    their parts would keep more than half of them: those sets are alike, and
    splitting would only repeat them.
    """
    signatures = nodes.select("node", "signature")
    roots = [choice for run in range(runs) for choice in _choices(F.lit(run).cast("long"))]
    paths, done = signatures.select("node", F.explode(F.array(*roots)).alias("path")), None
    while True:
        met = paths.groupBy("path").agg(F.count("*").alias("members")).filter("members > 1")
        level = materialise(paths.join(met, "path"), "similar-buckets")
        small, large = level.filter(F.col("members") <= BUCKET_ROWS), level.filter(F.col("members") > BUCKET_ROWS)
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        parts = large.withColumnRenamed("path", "parent").join(signatures, "node").select(
            "node", "parent", "members", F.explode(F.array(*_choices(F.col("parent")))).alias("path")
        )
        parts = materialise(parts, "similar-parts")
        kept = parts.groupBy("parent", "path").agg((2 * F.count("*") > F.first("members")).alias("alike"))
        alike = materialise(kept.filter("alike").select("parent").distinct(), "similar-alike")
        done = done.union(large.join(alike, large["path"] == alike["parent"], "left_semi"))
        paths = parts.join(alike, "parent", "left_anti").select("node", "path")


def _tiles(buckets: DataFrame) -> DataFrame:
    """Cut large buckets into stripes, and give every pair of stripes a tile of its own.

    ``side`` is 0 or 1 in a tile of two stripes, where only pairs across
    count, and null in a tile of one stripe.
    """
    stripes = F.ceil(F.col("members") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("stripes")).cast("int")
    tile = F.struct(
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        F.when(F.col("own") < F.col("other"), 0).when(F.col("own") > F.col("other"), 1).alias("side"),
    )
    return (
        buckets.withColumn("stripes", stripes)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
        .select("path", "node", tile.alias("tile"))
        .select("path", "node", F.xxhash64("path", "tile.low", "tile.high").alias("tile"), F.col("tile.side").alias("side"))
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile; input is sorted by tile, the first column."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        tiles = table[0].to_numpy()
        cuts = np.flatnonzero(np.diff(tiles)) + 1
        if rest and rest[0][0][0].as_py() != tiles[0]:
            yield pa.concat_tables(rest)
            rest = []
        starts = np.concatenate([[0], cuts, [len(tiles)]])
        for low, high in zip(starts[:-1], starts[1:]):
            rest.append(table.slice(low, high - low))
            if high < len(tiles):
                yield pa.concat_tables(rest)
                rest = []
    if rest:
        yield pa.concat_tables(rest)


def _lists(column: pa.ChunkedArray, kind: type, fill: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, shorter ones filled up."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.full((len(lists), int(lengths.max(initial=0))), fill, kind)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _met_before(paths: np.ndarray, row: int, others: np.ndarray, path: int) -> np.ndarray:
    """Whether ``row`` meets each of ``others`` in a bucket smaller than ``path`` too, where the pair counts."""
    met = np.zeros(len(others), bool)
    for earlier in paths[row][paths[row] < path]:
        met |= (paths[others] == earlier).any(axis=1)
    return met


def _likely(tile: pa.Table, least: int) -> np.ndarray:
    """Rows of a tile with a partner whose signature agrees in ``least`` places at least."""
    signs = np.ascontiguousarray(_lists(tile["signature"], np.int32).T)
    side = tile["side"].fill_null(-1).to_numpy()
    paths = _lists(tile["paths"], np.int64, NO_PATH)
    path = tile["path"][0].as_py()
    found = np.zeros(len(side), bool)
    for row in range(len(side) - 1):
        agree = (signs[:, row + 1 :] == signs[:, row, None]).view(np.int8).sum(axis=0, dtype=np.int8) >= least
        if side[row] >= 0:
            agree &= side[row + 1 :] != side[row]
        others = np.flatnonzero(agree) + row + 1
        others = others[~_met_before(paths, row, others, path)] if len(others) else others
        if len(others):
            found[row] = found[others] = True
    return found


def _links(tile: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact comparison of all sets in a tile: partners of every row, counted with copies, and a row of its group."""
    nodes, weights, n = tile["node"].to_numpy(), tile["copies"].to_numpy(), len(tile)
    sets = [np.frombuffer(v.as_py(), np.uint32) for v in tile["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    number = np.full(len(count), -1)
    number[common] = np.arange(len(common))
    column, row = number[which], np.repeat(np.arange(n), sizes)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for at in range(0, len(common), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [at, at + COLUMNS_AT_ONCE])
        held = np.zeros((n, min(COLUMNS_AT_ONCE, len(common) - at)), np.float32)
        held[row[low:high], column[low:high] - at] = 1
        shared += held @ held.T
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    side = tile["side"].fill_null(-1).to_numpy()
    if side[0] >= 0:
        linked &= side[:, None] != side
    linked = np.triu(linked)
    paths, path = _lists(tile["paths"], np.int64, NO_PATH), tile["path"][0].as_py()
    for row in np.flatnonzero(linked.any(axis=1)):
        others = np.flatnonzero(linked[row])
        linked[row, others] = ~_met_before(paths, row, others, path)
    a, b = np.nonzero(linked)
    partners = np.bincount(a, weights[b], n) + np.bincount(b, weights[a], n)
    group = np.arange(n)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            return partners.astype(np.int64), nodes[group]
        group = least


def similar_groups(
    df: DataFrame, key: str, text: str, columns: Sequence[str] | None = None, similarity: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns ``row`` (a struct of ``columns``, by default all), ``class_id``
    (the smallest ``key`` of the row's group), ``n_links`` (the other rows at
    least this similar, equal ones included) and ``first``, true for one row
    of every group: that with the smallest key.

    Links are checked exactly on the shingles; a pair at the threshold is
    found with probability ``recall``, more similar ones more surely.  Texts of
    one to four words are linked if all their words are equal; null texts and
    those without words stand alone.  Rows with equal keys are rows of their
    own; null keys come last.  An empty table gives an empty one.

    Equal sets are joined first, so copies cost no comparisons.  Buckets that
    stay large are compared tile by tile, and each tile returns counts and one
    link per row instead of its pairs.
    """
    sets = shingle_sets(df, text, list(columns or df.columns) + ([key] if columns and key not in columns else []))
    rows = materialise(sets.withColumn("row_id", F.monotonically_increasing_id()), "similar-sets")
    copies = rows.filter("same IS NOT NULL").groupBy("same").agg(F.min("row_id").alias("node"), F.count("*").alias("copies"))
    copies = materialise(copies, "similar-copies")
    nodes = materialise(
        rows.select("row_id", "signature").join(copies, F.col("row_id") == F.col("node")).select("node", "copies", "signature"),
        "similar-nodes",
    )
    buckets = _buckets(nodes, runs_for(recall, similarity))
    paths = buckets.groupBy("node").agg(F.sort_array(F.collect_set("path")).alias("paths"))
    members = materialise(nodes.join(paths, "node"), "similar-members")
    tiles = _tiles(buckets)
    # Five standard deviations below the threshold, so that signatures lose no link.
    least = math.floor(SIGNATURE * similarity - 5 * math.sqrt(SIGNATURE * similarity * (1 - similarity)))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches):
            found = _likely(tile, least)
            if found.any():
                yield from tile.select(["tile", "path", "side", "node"]).filter(pa.array(found)).combine_chunks().to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches):
            partners, group = _links(tile, similarity)
            if (linked := partners > 0).any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tile["node"].to_numpy()[linked]), pa.array(group[linked]), pa.array(partners[linked])],
                    ["a", "b", "partners"],
                )

    order = ["tile", "path", "side", "node"]
    first = tiles.join(members, "node").select(*order, "signature", "paths").repartition("tile").sortWithinPartitions("tile")
    candidates = materialise(first.mapInArrow(likely, "tile long, path long, side int, node long"), "similar-candidates")
    second = (
        candidates.join(members.select("node", "copies", "paths"), "node")
        .join(rows.select(F.col("row_id").alias("node"), "shingles"), "node")
        .select(*order, "copies", "paths", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    links = materialise(second.mapInArrow(compare, "a long, b long, partners long"), "similar-links")
    partners = links.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    groups = connected_groups(links).join(partners, "node", "left")
    placed = (
        rows.select("row_id", "same", F.col(f"row.`{key}`").alias("key"))
        .join(copies, "same", "left")
        .join(groups, "node", "left")
        .select(
            "row_id", "key",
            F.coalesce("group", "node", "row_id").alias("group"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
    )
    placed = materialise(placed, "similar-placed")
    heads = placed.groupBy("group").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row_id")).alias("head"))
    classes = placed.join(heads, "group").select(
        "row_id", F.col("head.key").alias("class_id"), "n_links", (F.col("row_id") == F.col("head.row_id")).alias("first")
    )
    return rows.select("row_id", "row").join(classes, "row_id").select("row", "class_id", "n_links", "first")
