"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Rows are laid along a Hilbert curve, label by label, and cut into Parquet
blocks, so that the vectors of a block resemble each other.  A zone map keeps
the least and greatest value of every dimension in a block.  Interval
arithmetic turns it into bounds for any anchor's scores there, and a block is
read only for anchors with a window that these bounds touch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.llm.search import best_rows, quantised
from memberlens.session import materialise

BLOCK_ROWS = 2048
ANCHOR_ROWS = 256
ZONES_AT_ONCE = 1024
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
KINDS = (np.int16, np.int32, np.int64)
EXACT = 2.0**53
NAMES = ["ids", "labels", "weights", "width", "kind", "low", "high", "label_low", "label_high"]
VECTORS = ["ids", "labels", "weights", "width", "kind"]


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every point (a row of coordinates with ``bits`` bits each).

    Coordinates are turned into the transposed index by undoing, from the
    highest bit down, the reflections and exchanges of axes that the curve
    makes in every quadrant; a Gray code then orders the quadrants.
    """
    axes = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(axes)):
            reflected = (axes[axis] >> bit & 1).astype(bool)
            swapped = np.where(reflected, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = np.where(reflected, axes[0] ^ below, axes[0] ^ swapped)
            axes[axis] ^= swapped
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turn) >> bit & 1
    return index


def _matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of longs as the rows of a matrix; missing values at the end are 0."""
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width or int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _along_curve(vectors: DataFrame) -> DataFrame:
    """Add ``place``, the place of every row's first dimensions on a Hilbert curve."""
    ranges = vectors.select(F.posexplode(F.slice("weights", 1, CURVE_DIMENSIONS))).groupBy("pos").agg(F.min("col"), F.max("col"))
    bounds = {r[0]: (r[1], r[2]) for r in ranges.collect()}
    low = np.array([bounds.get(i, (0, 0))[0] for i in range(CURVE_DIMENSIONS)], float)
    high = np.array([bounds.get(i, (0, 0))[1] for i in range(CURVE_DIMENSIONS)], float)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.clip(_matrix(batch["first"], CURVE_DIMENSIONS), low, high)
            cells = ((points - low) / np.maximum(high - low, 1) * ((1 << CURVE_BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", "label", "weights", "anchor")), pa.array(hilbert_index(cells, CURVE_BITS))],
                ["id", "label", "weights", "anchor", "place"],
            )

    first = vectors.withColumn("first", F.slice("weights", 1, CURVE_DIMENSIONS))
    return first.mapInArrow(place, "id long, label long, weights array<long>, anchor boolean, place long")


def _pack(rows: DataFrame, size: int) -> DataFrame:
    """Pack neighbouring ``(id, label, weights)`` rows into blocks with their zone maps."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                labels, matrix = part["label"].to_numpy(), _matrix(part["weights"])
                low, high = matrix.min(axis=0), matrix.max(axis=0)
                kind = next(k for k, t in enumerate(KINDS) if (low >= np.iinfo(t).min).all() and (high <= np.iinfo(t).max).all())
                binary = [part["id"].to_numpy().tobytes(), labels.tobytes(), matrix.astype(KINDS[kind]).tobytes()]
                numbers = [matrix.shape[1], kind, low, high, labels.min(), labels.max()]
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in binary + numbers], NAMES)

    types = ["binary"] * 3 + ["long"] * 2 + ["array<long>"] * 2 + ["long"] * 2
    packed = rows.select("id", "label", "weights").mapInArrow(pack, ", ".join(map(" ".join, zip(NAMES, types))))
    return packed.withColumn("block", F.monotonically_increasing_id())


def _unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and weights of a packed block."""
    ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
    return ids, labels, np.frombuffer(block["weights"], KINDS[block["kind"]]).reshape(len(ids), block["width"])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of the rows of two matrices; missing dimensions are 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _bounds(weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each row of ``weights`` can have in every zone."""
    up, down = np.maximum(weights, 0), np.minimum(weights, 0)
    return _scores(up, low) + _scores(down, high), _scores(up, high) + _scores(down, low)


def _touched(group: dict, zones: list[dict], percent: tuple[int, int]) -> np.ndarray:
    """Zones with another label than an anchor's and scores in one of its windows, as far as bounds can tell."""
    _, labels, weights = _unpack(group)
    width = weights.shape[1]
    low, high = (np.array([(zone[c] + [0] * width)[:width] for zone in zones], np.int64).reshape(-1, width) for c in ("low", "high"))
    first, last = (np.array([zone[c] for zone in zones]) for c in ("label_low", "label_high"))
    least, most = _bounds(weights, low, high)
    found = np.zeros(len(zones), bool)
    for positive in group["positives"]:
        anchor, (start, end) = positive["anchor"], _window(positive["score"], percent)
        if start <= end:
            others = (first != last) | (first != labels[anchor])
            found |= others & (most[anchor] >= start) & (least[anchor] <= end)
    return found


def _window(score: int, percent: tuple[int, int]) -> tuple[int, int]:
    """The least and the greatest integer between two percentages of a score."""
    return -(-percent[0] * score // 100), percent[1] * score // 100


def _positives(group: dict, block: dict, k: int) -> Iterator[tuple]:
    """``(group, anchor, id, score)`` of the best rows of a block with an anchor's label; anchors by their row."""
    anchors, anchor_labels, anchor_weights = _unpack(group)
    ids, labels, weights = _unpack(block)
    for anchor, scores in enumerate(_scores(anchor_weights, weights)):
        rows = np.flatnonzero((labels == anchor_labels[anchor]) & (ids != anchors[anchor]))
        for row in rows[best_rows(scores[rows], ids[rows], k)]:
            yield group["group"], anchor, ids[row], scores[row]


def _negatives(group: dict, block: dict, k: int, percent: tuple[int, int]) -> Iterator[tuple]:
    """``(anchor_id, positive_id, positive_score, negative_id, negative_score)`` of the best rows of a block in every window."""
    anchors, anchor_labels, anchor_weights = _unpack(group)
    ids, labels, weights = _unpack(block)
    scores, positives = _scores(anchor_weights, weights), sorted(group["positives"], key=lambda p: p["anchor"])
    for anchor, own in groupby(positives, key=lambda p: p["anchor"]):
        rows = np.flatnonzero(labels != anchor_labels[anchor])
        rows = rows[np.lexsort((ids[rows], -scores[anchor, rows]))]
        falling = -scores[anchor, rows]
        for positive in own:
            start, end = _window(positive["score"], percent)
            first, last = np.searchsorted(falling, -end), np.searchsorted(falling, -start, side="right")
            for row in rows[first : min(last, first + k)]:
                yield anchors[anchor], positive["id"], positive["score"], ids[row], scores[anchor, row]


def _read(chosen: DataFrame, groups: DataFrame, blocks: DataFrame, answer: Callable[[dict, dict], Iterator[tuple]], names: list[str]) -> DataFrame:
    """The rows that ``answer`` finds for every chosen ``group`` of anchors and ``block``."""
    pairs = chosen.join(groups.select("group", F.struct("*").alias("anchors")), "group")
    pairs = pairs.join(blocks.select("block", F.struct(*VECTORS).alias("rows")), "block").select("anchors", "rows")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(*batch.columns):
                found = np.array(list(answer(anchors.as_py(), rows.as_py())), np.int64).reshape(-1, len(names))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T], names)

    return pairs.mapInArrow(look, ", ".join(f"{name} long" for name in names))


def _choose(groups: DataFrame, blocks: DataFrame, percent: tuple[int, int]) -> DataFrame:
    """``(group, block)``: the blocks that the windows of a group of anchors must read."""
    chunks = F.pmod(F.xxhash64("block"), F.lit(blocks.count() // ZONES_AT_ONCE + 1))
    zones = blocks.groupBy(chunks.alias("chunk")).agg(F.collect_list(F.struct("block", "low", "high", "label_low", "label_high")).alias("zones"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, zones in zip(*batch.columns):
                group, zones = anchors.as_py(), zones.as_py()
                found = pa.array([zone["block"] for zone in zones], pa.int64()).filter(pa.array(_touched(group, zones, percent)))
                yield pa.RecordBatch.from_arrays([pa.array([group["group"]] * len(found), pa.int64()), found], ["group", "block"])

    pairs = groups.select(F.struct("*").alias("anchors")).join(zones.select("zones"), F.lit(True))
    return pairs.mapInArrow(choose, "group long, block long")


def _best(found: DataFrame, groups: list[str], score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of every group with the highest score, with their ``rank`` from 1; ties to the smaller key."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame,
    key: str,
    vector: str,
    label: str,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels whose score with an anchor is a given part of a positive's.

    Components become ``floor(scale * x)`` and scores are integer inner
    products.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores.  For each of them the ``negatives`` highest
    rows of other labels follow whose score lies between two ``percent`` of the
    positive's.  Ties go to the smaller key; fewer rows are all returned, and an
    anchor without positives returns none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if their key,
    label or vector is null or the vector holds a null or non-finite component;
    missing components at the end count as 0.  Of rows with equal keys the one
    with the smallest label, then vector, takes part.  Scores must fit a 64-bit
    integer.  Labels are integers; an empty table gives an empty one.

    Blocks and groups of anchors have a fixed number of rows, so more data
    means more tasks, not larger ones.
    """
    usable = df.select(
        F.col(key).cast("long").alias("id"),
        F.struct(F.col(label).cast("long").alias("label"), quantised(vector, scale).alias("weights"), is_anchor.alias("anchor")).alias("row"),
    ).where("id IS NOT NULL AND row.label IS NOT NULL AND row.weights IS NOT NULL")
    vectors = materialise(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives-vectors")
    order = ["label", "place", "id"]
    placed = materialise(_along_curve(vectors).repartitionByRange(*order).sortWithinPartitions(*order), "negatives-curve")
    blocks = materialise(_pack(placed, BLOCK_ROWS), "negatives-blocks")
    anchors = materialise(_pack(placed.where("anchor"), ANCHOR_ROWS).withColumnRenamed("block", "group"), "negatives-anchors")

    same = (blocks["label_low"] <= anchors["label_high"]) & (blocks["label_high"] >= anchors["label_low"])
    own = anchors.select("group", "label_low", "label_high").join(blocks.select("block", "label_low", "label_high"), same)
    groups = anchors.select("group", *VECTORS)
    found = _read(own.select("group", "block"), groups, blocks, lambda a, b: _positives(a, b, positives), ["group", "anchor", "id", "score"])
    best = _best(found, ["group", "anchor"], "score", "id", positives)
    best = best.groupBy("group").agg(F.collect_list(F.struct("anchor", "id", "score")).alias("positives"))
    groups = materialise(groups.join(best, "group"), "negatives-positives")

    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _read(_choose(groups, blocks, percent), groups, blocks, lambda a, b: _negatives(a, b, negatives, percent), columns)
    mined = _best(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
