"""Pack pieces of text into as few sequences of fixed length as possible.

Only the lengths matter for a good packing, so the problem is solved on
their histogram, whose size does not grow with the corpus.  A configuration
is a set of lengths that fits one sequence; the linear program asks how often
to use each so that every length is covered.  Multiplicative weights solve
it: a length loses worth as it is covered, and knapsack dynamic programming
finds the most valuable configurations.  These are rounded to whole numbers of
sequences, and only the pieces that rounding leaves go where they fit best.
The same prices bound the number of sequences from below, so the search ends
once a plan is proven best.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.order import bucket_bits, hash_bucket, running_total
from memberlens.session import materialise

# A solution averages over 1, 2, 4, ... rounds; later ones start from better prices.
AVERAGES = 6
LEARNING_RATE = 0.1
# Configurations worth this share of the most valuable one are used in the same round.
NEARLY_BEST = 0.98
# The shortest pieces, with this share of all tokens, are left out of the linear
# program, and so is this share of the others when it is rounded.
SMALL_TOKENS = 0.1
LARGE_REST = 0.15
# Share of the pieces at hand that a turn of knapsacks must place for another to follow.
LEAST_GAIN = 0.004

Configuration = tuple[tuple[int, int], ...]


def price_fills(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: best value within every capacity, and the length to put in first.

    ``values[l]`` is the worth of length ``l``; minus infinity bars it.
    """
    best = np.zeros(len(values))
    first = np.zeros(len(values), dtype=np.int64)
    for room in range(1, len(values)):
        worth = values[1 : room + 1] + best[room - 1 :: -1][:room]
        pick = int(worth.argmax())
        if worth[pick] > best[room - 1]:
            best[room], first[room] = worth[pick], pick + 1
        else:
            best[room], first[room] = best[room - 1], first[room - 1]
    return best, first


@dataclass
class Packing:
    """Sequences of ``capacity`` tokens, described by runs.

    A run puts the pieces of one length with ranks from ``rank`` on into the
    sequences from ``sequence`` on, ``each`` in a sequence, beginning at
    ``offset``.
    """

    capacity: int
    left: list[int]
    ranks: list[int] = field(init=False)
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    # Sequences that hold a configuration of the linear program.
    configured: int = 0
    open: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.ranks = [0] * len(self.left)

    def put(self, length: int, each: int, sequence: int, count: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], each, sequence, offset))
        self.ranks[length] += each * count
        self.left[length] -= each * count

    def leave_open(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.open.setdefault(room, []).append((sequence, count))

    def use(self, configuration: Mapping[int, int], count: int) -> None:
        """Start ``count`` sequences that hold this configuration."""
        offset = 0
        for length, each in configuration.items():
            self.put(length, each, self.sequences, count, offset)
            offset += length * each
        self.leave_open(self.capacity - offset, self.sequences, count)
        self.sequences += count
        self.configured += count

    def fit_rest(self) -> None:
        """Best fit, longest first: equal sequences are filled together, so counts do not matter."""
        rooms = sorted(self.open)
        for length in range(self.capacity, 0, -1):
            while left := self.left[length]:
                at = bisect_left(rooms, length)
                if at == len(rooms):
                    self.sequences += (new := -(-left // (self.capacity // length)))
                    room, sequence, count = self.capacity, self.sequences - new, new
                else:
                    room = rooms[at]
                    sequence, count = self.open[room].pop()
                    if not self.open[room]:
                        del self.open[room], rooms[at]
                each = min(room // length, left)
                full = min(left // each, count)
                self.put(length, each, sequence, full, self.capacity - room)
                for room_left, first, n in ((room - each * length, sequence, full), (room, sequence + full, count - full)):
                    if room_left and n:
                        if room_left not in self.open:
                            insort(rooms, room_left)
                        self.open.setdefault(room_left, []).append((first, n))

    def fit_first(self) -> None:
        """First fit, longest first: every piece goes into the earliest sequence with room for it."""
        rooms: list[tuple[int, int, int]] = []
        for length in np.flatnonzero(self.left)[::-1].tolist():
            at = 0
            while left := self.left[length]:
                at = next((i for i in range(at, len(rooms)) if rooms[i][0] >= length), len(rooms))
                if at == len(rooms):
                    new = -(-left // (self.capacity // length))
                    rooms.append((self.capacity, self.sequences, new))
                    self.sequences += new
                room, sequence, count = rooms[at]
                each = min(room // length, left)
                full = min(left // each, count)
                self.put(length, each, sequence, full, self.capacity - room)
                parts = (room - each * length, sequence, full), (room, sequence + full, count - full)
                rooms[at : at + 1] = [part for part in parts if part[0] and part[2]]


def fractional_plans(demand: np.ndarray, capacity: int) -> Iterator[tuple[float, dict[Configuration, float]]]:
    """Solve the linear program in rounds of multiplicative weights.

    Every round gives a number of sequences that no packing can go below,
    and every completed average how often to use each configuration.
    """
    lengths = np.flatnonzero(demand)
    pieces, tokens = demand.tolist(), int(demand @ np.arange(capacity + 1))
    values = np.full(capacity + 1, -np.inf)
    values[lengths] = lengths / capacity
    for average in range(AVERAGES):
        used: dict[Configuration, float] = defaultdict(float)
        for _ in range(1 << average):
            best, first = price_fills(values)
            firsts, worth = first.tolist(), values.tolist()
            bound = float(demand[lengths] @ values[lengths] / best[-1])
            yield bound, {}
            near = lengths[values[lengths] + best[capacity - lengths] >= NEARLY_BEST * best[-1]]
            fills = [_fill(length, firsts, pieces, capacity) for length in near[::-1].tolist()]
            least = NEARLY_BEST * max(_worth(fill, worth) for fill in fills)
            for fill in fills:
                # Configurations used before in this round may have made it too cheap.
                if _worth(fill, worth) < least:
                    continue
                count = min(pieces[l] / n for l, n in fill.items())
                used[tuple(sorted(fill.items()))] += count
                for l, n in fill.items():
                    worth[l] *= math.exp(-LEARNING_RATE * count * n / pieces[l])
            values = np.array(worth) / max(worth)
        share = tokens / sum(count * l * n for fill, count in used.items() for l, n in fill)
        yield bound, {fill: count * share for fill, count in used.items()}


def _fill(length: int, firsts: Sequence[int], pieces: Sequence[int], capacity: int) -> Counter[int]:
    """The most valuable configuration with ``length``, holding no more pieces of any length than there are."""
    fill, room = Counter({length: 1}), capacity - length
    while pick := firsts[room]:
        if fill[pick] < pieces[pick]:
            fill[pick] += 1
            room -= pick
        else:
            room -= 1
    return fill


def _worth(fill: Mapping[int, int], worth: list[float]) -> float:
    return sum(worth[l] * n for l, n in fill.items())


def set_aside(demand: np.ndarray) -> np.ndarray:
    """``demand`` without the shortest pieces, which together hold ``SMALL_TOKENS`` of all tokens.

    Short pieces fit anywhere, so they are kept to fill what room the others leave.
    """
    tokens = np.cumsum(demand * np.arange(len(demand)))
    return np.where(tokens > SMALL_TOKENS * tokens[-1], demand, 0)


def round_plan(plan: Mapping[Configuration, float], large: np.ndarray, demand: np.ndarray, capacity: int, fewest: int) -> Packing:
    """Use configurations of ``large`` pieces a whole number of times, the most frequent first.

    Numbers are rounded up where a configuration is as full as the average of
    ``fewest`` sequences, and down elsewhere.  Where that leaves many large
    pieces, knapsacks of those at hand follow; what is left then and the short
    pieces go where they fit best.
    """
    packing = Packing(capacity, demand.tolist())
    full, draw = -(-int(demand @ np.arange(capacity + 1)) // fewest), np.random.default_rng(0)
    for fill, wanted in sorted(plan.items(), key=lambda item: (-item[1], item[0])):
        whole = math.ceil(wanted - 1e-6) if sum(l * n for l, n in fill) >= full else int(wanted + 1e-6)
        count = min(whole, *(packing.left[l] // n for l, n in fill))
        if count > 0:
            packing.use(dict(fill), count)
    while True:
        left = np.where(large, packing.left, 0)
        lengths = np.flatnonzero(left)
        if left.sum() <= LARGE_REST * large.sum():
            break
        values = np.full(capacity + 1, -np.inf)
        # Differences worth less than a token lead every turn to other combinations.
        values[lengths] = lengths * (1 + draw.random(len(lengths)) / (2 * capacity))
        firsts = price_fills(values)[1].tolist()
        for length in lengths[::-1].tolist():
            while packing.left[length]:
                fill = _fill(length, firsts, packing.left, capacity)
                if sum(l * n for l, n in fill.items()) < full:
                    break
                packing.use(fill, min(packing.left[l] // n for l, n in fill.items()))
        if np.where(large, packing.left, 0).sum() > (1 - LEAST_GAIN) * left.sum():
            break
    packing.fit_rest()
    return packing


def pack_lengths(histogram: Mapping[int, int], capacity: int) -> Packing:
    """Plan sequences for ``histogram`` (pieces per length, each at most ``capacity``).

    The plan is the best rounded solution of the linear program.  Should the
    first-fit rule, longest pieces first, need fewer sequences, its plan is
    used, so that none is ever worse.
    """
    demand = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        demand[length] = count
    packing = Packing(capacity, demand.tolist())
    if not demand.any():
        return packing
    packing.fit_first()
    large, fewest = set_aside(demand), -(-int(demand @ np.arange(capacity + 1)) // capacity)
    found: Packing | None = None
    for bound, plan in fractional_plans(large, capacity):
        fewest = max(fewest, math.ceil(bound * (1 - 1e-9)))
        if plan:
            rounded = round_plan(plan, large, demand, capacity, fewest)
            found = min(found or rounded, rounded, key=lambda p: p.sequences)
        if found and found.sequences <= max(fewest, packing.sequences):
            return found
    return min(found, packing, key=lambda p: p.sequences)


def _scatter(number: Column) -> Column:
    """Distinct longs for distinct numbers below 2**63, spread evenly: their bits in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(number), 64, "0")), 2, -10).cast("long")


def pack_pieces(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``,
    which replace input columns of the same name.  The pieces of a sequence
    follow each other without gaps.  ``length`` must lie between 1 and
    ``capacity``; equal rows are packed separately, and an empty table gives
    an empty one.

    One count per length reaches the driver; the plan that goes back has a
    few runs per length, however many pieces there are.
    """
    rows = materialise(
        pieces.select(
            F.struct("*").alias("row"),
            F.col(length).cast("long").alias("length"),
            _scatter(F.monotonically_increasing_id()).alias("h"),
        ),
        "pack-pieces",
    )
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = pack_lengths(histogram, capacity)
    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)
    # Only lengths are ranked; what else the pieces carry, such as their ids, moves once.
    bucket = hash_bucket(F.col("h"), bucket_bits(sum(histogram.values())))
    ranked = running_total(rows.select("length", "h"), "rank", bucket, ["h"], ["length"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        own = shared.value
        keys = own[:, 0] * (1 << 44) + own[:, 1]
        run = own[np.searchsorted(keys, lengths.to_numpy() * (1 << 44) + ranks.to_numpy(), side="right") - 1]
        turn = ranks.to_numpy() - run[:, 1]
        return pd.DataFrame(
            {"sequence_id": run[:, 3] + turn // run[:, 2], "offset": run[:, 4] + turn % run[:, 2] * run[:, 0]}
        )

    kept = [f"row.`{c}`" for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    placed = ranked.select("h", place("length", "rank").alias("place"))
    return rows.select("row", "h").join(placed, "h").select(*kept, "place.sequence_id", "place.offset")
