"""Sets of five-word shingles and their minhash signatures, for whole texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIGNATURE = 64
BATCH_BYTES = 1 << 19
ROWS_AT_ONCE = 1 << 14
ODD = np.uint64(0x9E3779B97F4A7C15)
# One odd multiplier and one offset for each place of a signature.
_mixed = np.cumprod(np.full(2 * SIGNATURE, ODD, np.uint64)) >> np.uint64(29)
MULTIPLIERS = _mixed[:SIGNATURE].astype(np.uint32) | np.uint32(1)
OFFSETS = _mixed[SIGNATURE:].astype(np.uint32)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(texts: Sequence[bytes]) -> list[np.ndarray]:
    """The distinct shingles of every text as sorted 64-bit hashes.

    Words stand between white space.  A text of one to four words has one
    shingle with all of them; a text without words has none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    ends = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]]))
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    weights = _mix(np.arange(int((ends - starts).max()) + 1, dtype=np.uint64) + ODD)
    parts = np.where(blank, 0, data.astype(np.uint64) + np.uint64(1)) * weights[np.where(blank, 0, place)]
    words = np.append(_mix(np.add.reduceat(parts, starts)), np.zeros(SHINGLE_WORDS - 1, np.uint64))
    shingles = words[: len(starts)].copy()
    for step in range(1, SHINGLE_WORDS):
        shingles = shingles * ODD + words[step : step + len(starts)]
    shingles = _mix(shingles)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    cuts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    found = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high - low >= SHINGLE_WORDS:
            found.append(np.unique(shingles[low : high - SHINGLE_WORDS + 1]))
        elif high > low:
            few = np.zeros(1, np.uint64)
            for at in range(low, high):
                few = few * ODD + words[at]
            found.append(_mix(few))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), ROWS_AT_ONCE):
        part = values[at : at + ROWS_AT_ONCE, None] * MULTIPLIERS + OFFSETS
        np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=0), out=least)
    return least


def shingle_sets(df: DataFrame, text: str, columns: Sequence[str]) -> DataFrame:
    """``row`` (a struct of ``columns``) and the shingle set of ``text``.

    ``same`` is equal for equal sets and null without words, ``size`` the
    number of shingles, ``signature`` an array of ``SIGNATURE`` integers and
    ``shingles`` the sorted lower halves of the hashes as 32-bit integers.
    """
    names = ["row", "same", "size", "signature", "shingles"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(at: int, texts: list[bytes]) -> pa.RecordBatch:
            sets = shingle_hashes(texts)
            same = [None if not len(s) else np.array([s.sum(), _mix(s ^ ODD).sum()]).tobytes() for s in sets]
            signs = np.concatenate([signature(s) for s in sets]).view(np.int32)
            signs = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SIGNATURE), pa.array(signs))
            low = [np.unique(s.astype(np.uint32)).tobytes() for s in sets]
            return pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(sets)), pa.array(same, pa.binary()), pa.array([len(x) // 4 for x in low]), signs, pa.array(low)],
                names,
            )

        for batch in batches:
            at, texts, size = 0, [], 0
            for value in batch.column(1):
                texts.append((value.as_py() or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield rows(at, texts)
                    at, texts, size = at + len(texts), [], 0
            if texts:
                yield rows(at, texts)

    source = df.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    row = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(build, f"row {row}, same binary, size long, signature array<int>, shingles binary")
