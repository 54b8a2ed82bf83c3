"""Maximum-likelihood fits whose data stay on the executors.

Every step is one Spark job: each partition returns the log-likelihood at a
few neighbouring parameter values, and from their sums the driver takes
slope, curvature and the next step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

STEP = 1e-3
MAX_STEPS = 200
MAX_MOVE = 1.0
# Logarithms of parameters stay within this distance of 0; a fit that has no maximum ends there.
BOUND = 25.0

LogLikelihood = Callable[[np.ndarray, Sequence[np.ndarray]], np.ndarray]


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series beyond 10."""
    z = np.asarray(z, float)
    shift = np.zeros_like(z)
    for i in range(10):
        shift += np.log(z + i)
    w = z + 10
    series = 1 / (12 * w) - 1 / (360 * w**3) + 1 / (1260 * w**5) - 1 / (1680 * w**7)
    return (w - 0.5) * np.log(w) - w + 0.5 * np.log(2 * np.pi) + series - shift


def _total(rows: DataFrame, log_likelihood: LogLikelihood, points: np.ndarray) -> np.ndarray:
    """The summed log-likelihood of all rows at every point; the last column of ``rows`` is their weight."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(points))
        for batch in batches:
            *columns, weight = (c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns)
            sums += [float(weight @ log_likelihood(np.exp(point), columns)) for point in points]
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])

    parts = rows.mapInArrow(add, "sums array<double>").collect()
    return np.sum([part["sums"] for part in parts], axis=0)


def fit(rows: DataFrame, log_likelihood: LogLikelihood, start: Sequence[float], tolerance: float = 1e-7) -> np.ndarray:
    """The positive parameters with the greatest likelihood, by Newton's method on their logarithms.

    ``log_likelihood`` gets parameters and all columns of ``rows`` but the last,
    which says how much a row weighs.  Where the curvature points the wrong way
    its sign is turned, so that every step leads uphill; one that overshoots is
    shortened.
    """
    n = len(start)
    units = STEP * np.eye(n)
    pairs = [(i, j) for i in range(n) for j in range(i)]
    around = np.array([np.zeros(n), *units, *-units, *[units[i] + units[j] for i, j in pairs]])
    here, move, best = np.log(np.asarray(start, float)), np.zeros(n), -np.inf
    for _ in range(MAX_STEPS):
        values = _total(rows, log_likelihood, here + move + around)
        if not values[0] >= best:
            move = move / 4
            if np.abs(move).max() < tolerance:
                break
            continue
        here, best = here + move, values[0]
        up, down = values[1 : n + 1], values[n + 1 : 2 * n + 1]
        slope, curve = (up - down) / (2 * STEP), np.diag((up + down - 2 * best) / STEP**2)
        for (i, j), both in zip(pairs, values[2 * n + 1 :]):
            curve[i, j] = curve[j, i] = (both - up[i] - up[j] + best) / STEP**2
        strength, axes = np.linalg.eigh(curve)
        move = axes @ ((axes.T @ slope) / np.maximum(np.abs(strength), 1e-9 * np.abs(strength).max() + 1e-300))
        move *= min(1.0, MAX_MOVE / max(np.abs(move).max(), 1e-300))
        move = np.clip(here + move, -BOUND, BOUND) - here
        if np.abs(move).max() < tolerance:
            break
    return np.exp(here)
