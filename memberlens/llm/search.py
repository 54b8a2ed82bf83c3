"""Exact nearest vectors by inner product, one term at a time.

Vectors are kept in blocks as postings: for every component (term) the rows
where it is not zero and their weights.  A query adds each of its own
non-zero terms to an array with a score per row of the block; the best rows
of every block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.session import materialise

BLOCK_ROWS = 1 << 14
QUERY_ROWS = 1 << 10


def quantised(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component as longs; null if the vector cannot take part."""
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x * scale)))


def _blocks(df: DataFrame, rows: int) -> DataFrame:
    """Pack ``(id, weights)`` rows into blocks: ids and a matrix with a line per term."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids, lists = part.column(0).to_numpy(), part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                width = int(lengths.max(initial=0))
                matrix = np.zeros((len(ids), width), np.int64)
                matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.astype(np.int64).tobytes()]), pa.array([np.ascontiguousarray(matrix.T).tobytes()])],
                    ["ids", "terms"],
                )

    return df.mapInArrow(pack, "ids binary, terms binary")


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores, ties to the smaller id."""
    rows = np.arange(len(ids))
    if len(rows) > k:
        least = np.partition(scores, len(rows) - k)[len(rows) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        missing = k - len(above)
        if len(equal) > missing:
            equal = equal[np.argpartition(ids[equal], missing - 1)[:missing]]
        rows = np.concatenate([above, equal])
    return rows[np.lexsort((ids[rows], -scores[rows]))]


def top_k_search(df: DataFrame, key: str, vector: str, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    Components become ``floor(scale * x)``.  Returns ``query_id``, ``rank``
    (from 1), the row's ``vec_id`` and its ``score``; ties go to the smaller
    id, and a query with fewer than ``k`` other rows gets them all.  Rows with
    the query's own id are not its answers; of query rows with equal ids the
    smallest vector asks.  An empty table gives an empty one.  Vectors that are null or hold a
    null or non-finite component take no part, nor do rows without an id; a
    missing component at the end of a shorter vector counts as 0.  Scores must
    fit a 64-bit integer.

    Every query block meets every block of rows once; both have a fixed size,
    so more data means more tasks, not larger ones.
    """
    vectors = df.select(F.col(key).cast("long").alias("id"), quantised(vector, scale).alias("weights"), is_query.alias("query"))
    vectors = vectors.filter("id IS NOT NULL AND weights IS NOT NULL")
    rows = materialise(
        _blocks(vectors.select("id", "weights"), BLOCK_ROWS).withColumn("block", F.monotonically_increasing_id()), "search-rows"
    )
    asked = vectors.filter("query").groupBy("id").agg(F.min("weights").alias("weights"))
    queries = _blocks(asked, QUERY_ROWS)
    numbers = rows.select("block")
    pairs = queries.select(F.col("ids").alias("query_ids"), F.col("terms").alias("query_terms")).join(
        numbers, F.lit(True)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                query_ids, query_terms, ids, terms = (np.frombuffer(v.as_py(), np.int64) for v in values)
                terms, query_terms = terms.reshape(-1, len(ids)), query_terms.reshape(-1, len(query_ids)).T
                postings = []
                for line in terms:
                    found = np.flatnonzero(line)
                    postings.append((slice(None), line) if 2 * len(found) > len(line) else (found, line[found]))
                answers = []
                for query, weights in zip(query_ids, query_terms):
                    scores = np.zeros(len(ids), np.int64)
                    for term in np.flatnonzero(weights[: len(postings)]):
                        where, line = postings[term]
                        scores[where] += weights[term] * line
                    others = ids != query
                    own = ids[others]
                    best = best_rows(scores[others], own, k)
                    answers.append((np.full(len(best), query), own[best], scores[others][best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*answers)], ["query_id", "vec_id", "score"]
                )

    found = pairs.join(rows, "block").select("query_ids", "query_terms", "ids", "terms")
    found = found.mapInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
