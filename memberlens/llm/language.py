"""Tell the language of a text from filters that answer for all languages at once.

Every language has a Bloom filter of the character sequences that are
common in it.  The filters are sliced by bit: one cell holds the same place
of all of them, so a lookup gives the set of languages that know a sequence.
Counting the set bits over a text, less what the filters answer by mistake,
gives each language's score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_BYTES = 4
CELL_BITS = 20
WORD_BITS = 64
# Odd multipliers that spread a sequence over the cells, one for each probe.
PROBES = (0x9E3779B1, 0x85EBCA77)
LETTER = re.compile(r"[^\W\d_]")
BATCH_CHARS = 1 << 21
UNKNOWN = "und"


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 4-byte sequences of the lower-cased texts, and where each text begins.

    Spaces around a text keep its sequences apart from its neighbours'.
    """
    parts = [b" " + text.lower().encode("utf-8", "replace") for text in texts]
    data = (b"   ".join(parts) + b"   ") if parts else b"   "
    sizes = np.fromiter((len(p) + 3 for p in parts), np.int64, len(parts))
    codes = np.ndarray((len(data) - GRAM_BYTES + 1,), "<u4", data, strides=(1,)).copy()
    return codes, np.cumsum(sizes) - sizes


def _cells(codes: np.ndarray, probe: int) -> np.ndarray:
    return (codes * np.uint32(probe)) >> np.uint32(32 - CELL_BITS)


def _groups(*columns: pa.Array) -> Iterator[list[list]]:
    """Rows in groups of about ``BATCH_CHARS`` characters; the last column is the text."""
    rows, size = [], 0
    for row in zip(*columns):
        rows.append([v.as_py() for v in row])
        size += len(rows[-1][-1] or "")
        if size >= BATCH_CHARS:
            yield list(map(list, zip(*rows)))
            rows, size = [], 0
    if rows:
        yield list(map(list, zip(*rows)))


@dataclass(frozen=True)
class LanguageFilters:
    """Filters of any number of languages, 64 to a row of ``cells``.

    Bit ``l % 64`` of row ``l // 64`` belongs to ``languages[l]``;
    ``mistakes[l]`` is that filter's false-positive rate.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    mistakes: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of each text's sequences known to each language, corrected for mistakes."""
        codes, starts = _grams(texts)
        places = [_cells(codes, probe) for probe in PROBES]
        ends = np.append(starts[1:], len(codes) + GRAM_BYTES - 1)
        n = ends - starts - 3
        # Sequences that begin in the spaces between texts reach into the next text.
        between = (ends[:, None] - np.arange(1, GRAM_BYTES)).ravel()
        between = between[between < len(codes)]
        hits = []
        for cells in self.cells:
            known = np.bitwise_and.reduce([cells[place] for place in places])
            known[between] = 0
            for bit in range(min(WORD_BITS, len(self.languages) - len(hits))):
                hits.append(np.add.reduceat((known >> np.uint64(bit)) & np.uint64(1), starts))
        share = np.stack(hits, axis=1) / np.maximum(n, 1)[:, None]
        return np.clip((share - self.mistakes) / (1 - self.mistakes), 0, 1)


def fit_languages(
    df: DataFrame, text: str, language: str, key: str, docs_per_language: int = 4000, min_share: float = 2e-5, seed: int = 0
) -> LanguageFilters:
    """Learn the filters from about ``docs_per_language`` labelled texts of each language.

    The sample is drawn by a seeded hash of ``key`` and reads its texts
    whole.  A sequence enters a language's filter if it makes up at least
    ``min_share`` of that language and is not three times as common in
    another; so a filter holds at most ``1 / min_share`` sequences.  Every
    label counts as a language; rows with null text or label are left out.
    """
    spark = df.sparkSession
    labelled = df.select(
        F.col(language).cast("string").alias("lang"), F.xxhash64(F.lit(seed), key).alias("h"), F.col(text).alias("text")
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageFilters((), np.zeros((0, 1 << CELL_BITS), np.uint64), np.zeros(0))
    limits = [(lang, bit, int(min(1.0, docs_per_language / counts[lang]) * (1 << 30))) for bit, lang in enumerate(languages)]
    limits = F.broadcast(spark.createDataFrame(limits, "lang string, bit int, below long"))
    sample = labelled.join(limits, "lang").filter(F.pmod("h", F.lit(1 << 30)) < F.col("below"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, texts in _groups(batch.column(0), batch.column(1)):
                own: dict[int, list[str]] = defaultdict(list)
                for bit, value in zip(bits, texts):
                    own[bit].append(value)
                for bit, values in own.items():
                    codes, _ = _grams(values)
                    found, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bit] * len(found), pa.int32()), pa.array(found.astype(np.int64)), pa.array(n)], ["bit", "gram", "n"]
                    )

    grams = sample.select("bit", "text").mapInArrow(count, "bit int, gram long, n long")
    grams = grams.groupBy("bit", "gram").agg(F.sum("n").alias("n"))
    totals = [(r["bit"], r["total"]) for r in grams.groupBy("bit").agg(F.sum("n").alias("total")).collect()]
    totals = F.broadcast(spark.createDataFrame(totals, "bit int, total long"))
    common = grams.join(totals, "bit").select("bit", "gram", (F.col("n") / F.col("total")).alias("share"))
    bits, codes, shares = (c.to_numpy() for c in common.filter(F.col("share") >= min_share).toArrow().columns)
    distinct, which = np.unique(codes, return_inverse=True)
    most = np.zeros(len(distinct))
    np.maximum.at(most, which, shares)
    own = shares * 3 > most[which]
    bits, codes = bits[own], codes[own].astype(np.uint32)
    cells = np.zeros((-(-len(languages) // WORD_BITS), 1 << CELL_BITS), np.uint64)
    for probe in PROBES:
        np.bitwise_or.at(cells, (bits // WORD_BITS, _cells(codes, probe)), np.uint64(1) << (bits % WORD_BITS).astype(np.uint64))
    mistakes = []
    for bit in range(len(languages)):
        filled = np.count_nonzero(cells[bit // WORD_BITS] & np.uint64(1 << bit % WORD_BITS)) / (1 << CELL_BITS)
        mistakes.append(filled ** len(PROBES))
    return LanguageFilters(languages, cells, np.array(mistakes))


def identify_language(df: DataFrame, text: str, filters: LanguageFilters, columns: list[str | Column]) -> DataFrame:
    """``columns`` of ``df`` (as the struct ``row``), the language of ``text`` and a score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  Between equal scores the first
    language by name wins.  Texts are read whole; repeated rows get equal
    answers, and an empty table gives an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            at = 0
            for (texts,) in _groups(batch.column(1)):
                clear = [bool(own.languages and t and LETTER.search(t)) for t in texts]
                langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if any(clear):
                    found = own.scores([t for t, c in zip(texts, clear) if c])
                    where = np.flatnonzero(clear)
                    scores[where] = found.max(axis=1)
                    for i, best in zip(where, found.argmax(axis=1)):
                        langs[i] = own.languages[best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(langs), pa.array(scores)], ["row", "lang_pred", "score"]
                )
                at += len(texts)

    rows = df.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
