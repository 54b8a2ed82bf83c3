"""Group words that are spelling variants of a more frequent word.

Comparing all words is out of the question, and so is listing every string one
edit away from a word, with dozens of letters.  Letters are therefore hashed
to a few symbols: two words one edit apart are equal or one edit apart in this
small alphabet too, where all neighbours of a word are few.  Words whose
reduced forms meet are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.words import groups
from memberlens.session import materialise

SYMBOLS = "abcd"


def letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of letters of some texts, A to Z in lower case, and where they stand.

    Letters are A to Z and U+00C0 to U+00FF, which take two bytes with 0xC3 first.
    Returns the runs and, for each text and run in it, the numbers of both and
    how often it occurs there.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
    letter = (data >= ord("a")) & (data <= ord("z")) | (data == 0xC3)
    letter[1:] |= data[:-1] == 0xC3
    first = np.zeros(len(data) + 1, bool)
    first[offsets - offsets[0]] = True
    before, after = np.concatenate([[False], letter]), np.concatenate([letter, [False]])
    # Neighbouring texts may touch, so a run also ends where its text does.
    cuts = np.flatnonzero((before != after) | (first & before & after)).astype(np.int32)
    if not len(cuts):
        return pa.array([], pa.string()), *(np.empty(0, np.int64) for _ in range(3))
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    coded, starts = pieces.dictionary_encode(), cuts[:-1]
    own = letter[starts]
    text = np.searchsorted(offsets - offsets[0], starts[own], side="right") - 1
    pairs, times = np.unique(text * len(coded.dictionary) + coded.indices.to_numpy()[own], return_counts=True)
    return coded.dictionary, *np.divmod(pairs, len(coded.dictionary)), times


def word_counts(df: DataFrame, text: str, columns: Sequence[str]) -> DataFrame:
    """``row`` (a struct of ``columns``), ``word`` and ``times``: the words of every text and how often it has them.

    Words are the longest runs of Latin letters, with A to Z in lower case.
    Null and empty texts have none; repeated rows are each counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch.column(1)):
                words, row, word, times = letter_runs(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + at)), words.take(pa.array(word)), pa.array(times)], ["row", "word", "times"]
                )

    source = df.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    return source.mapInArrow(count, f"row {source.schema['row'].dataType.simpleString()}, word string, times long")


def reduced(word: Column) -> Column:
    """A word with every letter replaced by one of ``SYMBOLS``."""
    symbols = F.array(*[F.lit(s) for s in SYMBOLS])
    letters = F.array_remove(F.split(word, ""), "")
    return F.array_join(F.transform(letters, lambda c: F.get(symbols, F.pmod(F.xxhash64(c), F.lit(len(SYMBOLS))).cast("int"))), "")


def neighbours(word: Column) -> Column:
    """``word`` and the strings of ``SYMBOLS`` that one deletion or replacement makes of it.

    Insertions are left to the other word of a pair, which sees them as deletions.
    """
    places = F.sequence(F.lit(1), F.length(word))

    def around(at: Column, middle: str) -> Column:
        return F.concat(F.substring(word, F.lit(1), at - 1), F.lit(middle), F.substring(word, at + 1, F.length(word)))

    return F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(*[around(at, s) for s in ["", *SYMBOLS]]))))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different words one insertion, deletion or replacement apart, each pair once.

    ``words`` has distinct, non-empty values in ``word``.  A pair meets under
    the reduced form of ``b``, the shorter word or the later one of equal length.
    """
    coded = materialise(words.select("word", reduced(F.col("word")).alias("code")), "spelling-codes")
    wide = coded.select(F.col("word").alias("a"), F.explode(neighbours(F.col("code"))).alias("near"))
    wide = wide.select("a", F.xxhash64("near").alias("key"))
    narrow = coded.select(F.col("word").alias("b"), F.xxhash64("code").alias("key"))
    longer = F.length("a") - F.length("b")
    return (
        wide.join(narrow, "key")
        .where((longer == 1) | ((longer == 0) & (F.col("a") < F.col("b"))))
        .where(F.levenshtein("a", "b", 1) == 1)
        .select("a", "b")
    )


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links ``word`` to ``form`` of every word end; they form no circles.

    Every turn doubles the links that are followed.
    """
    found = materialise(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = materialise(found.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        if found.where("next IS NOT NULL").isEmpty():
            return found.select("word", "root")
        found = found.select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(words: DataFrame, word: str = "word", times: str = "times", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The form that every word of a corpus is a variant of.

    ``words`` holds words and how many ``times`` each row counts.  Words with ``min_length`` code points
    and ``min_count`` occurrences take part.  Returns ``word``, its ``form``
    (of the words one edit apart the most frequent, ties to the first in
    code-point order, if it occurs at least ``ratio`` times as often, which
    must be over 1), its ``root`` (the last word that forms lead to, the word
    itself without one), its number of occurrences ``n``, the number of words
    one edit apart ``n_near`` and the form's number ``form_n``.

    Null and empty words are left out, other columns are ignored, and an empty
    table gives an empty one.  Occurrences are counted before any shuffle, so
    a very common word costs no more than a rare one.
    """
    counts = words.groupBy(F.col(word).alias("word")).agg(F.sum(times).alias("n"))
    known = materialise(counts.where((F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count)), "spelling-words")
    pairs = materialise(near_words(known), "spelling-pairs")
    both = pairs.union(pairs.select("b", "a"))
    other = known.select(F.col("word").alias("b"), F.col("n").alias("other_n"))
    best = both.join(other, "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "b")).alias("best")
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = known.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.b")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    formed = materialise(formed, "spelling-forms")
    roots = follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
