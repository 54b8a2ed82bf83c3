"""Quality rules that vote, weighed by how accurate each rule turns out to be.

Every rule looks at one measure of a text and votes good, votes bad or
abstains.  No labels are needed: expectation-maximisation over the counts of
vote patterns estimates how often each rule is right, and each document gets
the posterior probability of being good instead of having to pass every rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.session import materialise

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Chances of a vote for bad, an abstention and a vote for good before any
# document is seen, for bad and for good documents: a bad document breaks some
# rules, seldom all of them.
BELIEF = ((0.3, 0.2, 0.5), (0.02, 0.08, 0.9))
GOOD_SHARE = 0.8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_ends")


@dataclass(frozen=True)
class Rule:
    """Votes bad (0) beyond ``bad``, good (2) within ``good``, else abstains (1).

    ``ratio`` is a SQL expression over the measures; both bounds are
    closed ranges, and a null ratio abstains.
    """

    name: str
    ratio: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.expr(self.ratio)
        return (
            F.when(ratio.isNull(), 1)
            .when(ratio.between(*self.good), 2)
            .when(ratio.between(*self.fair), 1)
            .otherwise(0)
        )


RULES = (
    Rule("repeats", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.4)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.25)),
    Rule("lines", "try_divide(n_dup_lines, n_lines)", (0, 0.15), (0, 0.5)),
    Rule("letters", "try_divide(n_symbols + n_ends, word_chars)", (0, 0.08), (0, 0.14)),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.12), (0, 0.3)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3, 9), (2, 14)),
    Rule("sentences", "try_divide(n_ends, n_words)", (0.04, 0.35), (0.02, 0.6)),
)


# Words in a 3-word window found at least twice: windows are hashed to 64
# bits; only where two hashes agree are they sorted with their places, so the
# cost stays near-linear in very long texts.  Each repeated window covers
# three words, fewer where the next repeated window begins earlier.
REPEATED_STARTS = """
    array_sort(transform(filter(sorted, (x, i) ->
        x.h <=> get(sorted, i - 1).h OR x.h <=> get(sorted, i + 1).h), x -> x.i))
"""
SORTED_WINDOWS = """
    CASE WHEN size(array_distinct(windows)) < size(windows) THEN
        sort_array(slice(transform(windows, (h, i) -> struct(h, i)), 1, greatest(size(windows) - 2, 0)))
    ELSE slice(array(struct(0L AS h, 0 AS i)), 1, 0) END
"""
COVERED = "aggregate(transform(starts, (s, i) -> least(3, coalesce(get(starts, i + 1) - s, 3))), 0L, (a, b) -> a + b)"
LINES_WITH_WORDS = "filter(lines, line -> line RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')"


def measure_text(df: DataFrame, text: str, columns: Sequence[str | Column]) -> DataFrame:
    """``columns`` of ``df`` (as the struct ``row``) with the measures of ``text``."""
    body = F.coalesce(F.col(text), F.lit(""))
    solid = body
    for space in " \n\t\r\x0b\x0c":
        solid = F.replace(solid, F.lit(space), F.lit(""))
    parts = df.select(
        F.struct(*columns).alias("row"),
        F.length(solid).cast("long").alias("word_chars"),
        F.regexp_replace(body, r"[^#*$%&|<>.!?\p{Lu}]+", "").alias("marks"),
        F.split(body, "\n", -1).alias("lines"),
        F.transform(F.array_remove(F.split(body, SPACES), ""), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = parts.withColumn(
        "windows", F.expr("transform(hashes, (h, i) -> xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)))")
    )
    starts = windows.withColumn("sorted", F.expr(SORTED_WINDOWS)).withColumn("starts", F.expr(REPEATED_STARTS))
    return starts.select(
        "row",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        F.regexp_count("marks", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.when(F.size("lines") == F.size(F.array_distinct("lines")), F.lit(0))
        .otherwise(F.expr(f"size({LINES_WITH_WORDS}) - size(array_distinct({LINES_WITH_WORDS}))"))
        .cast("long")
        .alias("n_dup_lines"),
        F.expr(COVERED).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("marks", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("marks", F.lit("[.!?]")).cast("long").alias("n_ends"),
    )


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents and, per rule, the chance of each vote when bad and when good."""

    good_share: float
    chances: tuple[tuple[tuple[float, float, float], tuple[float, float, float]], ...]

    def log_odds(self, votes: Sequence[int]) -> float:
        odds = math.log(self.good_share / (1 - self.good_share))
        return odds + sum(math.log(good[v] / bad[v]) for v, (bad, good) in zip(votes, self.chances))

    def probability(self, votes: Sequence[Column]) -> Column:
        """The posterior probability of being good, as an expression over vote columns."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for vote, (bad, good) in zip(votes, self.chances):
            weights = F.array(*[F.lit(math.log(g / b)) for b, g in zip(bad, good)])
            odds = odds + F.get(weights, vote)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: Sequence[tuple[Sequence[int], int]], n_rules: int, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over ``(votes, documents)`` pairs.

    It starts from ``BELIEF`` and keeps it as pseudo-counts worth two percent
    of the documents, so that good and bad cannot change places.  Without
    documents the belief is the model.
    """
    total = sum(count for _, count in patterns)
    model = VoteModel(GOOD_SHARE, (BELIEF,) * n_rules)
    weight = 1 + 0.02 * total
    for _ in range(rounds if total else 0):
        sums = [[[weight * p for p in side] for side in BELIEF] for _ in range(n_rules)]
        good_total = GOOD_SHARE * weight
        for votes, count in patterns:
            good = count / (1 + math.exp(-model.log_odds(votes)))
            good_total += good
            for rule, vote in zip(sums, votes):
                rule[0][vote] += count - good
                rule[1][vote] += good
        model = VoteModel(
            good_total / (total + weight),
            tuple(tuple(tuple(v / sum(side) for v in side) for side in rule) for rule in sums),
        )
    return model


def _fit(measured: DataFrame, rules: Sequence[Rule]) -> VoteModel:
    patterns = measured.groupBy(F.array(*[rule.vote() for rule in rules]).alias("votes")).count().collect()
    return fit_votes([(tuple(r["votes"]), r["count"]) for r in patterns], len(rules))


def _judge(measured: DataFrame, model: VoteModel, rules: Sequence[Rule], threshold: float) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.withColumn("quality", model.probability([rule.vote() for rule in rules])).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality") >= threshold)}
    )


def score_quality(
    df: DataFrame,
    text: str = "text",
    columns: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Measure every text, let the rules vote and decide which documents stay.

    Returns ``row`` (a struct of ``columns``, by default all of ``df``), the
    measures, ``quality`` (the posterior probability of being good),
    ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than half of the
    words in repeated 3-word windows) and ``kept`` (not failed and
    ``quality`` at least ``threshold``).  A null text counts as empty and
    fails; repeated rows are each scored; an empty table gives an empty one.

    The measures are written once to the shared work folder.  Only the
    counts of vote patterns, three to the power of the number of rules at
    most, reach the driver.
    """
    measured = materialise(measure_text(df, text, columns or df.columns), "quality-measures")
    return _judge(measured, _fit(measured, rules), rules, threshold)


def keep_quality(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """The rows that :func:`score_quality` keeps, with their own columns.

    Texts are measured twice, first to fit the votes and then to filter them on
    the way from one table to the next, so they are neither stored nor joined.
    """
    model = _fit(measure_text(df, text, [F.lit(0)]), rules)
    judged = _judge(measure_text(df, text, df.columns), model, rules, threshold)
    # A filter would be moved below the measures and work them out once for each of their uses.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
