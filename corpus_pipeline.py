"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor left and
the folder of tables, and returns the documents it keeps; the last returns
the packed token pieces.  Write a stage's result before calling the next one,
which removes the intermediate tables of its predecessor.  ``run`` does so in
the shared work folder, so a failed stage starts from its predecessor's files.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.mixing import mix_sources, word_count
from memberlens.llm.packing import pack_pieces
from memberlens.llm.quality import keep_quality
from memberlens.llm.queries import END_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS, TOKENIZER
from memberlens.llm.repeats import remove_repeats
from memberlens.llm.similar import similar_groups
from memberlens.llm.tokens import token_pieces
from memberlens.session import materialise, remove_folder, written_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_run = threading.local()


def stage(function: Stage) -> Stage:
    """Remove what the stage before has written besides its result, and note what this one writes.

    Each thread has its own notes, so that pipelines can run side by side.
    """

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for path in getattr(_run, "intermediates", []):
            remove_folder(spark, path)
        with written_tables() as _run.intermediates:
            return function(spark, docs, sf_dir)

    return run_stage


def fingerprint(docs: DataFrame) -> list[Column]:
    """Two hashes over all columns, which tell unlike rows apart."""
    return [F.xxhash64(F.lit(seed), *docs.columns).alias(f"print{seed}") for seed in range(2)]


@stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_quality(docs, "text")


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    prints = fingerprint(docs)
    groups = similar_groups(docs.select("doc_id", "text", *prints), "doc_id", "text", ["doc_id", "print0", "print1"])
    kept = groups.filter("first").select("row.print0", "row.print1")
    rows = docs.select(F.struct("*").alias("row"), *prints)
    return rows.join(kept, ["print0", "print1"], "left_semi").dropDuplicates(["print0", "print1"]).select("row.*")


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Characters that a cut splits go with the passage.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    marked = docs.select("doc_id", "text", others, F.col("text").isNull().alias("missing"))
    cut = remove_repeats(marked, "doc_id", "text", ["others", "missing"]).filter("n_removed = 0 OR n_removed < n_bytes")
    whole = F.col("n_removed") == 0
    text = F.when(F.col("row.missing"), None).when(whole, F.col("kept").cast("string")).otherwise(_whole_characters("kept"))
    changed = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(whole, F.col("row.others.n_chars")).otherwise(F.length(text).cast("long")).alias("n_chars")
    return cut.select(*[changed.get(c, F.col(f"row.others.`{c}`")) for c in docs.columns])


def _whole_characters(data: str) -> Column:
    """Bytes as text, without the characters that were cut in two.

    These become U+FFFD and go; where a text has this sign itself, another
    stands for it meanwhile.
    """
    def swap(text: Column, *pairs: tuple[str, str]) -> Column:
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    text = swap(F.col(data).cast("string"), ("\ue000", "\ue0000"), ("\ufffd", "\ue0001"))
    return swap(F.make_valid_utf8(text), ("\ufffd", ""), ("\ue0001", "\ufffd"), ("\ue0000", "\ue000"))


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share of the words.

    A mix takes the same number of turns through nearly all documents of a
    source; a document gets as many copies as it is taken, rounded.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed, _ = mix_sources(sizes, "source", "size", cycle=SOURCE_WEIGHTS)
    copies = mixed.groupBy(F.col("doc_id").alias("id")).agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")
    )
    turns = copies.filter("copies > 0").withColumn("turn", F.explode(F.sequence(F.lit(1), "copies"))).select("id")
    return docs.join(turns, docs["doc_id"].eqNullSafe(turns["id"])).select(*[docs[c] for c in docs.columns])


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces into sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(docs, "doc_id", "text", tokenizer, END_ID, SEQUENCE_TOKENS, with_ids=True)
    return pack_pieces(pieces, "length", SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = materialise(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
