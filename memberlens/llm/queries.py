"""The operators of this subpackage over the tables of a data folder.

Every function takes a session and the folder and returns one row per
document, page or query vector, over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.byte_pairs import byte_tokenizer, decode_ids, encode_texts, read_ranks
from memberlens.llm.language import fit_languages, identify_language
from memberlens.llm.licences import scan_licences
from memberlens.llm.mixing import mix_sources, word_count
from memberlens.llm.packing import pack_pieces
from memberlens.llm.quality import score_quality
from memberlens.llm.repeats import remove_repeats
from memberlens.llm.search import top_k_search
from memberlens.llm.sharding import interleaved_shards
from memberlens.llm.similar import similar_groups
from memberlens.llm.tokens import token_pieces
from memberlens.llm.warc import read_archives, write_archives
from memberlens.session import scratch_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (3, 1, 2)
SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
NEAREST = 5
QUERY_STEP = 50
FOLDS = 3
HELD_OUT_FOLD = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _crc32(text: str) -> Column:
    return F.crc32(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    scored = score_quality(_table(spark, data_dir, "documents"), "text", ["doc_id"])
    return scored.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards with the same mixture of sources and equal row counts."""
    sizes = _table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(F.coalesce("text", F.lit(""))) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        _crc32("text").alias("text_crc32"),
    )
    return interleaved_shards(sizes, "doc_id", "source", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document: where the short phrases stand, and all labels."""
    found = scan_licences(_table(spark, data_dir, "documents"), "text", ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    kept = remove_repeats(_table(spark, data_dir, "documents"), "doc_id", "text", ["doc_id"])
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and how many documents resemble it."""
    grouped = similar_groups(_table(spark, data_dir, "documents"), "doc_id", "text", ["doc_id"])
    return grouped.select("row.doc_id", "class_id", "n_links")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(_table(spark, data_dir, "documents"), "doc_id", "text", tokenizer, END_ID, SEQUENCE_TOKENS)
    return pack_pieces(pieces, "length", SEQUENCE_TOKENS)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    sizes = _table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed, _ = mix_sources(sizes, "source", "size", cycle=SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k_search(vectors, "vec_id", "embedding", F.col("vec_id") % QUERY_STEP == 0, NEAREST)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    filters = fit_languages(documents.filter(~held_out), "text", "lang", "doc_id")
    found = identify_language(documents, "text", filters, [F.col("doc_id"), held_out.alias("held_out")])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed archives and list what reading them back gives."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-level token ids, and of the bytes they decode to."""
    tokenizer = byte_tokenizer(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)))
    encoded = encode_texts(_table(spark, data_dir, "documents"), "text", tokenizer, ["doc_id"], offsets=False)
    coded = encoded.select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    decoded = decode_ids(coded, "ids", tokenizer, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("row.*", F.sha2("data", 256).alias("decoded_sha256"))
