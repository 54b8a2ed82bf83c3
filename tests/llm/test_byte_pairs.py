"""Byte-level token ids against the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from memberlens.llm.byte_pairs import ByteEncoder, byte_tokenizer, decode_ids, encode_texts, join_tokens, read_ranks, token_bytes, whole_text
from tests.llm.conftest import rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return byte_tokenizer(ranks)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def tokens(tokenizer):
    return token_bytes(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return ByteEncoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab sTé日😀́'-=.0 \n\t\x85\xa0\x1c　"), max_size=40), max_size=5))
def test_any_text_gets_the_same_ids(encoder, tokens, plain, texts):
    ids, first = encoder.words.encode(pa.array(texts, pa.string()))
    assert [ids[low:high].tolist() for low, high in zip(first, first[1:])] == [plain.encode_ordinary(t) for t in texts]
    assert [data.decode() for data in join_tokens(tokens, ids, first).to_pylist()] == texts


def test_rows_keep_ids_places_and_bytes(odd_docs, no_docs, tokenizer, plain):
    encoded = encode_texts(odd_docs, "text", tokenizer)
    found = sorted((repr(r["row"]["text"]), np.frombuffer(r["ids"], "<u4").tolist(), r["starts"], r["ends"]) for r in encoded.collect())
    wanted = []
    for row in rows():
        places = tokenizer.encode(row[1] or "", add_special_tokens=False).offsets
        wanted.append((repr(row[1]), plain.encode_ordinary(row[1] or ""), [a for a, _ in places], [b for _, b in places]))
    assert found == sorted(wanted)
    back = decode_ids(encoded, "ids", tokenizer, ["row.text"]).select("row.text", whole_text("data").alias("again"))
    assert back.count() == len(rows()) and back.where(F.coalesce("text", F.lit("")) != F.col("again")).isEmpty()
    assert decode_ids(encode_texts(no_docs, "text", tokenizer, offsets=False), "ids", tokenizer).count() == 0


def test_pieces_that_split_a_character_join_again(spark, tokenizer, plain):
    ids = plain.encode_ordinary("a 日 b")
    cut = next(i for i in range(1, len(ids)) if "�" in plain.decode(ids[:i]))
    parts = [np.array(p, "<u4").tobytes() for p in (ids[:cut], ids[cut:], [60_000, *ids])] + [None]
    df = spark.createDataFrame([(i, p and bytearray(p)) for i, p in enumerate(parts)], "n int, ids binary")
    found = {r["n"]: r for r in decode_ids(df, "ids", tokenizer, ["n"]).select("row.n", "data", whole_text("data").alias("text")).collect()}
    assert (bytes(found[0]["data"]) + bytes(found[1]["data"])).decode() == "a 日 b"
    assert "�" in found[0]["text"]
    assert found[2]["text"] == "a 日 b" and found[3]["text"] == ""
