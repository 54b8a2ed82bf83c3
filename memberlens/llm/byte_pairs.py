"""Byte-level BPE: texts to token ids with their places, and ids back to texts.

The vocabulary comes as ranks: a line with the bytes of a token in base 64 and
its id, which is also the order in which tokens are merged.  The tokenizers
library works on characters, so every byte stands for one character of a
fixed table there.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from memberlens.llm.words import BLANKS, Learned, WordCodes, groups

WORDS_AT_ONCE = 50
# Fewer than elsewhere, as decoding may run beside encoding.
CACHED_WORDS = 1 << 18
# Bytes that stand for themselves; the others get the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_characters() -> list[str]:
    """The character that stands for each of the 256 bytes."""
    others = iter(range(256, 512))
    return [chr(byte if byte in PRINTABLE else next(others)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def halves(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what earlier merges leave of its bytes."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = joined.index(min(joined))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def byte_tokenizer(ranks: Mapping[bytes, int]) -> Tokenizer:
    """A tokenizer that cuts texts into words, numbers and signs and merges bytes by rank."""
    characters = byte_characters()

    def text(token: bytes) -> str:
        return "".join(characters[byte] for byte in token)

    merges = [tuple(map(text, halves(token, ranks))) for token in sorted(ranks, key=ranks.__getitem__) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({text(token): rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes of every id; null where the vocabulary has none."""
    byte = {character: number for number, character in enumerate(byte_characters())}
    vocabulary = tokenizer.get_vocab()
    found: list[bytes | None] = [None] * (max(vocabulary.values(), default=-1) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(byte[character] for character in token)
    return pa.array(found, pa.binary())


def join_tokens(tokens: pa.Array, ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of every row's ids, ``first`` being where they begin; ids without a token give none."""
    known = np.where(ids < len(tokens), ids, 0)
    taken = tokens.take(pa.array(known)).fill_null(b"")
    if (ids != known).any():
        taken = pa.array([token if same else b"" for token, same in zip(taken.to_pylist(), ids == known)], pa.binary())
    ends = np.frombuffer(taken.buffers()[1], np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends[first]), taken.buffers()[2]])


class ByteEncoder:
    """Encodes batches of texts; one per Python worker."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = np.array([len(token or b"") for token in token_bytes(self.tokenizer).to_pylist()], np.int64)
        self.words = WordCodes(self._learn, CACHED_WORDS)

    def _learn(self, words: list[str]) -> Learned:
        """Encode words, many at a time: they come apart again where their bytes end.

        Words without white space before them, or with some behind, stand at
        an end of a text and are encoded alone.
        """
        inner, alone = [], []
        for word in words:
            (inner if word[0] in BLANKS and not word[-1].isspace() else alone).append(word)
        texts = ["".join(inner[at : at + WORDS_AT_ONCE]) for at in range(0, len(inner), WORDS_AT_ONCE)] + alone
        words = inner + alone
        codes = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(code.ids, np.uint32) for code in codes])
        ends = np.cumsum([len(word.encode()) for word in words])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")
        return words, ids, np.diff(cuts, prepend=0)

    def places(self, texts: pa.Array, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters of its text that every token begins in and ends before.

        Tokens that share the bytes of one character both cover it.
        """
        data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
        leading = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = np.cumsum(self.sizes[ids])
        starts = ends - self.sizes[ids]
        begun = np.repeat(leading[np.append(starts, len(data))[first[:-1]]], np.diff(first))
        return leading[starts + 1] - 1 - begun, leading[ends] - begun

_encoders: dict[int, ByteEncoder] = {}


def _encoder(definition: str) -> ByteEncoder:
    """The worker's encoder, so that later tasks find its words."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = ByteEncoder(definition)
    return _encoders[key]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def encode_texts(
    df: DataFrame, text: str, tokenizer: Tokenizer, columns: Sequence[str | Column] | None = None, offsets: bool = True
) -> DataFrame:
    """Token ids of whole texts.

    Returns ``row`` (a struct of ``columns``, by default all of ``df``),
    ``ids`` (little-endian unsigned 32-bit integers in a row) and, with
    ``offsets``, the arrays ``starts`` and ``ends``: the characters that each
    token covers, the end left out.  A character whose bytes are split over
    several tokens is covered by each of them.  Special tokens have no meaning
    in a text.  A null or empty text has no ids; repeated rows are each
    encoded; an empty table gives an empty one.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    names = ["row", "ids"] + ["starts", "ends"] * offsets

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for at, texts in groups(batch.column(1)):
                ids, first = encoder.words.encode(texts)
                data = pa.Array.from_buffers(
                    pa.binary(), len(texts), [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                places = [_lists(p, first) for p in encoder.places(texts, ids, first)] if offsets else []
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), data, *places], names)

    source = df.select(F.struct(*(columns or df.columns)).alias("row"), F.col(text).alias("text"))
    row = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(encode, f"row {row}, ids binary" + ", starts array<int>, ends array<int>" * offsets)


def decode_ids(df: DataFrame, ids: str, tokenizer: Tokenizer, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """The bytes that token ids stand for: ``row`` and ``data``.

    ``ids`` holds them as :func:`encode_texts` returns them.  A row may begin
    or end inside a character, as pieces of a text do: its bytes are returned
    as they are, so that joining the ``data`` of all pieces gives whole
    characters again; :func:`whole_text` turns them into text.  Null gives no
    bytes, as do ids that the vocabulary lacks.
    """
    tokens = df.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes in groups(batch.column(1)):
                ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
                numbers = np.frombuffer(codes.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view("<u4")
                data = join_tokens(tokens.value, numbers, (ends - ends[0]) // 4)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(codes)), data], ["row", "data"])

    source = df.select(F.struct(*(columns or df.columns)).alias("row"), F.col(ids).alias("ids"))
    row = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(decode, f"row {row}, data binary")


def whole_text(data: str | Column) -> Column:
    """Bytes as text; what is no whole character becomes U+FFFD."""
    return F.make_valid_utf8((F.col(data) if isinstance(data, str) else data).cast("string"))
