"""Token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from memberlens.llm.words import Learned, WordCodes, groups, ranges

WORDS_AT_ONCE = 50
# A character with a single id of its own that texts hardly ever hold.
MARK = "\x01"


class WordEncoder:
    """Encodes texts for a tokenizer that drops white space; one per Python worker."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordCodes(self._learn)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> Learned:
        """Encode new words, many at a time with a mark behind each."""
        plain = [word for word in words if MARK not in word]
        marked = [word for word in words if MARK in word]
        texts = [f" {MARK} ".join([*plain[at : at + WORDS_AT_ONCE], ""]) for at in range(0, len(plain), WORDS_AT_ONCE)]
        codes = self.tokenizer.encode_batch_fast(texts + marked, add_special_tokens=False)
        ids = [np.array(code.ids, np.uint32) for code in codes]
        joined = np.concatenate([np.empty(0, np.uint32), *ids[: len(texts)]])
        marks = np.flatnonzero(joined == self.mark)
        counts = np.concatenate([np.diff(marks, prepend=-1) - 1, [len(own) for own in ids[len(texts) :]]]).astype(np.int64)
        return plain + marked, np.concatenate([np.delete(joined, marks), *ids[len(texts) :]]), counts


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, so that later tasks find its words."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(
    df: DataFrame, key: str, text: str, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` into full pieces and a rest.

    Returns one row per piece: ``key`` (a long), ``piece`` (from 0), ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, if asked for, ``ids`` in that
    form.  Every document ends with ``end_id``, so a null or empty text gives
    one piece of length 1.

    ``tokenizer_file`` is read on the driver, so workers need no copy of it;
    its tokenizer must drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    names = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for at, texts in groups(batch.column(1)):
                ids, first = encoder.words.encode(texts)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                pieces = -(-np.diff(first) // capacity)
                text = np.repeat(np.arange(len(texts)), pieces)
                piece = ranges(np.zeros(len(texts), np.int64), pieces)
                start = piece * capacity
                cuts = np.append(first[text] + start, len(ids))
                data = pa.Array.from_buffers(
                    pa.binary(), len(text), [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids)]
                )
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * low : 4 * high]) for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                columns = [
                    batch.column(0).take(pa.array(text + at)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(np.diff(cuts)),
                    pa.array(sums, pa.int64()),
                    data,
                ]
                yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    schema = "key long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = df.select(df[key].cast("long").alias("key"), df[text].alias("text")).mapInArrow(cut, schema)
    return pieces.withColumnRenamed("key", key)
