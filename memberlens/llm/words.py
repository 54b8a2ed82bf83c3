"""Token ids of texts, put together from the ids of their words.

Words repeat, and finding one again is much cheaper than encoding it again.
Texts are cut before white space and between a letter and a sign, where no
tokenizer here joins characters; each distinct word of a batch is looked up once, and numpy copies the ids to
their places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CACHED_WORDS = 1 << 20
CACHED_CHARS = 1 << 25
GROUP_BYTES = 1 << 22

BLANKS = "\t\n\v\f\r "
# Without the signs that end names such as <|endoftext|>, which some vocabularies hold whole.
SIGNS = "!\"#$%&'()*+,-./:;<=?@[\\]^_`{}~"
_bytes = np.arange(256)
_letter = ((_bytes | 32) >= ord("a")) & ((_bytes | 32) <= ord("z"))
_blank = np.isin(_bytes, list(BLANKS.encode()))
# White space beyond ASCII ends in one of these bytes; a text is not cut behind them.
_unsure = np.isin(_bytes, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
# A text is cut where both bytes have a bit in common: white space after
# anything else, and a sign after a letter.
BEFORE_CUT = (~_blank & ~_unsure) * np.uint8(1) | _letter * np.uint8(2)
AFTER_CUT = _blank * np.uint8(1) | np.isin(_bytes, list(SIGNS.encode())) * np.uint8(2)

Codes = tuple[np.ndarray, np.ndarray]
Learned = tuple[list[str], np.ndarray, np.ndarray]


def _parts(texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Byte offsets of the texts and the buffer that they point into."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, texts.buffers()[2] or pa.py_buffer(b"")


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts, or binary values, of about ``size`` bytes together, with the row where they begin."""
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    if not len(texts):
        return
    offsets, _ = _parts(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size)))
        yield at, texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words and signs of all texts with the white space before them, and where each text's begin."""
    offsets, buffer = _parts(texts)
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]
    inner = offsets - offsets[0]
    cut = np.empty(len(data) + 1, bool)
    cut[1:-1] = (BEFORE_CUT[data[:-1]] & AFTER_CUT[data[1:]]) != 0
    cut[inner] = True
    places = np.flatnonzero(cut).astype(np.int32)
    words = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return words, np.searchsorted(places, inner)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start, ``count`` numbers each, in a row."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class WordCodes:
    """Encodes texts with the ids of words seen before.

    ``learn`` takes new words and returns them in an order of its own, with
    their ids in a row and how many each has.  The cache starts anew when it
    is full, with ``limit`` words if given.
    """

    def __init__(self, learn: Callable[[list[str]], Learned], limit: int | None = None):
        self.learn = learn
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.chars = 0
        self.ids = np.empty(0, np.uint32)
        self.starts = self.counts = np.empty(0, np.int64)

    def _find(self, words: list[str]) -> np.ndarray:
        new = [word for word in words if word not in self.places]
        size = sum(map(len, new))
        if len(self.places) + len(new) > (self.limit or CACHED_WORDS) or self.chars + size > CACHED_CHARS:
            self.forget()
            new, size = words, sum(map(len, words))
        if new:
            new, ids, counts = self.learn(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.chars += size
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> Codes:
        """The ids of all texts in a row, and where each text's begin (one more than texts)."""
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        words, first = split_words(texts)
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = words.dictionary_encode()
        own = self._find(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        counts = self.counts[own]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(self.starts[own], counts)], ends[first]
