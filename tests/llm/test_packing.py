"""Token pieces against the tokenizer itself, and packings against their lower bound."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from memberlens.llm import tokens, words
from memberlens.llm.packing import pack_lengths, pack_pieces
from memberlens.llm.tokens import token_pieces
from tests.llm.conftest import rows

CAPACITY = 64


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_whole_text(odd_docs, no_docs):
    found = token_pieces(odd_docs, "doc_id", "text", tokenizer_file(), 1, CAPACITY, with_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    wanted = Counter()
    for row in rows():
        ids = np.array([*plain.encode(row[1] or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), CAPACITY)):
            part = ids[at : at + CAPACITY].tobytes()
            wanted[row[0], piece, at, len(part) // 4, zlib.crc32(part), part] += 1
    assert Counter((*r[:5], bytes(r["ids"])) for r in found) == wanted
    assert token_pieces(no_docs, "doc_id", "text", tokenizer_file(), 1, CAPACITY).count() == 0


def test_full_cache_starts_anew(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    texts = ["One two\nthree", "Can't  stop É́ 　x", "two three four", "a\x01b \x01 c<|endoftext|>d", "", "don't. 'Tis-that's", " \n"]
    wanted = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    ids, first = encoder.words.encode(pa.array(texts))
    assert [ids[low:high].tolist() for low, high in zip(first, first[1:])] == wanted
    monkeypatch.setattr(words, "CACHED_WORDS", 2)
    assert [encoder.words.encode(pa.array([t]))[0].tolist() for t in texts] == wanted


def sequences(packing) -> dict[int, list[tuple[int, int]]]:
    """``(offset, length)`` of every piece by sequence, from the runs."""
    found = defaultdict(list)
    runs = sorted(packing.runs)
    for at, (length, rank, each, sequence, offset) in enumerate(runs):
        last = runs[at + 1][1] if at + 1 < len(runs) and runs[at + 1][0] == length else packing.ranks[length]
        for turn in range(last - rank):
            found[sequence + turn // each].append((offset + turn % each * length, length))
    return found


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 300), min_size=1, max_size=30))
def test_every_packing_is_whole_and_tight(histogram):
    packing = pack_lengths(histogram, CAPACITY)
    found = sequences(packing)
    assert Counter(length for own in found.values() for _, length in own) == Counter(histogram)
    assert len(found) == packing.sequences
    for own in found.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= CAPACITY
    assert packing.sequences <= first_fit(histogram)


def first_fit(histogram: dict[int, int]) -> int:
    """Sequences that the plain first-fit rule needs, longest pieces first."""
    rooms: list[int] = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            at = next((i for i, room in enumerate(rooms) if room >= length), None)
            if at is None:
                at = len(rooms)
                rooms.append(CAPACITY)
            rooms[at] -= length
    return len(rooms)


def test_few_lengths_fill_sequences_together():
    assert pack_lengths({1500: 20_000, 1000: 10_000}, 4096).sequences == 10_000
    # First fit needs 21,667 sequences here.
    assert pack_lengths({1400: 30_000, 1300: 20_000, 700: 10_000}, 4096).sequences == 20_000


def test_most_sequences_hold_a_configuration_of_the_linear_program():
    draw = np.random.default_rng(3)
    for pieces in (2_000, 200_000):
        lengths = np.minimum(draw.lognormal(6, 1, pieces).astype(int) + 1, 4096)
        packing = pack_lengths(Counter(lengths.tolist()), 4096)
        assert packing.configured > 0.7 * packing.sequences
        assert packing.sequences <= 1.002 * lengths.sum() / 4096 + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_few_pieces_need_no_more_sequences_than_the_best_packing(lengths):
    def fewest(rest: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not rest:
            return len(rooms)
        tries = {tuple(sorted([*rooms[:i], room - rest[0], *rooms[i + 1 :]])) for i, room in enumerate(rooms) if room >= rest[0]}
        return min(fewest(rest[1:], own) for own in tries | {tuple(sorted([*rooms, 12 - rest[0]]))})

    assert pack_lengths(Counter(lengths), 12).sequences == fewest(tuple(sorted(lengths, reverse=True)), ())


def test_equal_and_missing_rows_are_packed_apart(spark):
    df = spark.createDataFrame([(1, 40)] * 9 + [(None, 20)] * 9 + [(2, 64), (3, 4)], "id long, length int")
    found = pack_pieces(df, "length", CAPACITY).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found) == 20
    assert len({r["sequence_id"] for r in found}) == 10
    assert pack_pieces(df.limit(0), "length", CAPACITY).count() == 0
