"""What goes into the archives comes out again."""

from __future__ import annotations

import hashlib

import zstandard
from memberlens.llm.warc import DICTIONARY_MAGIC, SAMPLE_BYTES, archive_frames, read_archives, write_archives
from tests.llm.conftest import words


def pages() -> list[tuple]:
    """Made-up pages: repeated ones, short ones, long ones, and a null in every column."""
    found = [(i, f"http://example.org/{i}", f"<html><body>{words(i, 100)}\r\n\r\n</body></html>") for i in range(200)]
    found += [(500 - i, "http://example.org/again", found[7][2]) for i in range(40)]
    found += [(600, "a b\r\nc", "short"), (601, None, "short"), (602, "u", None), (603, "u", ""), (None, "u", found[9][2]), (3, *found[3][1:])]
    return found + [(604, "u", "é" * 50), (605, "u", "é" * 50), (606, "u", words(6, 100_000))]


def test_pages_survive_the_round_trip(spark, tmp_path):
    df = spark.createDataFrame(pages(), "page_id long, url string, html string").repartition(3)
    write_archives(df, f"{tmp_path}/archives")
    first: dict[str, int] = {}
    for key, _, html in pages():
        if key is not None:
            first[html or ""] = min(first.get(html or "", key), key)
    wanted = []
    for key, _, html in pages():
        payload = (html or "").encode()
        target = first[html or ""] if len(payload) >= 100 and key is not None else key
        revisit = target != key
        wanted.append((
            str(key), len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
            target if revisit else None, None if revisit else payload,
        ))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    found = read_archives(spark, f"{tmp_path}/archives").select(columns).collect()
    found = [(str(r[0]), *r[1:5], None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_archives_begin_with_their_dictionary(spark, tmp_path):
    df = spark.createDataFrame(pages(), "page_id long, url string, html string").coalesce(1)
    write_archives(df, f"{tmp_path}/archives")
    (archive,) = [p.read_bytes() for p in (tmp_path / "archives").glob("part-*")]
    assert archive[:4] == DICTIONARY_MAGIC.to_bytes(4, "little")
    size = int.from_bytes(archive[4:8], "little")
    shared = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    # Any reader finds the first record behind the dictionary and a separator.
    record = zstandard.ZstdDecompressor(dict_data=shared).decompressobj().decompress(archive[8 + size + 8 :])
    assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Record-ID") == 1


def test_short_records_share_a_dictionary_behind_a_long_one():
    frame = words(0, 200)
    records = [words(1, 250_000).encode(), *(f"{frame} {words(i, 20)}".encode() for i in range(2, 50))]
    assert len(records[0]) > SAMPLE_BYTES
    dictionary, *frames = archive_frames(iter(records))
    assert dictionary[:4] == DICTIONARY_MAGIC.to_bytes(4, "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary[8:]))
    assert [reader.decompress(frame) for frame in frames] == records
    alone = zstandard.ZstdCompressor()
    assert sum(map(len, frames[1:])) < sum(len(alone.compress(r)) for r in records[1:]) / 2


def test_no_pages_give_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 0
