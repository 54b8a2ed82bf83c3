"""Web archives of individually compressed records that share a dictionary.

An archive is a WARC file compressed with Zstandard: a skippable frame with a
dictionary built from the archive's own records, then one frame per record,
so that a reader can start at any record and short pages still compress well.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame.  Spark's text writer puts it between the records,
# where it means nothing to a reader; unlike a line break it is valid there.
SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 1 << 15
SAMPLE_BYTES = 1 << 20
# A long record gives several samples, but leaves room for those of others.
RECORD_SAMPLE_BYTES = 1 << 16
PART_BYTES = 1 << 13
LEVEL = 3
MIN_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, record_id: str, date: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"{name}: {value}" for name, value in headers] + [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n"


def page_record(page: dict, date: str) -> bytes:
    """A response with the whole page, or a revisit that points to the page it repeats."""
    payload = (page["html"] or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    url = "".join((page["url"] or "").split())
    headers = [("WARC-Target-URI", url)] if url else []
    headers += [("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", f"sha256:{page['digest']}")]
    record_id = f"urn:page:{'' if page['page_id'] is None else page['page_id']}"
    if page["refers_to"] is None:
        return _record("response", record_id, date, headers, http + payload)
    headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    return _record("revisit", record_id, date, headers, http)


def build_dictionary(records: list[bytes]) -> bytes | None:
    """A dictionary for these records, or none if they are too few or too short for one."""
    samples = [record[:RECORD_SAMPLE_BYTES] for record in records]
    parts = [sample[at : at + PART_BYTES] for sample in samples for at in range(0, len(sample), PART_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return None


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive; the dictionary is built from ``SAMPLE_BYTES`` of its first records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += min(len(record), RECORD_SAMPLE_BYTES)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    trained = build_dictionary(first)
    if trained:
        yield struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained
    shared = zstandard.ZstdCompressionDict(trained) if trained else None
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
    for record in chain(first, records):
        yield compressor.compress(record)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive."""
    shared = None
    if archive[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        size = struct.unpack_from("<I", archive, 4)[0]
        shared = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    source = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(source, 1 << 17)
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name.lower()] = value
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to new archives in the folder ``path``, one archive per partition.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are left
    out.  Of pages with equal content of at least ``MIN_SHARED_BYTES`` bytes
    the one with the smallest id is stored, the others refer to it.  A null
    page is an empty one; a row repeated with its id is stored again; an empty
    table gives a folder without records.  Spark's own writer is used, so the
    folder can be in any store and a lost task is simply written again.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"))
    long_pages = pages.select("page_id", payload.alias("payload")).filter(F.octet_length("payload") >= MIN_SHARED_BYTES)
    hashed = long_pages.select("page_id", F.sha2("payload", 256).alias("digest"))
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    repeats = hashed.join(firsts, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (page_record(page, date) for batch in batches for page in _rows(batch))
        for frame in archive_frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    frames = marked.join(repeats, ["page_id", "digest"], "left").mapInArrow(write, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(0, len(batch), 100):
        yield from batch.slice(at, 100).to_pylist()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (both of the full page, also for a revisit) and
    ``payload``, which is null for a revisit.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = headers["warc-type"]
                    rows.append((
                        number(headers["warc-record-id"]), headers.get("warc-target-uri"), kind,
                        number(headers.get("warc-refers-to")), headers["warc-payload-digest"].partition(":")[2],
                        int(http.rpartition(b": ")[2]), payload if kind == "response" else None,
                    ))
                    size += len(block)
                    if size >= 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (
        spark.read.format("binaryFile").load(path).select("content").mapInArrow(
            read,
            "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
        )
    )
