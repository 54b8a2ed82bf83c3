"""Remove passages that an earlier document already has, byte for byte.

Equal passages are found with a suffix array and its Burrows-Wheeler
transform.  Extending prefixes backward through the transform, breadth first,
gives the lengths that neighbouring suffixes share in increasing order; it
stops at the length that counts as a repeat, where each interval left holds
the places of one repeated string.

One transform of a whole corpus would fit no task.  So each window of
``length`` bytes is filed under the smallest hash of the short strings inside
it.  Equal windows have equal hashes and meet in one bucket, and windows that
follow each other mostly share theirs, so they travel as one segment.
Segments whose hash only one document has are never sent.

Every block of documents sends a row to nearly every bucket.  With buckets of
a fixed size both would grow with the corpus, and the rows with its square.
So a larger corpus gets larger buckets before it gets more of them, and each
bucket is worked off in ``PARTS`` parts, one transform at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import materialise

GRAM = 24
BLOCK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 22
LARGE_BUCKET_BYTES = 1 << 25
BUCKETS = 256
PARTS = 8
CHUNK = 1 << 15
HOT_BLOCKS = 4096
NO_DOCUMENT = np.iinfo(np.int64).max
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling; a suffix precedes those it is a prefix of."""
    n = len(text)
    keys = np.ndarray((n,), ">u8", text.tobytes() + bytes(8), strides=(1,)).astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 8
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        rows = np.flatnonzero(tied)
        if not len(rows):
            return order
        own = order[rows]
        after = own + width
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + n, n - own)
        keys = (rank[own].astype(np.uint64) << np.uint64(32)) | follow.astype(np.uint64)
        turn = np.argsort(keys)
        own, keys = own[turn], keys[turn]
        order[rows] = own
        new[rows] = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[own] = np.maximum.accumulate(np.where(new[rows], rows, 0))
        width *= 2


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and the rows in it where an interval of suffixes with equal first ``length`` bytes begins.

    Row ``k`` and the row before share ``j`` bytes if they begin with the
    same byte and the rows that they extend share ``j - 1``; so the
    boundaries of prefixes of length ``j`` follow from those of length
    ``j - 1``, and each boundary is found once.
    """
    codes = np.append(text.astype(np.uint16) + 1, np.uint16(0))
    order = suffix_order(np.append(text, np.uint8(0)))
    transform = codes[order - 1]
    extends = np.argsort(transform, kind="stable")
    first = codes[order]
    boundary = np.concatenate([[True], first[1:] != first[:-1]])
    rows = np.flatnonzero(~boundary)
    low, high = extends[rows - 1], extends[rows]
    for _ in range(1, length):
        interval = np.cumsum(boundary, dtype=np.int32)
        apart = interval[low] != interval[high]
        if not apart.any():
            break
        boundary[rows[apart]] = True
        rows, low, high = rows[~apart], low[~apart], high[~apart]
    return order, np.flatnonzero(boundary)


def window_keys(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window its smallest hash of ``GRAM`` bytes, and whether that is its first one.

    Shorter strings would recur by chance, ever more often in a larger
    corpus; only windows of less than ``GRAM + 8`` bytes need them.
    """
    n, gram = len(data) - length + 1, min(GRAM, length - 8)
    keys, leaves = np.empty(max(n, 0), np.uint64), np.empty(max(n, 0), bool)
    buffer = data.tobytes()
    for at in range(0, n, CHUNK):
        size = min(CHUNK, n - at) + length - gram
        left, middle, right = (np.ndarray((size,), "<u8", buffer, at + k, (1,)) for k in (0, 8, gram - 8))
        grams = (left * FIRST) ^ (middle * SECOND)
        grams ^= grams >> np.uint64(29)
        grams += right
        grams *= FIRST
        grams ^= grams >> np.uint64(32)
        least, span, wanted = grams, 1, length - gram + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        keys[at : at + len(least)] = least
        leaves[at : at + len(least)] = grams[: len(least)] == least
    return keys, leaves


class Block:
    """Documents in a row, cut into segments: windows that follow each other and share a key."""

    def __init__(self, data: bytes, sizes: np.ndarray, length: int):
        self.data, self.ends = data, np.cumsum(sizes)
        self.starts = self.ends - sizes
        keys, leaves = window_keys(np.frombuffer(data, np.uint8), length)
        inside = np.zeros(len(keys) + 2, bool)
        for start, end in zip(self.starts, self.ends - length + 1):
            if end > start:
                inside[start + 1 : end + 1] = True
        begins = inside[1:-1] & ~inside[:-2]
        if len(keys):
            begins[1:] |= inside[2:-1] & ((keys[1:] != keys[:-1]) | leaves[:-1])
        closes = inside[1:-1] & ~inside[2:]
        closes[:-1] |= begins[1:] & inside[1:-2]
        self.first = np.flatnonzero(begins)
        self.windows = np.flatnonzero(closes) + 1 - self.first
        self.keys = keys[self.first] * SECOND
        self.document = np.searchsorted(self.starts, self.first, side="right") - 1
        # Empty documents share their start with the next one, which is the later in the list.

    def shared_keys(self) -> np.ndarray:
        """Every key once, and once more if two documents of the block have it."""
        order = np.argsort(self.keys)
        keys, documents = self.keys[order], self.document[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        if not len(heads):
            return keys
        several = np.minimum.reduceat(documents, heads) != np.maximum.reduceat(documents, heads)
        return np.concatenate([keys[heads], keys[heads][several]])


def bucket_bits(size: int) -> int:
    """Bits of a key that number the buckets of ``size`` bytes of text.

    Up to ``BUCKETS`` buckets have ``BUCKET_BYTES`` each; then they grow to
    ``LARGE_BUCKET_BYTES``, and only after that become more.
    """
    count = max(min(size / BUCKET_BYTES, BUCKETS), size / LARGE_BUCKET_BYTES, 1)
    return max(4, int(np.ceil(np.log2(count))))


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket (the highest bits of a key) and the 32 bits after them."""
    bucket = (keys >> np.uint64(1)) >> np.uint64(63 - bits)
    return bucket.astype(np.int64), ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(buckets[rows[0]]), rows


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _read_block(data: pa.Scalar, sizes: pa.Scalar, length: int) -> Block:
    return Block(_unpack(data.as_py()), np.frombuffer(sizes.as_py(), np.int64), length)


def _blocks(df: DataFrame, key: str, text: str, columns: Sequence[str]) -> DataFrame:
    """Documents packed into blocks of about ``BLOCK_BYTES``: ids, sizes, texts and the other columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Array, ids: list, texts: list[bytes]) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("row", rows.type)])) as writer:
                writer.write_batch(pa.RecordBatch.from_arrays([rows], ["row"]))
            numbers = np.array([NO_DOCUMENT if i is None else i for i in ids], np.int64)
            sizes = np.array([len(t) for t in texts], np.int64)
            values = [_pack(sink.getvalue().to_pybytes()), numbers.tobytes(), sizes.tobytes(), _pack(b"".join(texts)), int(sizes.sum())]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["rows", "ids", "sizes", "data", "bytes"])

        for batch in batches:
            at, texts, size = 0, [], 0
            for value in batch.column(2):
                texts.append((value.as_py() or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block(batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)).to_pylist(), texts)
                    at, texts, size = at + len(texts), [], 0
            if texts:
                yield block(batch.column(0).slice(at), batch.column(1).slice(at).to_pylist(), texts)

    rows = df.select(F.struct(*columns).alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(pack, "rows binary, ids binary, sizes binary, data binary, bytes long")


def _repeated_keys(blocks: DataFrame, length: int, bits: int, hot_blocks: int) -> DataFrame:
    """Per block the keys that another document has too; those of very many blocks are marked hot."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, sizes, data in zip(*batch.columns):
                buckets, rest = _split(_read_block(data, sizes, length).shared_keys(), bits)
                rows = [(bucket, number.as_py(), rest[own].tobytes()) for bucket, own in _by_bucket(buckets)]
                yield from _table(rows, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary())])).to_batches()

    answer = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("hot", pa.binary())])

    def meet(group: pa.Table) -> pa.Table:
        lists = [np.frombuffer(v.as_py(), np.uint32) for v in group["keys"]]
        found, count = np.unique(np.concatenate(lists), return_counts=True)
        found, count = found[count > 1], count[count > 1]
        rows = []
        for bucket, block, own in zip(group["bucket"], group["block"], lists):
            own = np.unique(own)
            at = np.minimum(np.searchsorted(found, own), max(len(found) - 1, 0))
            if len(found) and (same := found[at] == own).any():
                rows.append((block.as_py(), bucket.as_py(), own[same].tobytes(), (count[at[same]] > hot_blocks).tobytes()))
        return _table(rows, answer)

    sent = blocks.select("block", "sizes", "data").mapInArrow(keys, "bucket long, block long, keys binary")
    return sent.groupBy("bucket").applyInArrow(meet, "block long, bucket long, keys binary, hot binary")


def _segments(blocks: DataFrame, repeated: DataFrame, length: int, bits: int) -> DataFrame:
    """Distinct segments of every block with a repeated key, by bucket.

    They are sorted by part, and ``parts`` has the number in each.
    ``firsts`` has the smallest document id of each; ``places``, ``which``
    and ``later`` tell where it occurs and whether in a later document.
    """
    schema = pa.schema([
        ("bucket", pa.int64()), ("block", pa.int64()), ("parts", pa.binary()), ("texts", pa.binary()), ("windows", pa.binary()),
        ("firsts", pa.binary()), ("places", pa.binary()), ("which", pa.binary()), ("later", pa.binary()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, sizes, data, found in zip(*batch.columns):
                block = _read_block(data, sizes, length)
                buckets, rest = _split(block.keys, bits)
                own = (buckets.astype(np.uint64) << np.uint64(32)) | rest
                known, hot = [], []
                for part in found.as_py():
                    known.append(np.frombuffer(part["keys"], np.uint32) | np.uint64(part["bucket"] << 32))
                    hot.append(np.frombuffer(part["hot"], bool))
                known, hot = np.concatenate(known), np.concatenate(hot)
                order = np.argsort(known)
                known, hot = known[order], hot[order]
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                kept = known[at] == own
                first, windows, document = block.first[kept], block.windows[kept], block.document[kept]
                buckets, parts, hot = buckets[kept], rest[kept] % PARTS, hot[at[kept]]
                if hot.any():
                    # A key in very many blocks would fill its bucket: its windows travel alone, filed by content.
                    single = np.repeat(np.flatnonzero(hot), windows[hot])
                    offset = np.arange(len(single)) - np.repeat(np.cumsum(windows[hot]) - windows[hot], windows[hot])
                    starts = first[single] + offset
                    spread = np.array([hash_window(block.data[s : s + length]) for s in starts], np.int64)
                    first = np.concatenate([first[~hot], starts])
                    windows = np.concatenate([windows[~hot], np.ones(len(starts), np.int64)])
                    document = np.concatenate([document[~hot], document[single]])
                    buckets = np.concatenate([buckets[~hot], spread & ((1 << bits) - 1)])
                    parts = np.concatenate([parts[~hot], (spread >> bits) % PARTS])
                order = np.argsort(parts, kind="stable")
                first, windows, buckets, parts = first[order], windows[order], buckets[order], parts[order]
                document = np.frombuffer(ids.as_py(), np.int64)[document[order]]
                rows = []
                for bucket, mine in _by_bucket(buckets):
                    numbers: dict[bytes, int] = {}
                    which = np.array([
                        numbers.setdefault(block.data[s : s + w + length - 1], len(numbers))
                        for s, w in zip(first[mine].tolist(), windows[mine].tolist())
                    ], np.int32)
                    least, part = np.full(len(numbers), NO_DOCUMENT), np.empty(len(numbers), np.int64)
                    np.minimum.at(least, which, document[mine])
                    part[which] = parts[mine]
                    rows.append((
                        bucket, number.as_py(), np.bincount(part, minlength=PARTS).astype(np.int32).tobytes(), _pack(b"".join(numbers)),
                        np.array([len(t) - length + 1 for t in numbers], np.uint8).tobytes(), _pack(least.tobytes()),
                        _pack(first[mine].astype(np.int32).tobytes()), _pack(which.tobytes()),
                        np.packbits(document[mine] > least[which]).tobytes(),
                    ))
                yield from _table(rows, schema).to_batches()

    lists = repeated.groupBy("block").agg(F.collect_list(F.struct("bucket", "keys", "hot")).alias("found"))
    joined = blocks.join(lists, "block").select("block", "ids", "sizes", "data", "found")
    return joined.mapInArrow(
        cut,
        "bucket long, block long, parts binary, texts binary, windows binary, firsts binary, places binary, which binary, later binary",
    )


def hash_window(window: bytes) -> int:
    """A hash of one window's bytes that is the same in every process."""
    return int((np.frombuffer(window[: len(window) // 2 * 2], "<u2").astype(np.uint64) * _POWERS[: len(window) // 2]).sum() >> np.uint64(20))


_POWERS = np.cumprod(np.full(1 << 12, FIRST, np.uint64))


def _earliest(texts: list[bytes], firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document id of every window in segments with equal ones among them, and where each segment's begin."""
    numbers: dict[bytes, int] = {}
    own = np.array([numbers.setdefault(t, len(numbers)) for t in texts], np.int64)
    least = np.full(len(numbers), NO_DOCUMENT)
    np.minimum.at(least, own, firsts)
    text = np.frombuffer(b"".join(numbers), np.uint8)
    sizes = np.array([len(t) for t in numbers], np.int64)
    bases = np.cumsum(sizes) - sizes
    earliest = np.repeat(least, sizes)
    # A segment that shares its key with no other has no window in common with any.
    _, key, count = np.unique(window_keys(text, length)[0][bases], return_inverse=True, return_counts=True)
    compared = np.repeat(count[key] > 1, sizes)
    if compared.any():
        left = np.repeat(bases + sizes, sizes) - np.arange(len(text))
        holder = np.where(left < length, NO_DOCUMENT, earliest)[compared]
        order, heads = common_prefixes(text[compared], length)
        ranked = np.append(holder, NO_DOCUMENT)[order]
        found = np.empty(len(order), np.int64)
        found[order] = np.repeat(np.minimum.reduceat(ranked, heads), np.diff(np.append(heads, len(order))))
        earliest[compared] = found[:-1]
    return earliest, bases[own]


def _repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    """Byte ranges, by block, that an earlier document has too."""
    schema = pa.schema([("block", pa.int64()), ("starts", pa.binary()), ("sizes", pa.binary())])

    def find(group: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
            values = [np.frombuffer(_unpack(v.as_py()), kind) for v in group[name]]
            return np.concatenate(values), np.array([len(v) for v in values])

        data = b"".join(_unpack(v.as_py()) for v in group["texts"])
        counts = np.frombuffer(b"".join(v.as_py() for v in group["windows"]), np.uint8).astype(np.int64)
        parts = np.frombuffer(b"".join(v.as_py() for v in group["parts"]), np.int32)
        parts = np.repeat(np.arange(len(parts)) % PARTS, parts)
        ends = np.cumsum(counts + length - 1)
        begins = ends - counts - length + 1
        firsts, segments_of = joined("firsts", np.int64)
        places, places_of = joined("places", np.int32)
        which = joined("which", np.int32)[0] + np.repeat(np.cumsum(segments_of) - segments_of, places_of)
        later = np.concatenate([
            np.unpackbits(np.frombuffer(v.as_py(), np.uint8), count=n).astype(bool) for v, n in zip(group["later"], places_of)
        ])
        row = np.repeat(np.arange(len(group)), places_of)
        bases, spans = np.empty(len(counts), np.int64), []
        for part in np.unique(parts):
            own, mine = np.flatnonzero(parts == part), np.flatnonzero(parts[which] == part)
            texts = [data[b:e] for b, e in zip(begins[own].tolist(), ends[own].tolist())]
            earliest, bases[own] = _earliest(texts, firsts[own], length)
            segment = which[mine]
            count = counts[segment]
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            gone = earliest[np.repeat(bases[segment], count) + turn] < np.repeat(firsts[segment], count)
            gone |= np.repeat(later[mine], count)
            starts = gone & (np.concatenate([[True], ~gone[:-1]]) | (turn == 0))
            stops = gone & (np.concatenate([~gone[1:], [True]]) | np.concatenate([turn[1:] == 0, [True]]))
            at = np.repeat(places[mine], count) + turn
            spans.append((np.repeat(row[mine], count)[starts], at[starts], at[stops] - at[starts] + length))
        row, starts, sizes = (np.concatenate(v) for v in zip(*spans))
        return _table([
            (group["block"][k].as_py(), _pack(starts[own].astype(np.int32).tobytes()), _pack(sizes[own].astype(np.uint16).tobytes()))
            for k, own in _by_bucket(row)
        ], schema)

    return segments.groupBy("bucket").applyInArrow(find, "block long, starts binary, sizes binary")


def remove_repeats(
    df: DataFrame, key: str, text: str, columns: Sequence[str] | None = None, length: int = 50, hot_blocks: int = HOT_BLOCKS
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that a document with a smaller ``key`` has too.

    Texts are compared as UTF-8, strings never reach across documents, and
    all are judged on the texts as given.  Returns ``row`` (a struct of
    ``columns``, by default all), ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the bytes that stay; these may begin or
    end inside a character.

    A null text is an empty one.  Documents with equal keys leave each other
    alone, and those without a key count as the last ones, together.  An empty
    table gives an empty one.  ``length`` must lie between 24 and 255.
    """
    if not 24 <= length <= 255:
        raise ValueError("length must lie between 24 and 255")
    columns = list(columns or df.columns)
    row_type = df.select(F.struct(*columns).alias("row")).schema["row"].dataType.simpleString()
    blocks = materialise(_blocks(df, key, text, columns).withColumn("block", F.monotonically_increasing_id()), "repeat-blocks")
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    bits = bucket_bits(size)
    repeated = _repeated_keys(blocks, length, bits, hot_blocks)
    spans = _repeated_spans(_segments(blocks, repeated, length, bits), length)
    lists = spans.groupBy("block").agg(F.collect_list(F.struct("starts", "sizes")).alias("spans"))
    joined = blocks.join(lists, "block", "left").select("rows", "sizes", "data", "spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sizes, data, found in zip(*batch.columns):
                data, sizes = _unpack(data.as_py()), np.frombuffer(sizes.as_py(), np.int64)
                found = found.as_py() or ()
                starts = np.frombuffer(b"".join(_unpack(part["starts"]) for part in found), np.int32)
                ends = starts + np.frombuffer(b"".join(_unpack(part["sizes"]) for part in found), np.uint16)
                begun, over = (np.bincount(v, minlength=len(data) + 1)[:-1] for v in (starts, ends))
                gone = np.cumsum(begun - over) > 0
                text, kept, removed, spans = np.frombuffer(data, np.uint8), [], [], []
                for end, size in zip(np.cumsum(sizes), sizes):
                    own = gone[end - size : end]
                    removed.append(int(np.count_nonzero(own)))
                    spans.append(int(own[:1].sum() + np.count_nonzero(own[1:] & ~own[:-1])) if removed[-1] else 0)
                    kept.append(text[end - size : end][~own].tobytes() if removed[-1] else data[end - size : end])
                own_rows = pa.ipc.open_stream(_unpack(rows.as_py())).read_all()["row"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [own_rows, pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    ["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return joined.mapInArrow(keep, f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary")
