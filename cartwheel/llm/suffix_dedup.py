"""Removal of byte strings that an earlier document has, by sorted suffixes.

A string of ``window`` bytes repeats if two suffixes agree in their first
``window`` bytes, so suffixes are put in order only that deep: by their first
digit of eight bytes, then by the next one inside each group of equal ones, and
so on.  A suffix that is alone in its group is done.  What is still grouped at
the last digit are exactly the repeated strings.

Suffixes that may be equal meet in the same task: each goes by the smallest hash
of the short grams at its start, which neighbours mostly share, so that a run of
neighbouring suffixes travels as one piece of text.  A piece that an earlier
document of the same block of text has is decided there and isn't sent at all,
so a passage that very many documents share reaches a task once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table

WINDOW = 50
GRAM = 12
"""Bytes of the grams whose hashes deal suffixes out."""
BLOCK_BYTES = 6 << 20
"""Text that a task takes apart at once."""
BUCKET_BYTES = 16 << 20
"""Text whose suffixes meet in one bucket, on average."""
SHELVES = 4
"""Parts of a bucket that are sorted one after another, to bound memory."""
SORTED_AT_ONCE = 1 << 16
SPANS = pa.schema([("key", pa.int64()), ("version", pa.int16()), ("begin", pa.int64()), ("end", pa.int64())])
SPAN_COLUMNS = "key long, version short, begin long, `end` long"
DEALT = pa.schema([("bucket", pa.int32()), ("pieces", pa.binary()), *SPANS])


def _digits(data: np.ndarray, at: np.ndarray, depth: int, width: int) -> np.ndarray:
    """``width`` bytes (eight at most) from ``depth`` on of the suffixes that start at ``at``, as numbers that sort alike."""
    every = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return every[at + depth].byteswap() >> np.uint64(64 - 8 * width)


def _groups(*ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of rows that are equal in all ``ordered`` columns."""
    new = np.zeros(len(ordered[0]), bool)
    new[:1] = True
    for column in ordered:
        new[1:] |= column[1:] != column[:-1]
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(new)))


def seen_earlier(data: np.ndarray, at: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Which of the suffixes at ``at`` agree in ``window`` bytes with one of a smaller owner.

    ``data`` ends in eight bytes more than any suffix needs.
    """
    found = np.zeros(len(at), bool)
    lead = _digits(data, at, 0, 2).astype(np.uint16)
    order = np.argsort(lead, kind="stable")
    begins, sizes = _groups(lead[order])
    # Whole groups of the first two bytes are sorted together, to bound memory.
    share = np.cumsum(sizes) // SORTED_AT_ONCE
    for start, size in zip(*_groups(share)):
        last = start + size - 1
        rows = order[begins[start] : begins[last] + sizes[last]]
        found[rows] = _sorted_deeper(data, at[rows], owner[rows], window)
    return found


def _sorted_deeper(data: np.ndarray, at: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    rows, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, window, 8):
        digit = _digits(data, at[rows], depth, min(8, window - depth))
        differs = (digit[1:] != digit[:-1]) & (group[1:] == group[:-1])
        if differs.any():
            order = np.lexsort((digit, group)) if depth else np.argsort(digit)
            rows, digit, group = rows[order], digit[order], group[order]
        begins, sizes = _groups(group, digit)
        several = sizes > 1
        kept = np.repeat(several, sizes)
        rows, group = rows[kept], np.repeat(np.arange(several.sum()), sizes[several])
        if not len(rows):
            break
    found = np.zeros(len(at), bool)
    if len(rows):
        begins, sizes = _groups(group)
        owners = owner[rows]
        found[rows] = owners > np.repeat(np.minimum.reduceat(owners, begins), sizes)
    return found


def _by_parts(work: Callable[[np.ndarray, int], np.ndarray], data: np.ndarray, length: int) -> np.ndarray:
    """``work`` over all strings of ``length`` bytes, a processor cache's worth at a time."""
    parts = [work(data[b : b + (1 << 15) + length - 1], length) for b in range(0, len(data) - length + 1, 1 << 15)]
    return np.concatenate(parts)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes, eight at least."""

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += right * np.uint64(0xC2B2AE3D27D4EB4F)
        return mixed

    found, reach = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64), 8
    while reach < length:  # doubling; the last two strings may overlap
        step = min(reach, length - reach)
        found, reach = joined(found[:-step], found[step:]), reach + step
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xFF51AFD7ED558CCD)
    return found


def _least_gram(data: np.ndarray, window: int) -> np.ndarray:
    """For every suffix with ``window`` bytes, the smallest hash of the grams in these."""
    least = (_hashes(data, GRAM) >> np.uint64(32)).astype(np.uint32)
    wide, reach = window - GRAM + 1, 1
    while reach < wide:
        step = min(reach, wide - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return least


def _not_alone(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that occur more than once."""
    bits = np.uint64(len(hashes).bit_length())
    marked = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    same = marked[1:] >> bits == marked[:-1] >> bits
    return np.sort((marked[np.append(same, False) | np.append(False, same)] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))


def _spans(pieces: pd.DataFrame, window: int) -> pa.RecordBatch:
    """The bytes that runs of suffixes cover; neighbouring runs make one span."""
    key, version, begin, count = (pieces[c].to_numpy() for c in ("key", "version", "begin", "count"))
    if not len(pieces):
        return pa.RecordBatch.from_pylist([], SPANS)
    apart = (key[1:] != key[:-1]) | (version[1:] != version[:-1]) | (begin[1:] != begin[:-1] + count[:-1])
    first = np.flatnonzero(np.append(True, apart))
    last = np.append(first[1:], len(key)) - 1
    ends = begin[last] + count[last] + window - 1
    return pa.RecordBatch.from_arrays([pa.array(a) for a in (key[first], version[first], begin[first], ends)], schema=SPANS)


def _packed(pieces: pd.DataFrame, content: np.ndarray) -> bytes:
    """Pieces of a bucket with their text, compressed."""
    columns = [pieces[c].to_numpy() for c in PACKED]
    columns[0] = np.diff(columns[0], prepend=0)
    # Bytes of equal rank lie together, which compresses better.
    numbers = [c.astype(t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, PACKED.values())]
    return zstandard.ZstdCompressor(level=5).compress(b"".join([len(pieces).to_bytes(8, "little"), *numbers, *content]))


PACKED = {"key": "int64", "version": "int16", "begin": "int32", "count": "int32", "shelf": "uint8"}


def _unpacked(packed: bytes, window: int) -> list[tuple[pd.DataFrame, bytes]]:
    """The pieces of each shelf and their text."""
    data = zstandard.ZstdDecompressor().decompress(packed)
    n, at, columns = int.from_bytes(data[:8], "little"), 8, {}
    for name, kind in PACKED.items():
        width = np.dtype(kind).itemsize
        columns[name] = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T.copy().view(kind).ravel()
        at += n * width
    columns["key"] = np.cumsum(columns["key"])
    pieces = pd.DataFrame(columns).astype({"begin": "int64", "count": "int64"})
    ends = at + np.append(0, np.cumsum(pieces["count"].to_numpy() + window - 1))
    limits = np.searchsorted(columns["shelf"], np.arange(SHELVES + 1)).tolist()
    return [(pieces.iloc[b:e], data[ends[b] : ends[e]]) for b, e in zip(limits, limits[1:])]


def _dealer(window: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the suffixes of (key, version, bytes) out to buckets.

    Spans that an earlier text of the same block has are rows without pieces.
    """

    def block(keys: np.ndarray, versions: np.ndarray, limits: np.ndarray, data: np.ndarray, begin: int) -> Iterator[pa.RecordBatch]:
        least = _by_parts(_least_gram, data, window)
        at = np.arange(len(least), dtype=np.int32)
        inside = np.diff(np.clip(limits, begin, begin + len(least)))
        text = np.repeat(np.arange(len(inside), dtype=np.int32), inside)
        last = np.clip(limits[1:] - window - begin, -1, len(least)).astype(np.int32)
        fits = at <= last[text]
        at, text, least = at[fits], text[fits], least[fits]
        starts, counts = _groups(text, least) if len(at) else (at, at)
        of, at, least = text[starts], at[starts].astype(np.int64), least[starts]
        del text, fits
        pieces = pd.DataFrame(
            {
                "key": keys[of], "version": versions[of], "begin": at + begin - limits[of], "count": counts,
                "bucket": (least % np.uint32(buckets)).astype(np.int32),
                "shelf": (least // np.uint32(buckets) % np.uint32(SHELVES)).astype(np.uint8),
            }
        )
        content = np.empty(len(pieces), object)
        whole = data.tobytes()
        content[:] = [whole[b:e] for b, e in zip(at.tolist(), (at + counts + window - 1).tolist())]
        # Texts come by rising keys, so the first of equal pieces is the earliest.
        code = pd.factorize(content)[0]
        first = keys[of][np.unique(code, return_index=True)[1]][code] if len(code) else keys[of]
        decided = keys[of] > first
        spans = _spans(pieces[decided], window)
        places = pa.array((spans["begin"].to_numpy() // window + spans["key"].to_numpy()) % buckets, pa.int32())
        yield pa.RecordBatch.from_arrays([places, pa.nulls(len(spans), pa.binary()), *spans.columns], schema=DEALT)
        pieces, content = pieces[~decided], content[~decided]
        order = np.lexsort((pieces["shelf"].to_numpy(), pieces["bucket"].to_numpy()))
        pieces, content = pieces.iloc[order], content[order]
        begins, sizes = _groups(pieces["bucket"].to_numpy())
        rows = [_packed(pieces.iloc[b : b + n], content[b : b + n]) for b, n in zip(begins, sizes)]
        nothing = [pa.nulls(len(rows), field.type) for field in SPANS]
        yield pa.RecordBatch.from_arrays([pa.array(pieces["bucket"].to_numpy()[begins], pa.int32()), pa.array(rows, pa.binary()), *nothing], schema=DEALT)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["key"].to_numpy(), kind="stable")
            keys, versions = batch["key"].to_numpy()[order], batch["version"].to_numpy()[order]
            texts = batch["bytes"].take(pa.array(order))
            limits = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1).astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for begin in range(0, int(limits[-1]) - window + 1, BLOCK_BYTES):
                yield from block(keys, versions, limits, data[begin : min(begin + BLOCK_BYTES + window - 1, limits[-1])], begin)

    return deal


def _repeated_in(found: list[tuple[pd.DataFrame, bytes]], window: int) -> pa.RecordBatch:
    """The spans of pieces whose suffixes are seen in an earlier text's piece."""
    pieces = pd.concat([p for p, _ in found], ignore_index=True)
    if not len(pieces):
        return _spans(pieces, window)
    count = pieces["count"].to_numpy()
    places = np.cumsum(count + window - 1) - (count + window - 1)
    # The suffixes of a piece, one after another.
    row = np.repeat(np.arange(len(pieces), dtype=np.int32), count)
    nth = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
    hashes, at, of = np.empty(len(row), np.uint64), 0, 0
    for some, text in found:
        if len(some):
            here = _by_parts(_hashes, np.frombuffer(text, np.uint8), window)
            n = int(some["count"].sum())
            hashes[at : at + n] = here[places[row[at : at + n]] - of + nth[at : at + n]]
            at, of = at + n, of + len(text)
    # A suffix with a hash of its own has no equal and needs no sorting.
    chosen = _not_alone(hashes)
    row, nth = row[chosen], nth[chosen].astype(np.int64)
    data = np.frombuffer(b"".join([*[text for _, text in found], bytes(8)]), np.uint8)
    earlier = seen_earlier(data, places[row] + nth, pieces["key"].to_numpy()[row], window)
    row, nth = row[earlier], nth[earlier]
    return _spans(pieces[["key", "version"]].iloc[row].assign(begin=pieces["begin"].to_numpy()[row] + nth, count=1), window)


def _judge(window: int) -> Callable[[pa.Table], pa.Table]:
    """The spans of a bucket: those decided before and those that its sorted suffixes show."""

    def judge(bucket: pa.Table) -> pa.Table:
        before = bucket.filter(bucket["pieces"].is_null()).select(SPANS.names)
        found = [_unpacked(p.as_py(), window) for p in bucket["pieces"].drop_null()]
        shelves = [_repeated_in(list(shelf), window) for shelf in zip(*found)]
        return pa.concat_tables([before, pa.Table.from_batches(shelves, SPANS)])

    return judge


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(key, version, begin, end) of bytes in ``window`` long strings that a text with a smaller key has too.

    ``texts`` has the columns key (long), version (short) and bytes.  Spans of a text may overlap.
    """
    if window < GRAM:
        raise ValueError(f"a window has {GRAM} bytes at least")
    size = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    dealt = texts.mapInArrow(_dealer(window, size // BUCKET_BYTES + 1), f"bucket int, pieces binary, {SPAN_COLUMNS}")
    return dealt.groupBy("bucket").applyInArrow(_judge(window), SPAN_COLUMNS)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without their spans, which come as sorted pairs of begin and length."""
    rows = []
    for text, packed in zip(texts, spans):
        if packed is None:
            rows.append((None, 0, 0))
            continue
        begins, lengths = packed >> 31, packed & ((1 << 31) - 1)
        ends = np.maximum.accumulate(begins + lengths)
        first = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
        begins, ends = begins[first], ends[np.append(first[1:], len(ends)) - 1]
        kept = zip([0, *ends.tolist()], [*begins.tolist(), len(text)])
        rows.append((b"".join([text[b:e] for b, e in kept]), int((ends - begins).sum()), len(begins)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def drop_repeated_strings(documents: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Adds ``kept``, the UTF-8 bytes of a text without those in strings of ``window`` bytes that also start in a
    document with a smaller key, and ``n_bytes``, ``n_removed`` and ``n_spans``, the runs removed.

    Strings are compared as the texts were given, and overlapping ones count.  ``kept`` may end inside a character.
    ``key`` is a whole number.  A null text counts as empty; a row without a key keeps its text and takes part in
    nothing.  Rows with equal keys don't affect each other.  Input columns named like the added ones are replaced.
    """
    given = F.coalesce(F.col(text), F.lit("")).cast("binary")
    given = F.coalesce(F.col(f"row.`{text}`"), F.lit("")).cast("binary")
    rows = documents.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("key")).withColumn(
        "version", (F.xxhash64(given) % 32768).cast("short")
    )
    texts = rows.select("key", "version", given.alias("bytes")).where(F.col("key").isNotNull() & (F.length("bytes") >= window))
    packed = F.shiftleft("begin", 31) + F.col("end") - F.col("begin")
    spans = repeated_spans(texts, window).groupBy("key", "version").agg(F.sort_array(F.collect_list(packed)).alias("spans"))
    joined = rows.join(spans, ["key", "version"], "left")
    cutter = F.pandas_udf(_cut, "kept binary, n_removed long, n_spans long")
    cut = joined.withColumn("cut", cutter(F.when(F.col("spans").isNotNull(), given), "spans"))
    added = {"n_bytes": F.length(given).cast("long"), "n_removed": F.col("cut.n_removed"), "n_spans": F.col("cut.n_spans"),
             "kept": F.coalesce("cut.kept", given)}
    columns = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in added]
    return cut.select(*columns, *[value.alias(name) for name, value in added.items()])


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of fifty bytes that an earlier one has."""
    kept = drop_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
