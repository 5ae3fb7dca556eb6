"""Importance resampling of documents towards a target's word distribution.

A document weighs more, the likelier its words are in the target than among all
documents.  Words are counted in buckets by their CRC-32.  That checksum is
linear: each byte adds, by exclusive or, a value that only depends on the byte
and its distance from the end, so one table look-up per byte and one reduction
over all words of many texts give all checksums at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table, spans_of

BUCKETS = 10_000
BLOCK = 64
"""Bytes of a word that are looked up at once; longer ones are folded from blocks."""
TEXT_AT_ONCE = 1 << 20


def _after_zero_bytes(registers: np.ndarray, count: int) -> np.ndarray:
    for _ in range(count):
        registers = (registers >> np.uint32(8)) ^ ONE_BYTE[registers & np.uint32(255)]
    return registers


def _one_byte() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> np.uint32(1)) ^ np.uint32(0xEDB88320), values >> np.uint32(1))
    return values


ONE_BYTE = _one_byte()
PLACES = np.stack([_after_zero_bytes(ONE_BYTE, distance) for distance in range(BLOCK)])
"""What a byte adds to the checksum, by its distance from the end."""
SHIFTED = np.stack([_after_zero_bytes(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), BLOCK) for i in range(4)])
"""What each byte of a checksum becomes when a whole block follows it."""
OF_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def span_checksums(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each of the spans of ``data``, none of them empty."""
    blocks = -(-sizes // BLOCK)
    last_block = np.cumsum(blocks) - 1
    first_block = last_block - blocks + 1
    # Only a span's first block is shorter than the others.
    size = np.full(int(blocks.sum()), BLOCK)
    size[first_block] = sizes - BLOCK * (blocks - 1)
    offsets = np.cumsum(size) - size
    distance = np.repeat(offsets + size - 1, size) - np.arange(size.sum())
    place = np.repeat(begins + sizes - 1, sizes) - (np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(sizes.sum()))
    of_blocks = np.bitwise_xor.reduceat(PLACES.ravel()[(distance << 8) | data[place]], offsets)
    found = of_blocks[first_block]
    longer = np.flatnonzero(blocks > 1)
    nth = 1
    while len(longer):
        before = found[longer]
        moved = np.bitwise_xor.reduce([SHIFTED[i][(before >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)])
        found[longer] = moved ^ of_blocks[first_block[longer] + nth]
        nth += 1
        longer = longer[blocks[longer] > nth]
    lengths, which = np.unique(sizes, return_inverse=True)
    return found ^ np.array([OF_ZEROS[n] if n <= BLOCK else zlib.crc32(bytes(n)) for n in lengths.tolist()], np.uint32)[which]


def _letters() -> np.ndarray:
    """Every byte in lower case, and 0 for those that part words."""
    kept = np.arange(256, dtype=np.uint8)
    kept[65:91] += 32
    kept[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
    return kept


LETTERS = _letters()


def text_features(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and text and bucket of every run of 1 to ``longest`` words joined by one space."""
    limits = np.cumsum([len(t) + 1 for t in texts])
    data = LETTERS[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    inside = data != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    text = np.searchsorted(limits, begins, side="right")
    words = np.bincount(text, minlength=len(texts))
    if not len(begins):
        return words, text, begins
    # The words again, with one space after each.
    sizes = ends - begins
    line = np.full(int(sizes.sum()) + len(sizes), ord(" "), np.uint8)
    at = np.cumsum(sizes + 1) - sizes - 1
    line[np.flatnonzero(inside) - np.repeat(begins - at, sizes)] = data[inside]
    of, buckets = [], []
    for count in range(1, longest + 1):
        firsts = np.flatnonzero(text[: len(text) - count + 1] == text[count - 1 :])
        if len(firsts):
            lasts = firsts + count - 1
            of.append(text[firsts])
            buckets.append(span_checksums(line, at[firsts], at[lasts] + sizes[lasts] - at[firsts]) % np.uint32(BUCKETS))
    return words, np.concatenate(of), np.concatenate(buckets).astype(np.int64)


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts = batch["bytes"]
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)).tolist()
        for begin, end in spans_of(sizes, TEXT_AT_ONCE):
            yield batch.slice(begin, end - begin), texts.slice(begin, end - begin).to_pylist()


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts (column ``bytes``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for _, some in _some_texts(batches):
            found += np.bincount(text_features(some, longest)[2], minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": found[used]})

    counts = np.zeros(BUCKETS)
    for bucket, n in texts.select("bytes").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in _some_texts(batches):
            words, of, buckets = text_features(some, longest)
            features = np.bincount(of, minlength=len(some))
            total = np.zeros(len(some), np.int64)
            np.add.at(total, of, gains[buckets])
            weight = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([rows["key"], *map(pa.array, (words, features, weight))], names=["key", "n_words", "n_features", "weight"])

    return weigh


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the key: the highest sums of weight and noise are a weighted sample."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    longest: int = 1,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank) of every document.

    Features are runs of up to ``longest`` words.  ``weight`` is the mean over a document's features of a thousand times
    the logarithm of how much likelier their bucket is in the target, 0 without features.  ``score`` adds noise that
    depends on ``seed`` and the key.  Of the documents with ``least_words`` words, ``percent`` in a hundred are drawn,
    those with the highest scores and, among equals, the smallest keys; ``rank`` numbers them and is null for all others.
    Null texts have no words.  Repeated rows are drawn one by one.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))
    wanted = target.select(F.coalesce(F.col(target_text), F.lit("")).cast("binary").alias("bytes"))
    here, there = bucket_counts(rows, longest), bucket_counts(wanted, longest)
    likelier = (there + 1) * (here.sum() + BUCKETS) / ((here + 1) * (there.sum() + BUCKETS))
    gains = np.floor(1000 * np.log(likelier)).astype(np.int64)

    kind = rows.schema["key"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigher(gains, longest), f"key {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumns(
        {"score": F.col("weight") + _noise("key", seed), "eligible": F.col("n_words") >= least_words}
    ).checkpoint()
    # Scores are whole numbers in a narrow range, so counting them places every document.
    of_score = scored.where("eligible").groupBy("score").count()
    higher = F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    of_score = of_score.select("score", F.lit(True).alias("eligible"), F.coalesce(higher, F.lit(0)).alias("higher"))
    drawn = scored.where("eligible").count() * percent // 100
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("key"))
    return scored.join(of_score, ["score", "eligible"], "left").select(
        F.col("key").alias(key), "n_words", "n_features", "weight", "score",
        F.when(place <= drawn, place).alias("rank"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
