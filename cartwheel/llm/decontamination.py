"""Removal of benchmark passages from training text.

The benchmark's word windows form a hash set that every task holds; each
document is read once, word by word, and its windows are looked up there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table

WINDOW = 10
BLOCK_BYTES = 16_000_000
"""Benchmark text whose windows the tasks hold at a time.  A larger benchmark
is taken in several blocks, each matched against all documents in turn."""

# UTF-8 bytes of words stay (digits, letters, all beyond ASCII), A to Z in lower case.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

MATCH = "n_words long, begins array<int>, ends array<int>, items array<string>"

Windows = dict[int, dict[bytes, set[str]]]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def window_index(items: list[tuple[str | None, str | None]]) -> Windows:
    """Windows by their length, each with the items that contain it.

    An item shorter than a window is one window of its own length.  Items
    without an id keep their windows but have no name to report.
    """
    index: Windows = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(WINDOW, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            index[size][b" ".join(words[at : at + size])] |= {item} - {None}
    return {size: dict(windows) for size, windows in index.items()}


def find_windows(words: list[bytes], index: Windows, vocabulary: set[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges [begin, end) covered by indexed windows, merged, and their items.

    A window can only occur where all its words belong to the benchmark, so
    other stretches are passed over before any window is built.
    """
    known = np.fromiter(map(vocabulary.__contains__, words), np.int8, len(words))
    edges = np.flatnonzero(np.diff(known, prepend=0, append=0)).tolist()
    covered: list[tuple[int, int]] = []
    items: set[str] = set()
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        for size, windows in index.items():
            for at in range(begin, end - size + 1):
                found = windows.get(b" ".join(words[at : at + size]))
                if found is not None:
                    covered.append((at, at + size))
                    items |= found
    return merged(covered), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in blocks of at most BLOCK_BYTES (or one item, if it is larger)."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    for row in rows.toLocalIterator():
        length = len((row.text or "").encode())
        if block and size + length > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item, row.text))
        size += length
    yield block


def _matcher(shared: Broadcast):
    """A function that adds the windows of one block to what earlier blocks found."""

    @F.pandas_udf(MATCH)
    def find(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        windows, vocabulary = shared.value
        rows = []
        for t, begins, ends, items in zip(texts, before["begins"], before["ends"], before["items"], strict=True):
            words = words_of(t)
            covered, found = find_windows(words, windows, vocabulary)
            if len(begins):
                covered = merged(covered + list(zip(begins.tolist(), ends.tolist(), strict=True)))
                found |= set(items)
            rows.append((len(words), [b for b, _ in covered], [e for _, e in covered], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "begins", "ends", "items"])

    return find


def match_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    match: str = "match",
) -> DataFrame:
    """Adds ``match``: a text's number of words, the word ranges ``begins`` to
    ``ends`` (exclusive) that benchmark windows cover in it, and the ids of the
    items that these windows come from.

    Null and empty texts have no words and match nothing, in either table.
    Repeated items and windows that several items share are reported once per
    id.  An input column named like ``match`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    nothing = F.struct(
        F.array().cast("array<int>").alias("begins"),
        F.array().cast("array<int>").alias("ends"),
        F.array().cast("array<string>").alias("items"),
    )
    result = documents.withColumn(match, nothing)
    for number, block in enumerate(_blocks(benchmark, item, item_text)):
        if number:  # so that tasks hold one block at a time
            result = result.checkpoint()
        index = window_index(block)
        shared = context.broadcast((index, {w for x in index.values() for window in x for w in window.split()}))

        result = result.withColumn(match, _matcher(shared)(F.col(text), F.col(match)))
    return result


def without_passages(documents: DataFrame, *, text: str = "text", match: str = "match") -> DataFrame:
    """Cuts the covered word ranges out of the texts, from the first letter of a
    range to its last, and leaves all else as it is."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        out = []
        for t, begins, ends in zip(texts, found["begins"], found["ends"], strict=True):
            if t and len(begins):
                raw = t.encode()
                places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
                kept, at = [], 0
                for begin, end in zip(begins, ends, strict=True):
                    kept.append(raw[at : places[begin][0]])
                    at = places[end - 1][1]
                t = b"".join([*kept, raw[at:]]).decode()
            out.append(t)
        return pd.Series(out, dtype=object)

    return documents.withColumn(text, cut(F.col(text), F.col(match)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and how much of each does."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = match_benchmark(documents, read_table(spark, folder, "benchmark")).select("doc_id", "match.*")
    covered = F.aggregate(F.zip_with("ends", "begins", lambda e, b: e - b), F.lit(0), lambda total, n: total + n)
    return found.select(
        "doc_id",
        "n_words",
        covered.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("begins") > 0).alias("contaminated"),
    )
