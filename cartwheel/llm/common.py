"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``: a fixed fold per row."""
    return F.crc32(F.col(key).cast("string")) % modulus


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, the same ones on every run.

    One narrow pass counts the classes; a row is then kept if the hash of its
    key falls under the share that its class needs.  Rows without a class are
    left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / n)).otherwise(share)
    spread = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(label).isNotNull() & (spread < share))


def spans_of(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Cuts a list of items into runs [start, end) whose sizes add up to ``most``
    at most; an item larger than that makes a run of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
