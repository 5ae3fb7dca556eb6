"""Exact duplicates, found with an index of cuckoo filters.

The index holds the digests of all live texts, dealt into buckets by their
first bits.  Each bucket has a cuckoo filter, which takes digests out again as
well as in.  A digest that the filter doesn't know is new; one that it seems
to know is looked up among the bucket's stored digests before it counts as a
copy.  A filter that overflows is rebuilt at twice the size from these.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table

BUCKETS = 65_536
"""Buckets are handled one after another, so a task's memory holds one of them:
under a million digests for 50 billion texts."""
PARTS = 16
"""Copies of one text are first counted in so many parts, so that no task gets
all rows of a text that a large share of the corpus repeats."""


class CuckooFilter:
    """A set of digests kept as 16-bit tags, four to a slot; a tag may stand in
    either of two slots, each of which can be computed from the other."""

    def __init__(self, slots: int = 16):
        self.slots = slots  # a power of two
        self.tags = array("H", bytes(8 * slots))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[-2:]) or 1
        one = int.from_bytes(digest[-8:-2]) & (self.slots - 1)
        return tag, one, self._other(one, tag)

    def _other(self, slot: int, tag: int) -> int:
        return slot ^ (tag * 0x5BD1E995 & (self.slots - 1))

    def __contains__(self, digest: bytes) -> bool:
        tag, one, two = self._places(digest)
        return tag in self.tags[4 * one : 4 * one + 4] or tag in self.tags[4 * two : 4 * two + 4]

    def _put(self, slot: int, old: int, new: int) -> bool:
        for i in range(4 * slot, 4 * slot + 4):
            if self.tags[i] == old:
                self.tags[i] = new
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """False if there was no room; the filter has then lost a tag and must be rebuilt."""
        tag, one, two = self._places(digest)
        if self._put(one, 0, tag) or self._put(two, 0, tag):
            return True
        for turn in range(200):
            i = 4 * two + turn % 4
            tag, self.tags[i] = self.tags[i], tag
            two = self._other(two, tag)
            if self._put(two, 0, tag):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Takes out a digest that was inserted before."""
        tag, one, two = self._places(digest)
        _ = self._put(one, tag, 0) or self._put(two, tag, 0)


class Bucket:
    """The live digests of one bucket: their filter, and each one's smallest key and copies."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.stored: dict[bytes, tuple[int, int]] = {}

    def insert(self, digest: bytes, key: int, copies: int) -> None:
        if digest in self.filter and digest in self.stored:
            first, n = self.stored[digest]
            self.stored[digest] = (min(first, key), n + copies)
            return
        self.stored[digest] = (key, copies)
        if not self.filter.insert(digest):
            self._resize()

    def _resize(self) -> None:
        slots = self.filter.slots
        while True:
            slots *= 2
            self.filter = CuckooFilter(slots)
            if all(map(self.filter.insert, self.stored)):
                return

    def delete(self, digest: bytes) -> None:
        if digest in self.filter and digest in self.stored:
            del self.stored[digest]
            self.filter.delete(digest)


INDEX = "digest binary, keep_id long, group_size long"


def update_index(inserted: DataFrame, *, live: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The index after taking ``deleted`` digests out of ``live`` and putting new ones in.

    ``inserted`` has (digest, key), one row per text; ``live`` is an earlier
    result; ``deleted`` has the digests of withdrawn texts, of which all copies
    go.  Unknown ones are ignored.  The result has a row per live digest with
    the smallest key of its texts and their number.
    """
    counted = (
        inserted.groupBy("digest", F.pmod("key", F.lit(PARTS)).alias("part"))
        .agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", "keep_id", "group_size", F.lit(2).alias("step"))
    )
    changes = counted
    if live is not None:
        changes = changes.union(live.select("digest", "keep_id", "group_size", F.lit(0)))
    if deleted is not None:
        changes = changes.union(deleted.select("digest", F.lit(0), F.lit(0), F.lit(1)))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, bucket = None, Bucket()

        def result() -> pd.DataFrame:
            rows = [(digest, key, n) for digest, (key, n) in bucket.stored.items()]
            return pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"])

        done: list[pd.DataFrame] = []
        for rows in batches:
            for number, digest, key, n, step in rows.itertuples(index=False):
                if number != at:
                    done.append(result())
                    at, bucket = number, Bucket()
                if step == 1:
                    bucket.delete(digest)
                else:
                    bucket.insert(digest, key, n)
            if done:
                yield pd.concat(done)
                done = []
        yield result()

    number = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % BUCKETS
    return (
        changes.select(number.alias("bucket"), "digest", "keep_id", "group_size", "step")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "step")
        .mapInPandas(apply, INDEX)
    )


def text_digest(text: str):
    """SHA-256 of a text in which each run of ASCII white space is one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def group_exact_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, digest) per document; ``keep_id`` is the smallest
    integer key among the documents with its text.  Rows with equal keys count
    one by one."""
    digests = documents.select(F.col(key).alias("key"), text_digest(text).alias("digest")).checkpoint()
    index = update_index(digests)
    return digests.join(index, "digest").select(F.col("key").alias(key), "keep_id", "group_size", "digest")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with its text."""
    return group_exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
