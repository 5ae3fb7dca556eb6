"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles, so texts that share most shingles differ in few bits.

Fingerprints at most ``radius`` bits apart are found without comparing all of
them.  Their 64 bits are cut into ``radius + 2`` blocks; two such fingerprints
agree in at least two whole blocks, so each pair of blocks deals the
fingerprints into shards that hold every wanted pair.  Within a shard a
BK-tree keeps a node's children by their distance from it, and a search
follows only the edges that the radius allows.  A shard's tree is built in the
task that searches it: trees of all documents would outgrow any broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table
from cartwheel.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
SHARD = 2000
"""Fingerprints in a shard; a larger one is split into parts, and each task
takes two of its parts."""
PAIRS = 4_000_000
"""Pairs of fingerprints that a search holds in memory at a time."""


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(s, seed=42) for s in shingles[at : at + 65_536]], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(shingles)).view(">i8")[0])


def with_fingerprint(documents: DataFrame, *, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprint(F.col(text)))


class Forest:
    """BK-trees of all shards of a partition, as arrays.

    ``shard`` numbers from 0 and is sorted; the codes, unsigned, differ within it.  An
    edge is stored as 128 * node + distance, in order, with the child it leads
    to.  The roots hang on one edge per shard that only their own shard uses.
    """

    def __init__(self, shard: np.ndarray, code: np.ndarray):
        self.code = code
        waiting, slot = np.arange(len(code)), shard
        self.root = np.searchsorted(shard, np.arange(shard[-1] + 1))[shard] if len(shard) else shard
        edges, children = [], []
        while len(waiting):  # the first to wait at an edge becomes its child, the others go on below it
            slots, first, where = np.unique(slot, return_index=True, return_inverse=True)
            node = waiting[first]
            edges.append(slots)
            children.append(node)
            parent = node[where]
            below = waiting != parent
            waiting, parent = waiting[below], parent[below]
            slot = 128 * parent + np.bitwise_count(code[waiting] ^ code[parent])
        edge, child = (np.concatenate(x[1:]) if len(x) > 1 else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def near(self, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (wanted, found) at most ``radius`` bits apart within their shard."""
        node = self.root[wanted]
        while len(node):
            distance = np.bitwise_count(self.code[wanted] ^ self.code[node]).astype(np.int64)
            close = distance <= radius
            yield wanted[close], node[close]
            low = np.searchsorted(self.edge, 128 * node + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, 128 * node + distance + radius, side="right")
            n = high - low
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wanted, node = np.repeat(wanted, n), self.child[np.repeat(low, n) + at]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a and b; each is its group's smallest member."""
    while True:
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def _links_within(shard: np.ndarray, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near codes of each shard, one per code at most."""
    forest, label = Forest(shard, code), np.arange(len(code))
    sizes = np.bincount(shard)[shard] if len(shard) else shard
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
    for wanted in np.split(np.arange(len(code)), cuts):
        for a, b in forest.near(wanted, radius):
            label = _joined(label, a, b)
    linked = label != np.arange(len(code))
    return code[linked], code[label[linked]]


def near_links(codes: DataFrame, *, radius: int = RADIUS, shard_size: int = SHARD) -> DataFrame:
    """Links (a, b) that connect every two of the distinct 64-bit ``code`` values
    at most ``radius`` bits apart, directly or through others."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    dealt = codes.select(
        "code",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
        ).alias("shard"),
    )
    sizes = dealt.groupBy("shard").count().where("count > 1")
    # A shard of n parts makes a task's share for every two parts, so each code goes to n of them.
    parts = F.ceil(F.col("count") / shard_size).cast("int")
    part = F.pmod(F.xxhash64("code"), parts).cast("int")
    shares = (
        dealt.join(sizes, "shard")
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("shard", F.least(part, "other").alias("one"), F.greatest(part, "other").alias("two"), "code")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"share": np.zeros(0, np.int64), "code": np.zeros(0, np.int64)})
        for rows in batches:
            rest = pd.concat([rest, rows], ignore_index=True)
            share = rest["share"].to_numpy()
            whole = int(np.searchsorted(share, share[-1])) if len(share) else 0  # the last one may go on in the next batch
            if whole:
                yield found(rest.iloc[:whole])
                rest = rest.iloc[whole:]
        yield found(rest)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        shard = np.unique(rows["share"].to_numpy(), return_inverse=True)[1]
        a, b = _links_within(shard, rows["code"].to_numpy(np.int64).view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    return (
        shares.select(F.xxhash64("shard", "one", "two").alias("share"), "code")
        .repartition("share")
        .sortWithinPartitions("share")
        .mapInPandas(search, "a long, b long")
    )


def group_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    radius: int = RADIUS,
) -> DataFrame:
    """(key, fingerprint, component_id) per document, the latter being the smallest
    key that can be reached over fingerprints at most ``radius`` bits apart.

    Words end at ASCII white space and A to Z count as a to z.  A text of fewer
    words than a shingle is one shingle; null and texts without words have the
    fingerprint 0 and are linked like any other.  Repeated rows stay repeated.
    """
    marked = with_fingerprint(documents.select(key, text), text=text, shingle=shingle)
    marked = marked.select(F.col(key).alias("_key"), "fingerprint").checkpoint()
    codes = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("_key").alias("first")).checkpoint()
    roots = connected_components(near_links(codes, radius=radius))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select(F.col("code").alias("fingerprint"), "component_id")
    return marked.join(groups, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
