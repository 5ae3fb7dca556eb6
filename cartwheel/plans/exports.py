"""Feed export jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import state_root
from cartwheel.sources.csv import read_csv, write_csv
from cartwheel.sources.feeds import FEEDS, read_feed

GROUPS = 4096
ROUNDTRIP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_differing", T.LongType()),
])


def rows_differing(one: DataFrame, other: DataFrame) -> tuple[int, int, int]:
    """Rows of both tables, and the size of their multiset difference in both directions.

    Rows are dealt into groups by their hash.  Groups with equal numbers of rows
    and equal sums of two 64-bit hashes hold the same rows; only the others are
    compared row by row, so equal tables are not shuffled.
    """
    values = [x for c in one.columns for x in (F.col(c).isNull(), F.col(c))]
    group = F.pmod(F.xxhash64(*values), F.lit(GROUPS))
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    first, second = (
        {r["group"]: tuple(r)[1:] for r in rows.groupBy(group.alias("group")).agg(F.count("*").alias("n"), *sums).collect()}  # at most GROUPS rows
        for rows in (one, other)
    )
    unlike = [g for g in first.keys() | second.keys() if first.get(g) != second.get(g)]
    differing = 0
    if unlike:
        one, other = (rows.where(group.isin(unlike)) for rows in (one, other))
        signed = one.withColumn("_sign", F.lit(1)).union(other.withColumn("_sign", F.lit(-1)))
        more = signed.groupBy(*one.columns).agg(F.abs(F.sum("_sign")).alias("_more"))
        differing = more.agg(F.coalesce(F.sum("_more"), F.lit(0))).first()[0]
    return sum(g[0] for g in first.values()), sum(g[0] for g in second.values()), differing


def csv_feed_roundtrip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write every feed as CSV in the shop's conventions (one folder per
    feed, in a new export folder) and read it back with the declared types;
    reports rows written, rows read and the size of the multiset difference
    in both directions, which is 0 when the reader loses nothing."""
    out = f"{state_root(spark, feed_dir)}/csv-export-{uuid.uuid4().hex[:8]}"
    rows = []
    for feed in FEEDS:
        df = read_feed(spark, feed_dir, feed)
        path = f"{out}/{feed}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        rows.append((feed, *rows_differing(df, back)))
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA)
