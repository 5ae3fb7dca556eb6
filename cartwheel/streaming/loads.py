"""Streaming order, line and daily-count jobs.

Each job reads its feed with ``readStream`` and lands every micro-batch as files
under the batch's number, so a batch that is replayed after a failure is
recognised.  The order and line loads then run the same load as the batch jobs
over what has landed, for whole cuts: a cut is decided when a later one has begun
to arrive, or at the end if the caller says that the delivery is complete.  What a
batch completes loads when the next one comes, or once none is left.  Rows
that refer to something unknown wait and are tried again at every later cut,
whether or not that cut brings rows of the stream's own feed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.plans.history import CUT, LAYOUT, History
from cartwheel.plans.pipeline import delivered_rows, load
from cartwheel.session import apply_job_conf, state_root
from cartwheel.sources.feeds import FEED_SCHEMAS, FEEDS, feed_path, read_feed
from cartwheel.sources.files import Folder


class Landing:
    """Rows of micro-batches, each batch stored once."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.schema = spark, schema
        self.files = Folder(spark, f"{root}/landed")

    def land(self, rows: DataFrame, batch: int) -> None:
        name = f"batch={batch}"
        if not self.files.has(name):
            draft = f"_drafts/{uuid.uuid4().hex}"
            rows.write.option("compression", "zstd").parquet(f"{self.files.path}/{draft}")
            self.files.move(draft, name)

    def rows(self) -> DataFrame:
        if not self.files.names():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.files.path).select(self.schema.fieldNames())


def follow(spark: SparkSession, feed_dir: str, feed: str, root: str, handle: Callable[[DataFrame, int], None], files_at_once: int | None) -> None:
    """Passes what has arrived of a feed since the last run on, in micro-batches."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    path = feed_path(feed_dir, feed)
    if Folder(spark, path).is_file():  # a file stream watches folders, so a single file is picked out by its name
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(feed_dir)
    else:
        stream = reader.parquet(path)
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()


def _stream_load(
    spark: SparkSession, feed_dir: str, feed: str, tables: list[str], files_at_once: int | None, complete: bool
) -> History | None:
    apply_job_conf(spark)
    root = f"{state_root(spark, feed_dir)}/streams-{LAYOUT}/{feed}"
    landing = Landing(spark, root, read_feed(spark, feed_dir, feed).schema)

    def decide(before: dt.datetime | None) -> History | None:
        """Loads all delivered cuts, or those before a time."""
        feeds = {name: read_feed(spark, feed_dir, name) for name in FEEDS} | {feed: landing.rows()}
        delivered = delivered_rows(spark, feeds, [feed_path(feed_dir, f) for f in FEEDS if f != feed] + [landing.files.path], root)
        ready = [c for rows in delivered.values() for c in rows if before is None or c < before.isoformat()]
        return load(spark, feeds, delivered, root, until=dt.datetime.fromisoformat(max(ready)), tables=tables) if ready else None

    def handle(rows: DataFrame, batch: int) -> None:
        newest = landing.rows().agg(F.max(CUT)).first()[0]
        if newest:
            decide(newest)
        landing.land(rows, batch)  # after the load, so that the last batch and the rest take one load, not two

    follow(spark, feed_dir, feed, root, handle, files_at_once)
    return decide(None if complete else landing.rows().agg(F.max(CUT)).first()[0] or dt.datetime.min)


def stream_order_load(
    spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None, complete: bool = True
) -> DataFrame:
    """The order load fed by ``readStream``; equals the batch load whatever the micro-batches.

    ``complete`` says that the last cut in the folder has arrived as a whole.
    """
    layers = _stream_load(spark, feed_dir, "order_feed", ["orders", "waiting_orders"], max_files_per_trigger, complete)
    columns = ["email", "created_at", "payment_method_name", "order_status_name", "promotion_code"]
    if layers is None:
        return spark.createDataFrame([], FEED_SCHEMAS["order_feed"]).select(columns)
    return layers.op_table("orders").select(columns)


def stream_order_line_load(
    spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None, complete: bool = True
) -> DataFrame:
    """The order-line load fed by ``readStream``; lines that come before their order or product wait for it."""
    tables = ["order_details", "waiting_lines", "stock_codes"]
    layers = _stream_load(spark, feed_dir, "order_line_feed", tables, max_files_per_trigger, complete)
    columns = ["email", "created_at", "sku", "quantity"]
    if layers is None:
        return spark.createDataFrame([], FEED_SCHEMAS["order_line_feed"]).select(columns)
    return layers.op_table("order_details").select(columns)


# The final daily counts over the whole order feed.
DAILY_ORDER_COUNTS_SQL = """
select cast(created_at as date) as order_date,
       count(distinct (email, created_at)) as orders,
       count(distinct email) as customers
from order_feed
where email is not null and created_at is not null
group by 1
"""


def stream_daily_order_counts(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders and customers per order date over the order feed read as a stream.

    Each micro-batch lands its distinct orders; those sent again, in the same
    batch or later, count once in their date.
    """
    apply_job_conf(spark)
    root = f"{state_root(spark, feed_dir)}/streams-{LAYOUT}/daily_order_counts"
    landing = Landing(spark, root, StructType.fromDDL("email string, created_at timestamp_ntz"))

    def handle(rows: DataFrame, batch: int) -> None:
        landing.land(rows.select("email", "created_at").dropna().distinct(), batch)

    follow(spark, feed_dir, "order_feed", root, handle, max_files_per_trigger)
    orders = landing.rows().distinct().groupBy(F.to_date("created_at").alias("order_date"), "email").agg(F.count("*").alias("n"))
    return orders.groupBy("order_date").agg(F.sum("n").alias("orders"), F.count("*").alias("customers"))
