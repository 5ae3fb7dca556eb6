"""Erasing the personal data of customers who have been away for long.

Their orders, lines and reviews stay, under replacements that can't be traced
back: keyed hashes whose key is drawn for one run and never stored.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import secrets
import uuid
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.concurrency import parallel
from cartwheel.plans.history import CUT
from cartwheel.plans.pipeline import counted_rows, load
from cartwheel.session import apply_job_conf, state_root
from cartwheel.sources.feeds import FEEDS, feed_path, read_feed

PERSONAL = {
    "user_feed": ["email", "first_name", "last_name", "phone_number", "address_line", "city", "state", "postal_code"],
    "order_feed": ["email"],
    "order_line_feed": ["email"],
    "review_feed": ["email"],
}
"""Columns that tell who a customer is."""


def same_customer(email: str) -> Column:
    """Emails that differ in case or outer white space belong to one customer."""
    return F.regexp_replace(F.lower(email), r"(?U)^\s+|\s+$", "")


def emails_heard_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """For each feed with personal data and each email in it: its rows, and the last cut with one."""
    return reduce(DataFrame.union, [
        feeds[name].groupBy("email").agg(F.count("*").alias("rows"), F.max(CUT).alias("seen")).select(F.lit(name).alias("feed"), "email", "rows", "seen")
        for name in PERSONAL
    ]).withColumn("_customer", same_customer("email"))


def inactive(heard_of: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """The customers not heard of since ``keep_from``."""
    return heard_of.where("_customer is not null").groupBy("_customer").agg(F.max("seen").alias("seen")).where(F.col("seen") < F.lit(keep_from)).select("_customer")


def mark_inactive(feeds: dict[str, DataFrame], keep_from: dt.datetime) -> dict[str, DataFrame]:
    """The feeds with personal data, with ``_customer`` in the rows of those not heard of since ``keep_from``."""
    heard_of = emails_heard_of(feeds)
    gone = heard_of.join(inactive(heard_of, keep_from), "_customer").select("email", "_customer").distinct()
    return {name: feeds[name].join(gone, "email", "left").select(*feeds[name].columns, "_customer") for name in PERSONAL}


def erase(marked: dict[str, DataFrame], folder: str) -> None:
    """Writes the marked feeds to ``folder``, with replacements for the erased texts.

    A text of a customer gets the same replacement everywhere, and another one
    than any other text or customer.  It is short enough for every column.
    """
    key = secrets.token_bytes(32)

    @F.pandas_udf("string")
    def replaced(customers: pd.Series, texts: pd.Series) -> pd.Series:
        def replacement(customer: str, text: str | None) -> str | None:
            if text is None:
                return None
            own = hashlib.blake2b(customer.encode(), key=key, digest_size=32).digest()
            return base64.urlsafe_b64encode(hashlib.blake2b(text.encode(), key=own, digest_size=12).digest()).decode()[:15]

        result, gone = texts.astype(object), customers.notna()
        result[gone] = [replacement(c, t) for c, t in zip(customers[gone], texts[gone], strict=True)]
        return result

    def write(name: str) -> None:
        # All rows in one pass: to take the kept ones apart would mark every feed twice.
        marked[name].withColumns({c: replaced("_customer", c) for c in PERSONAL[name]}).drop("_customer").write.parquet(feed_path(folder, name))

    parallel(*[partial(write, name) for name in PERSONAL])


def erase_inactive_customers(spark: SparkSession, feed_dir: str, keep_from: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Writes the feeds without the data of customers last heard of before ``keep_from``, and loads both layers from them.

    Each run has its own folder under ``erased``, for the feeds and the layers.
    What was sent and loaded before is left for its owner to delete.  Returns
    how many rows and emails of each feed were concerned.
    """
    apply_job_conf(spark)
    folder = f"{state_root(spark, feed_dir)}/erased/{uuid.uuid4().hex}"
    feeds = {name: read_feed(spark, feed_dir, name) for name in FEEDS}
    marked = mark_inactive(feeds, keep_from)
    erase(marked, folder)
    feeds |= {name: read_feed(spark, folder, name) for name in PERSONAL}
    load(spark, feeds, counted_rows(feeds), f"{folder}/layers")
    heard_of = emails_heard_of({name: read_feed(spark, feed_dir, name) for name in PERSONAL})
    gone = inactive(heard_of, keep_from).withColumn("_gone", F.lit(True))
    counted = heard_of.join(gone, "_customer", "left").groupBy(F.col("feed").alias("table_name")).agg(
        F.sum("rows").alias("total_rows"), F.sum(F.when(F.col("_gone"), F.col("rows"))).alias("erased_rows"), F.count("_gone").alias("erased_emails")
    )
    return spark.createDataFrame([(name,) for name in PERSONAL], "table_name string").join(counted, "table_name", "left").na.fill(0)
