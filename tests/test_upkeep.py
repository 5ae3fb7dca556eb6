"""Change sets, erased customers, forecasts and suggestions.  All names and emails are made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.plans import  erasure
from cartwheel.plans.pipeline import counted_rows, load, refresh
from cartwheel.sources.feeds import FEEDS, read_feed

MIDDLE = dt.datetime(2024, 11, 1, 2)


def applied(sets, columns, until):
    """The table that results from a table's change sets up to a refresh."""
    last = Window.partitionBy(columns[0]).orderBy(F.desc("extracted_at"))
    rows = sets.where(F.col("extracted_at") <= F.lit(until)).withColumn("place", F.row_number().over(last))
    return rows.where("place = 1").select(*columns)


def test_erased_customers_keep_their_orders(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    feeds = {name: read_feed(spark, source, name) for name in FEEDS}
    rest = feeds["order_feed"].select("email", "created_at").first()
    odd = [(None, rest.created_at, "P", 1, MIDDLE), (f" {rest.email.upper()} ", rest.created_at, "P", 1, dt.datetime(2026, 3, 1, 2))]
    feeds["order_line_feed"] = feeds["order_line_feed"].union(spark.createDataFrame(odd, feeds["order_line_feed"].schema))
    marked = erasure.mark_inactive(feeds, dt.datetime(2025, 9, 1))
    gone = {r[0] for r in marked["user_feed"].where("_customer is not null").select("email").collect()}
    assert len(gone) > 10 and rest.email not in gone  # a later line spells the email in another way
    erasure.erase(marked, scratch)
    written = {name: read_feed(spark, scratch, name) for name in erasure.PERSONAL}
    for name, columns in erasure.PERSONAL.items():
        others = [c for c in feeds[name].columns if c not in columns]
        assert written[name].columns == feeds[name].columns
        assert Counter(written[name].select(*others).collect()) == Counter(feeds[name].select(*others).collect())
        assert not gone & {r.email for r in written[name].select("email").distinct().collect()}
        for c in columns:
            assert written[name].where(F.col(c).isNull()).count() == feeds[name].where(F.col(c).isNull()).count()
    sold = []
    for side, rows in (("before", feeds), ("after", feeds | written)):
        layers = load(spark, rows, counted_rows(rows), f"{scratch}/{side}")
        orders = layers.op_table("orders").join(layers.op_table("order_totals"), "order_id")
        lines, reviews = layers.op_table("order_details").select("created_at", "sku", "quantity"), layers.op_table("reviews").select("sku", "rating", "comment")
        sold.append([Counter(t.collect()) for t in (orders.select("created_at", "promotion_code", "payment_method_name", "total_amount"), lines, reviews)])
    assert sold[0] == sold[1]


def test_rows_of_erased_customers_are_counted_by_email(spark):
    early, late = dt.datetime(2024, 5, 1), dt.datetime(2025, 5, 1)
    rows = [("A@example.test", early), ("a@example.test ", early), ("A@example.test", early), ("b@example.test", early), (None, early)]
    feed = spark.createDataFrame(rows, "email string, extracted_at timestamp_ntz")
    other = spark.createDataFrame([("B@example.test", late)], feed.schema)
    heard_of = erasure.emails_heard_of(dict.fromkeys(erasure.PERSONAL, feed) | {"review_feed": other})
    assert {tuple(r) for r in heard_of.where("feed = 'order_feed'").select("email", "rows").collect()} == {
        ("A@example.test", 2), ("a@example.test ", 1), ("b@example.test", 1), (None, 1)
    }
    assert [r[0] for r in erasure.inactive(heard_of, dt.datetime(2025, 1, 1)).collect()] == ["a@example.test"]
