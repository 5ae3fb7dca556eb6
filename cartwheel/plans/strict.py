"""Strict load mode: a feed cut is applied only when it passes every check.

Violations of a (feed, cut) are its rows in the NOT NULL, value-rule and domain
reports, its keys whose rows differ, and references to what the strict load has
not written by then: those of orders, lines and reviews, and those to products
that a catalogue cut would delete.

Whether a cut passes depends on earlier cuts only.  The load is therefore worked
out from the cuts that pass so far, and again until these stay the same.  Each
time, at least one more cut is settled; mostly two or three times are enough.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import quality
from cartwheel.plans.history import CUT, LAYOUT, History
from cartwheel.plans.layout import OP_TABLES
from cartwheel.plans.pipeline import delivered_rows
from cartwheel.session import apply_job_conf, state_root
from cartwheel.sources.feeds import FEEDS, feed_path, read_feed


def own_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """(table_name, extracted_at, n) of the checks that need no loaded table; every feed cut has a row."""
    found = [
        quality.check_not_null(spark, feed_dir),
        quality.check_unique(spark, feed_dir).where("distinct_rows > 1"),
        quality.check_rule(spark, feed_dir),
        quality.check_domain(spark, feed_dir),
    ]
    counted = [f.groupBy("table_name", CUT).agg(F.count("*").alias("n")) for f in found]
    every = [read_feed(spark, feed_dir, f).select(F.lit(f).alias("table_name"), CUT, F.lit(0).alias("n")).distinct() for f in FEEDS]
    return reduce(DataFrame.unionByName, counted + every).groupBy("table_name", CUT).agg(F.sum("n").alias("n"))


def unresolved_references(feeds: dict[str, DataFrame], loaded: History) -> DataFrame:
    """(table_name, extracted_at, n) of references that find nothing in ``loaded`` at their cut."""
    present = {}
    for table in ("users", "payment_methods", "order_statuses", "promotions"):
        present[table] = loaded.stored(table).withColumn("until", F.lit(None).cast("timestamp_ntz"))
    present["orders"] = loaded.stored("orders").withColumns({"since": F.col("loaded_at"), "until": F.lit(None).cast("timestamp_ntz")})
    present["products"] = loaded.stored("products")
    counted = []
    for feed, columns, table, targets in quality.STRICT_REFERENCES:
        target = present[table].select(*[F.col(t).alias(c) for c, t in zip(columns, targets, strict=True)], "since", "until")
        # A key may have been there for several spells, but not for two at once.
        spells = target.groupBy(*columns).agg(F.collect_list(F.struct("since", "until")).alias("spells"))
        there = F.exists("spells", lambda s: (s["since"] <= F.col(CUT)) & (s["until"].isNull() | (s["until"] > F.col(CUT))))
        rows = feeds[feed].dropna(subset=columns).groupBy(*columns, CUT).agg(F.count("*").alias("n"))
        missing = rows.join(spells, columns, "left").where(~F.coalesce(there, F.lit(False)))
        counted.append(missing.groupBy(CUT).agg(F.sum("n").alias("n")).select(F.lit(feed).alias("table_name"), CUT, "n"))
    return reduce(DataFrame.unionByName, counted)


def refused_deletions(feeds: dict[str, DataFrame], loaded: History) -> DataFrame:
    """(table_name, extracted_at, n): products missing from a catalogue cut though ``loaded`` refers to them."""
    uses = [loaded.stored(t).select("product_id", "loaded_at") for t in ("order_details", "reviews")]
    uses.append(loaded.stored("product_properties").select("product_id", F.col("since").alias("loaded_at")))
    used = reduce(DataFrame.unionByName, uses).groupBy("product_id").agg(F.min("loaded_at").alias("used"))
    products = loaded.stored("products").select("product_id", "sku", "since", "until").join(used, "product_id")
    cuts = feeds["product_feed"].select(CUT).distinct()
    due = products.join(F.broadcast(cuts), F.expr(f"{CUT} > greatest(since, used) and (until is null or {CUT} <= until)"))
    listed = feeds["product_feed"].select("sku", CUT).distinct()
    missing = due.join(listed, ["sku", CUT], "left_anti")
    return missing.groupBy(CUT).agg(F.count("*").alias("n")).select(F.lit("product_feed").alias("table_name"), CUT, "n")


def validated_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Applies only the feed cuts without violations and reports every (feed, cut)
    with its number of violations and whether it was written."""
    apply_job_conf(spark)
    feeds = {f: read_feed(spark, feed_dir, f) for f in FEEDS}
    root = f"{state_root(spark, feed_dir)}/strict"
    rows = delivered_rows(spark, feeds, [feed_path(feed_dir, f) for f in FEEDS], root)
    own = own_violations(spark, feed_dir).checkpoint()  # a row per feed and cut, like all reports here
    passing = {(r["table_name"], r[CUT]) for r in own.where("n = 0").collect()}
    while True:
        accepted = {f: rows.where(F.col(CUT).isin([c for name, c in passing if name == f])) for f, rows in feeds.items()}
        delivered = {f: sorted(c for name, c in passing if name == f) for f in FEEDS}
        name = hashlib.sha256(repr((LAYOUT, rows, delivered)).encode()).hexdigest()[:16]
        loaded = History(spark, accepted, f"{root}/{name}", delivered=delivered)
        counted = own.unionByName(unresolved_references(feeds, loaded)).unionByName(refused_deletions(feeds, loaded))
        report = counted.groupBy("table_name", CUT).agg(F.sum("n").cast("long").alias("violations")).checkpoint()
        before, passing = passing, {(r["table_name"], r[CUT]) for r in report.where("violations = 0").collect()}
        if passing == before:
            break
    for table in OP_TABLES:
        loaded.stored(table)
    return report.withColumn("written", F.col("violations") == 0)
