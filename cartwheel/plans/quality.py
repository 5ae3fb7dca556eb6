"""Data-quality jobs over the raw feeds.

The operational tables cannot enforce NOT NULL, UNIQUE, CHECK or FOREIGN KEY
constraints on Parquet, so each constraint becomes a job that lists the feed
rows breaking it.  Each check is one scan of its feed: per-row rules are
filters (NOT NULL checks explode the names of the empty required columns in
a single pass), key checks are two-level ``groupBy``s that pre-aggregate
identical rows before the key shuffle, so a key repeated millions of times
is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import FEED_TIME_FORMAT, key_text
from cartwheel.operators.merge import best_row_per_key
from cartwheel.plans.history import History
from cartwheel.plans.layout import snapshot_winner_order
from cartwheel.plans.pipeline import refresh
from cartwheel.sources.feeds import FEED_KEYS, FEEDS, read_feed

LOOKUP_FEEDS = {
    "availability_feed": "availability_status_name",
    "payment_method_feed": "payment_method_name",
    "order_status_feed": "order_status_name",
}

# Columns each feed's target table requires.
REQUIRED = {
    **{f: [c] for f, c in LOOKUP_FEEDS.items()},
    "user_feed": ["email", "first_name", "last_name", "address_line", "city", "country", "postal_code"],
    "category_feed": ["name"],
    "brand_feed": ["name"],
    "product_feed": ["sku", "name", "category_name", "brand_name", "price", "availability_status_name"],
    "property_feed": ["sku", "property_name", "property_value"],
    "promotion_feed": ["code", "discount_percent", "start_date", "end_date"],
    "order_feed": ["email"],
    "order_line_feed": ["email", "created_at", "sku", "quantity"],
    "review_feed": ["email", "sku", "rating"],
}

# Length limits (characters) of the target columns; other text is unlimited.
LENGTH_LIMITS = {
    "availability_feed": {"availability_status_name": 50},
    "payment_method_feed": {"payment_method_name": 50},
    "order_status_feed": {"order_status_name": 50},
    "user_feed": {"email": 100, "first_name": 50, "last_name": 50, "phone_number": 15, "address_line": 255,
                  "city": 50, "state": 50, "country": 50, "postal_code": 20},
    "category_feed": {"name": 100, "parent_category_name": 100},
    "brand_feed": {"name": 100},
    "product_feed": {"sku": 50, "name": 100, "category_name": 100, "brand_name": 100,
                     "availability_status_name": 50},
    "property_feed": {"sku": 50, "property_name": 100, "property_value": 100},
    "promotion_feed": {"code": 50},
    "order_feed": {"email": 100, "payment_method_name": 50, "order_status_name": 50, "promotion_code": 50},
    "order_line_feed": {"email": 100, "sku": 50},
    "review_feed": {"email": 100, "sku": 50},
}


def row_key(feed: str) -> Column:
    """A feed row's business key as text ('|'-joined, NULL parts empty,
    timestamps as yyyy-MM-dd HH:mm:ss)."""
    parts = [F.date_format(F.col(k), "yyyy-MM-dd HH:mm:ss") if k == "created_at" else F.col(k)
             for k in FEED_KEYS[feed]]
    return key_text(*parts)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ not null

def not_null_violations(df: DataFrame, feed: str) -> DataFrame:
    required = REQUIRED[feed]
    empty = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    return df.select(row_key(feed).alias("row_key"), "extracted_at", F.explode(empty).alias("column_name")).select(
        F.lit(feed).alias("table_name"), "column_name", "row_key", "extracted_at")


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every (feed row, required column) left NULL; repeats each counted."""
    return _union([not_null_violations(read_feed(spark, feed_dir, f), f) for f in FEEDS])


# ------------------------------------------------------------ unique

def unique_violations(df: DataFrame, feed: str) -> DataFrame:
    key = FEED_KEYS[feed]
    values = [c for c in df.columns if c != "extracted_at"]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    per_row = df.filter(complete).groupBy("extracted_at", *values).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("extracted_at", *key).agg(
        F.sum("_n").cast(T.LongType()).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col("rows") >= 2).select(
        F.lit(feed).alias("table_name"), "extracted_at", row_key(feed).alias("row_key"), "rows", "distinct_rows")


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Business keys occurring in two or more rows of one feed cut."""
    return _union([unique_violations(read_feed(spark, feed_dir, f), f) for f in FEEDS])


# ------------------------------------------------------------ rules

def rule_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    def rule(feed: str, name: str, bad: Column, value: Column) -> DataFrame:
        df = read_feed(spark, feed_dir, feed)
        return df.filter(F.coalesce(bad, F.lit(False))).select(
            F.lit(feed).alias("table_name"), F.lit(name).alias("rule"), row_key(feed).alias("row_key"),
            "extracted_at", value.cast(T.StringType()).alias("value"))

    return _union([
        rule("category_feed", "self_parent", F.col("name") == F.col("parent_category_name"),
             F.col("parent_category_name")),
        rule("product_feed", "price_positive", F.col("price") <= 0, F.col("price")),
        rule("promotion_feed", "percent_range",
             (F.col("discount_percent") < 0) | (F.col("discount_percent") > 100), F.col("discount_percent")),
        rule("order_line_feed", "quantity_positive", F.col("quantity") <= 0, F.col("quantity")),
        rule("review_feed", "rating_range", ~F.col("rating").between(1, 5), F.col("rating")),
    ])


def check_rule(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Feed rows breaking the five value rules (NULL passes every rule)."""
    return rule_violations(spark, feed_dir)


# ------------------------------------------------------------ domain

def domain_violations(df: DataFrame, feed: str) -> DataFrame:
    checks = [
        F.when(F.length(F.col(c)) > limit, F.struct(F.lit(c).alias("c"), F.length(F.col(c)).alias("n")))
        for c, limit in LENGTH_LIMITS.get(feed, {}).items()
    ]
    if feed == "promotion_feed":
        for c in ("start_date", "end_date"):
            unparsable = F.col(c).isNotNull() & F.try_to_timestamp(F.col(c), F.lit(FEED_TIME_FORMAT)).isNull()
            checks.append(F.when(unparsable, F.struct(F.lit(c).alias("c"), F.lit(None).cast("int").alias("n"))))
        bad_flag = F.col("is_active").isNotNull() & ~F.col("is_active").isin("0", "1")
        checks.append(F.when(bad_flag, F.struct(F.lit("is_active").alias("c"), F.lit(None).cast("int").alias("n"))))
    if not checks:
        return None
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(row_key(feed).alias("row_key"), "extracted_at", F.explode(found).alias("_v")).select(
        F.lit(feed).alias("table_name"), F.col("_v.c").alias("column_name"), "row_key", "extracted_at",
        F.col("_v.n").cast(T.IntegerType()).alias("length"))


def check_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values longer than their target column, and promotion text that does
    not parse (month-first dates, 0/1 flag)."""
    frames = [domain_violations(read_feed(spark, feed_dir, f), f) for f in FEEDS]
    return _union([f for f in frames if f is not None])


# ------------------------------------------------------------ foreign keys

REFERENCES = [
    ("order_feed", ["email"], "users", ["email"]),
    ("order_feed", ["payment_method_name"], "payment_methods", ["payment_method_name"]),
    ("order_feed", ["order_status_name"], "order_statuses", ["order_status_name"]),
    ("order_feed", ["promotion_code"], "promotions", ["code"]),
    ("order_line_feed", ["email", "created_at"], "orders", ["email", "created_at"]),
    ("order_line_feed", ["sku"], "products", ["sku"]),
    ("review_feed", ["email"], "users", ["email"]),
    ("review_feed", ["sku"], "products", ["sku"]),
    ("property_feed", ["sku"], "products", ["sku"]),
    ("product_feed", ["category_name"], "categories", ["name"]),
    ("product_feed", ["brand_name"], "brands", ["name"]),
    ("product_feed", ["availability_status_name"], "availability_statuses", ["availability_status_name"]),
]
"""Columns of a feed and the columns of the table that they refer to."""


def reference_name(feed: str, columns: list[str], table: str) -> Column:
    return F.lit(f"{feed}.{'|'.join(columns)}->{table}").alias("reference")


def reference_text(columns: list[str]) -> Column:
    return key_text(*[F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if c == "created_at" else F.col(c) for c in columns])


def missing_references(layers: History, feed: str, columns: list[str], table: str, targets: list[str]) -> DataFrame:
    """Values that find nothing after the last cut, and the rows that carry them; a NULL refers to nothing."""
    there = layers.op_table(table).select(*[F.col(t).alias(c) for c, t in zip(columns, targets)]).distinct()
    return layers.feeds[feed].dropna(subset=columns).join(there, columns, "left_anti").groupBy(*columns).agg(F.count("*").alias("rows"))


def check_foreign_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Feed references (exact match, NULL passes) that find nothing in the
    operational tables after the last cut, with the rows carrying each."""
    layers = refresh(spark, feed_dir, tables=())
    return _union([
        missing_references(layers, feed, columns, table, targets).select(
            reference_name(feed, columns, table), reference_text(columns).alias("value"), "rows"
        )
        for feed, columns, table, targets in REFERENCES
    ])


# ------------------------------------------------------------ feed profiling

def duplicate_feed_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed and cut with exact repeats: rows, distinct rows, repeats."""
    frames = []
    for feed in FEEDS:
        df = read_feed(spark, feed_dir, feed)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_cut = per_row.groupBy("extracted_at").agg(
            F.sum("_n").cast(T.LongType()).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_cut.filter(F.col("rows") > F.col("distinct_rows")).select(
            F.lit(feed).alias("table_name"), "extracted_at", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))
    return _union(frames)


def late_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines delivered in a later cut than their order's first delivery."""
    orders = read_feed(spark, feed_dir, "order_feed").filter(
        F.col("email").isNotNull() & F.col("created_at").isNotNull()).groupBy("email", "created_at").agg(
        F.min("extracted_at").alias("order_extracted_at"))
    lines = read_feed(spark, feed_dir, "order_line_feed").filter(
        F.col("email").isNotNull() & F.col("created_at").isNotNull())
    late = lines.join(orders, ["email", "created_at"]).filter(F.col("extracted_at") > F.col("order_extracted_at"))
    return late.select(
        "email", "created_at", "sku", F.col("extracted_at").alias("line_extracted_at"), "order_extracted_at",
        F.round(F.months_between(F.col("extracted_at"), F.col("order_extracted_at"))).cast(T.IntegerType())
        .alias("cuts_late"))


def order_restatements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders sent again with other values in later cuts."""
    key = ["email", "created_at"]
    rows = read_feed(spark, feed_dir, "order_feed").filter(F.col("email").isNotNull() & F.col("created_at").isNotNull())
    values = ["payment_method_name", "order_status_name", "promotion_code"]
    # Status order within one cut: NULL first, then alphabetical.
    status_rank = F.struct(F.col("order_status_name").isNotNull().alias("nn"), F.col("order_status_name").alias("s"))
    per_version = rows.groupBy(*key, *values).agg(F.min("extracted_at").alias("_first"),
                                                   F.max("extracted_at").alias("_last"))
    per_order = per_version.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_extracted_at"),
        F.max("_last").alias("last_extracted_at"),
    ).filter(F.col("versions") > 1)
    at_cut = rows.join(per_order.select(*key, "first_extracted_at", "last_extracted_at"), key)
    first = at_cut.filter(F.col("extracted_at") == F.col("first_extracted_at")).groupBy(*key).agg(
        F.min(status_rank).alias("_f"))
    last = at_cut.filter(F.col("extracted_at") == F.col("last_extracted_at")).groupBy(*key).agg(
        F.min(status_rank).alias("_l"))
    return per_order.join(first, key).join(last, key).select(
        *key, "first_extracted_at", "last_extracted_at", "versions",
        F.col("_f.s").alias("first_status"), F.col("_l.s").alias("last_status"))


def snapshot_winners(products: DataFrame) -> DataFrame:
    rows = products.filter(F.col("sku").isNotNull())
    return best_row_per_key(rows, ["extracted_at", "sku"], snapshot_winner_order(), count_col="rows_in_cut")


def product_snapshot_winners(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per catalogue cut and stock code: the winning row and the competitors."""
    w = snapshot_winners(read_feed(spark, feed_dir, "product_feed"))
    return w.select("extracted_at", "sku", "name", "price", "availability_status_name", "rows_in_cut")


def inferred_lookup_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category, brand and availability names first seen in the catalogue
    (winning rows) rather than in their own feed up to that cut."""
    w = snapshot_winners(read_feed(spark, feed_dir, "product_feed"))
    specs = [
        ("category", "category_name", "category_feed", "name"),
        ("brand", "brand_name", "brand_feed", "name"),
        ("availability_status", "availability_status_name", "availability_feed", "availability_status_name"),
    ]
    frames = []
    for lookup, col, feed, feed_col in specs:
        first = w.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(
            F.min("extracted_at").alias("first_extracted_at"))
        own = read_feed(spark, feed_dir, feed).filter(F.col(feed_col).isNotNull()).groupBy(
            F.col(feed_col).alias("name")).agg(F.min("extracted_at").alias("_own_first"))
        inferred = first.join(own, "name", "left").filter(
            F.col("_own_first").isNull() | (F.col("_own_first") > F.col("first_extracted_at")))
        frames.append(inferred.select(F.lit(lookup).alias("lookup"), "name", "first_extracted_at"))
    return _union(frames)


# References checked for the strict load: (feed, columns, table, target columns).
STRICT_REFERENCES = [
    ("order_feed", ["email"], "users", ["email"]),
    ("order_feed", ["payment_method_name"], "payment_methods", ["payment_method_name"]),
    ("order_feed", ["order_status_name"], "order_statuses", ["order_status_name"]),
    ("order_feed", ["promotion_code"], "promotions", ["code"]),
    ("order_line_feed", ["email", "created_at"], "orders", ["email", "created_at"]),
    ("order_line_feed", ["sku"], "products", ["sku"]),
    ("review_feed", ["email"], "users", ["email"]),
    ("review_feed", ["sku"], "products", ["sku"]),
]


def feed_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed, cut and column: rows, NULLs, distinct values, and those that no earlier cut had."""
    frames = []
    for feed in FEEDS:
        rows = read_feed(spark, feed_dir, feed)
        columns = [c for c in rows.columns if c != "extracted_at"]
        cells = rows.select("extracted_at", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
        # A row for each distinct value of a cut; frequent ones are counted before they are shuffled.
        values = cells.groupBy("extracted_at", "column_name", "value").agg(F.count("*").alias("n"))
        firsts = cells.groupBy("column_name", "value").agg(F.min("extracted_at").alias("extracted_at")).where("value is not null")
        new = firsts.groupBy("extracted_at", "column_name").agg(F.count("*").alias("new_values"))
        counted = values.groupBy("extracted_at", "column_name").agg(
            F.sum("n").alias("total_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )
        frames.append(counted.join(new, ["extracted_at", "column_name"], "left").select(
            F.lit(feed).alias("table_name"), "extracted_at", "column_name", "total_rows", "null_rows", "distinct_values",
            F.coalesce("new_values", F.lit(0)).alias("new_values")))
    return _union(frames)
