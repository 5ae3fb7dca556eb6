"""Analytical reports over the warehouse (and a few over the operational layer).

Tree questions (paths, roll-ups) use pointer jumping: each round every node
replaces its known ancestor by that ancestor's own, doubling the distance
covered, so a tree of depth D needs about log2(D) joins and never a
driver-side walk.  Top-k per group uses ``rank() <= k``, which Spark turns
into a per-partition group limit before the shuffle, so a very large group
sends at most k rows (plus ties) per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.exact import with_rounded_quotient
from cartwheel.plans.history import History
from cartwheel.plans.pipeline import refresh

SUM_MEASURE = T.DecimalType(28, 2)


# ------------------------------------------------------------ calendar reports

def _sales_by_calendar(layers: History) -> DataFrame:
    cal = layers.dw_table("dim_time").select(F.col("time_key").alias("order_date_key"), "year", "month", "week")
    return layers.dw_table("fact_sales").join(cal, "order_date_key")


def monthly_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, items, gross revenue and discount per calendar month."""
    rows = _sales_by_calendar(refresh(spark, feed_dir, tables=()))
    return rows.groupBy(F.col("year").alias("order_year"), F.col("month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_quantity").cast(T.LongType()).alias("total_quantity"),
        F.sum("total_revenue").cast(SUM_MEASURE).alias("total_revenue"),
        F.sum("total_discount").cast(SUM_MEASURE).alias("total_discount"),
    )


def weekly_revenue_iso(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and revenue per (calendar year, ISO week) as the BI view has them."""
    rows = _sales_by_calendar(refresh(spark, feed_dir, tables=()))
    return rows.groupBy(F.col("year").alias("order_year"), F.col("week").alias("order_week")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_revenue").cast(SUM_MEASURE).alias("total_revenue"),
    )


def revenue_by_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, revenue and revenue share per order status (as loaded)."""
    layers = refresh(spark, feed_dir, tables=())
    per_status = layers.dw_table("fact_sales").groupBy("order_status_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_revenue").cast(SUM_MEASURE).alias("total_revenue"))
    named = per_status.join(layers.dw_table("dim_order_status"), "order_status_key")
    # The grand total spans the aggregated rows only (one per status).
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return named.select(
        "order_status_name", "orders", "total_revenue",
        (F.col("total_revenue").cast(T.DoubleType()) / grand.cast(T.DoubleType())).alias("share"))


# ------------------------------------------------------------ category tree

def tree_paths(nodes: DataFrame, id_col: str, parent_col: str, name_col: str) -> DataFrame:
    """Root-to-node paths of an adjacency list by pointer jumping.

    Returns ``id_col, names (array root..node), ids (array root..node),
    in_cycle``; nodes on or under a cycle have no path.  Every round doubles the
    length of the paths and is written out, so neither plan nor rounds grow
    with the number of nodes, only the rounds with the logarithm of the depth.
    """
    state = nodes.select(
        F.col(id_col).alias("_id"),
        F.col(parent_col).alias("_anc"),
        F.array(F.col(name_col)).alias("_names"),
        F.array(F.col(id_col)).alias("_ids"),
        F.lit(False).alias("_cycle"),
    ).checkpoint()
    while not state.where("_anc is not null").isEmpty():
        up = state.select(
            F.col("_id").alias("_anc"), F.col("_anc").alias("_next"), F.col("_names").alias("_names_up"),
            F.col("_ids").alias("_ids_up"), F.col("_cycle").alias("_cycle_up"))
        longer = state.join(up, "_anc", "left").withColumn(
            "_ids", F.concat(F.coalesce("_ids_up", F.slice("_ids", 1, 0)), "_ids"))
        repeats = F.size(F.array_distinct("_ids")) < F.size("_ids")
        state = longer.withColumn("_cycle", F.col("_cycle") | F.coalesce("_cycle_up", F.lit(False)) | repeats).select(
            "_id",
            F.when(~F.col("_cycle"), F.col("_next")).alias("_anc"),
            F.concat(F.coalesce("_names_up", F.slice("_names", 1, 0)), "_names").alias("_names"),
            "_ids",
            "_cycle",
        ).checkpoint()
    return state.select(
        F.col("_id").alias(id_col),
        F.when(~F.col("_cycle"), F.col("_names")).alias("names"),
        F.when(~F.col("_cycle"), F.col("_ids")).alias("ids"),
        F.col("_cycle").alias("in_cycle"),
    )


def category_tree_paths_from(layers: History) -> DataFrame:
    cats = layers.op_table("categories")
    paths = tree_paths(cats, "category_id", "parent_category_id", "name")
    return cats.join(paths, "category_id").select(
        F.col("name").alias("category_name"),
        F.when(~F.col("in_cycle"), F.size("names")).cast(T.IntegerType()).alias("depth"),
        F.element_at("names", 1).alias("root_name"),
        F.array_join("names", " > ").alias("path"),
        "in_cycle",
    )


def category_tree_paths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each category's root, depth and full ' > ' path; loops are flagged."""
    return category_tree_paths_from(refresh(spark, feed_dir, tables=()))


def category_revenue_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Line revenue and items per category, direct and over its whole subtree."""
    layers = refresh(spark, feed_dir, tables=())
    cats = layers.dw_table("dim_category")
    lines = layers.dw_table("fact_order_details").join(
        layers.dw_table("dim_product").select("product_key", "category_key"), "product_key")
    direct = lines.filter(F.col("category_key").isNotNull()).groupBy("category_key").agg(
        F.sum("line_total").alias("_rev"), F.sum("quantity").alias("_qty"))
    paths = tree_paths(cats, "category_key", "parent_category_key", "category_name")
    # Each node contributes its direct sums to itself and every ancestor:
    # one row per (ancestor, node) along the node's own path.
    contrib = paths.filter(~F.col("in_cycle")).select(
        "category_key", F.explode("ids").alias("ancestor_key")).join(direct, "category_key")
    subtree = contrib.groupBy("ancestor_key").agg(
        F.sum("_rev").alias("_srev"), F.sum("_qty").alias("_sqty")).withColumnRenamed("ancestor_key", "category_key")
    zero = F.lit(0).cast(SUM_MEASURE)
    return (
        cats.select("category_key", "category_name")
        .join(paths.select("category_key", "in_cycle"), "category_key")
        .join(direct, "category_key", "left")
        .join(subtree, "category_key", "left")
        .select(
            "category_name",
            F.coalesce(F.col("_rev").cast(SUM_MEASURE), zero).alias("direct_revenue"),
            F.coalesce(F.col("_qty"), F.lit(0)).cast(T.LongType()).alias("direct_quantity"),
            F.when(F.col("in_cycle"), F.lit(None).cast(SUM_MEASURE))
            .otherwise(F.coalesce(F.col("_srev").cast(SUM_MEASURE), zero)).alias("subtree_revenue"),
            F.when(F.col("in_cycle"), F.lit(None).cast(T.LongType()))
            .otherwise(F.coalesce(F.col("_sqty"), F.lit(0)).cast(T.LongType())).alias("subtree_quantity"),
        )
    )


# ------------------------------------------------------------ products and brands

def brand_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Line revenue, items and distinct orders per brand."""
    layers = refresh(spark, feed_dir, tables=())
    lines = layers.dw_table("fact_order_details").join(
        layers.dw_table("dim_product").select("product_key", "brand_key"), "product_key")
    named = lines.join(layers.dw_table("dim_brand").select("brand_key", "brand_name"), "brand_key", "left")
    return named.groupBy("brand_name").agg(
        F.sum("line_total").cast(SUM_MEASURE).alias("revenue"),
        F.sum("quantity").cast(T.LongType()).alias("quantity"),
        F.count_distinct("sales_key").alias("orders"),
    )


def top_products_by_revenue(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` products by line revenue within each root category, ties kept."""
    layers = refresh(spark, feed_dir, tables=())
    dim = layers.dw_table("dim_product")
    revenue = layers.dw_table("fact_order_details").drop("sku").join(
        dim.select("product_key", "sku"), "product_key").groupBy(
        "sku").agg(F.sum("line_total").cast(SUM_MEASURE).alias("revenue"))
    roots = category_tree_paths_from(layers).select(F.col("category_name"), "root_name")
    active = dim.filter(F.col("is_active")).select("sku", "category_key").join(
        layers.dw_table("dim_category").select("category_key", "category_name"), "category_key", "left").join(
        roots, "category_name", "left").select("sku", "root_name")
    ranked = revenue.join(active, "sku", "left").withColumn(
        "rank", F.rank().over(Window.partitionBy("root_name").orderBy(F.col("revenue").desc())))
    return ranked.filter(F.col("rank") <= k).select(
        "root_name", "sku", "revenue", F.col("rank").cast(T.IntegerType()).alias("rank"))


def products_never_sold(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current products no loaded order line refers to, with first sighting."""
    layers = refresh(spark, feed_dir, tables=())
    products = layers.op_table("products")
    unsold = products.join(layers.op_table("order_details").select("product_id"), "product_id", "left_anti")
    first_seen = layers.feeds["product_feed"].filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.min("extracted_at").alias("first_seen_at"))
    status = layers.op_table("availability_statuses")
    return unsold.join(status, "availability_status_id", "left").join(first_seen, "sku", "left").select(
        "sku", "name", "availability_status_name", "first_seen_at")


def product_rating_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per reviewed product: count, exact mean rating to cents, histogram and
    reviews with a non-blank comment (Unicode white space counts as blank)."""
    reviews = refresh(spark, feed_dir, tables=()).op_table("reviews")
    agg = reviews.groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("rating").alias("_sum"),
        *[F.sum(F.when(F.col("rating") == r, 1).otherwise(0)).cast(T.LongType()).alias(f"r{r}") for r in range(1, 6)],
        F.sum(F.when(F.col("comment").rlike(r"(?U)\S"), 1).otherwise(0)).cast(T.LongType()).alias("with_comment"),
    )
    out = with_rounded_quotient(agg, F.col("_sum"), F.col("reviews"), "avg_rating")
    return out.select("sku", "reviews", F.col("avg_rating").cast(T.DecimalType(5, 2)).alias("avg_rating"),
                      "r1", "r2", "r3", "r4", "r5", "with_comment")


def product_property_wide(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per product with its attributes gathered into a map."""
    layers = refresh(spark, feed_dir, tables=())
    props = layers.op_table("product_properties").groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("property_name", "property_value"))).alias("_props"))
    empty = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    return layers.op_table("products").join(props, "product_id", "left").select(
        "sku", F.col("name").alias("product_name"),
        F.coalesce(F.col("_props"), empty).alias("properties"),
        F.size(F.coalesce(F.col("_props"), empty)).cast(T.IntegerType()).alias("property_count"))


# ------------------------------------------------------------ customers

def customer_order_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer email: first and last order, orders, revenue, mean order value."""
    layers = refresh(spark, feed_dir, tables=())
    sales = layers.dw_table("fact_sales").join(
        layers.dw_table("dim_customer").select("customer_key", F.col("email").alias("_email")), "customer_key")
    agg = sales.groupBy(F.col("_email").alias("email")).agg(
        F.min("order_date_key").alias("first_order_date"),
        F.max("order_date_key").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_revenue").cast(SUM_MEASURE).alias("total_revenue"),
    )
    out = with_rounded_quotient(agg, F.col("total_revenue"), F.col("orders"), "avg_order_value")
    return out.withColumn("avg_order_value", F.col("avg_order_value").cast(SUM_MEASURE))


def revenue_by_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers, orders and revenue per (country, year), by the address of
    the customer version each sale points to."""
    layers = refresh(spark, feed_dir, tables=())
    cust = layers.dw_table("dim_customer").select("customer_key", F.col("email").alias("_email"), "address_key")
    addr = layers.dw_table("dim_address").select("address_key", "country")
    cal = layers.dw_table("dim_time").select(F.col("time_key").alias("order_date_key"), "year")
    rows = (
        layers.dw_table("fact_sales").join(cust, "customer_key", "left").join(addr, "address_key", "left")
        .join(cal, "order_date_key")
    )
    return rows.groupBy("country", F.col("year").alias("order_year")).agg(
        F.count_distinct("_email").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_revenue").cast(SUM_MEASURE).alias("total_revenue"),
    )


def promotion_usage_outside_window(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded orders whose promotion was not started, already over, or off."""
    layers = refresh(spark, feed_dir, tables=())
    orders = layers.op_table("orders").filter(F.col("promotion_id").isNotNull())
    promos = layers.op_table("promotions").select("promotion_id", "start_date", "end_date", "is_active")
    day = F.to_date("created_at")
    reason = (
        F.when(day < F.col("start_date"), "before_start")
        .when(day > F.col("end_date"), "after_end")
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), "inactive")
    )
    return orders.join(promos, "promotion_id").select(
        "email", "created_at", "promotion_code", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ------------------------------------------------------------ versioned dimensions

def scd2_violations(dim: DataFrame, name: str, key: str) -> DataFrame:
    """Rule breaks of a type 2 dimension: active-version count per key,
    open/closed flags, reversed intervals and gaps or overlaps."""
    per_key = dim.groupBy(key).agg(F.sum(F.col("is_active").cast("int")).alias("_active"))
    key_rules = per_key.select(
        key, F.when(F.col("_active") == 0, "no_active").when(F.col("_active") > 1, "many_active").alias("rule")
    ).filter(F.col("rule").isNotNull()).select(
        F.col(key).alias("business_key"), F.lit(None).cast(T.TimestampNTZType()).alias("record_start_date"), "rule")
    flag = dim.filter(
        (F.col("is_active") & F.col("record_end_date").isNotNull())
        | (~F.col("is_active") & F.col("record_end_date").isNull())
    ).select(F.col(key).alias("business_key"), "record_start_date", F.lit("open_closed").alias("rule"))
    reversed_ = dim.filter(F.col("record_end_date") < F.col("record_start_date")).select(
        F.col(key).alias("business_key"), "record_start_date", F.lit("end_before_start").alias("rule"))
    prev_end = F.lag("record_end_date").over(Window.partitionBy(key).orderBy("record_start_date"))
    has_prev = F.lag("record_start_date").over(Window.partitionBy(key).orderBy("record_start_date")).isNotNull()
    gaps = dim.select(key, "record_start_date", prev_end.alias("_prev_end"), has_prev.alias("_has_prev")).filter(
        F.col("_has_prev") & ~F.col("record_start_date").eqNullSafe(F.col("_prev_end"))).select(
        F.col(key).alias("business_key"), "record_start_date", F.lit("gap_or_overlap").alias("rule"))
    return key_rules.unionByName(flag).unionByName(reversed_).unionByName(gaps).select(
        F.lit(name).alias("dimension"), F.col("business_key").cast(T.StringType()), "record_start_date", "rule")


def scd2_integrity_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Violations of one-active-version and contiguous history in the
    customer (by email) and product (by sku) dimensions; empty when sound."""
    layers = refresh(spark, feed_dir, tables=())
    return scd2_violations(layers.dw_table("dim_customer"), "dim_customer", "email").unionByName(
        scd2_violations(layers.dw_table("dim_product"), "dim_product", "sku"))


DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def customer_version_as_of(spark: SparkSession, feed_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The customer version in force at ``at`` for every email."""
    dim = refresh(spark, feed_dir, tables=()).dw_table("dim_customer")
    at_col = F.lit(at).cast(T.TimestampNTZType())
    return dim.filter(
        (F.col("record_start_date") <= at_col)
        & (F.col("record_end_date").isNull() | (F.col("record_end_date") > at_col))
    ).select("email", "customer_key", "customer_full_name", "phone_number", "address_key", "record_start_date")


def product_price_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every product version with its price and the change from the previous one."""
    dim = refresh(spark, feed_dir, tables=()).dw_table("dim_product")
    prev = F.lag("current_price").over(Window.partitionBy("sku").orderBy("record_start_date"))
    return dim.select(
        "sku", F.col("record_start_date").alias("valid_from"), F.col("record_end_date").alias("valid_to"),
        "current_price", prev.alias("previous_price"),
    ).withColumn("price_change", (F.col("current_price") - F.col("previous_price")).cast(T.DecimalType(11, 2)))
