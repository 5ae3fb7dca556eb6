"""How the catalogue, its prices and the customers' habits change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.plans.history import CUT, as_of, versions
from cartwheel.plans.pipeline import refresh
from cartwheel.plans.quality import snapshot_winners
from cartwheel.sources.feeds import read_feed

COMPARED = ["name", "category_name", "brand_name", "description", "price", "availability_status_name"]
VALUE = "decimal(28,2)"


def catalogue_changes(products: DataFrame) -> DataFrame:
    """Differences between each catalogue snapshot and the one before it.

    The first snapshot has no row; from its stock codes, the log leads to those
    of the last one.  A snapshot without any stock code withdraws them all.
    """
    in_order = Window.orderBy(CUT)  # one row per snapshot
    snapshots = products.select(CUT).distinct().select(
        CUT, F.row_number().over(in_order).alias("number"), F.lead(CUT).over(in_order).alias("next_cut")
    )
    rows = snapshot_winners(products).select(CUT, "sku", F.struct(*COMPARED).alias("new")).join(snapshots, CUT)
    of_code = Window.partitionBy("sku").orderBy("number")
    rows = rows.withColumns(
        {
            "before": F.lag("number").over(of_code),
            "after": F.lead("number").over(of_code),
            "old": F.lag("new").over(of_code),
        }
    )
    follows = F.coalesce(F.col("before") == F.col("number") - 1, F.lit(False))
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in COMPARED])
    present = rows.where("number > 1").select(
        CUT,
        "sku",
        F.when(F.col("before").isNull(), "added").when(~follows, "returned").when(differing != "", "changed").alias("change"),
        F.when(follows, differing).alias("changed_columns"),
        F.when(follows, F.col("old")).alias("old"),
        "new",
    )
    gone = rows.where("next_cut is not null and (after is null or after > number + 1)").select(
        F.col("next_cut").alias(CUT),
        "sku",
        F.lit("withdrawn").alias("change"),
        F.lit(None).cast("string").alias("changed_columns"),
        F.col("new").alias("old"),
        F.when(F.lit(False), F.col("new")).alias("new"),
    )
    return present.where("change is not null").unionByName(gone).select(
        CUT,
        "sku",
        "change",
        "changed_columns",
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
        F.col("old.availability_status_name").alias("old_status"),
        F.col("new.availability_status_name").alias("new_status"),
    )


def catalogue_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products added, withdrawn, returned or changed per catalogue snapshot."""
    return catalogue_changes(read_feed(spark, feed_dir, "product_feed"))


def customer_retention_by_cohort(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in each month
    after it, up to the last month with an order."""
    month = F.trunc("created_at", "month").alias("month")
    monthly = refresh(spark, feed_dir, tables=()).op_table("orders").groupBy("email", month).agg(F.count("*").alias("orders"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("email")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = monthly.groupBy("cohort_month", since).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"), F.max("month").alias("month")
    )
    # From here on there is a row per pair of months.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    cohorts = active.groupBy("cohort_month").agg(size.alias("cohort_customers"), F.max("month").alias("month"))
    last = F.max("month").over(Window.partitionBy())
    every = cohorts.withColumn("last", last).select(
        "cohort_month",
        "cohort_customers",
        F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"),
    )
    return every.join(active.drop("month"), ["cohort_month", "months_since"], "left").na.fill(0).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        "orders",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def pairs_in_baskets(lines: DataFrame) -> DataFrame:
    """Support, confidence and lift of every two stock codes that share an order.

    Codes are paired within their orders, so the work grows with the squares of
    single orders' sizes, not with how often a product is sold.  Pairs are
    shuffled once, after each task has counted its own.
    """
    baskets = lines.select("order_id", "sku").repartition("order_id").groupBy("order_id").agg(F.collect_set("sku").alias("skus"))
    total = F.lit(lines.select("order_id").distinct().count()).cast("double")
    codes = baskets.select(F.explode("skus").alias("sku_a"), "skus")
    sold = codes.groupBy("sku_a").agg(F.count("*").alias("orders"))
    others = F.explode(F.filter("skus", lambda sku: sku > F.col("sku_a"))).alias("sku_b")
    pairs = codes.select("sku_a", others).groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        counts = sold.withColumnsRenamed({"sku_a": f"sku_{side}", "orders": f"orders_{side}"})
        pairs = pairs.join(F.broadcast(counts), f"sku_{side}")  # a row per stock code
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return pairs.select(
        "sku_a",
        "sku_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (together / total).alias("support"),
        (together / a).alias("confidence_a_b"),
        (together / b).alias("confidence_b_a"),
        (together * total / (a * b)).alias("lift"),
    )


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    return pairs_in_baskets(refresh(spark, feed_dir, tables=()).op_table("order_details"))


def order_value_at_order_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order at the catalogue prices of its time and at the latest ones.

    A line older than its product's first price takes that one and is counted in
    ``lines_before_catalogue``; lines of products that never had a price are
    left out.
    """
    layers = refresh(spark, feed_dir, tables=())

    def changes() -> DataFrame:
        """A narrow table: joined as such, a stock code that most orders have isn't left to a single task."""
        priced = layers.stored("winners").where("price > 0").select("sku", CUT, "price")
        return versions(priced, "sku", ["price"]).groupBy("sku").agg(F.collect_list(F.struct(CUT, "price")).alias("prices"))

    prices = layers.kept("catalogue_prices", changes)
    then = as_of("prices", "created_at")["price"]
    lines = layers.op_table("order_details").join(prices, "sku").select(
        "email",
        "created_at",
        then.isNull().cast("long").alias("early"),
        (F.col("quantity") * F.coalesce(then, F.array_min("prices")["price"])).alias("then"),
        (F.col("quantity") * F.array_max("prices")["price"]).alias("latest"),
    )
    orders = lines.groupBy("email", "created_at").agg(
        F.sum("then").cast(VALUE).alias("value_at_order_time"),
        F.sum("latest").cast(VALUE).alias("value_at_latest_price"),
        F.sum("early").alias("lines_before_catalogue"),
    )
    change = (F.col("value_at_latest_price") - F.col("value_at_order_time")).cast(VALUE)
    return orders.select(
        "email",
        "created_at",
        "value_at_order_time",
        "value_at_latest_price",
        change.alias("value_change"),
        "lines_before_catalogue",
    )


def promotion_new_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers that each promotion won with their first order, and what they spent then and later."""
    layers = refresh(spark, feed_dir, tables=())
    orders = layers.op_table("orders").join(layers.op_table("order_totals"), "order_id")
    # One row for each customer: the first order's promotion, and sums over all orders.
    customers = orders.groupBy("email").agg(
        F.min_by(F.struct("promotion_code", "total_amount"), "created_at").alias("first"),
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
    )
    money = F.lit(0).cast("decimal(28,2)")
    won = customers.groupBy(F.col("first.promotion_code").alias("promotion_code")).agg(
        F.count("*").alias("new_customers"), F.count_if(F.col("orders") > 1).alias("returning_customers"),
        F.sum("first.total_amount").cast("decimal(28,2)").alias("first_revenue"), F.sum(F.col("orders") - 1).alias("later_orders"),
        F.sum(F.col("revenue") - F.col("first.total_amount")).cast("decimal(28,2)").alias("later_revenue"),
    )
    used = orders.select(F.col("promotion_code").alias("used")).distinct()
    found = used.join(won, F.col("used").eqNullSafe(F.col("promotion_code")), "left")
    counts = ["new_customers", "returning_customers", "first_revenue", "later_orders", "later_revenue"]
    return found.select(F.col("used").alias("promotion_code"), *[F.coalesce(c, money if c.endswith("revenue") else F.lit(0)).alias(c) for c in counts])
