"""The shop's business reports, each asked of both layers.

The operational (``*_oltp``) form reads the normalised tables; the warehouse
(``*_olap``) form reads the facts and dimensions.  ``reconcile_layers`` lines
the pairs up and lists every disagreement, and ``combined_performance`` is the
order-grain view published for BI tools.

All joins are equi-joins; dimensions and lookups are small and are broadcast
by Spark's size-based rule, facts are scanned once and aggregated with
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import decimal_text, full_name_lenient, percent_of
from cartwheel.functions.exact import with_rounded_quotient
from cartwheel.plans.history import History
from cartwheel.plans.pipeline import refresh

REVENUE_OLTP = T.DecimalType(20, 2)
DISCOUNT_EXACT = T.DecimalType(38, 6)
SUM_MEASURE = T.DecimalType(28, 2)
MEASURE = T.DecimalType(18, 2)


def status_label(flag: str = "is_active"):
    """'Active' when the flag is true, else 'Inactive' (NULL included)."""
    return F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit("Active")).otherwise(F.lit("Inactive"))


# ------------------------------------------------------------ promotion effectiveness

def promotion_effectiveness_oltp_from(layers: History) -> DataFrame:
    orders = layers.stored("order_totals").filter(F.col("promotion_id").isNotNull())
    promos = layers.op_table("promotions").select("promotion_id", "code", "discount_percent", "is_active")
    rows = orders.join(promos, "promotion_id")
    return rows.groupBy(F.col("code").alias("promotion_code"), "is_active").agg(
        F.count_distinct("user_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(REVENUE_OLTP).alias("total_revenue"),
        F.sum(percent_of(F.col("total_amount"), F.col("discount_percent"))).cast(DISCOUNT_EXACT)
        .alias("total_discount"),
    ).select("promotion_code", "total_customers", "total_orders", "total_revenue", "total_discount",
             status_label().alias("promotion_status"))


def promotion_effectiveness_oltp(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per promotion used by operational orders: distinct customers, orders,
    revenue, exact unrounded discount and active status."""
    return promotion_effectiveness_oltp_from(refresh(spark, feed_dir, tables=()))


def promotion_effectiveness_olap_from(layers: History) -> DataFrame:
    fact = layers.dw_table("fact_promotion_effectiveness").drop("promotion_name")
    dim = layers.dw_table("dim_promotion").select("promotion_key", "promotion_name", "is_active")
    return fact.join(dim, "promotion_key").select(
        F.col("promotion_name").alias("promotion_code"), "total_customers", "total_orders",
        F.col("total_revenue").cast(MEASURE).alias("total_revenue"),
        F.col("total_discount").cast(MEASURE).alias("total_discount"),
        status_label().alias("promotion_status"))


def promotion_effectiveness_olap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The promotion report read from the promotion summary fact."""
    return promotion_effectiveness_olap_from(refresh(spark, feed_dir, tables=()))


# ------------------------------------------------------------ revenue by payment

def revenue_by_payment_oltp_from(layers: History) -> DataFrame:
    return (
        layers.stored("order_totals")
        .groupBy("payment_method_name")
        .agg(F.sum("total_amount").cast(REVENUE_OLTP).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


def revenue_by_payment_oltp(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order revenue per payment method from the operational orders, largest first."""
    return revenue_by_payment_oltp_from(refresh(spark, feed_dir, tables=()))


def revenue_by_payment_olap_from(layers: History) -> DataFrame:
    return (
        layers.dw_table("fact_sales")
        .join(layers.dw_table("dim_payment_method"), "payment_method_key")
        .groupBy("payment_method_name")
        .agg(F.sum("total_revenue").cast(SUM_MEASURE).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


def revenue_by_payment_olap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per payment method from the sales fact, largest first."""
    return revenue_by_payment_olap_from(refresh(spark, feed_dir, tables=()))


# ------------------------------------------------------------ customer revenue

def customer_revenue_oltp_from(layers: History) -> DataFrame:
    users = layers.op_table("users").select("user_id", "email", "first_name", "last_name")
    per_user = layers.stored("order_totals").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(REVENUE_OLTP).alias("total_revenue"))
    return per_user.join(users, "user_id").select(
        F.col("email").alias("user_email"),
        full_name_lenient("first_name", "last_name").alias("customer_name"),
        "total_orders", "total_revenue")


def customer_revenue_oltp(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and revenue per buying customer from the operational tables."""
    return customer_revenue_oltp_from(refresh(spark, feed_dir, tables=()))


def customer_revenue_olap_from(layers: History) -> DataFrame:
    per_version = layers.dw_table("fact_sales").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_revenue").alias("_r"))
    cust = layers.dw_table("dim_customer").select("customer_key", "email", "customer_full_name")
    return per_version.join(cust, "customer_key").groupBy(
        F.col("email").alias("user_email"), F.col("customer_full_name").alias("customer_name")
    ).agg(F.sum("_n").cast(T.LongType()).alias("total_orders"),
          F.sum("_r").cast(SUM_MEASURE).alias("total_revenue"))


def customer_revenue_olap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and revenue per (email, full-name version) from the sales fact."""
    return customer_revenue_olap_from(refresh(spark, feed_dir, tables=()))


# ------------------------------------------------------------ average discount

def avg_discount_oltp_from(layers: History) -> DataFrame:
    orders = layers.stored("order_totals").filter(F.col("promotion_id").isNotNull())
    promos = layers.op_table("promotions").select("promotion_id", "code", "discount_percent")
    per_promo = orders.join(promos, "promotion_id").groupBy(F.col("code").alias("promotion_code")).agg(
        F.sum(percent_of(F.col("total_amount"), F.col("discount_percent"))).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    out = with_rounded_quotient(per_promo, F.col("_sum"), F.col("_n"), "avg_discount")
    return out.select("promotion_code", "avg_discount").orderBy(F.col("avg_discount").desc_nulls_first())


def avg_discount_oltp(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean discount per order for each promotion (operational), exact then
    rounded to cents, largest first."""
    return avg_discount_oltp_from(refresh(spark, feed_dir, tables=()))


def avg_discount_olap_from(layers: History) -> DataFrame:
    fact = layers.dw_table("fact_promotion_effectiveness").drop("promotion_name")
    dim = layers.dw_table("dim_promotion").select("promotion_key", "promotion_name")
    rows = fact.join(dim, "promotion_key")
    # Mean of the per-row quotients d_i / o_i: with one row per name (the
    # usual case) it is rounded exactly from d / o.
    per_name = rows.groupBy("promotion_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("total_discount").alias("_d"),
        F.first("total_orders").alias("_o"),
        F.avg(F.when(F.col("total_orders") != 0, F.col("total_discount") / F.col("total_orders"))).alias("_avg"),
    )
    exact = with_rounded_quotient(per_name, F.col("_d"), F.col("_o"), "_exact")
    out = exact.select(
        F.col("promotion_name").alias("promotion_code"),
        F.when(F.col("_rows") == 1, F.col("_exact"))
        .otherwise(F.round(F.col("_avg"), 2).cast(T.DecimalType(38, 2))).alias("avg_discount"))
    return out.orderBy(F.col("avg_discount").desc_nulls_first())


def avg_discount_olap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean discount per order for each promotion from the summary fact."""
    return avg_discount_olap_from(refresh(spark, feed_dir, tables=()))


# ------------------------------------------------------------ BI view

BI_COLUMNS = [
    "sales_key", "order_id", "email", "created_at", "order_date", "order_year", "order_quarter",
    "order_month", "order_week", "total_quantity_sold", "total_revenue", "total_discount",
    "payment_method_name", "order_status_name", "total_items_sold_per_order", "revenue_per_order",
    "promotion_name", "discount_percent", "promotion_start_date", "promotion_end_date", "promotion_status",
    "promotion_total_customers", "promotion_total_orders", "promotion_total_revenue",
    "promotion_total_discount", "promotion_total_quantity",
]


def combined_performance_from(layers: History, compat: bool = False) -> DataFrame:
    """One row per sale: calendar, measures, payment and status, the sale's
    line rollup (aggregated before the join) and its promotion with the
    promotion's totals.  With ``compat`` the promotion is looked up by the
    order id, as the earlier BI view did."""
    sales = layers.dw_table("fact_sales")
    cal = layers.dw_table("dim_time").select(
        F.col("time_key").alias("order_date_key"), F.col("year").alias("order_year"),
        F.col("quarter").alias("order_quarter"), F.col("month").alias("_month"), F.col("week").alias("order_week"))
    lines = layers.dw_table("fact_order_details").groupBy("sales_key").agg(
        F.sum("quantity").cast(T.LongType()).alias("total_items_sold_per_order"),
        F.sum("line_total").cast(SUM_MEASURE).alias("revenue_per_order"))
    promo = layers.dw_table("dim_promotion").select(
        F.col("promotion_key").alias("_pkey"), F.col("promotion_id").alias("_pid"), "promotion_name",
        "discount_percent", F.col("start_date").alias("promotion_start_date"),
        F.col("end_date").alias("promotion_end_date"), "is_active")
    totals = layers.dw_table("fact_promotion_effectiveness").select(
        F.col("promotion_key").alias("_pkey"),
        F.col("total_customers").alias("promotion_total_customers"),
        F.col("total_orders").alias("promotion_total_orders"),
        F.col("total_revenue").alias("promotion_total_revenue"),
        F.col("total_discount").alias("promotion_total_discount"),
        F.col("total_quantity").alias("promotion_total_quantity"))
    promo = promo.join(totals, "_pkey", "left")
    joined = (
        sales.join(cal, "order_date_key")
        .join(layers.dw_table("dim_payment_method"), "payment_method_key")
        .join(layers.dw_table("dim_order_status"), "order_status_key")
        .join(lines, "sales_key", "left")
    )
    if compat:
        joined = joined.join(promo, joined["order_id"] == promo["_pid"], "left")
    else:
        joined = joined.join(promo, joined["promotion_key"] == promo["_pkey"], "left")
    out = joined.select(
        "sales_key", "order_id", "email", "created_at", F.col("order_date_key").alias("order_date"),
        "order_year", "order_quarter", F.col("_month").alias("order_month"), "order_week",
        F.col("total_quantity").alias("total_quantity_sold"), "total_revenue", "total_discount",
        "payment_method_name", "order_status_name", "total_items_sold_per_order", "revenue_per_order",
        "promotion_name", "discount_percent", "promotion_start_date", "promotion_end_date",
        status_label().alias("promotion_status"),
        "promotion_total_customers", "promotion_total_orders", "promotion_total_revenue",
        "promotion_total_discount", "promotion_total_quantity",
    )
    return out


def combined_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Wide order-grain BI view, published as the temp view ``combined_performance``."""
    df = combined_performance_from(refresh(spark, feed_dir, tables=()))
    df.createOrReplaceTempView("combined_performance")
    return df


def combined_performance_compat(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The BI view joined the earlier way (order id to promotion id),
    published as ``combined_performance_compat``."""
    df = combined_performance_from(refresh(spark, feed_dir, tables=()), compat=True)
    df.createOrReplaceTempView("combined_performance_compat")
    return df


# ------------------------------------------------------------ reconciliation

def _long(df: DataFrame, report: str, key: str, measures: list[str], side: str) -> DataFrame:
    values = df.select(F.col(key).cast(T.StringType()).alias("report_key"),
                       *[F.col(m).cast(T.DecimalType(38, 6)).alias(m) for m in measures])
    return values.unpivot("report_key", measures, "measure", side).withColumn("report", F.lit(report))


def reconcile_layers_from(layers: History) -> DataFrame:
    """Every (report, key, measure) on which an operational report and its
    warehouse twin disagree, NULL-safely; a key missing on one side shows
    NULL there."""
    cust_olap = customer_revenue_olap_from(layers).groupBy("user_email").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").alias("total_revenue"))
    pairs = [
        ("promotion_effectiveness", "promotion_code",
         ["total_customers", "total_orders", "total_revenue", "total_discount"],
         promotion_effectiveness_oltp_from(layers), promotion_effectiveness_olap_from(layers)),
        ("revenue_by_payment", "payment_method_name", ["total_revenue"],
         revenue_by_payment_oltp_from(layers), revenue_by_payment_olap_from(layers)),
        ("customer_revenue", "user_email", ["total_orders", "total_revenue"],
         customer_revenue_oltp_from(layers), cust_olap),
        ("avg_discount", "promotion_code", ["avg_discount"],
         avg_discount_oltp_from(layers), avg_discount_olap_from(layers)),
    ]
    out = None
    for report, key, measures, oltp, olap in pairs:
        a = _long(oltp, report, key, measures, "oltp")
        b = _long(olap, report, key, measures, "olap")
        j = a.join(b, ["report", "report_key", "measure"], "full_outer").filter(
            ~F.col("oltp").eqNullSafe(F.col("olap")))
        j = j.select("report", "report_key", "measure",
                     decimal_text(F.col("oltp")).alias("oltp_value"),
                     decimal_text(F.col("olap")).alias("olap_value"))
        out = j if out is None else out.unionByName(j)
    return out


def reconcile_layers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Disagreements between each operational report and its warehouse twin."""
    return reconcile_layers_from(refresh(spark, feed_dir, tables=()))
