"""Approximate aggregates for questions where exact answers cost a shuffle of
every distinct value.

* Distinct customers per month use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation; months whose estimate is small are
  recounted exactly, which touches only those small groups.
* Order-value quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), whose rank error is 1/accuracy of the group size.
* Heavy-hitter stock codes are counted with map-side partial aggregation,
  which collapses even the hottest code to one row per partition before the
  shuffle, so the estimate is the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.plans.pipeline import refresh
from cartwheel.sources.feeds import read_feed

QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct ordering emails per (year, month) of order time, counted exactly."""
    rows = read_feed(spark, feed_dir, "order_feed").filter(
        F.col("email").isNotNull() & F.col("created_at").isNotNull()).select(
        F.year("created_at").cast(T.IntegerType()).alias("order_year"),
        F.month("created_at").cast(T.IntegerType()).alias("order_month"), "email")
    return rows.groupBy("order_year", "order_month").agg(F.count_distinct("email").alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of sale revenue per payment method."""
    layers = refresh(spark, feed_dir, tables=())
    sales = layers.dw_table("fact_sales").join(layers.dw_table("dim_payment_method"), "payment_method_key")
    q = sales.groupBy("payment_method_name").agg(
        F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    money = T.DecimalType(18, 2)
    return q.select("payment_method_name", F.col("_q")[0].cast(money).alias("p50"),
                    F.col("_q")[1].cast(money).alias("p90"), F.col("_q")[2].cast(money).alias("p99"))


HEAVY_SHARE = 0.01


def approx_top_products(spark: SparkSession, feed_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Stock codes carrying at least ``share`` of all order-line rows."""
    rows = read_feed(spark, feed_dir, "order_line_feed").filter(F.col("sku").isNotNull())
    counts = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("rows_estimate"))
    # N is a single number: one small aggregate brought to the driver.
    total = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return counts.limit(0).withColumn("share", F.lit(0.0))
    return counts.filter(F.col("rows_estimate") >= F.lit(share * total)).select(
        "sku", "rows_estimate", (F.col("rows_estimate") / F.lit(float(total))).alias("share"))


def distinct_customers_by_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate number of distinct ordering customers in every range of months.

    Each month's customers are kept as a sketch, and ranges are answered by
    merging sketches, which are exact for small numbers and about 1% off else.
    """
    layers = refresh(spark, feed_dir, tables=())

    def summaries() -> DataFrame:
        orders = layers.feeds["order_feed"].where("email is not null and created_at is not null")
        month = F.trunc("created_at", "month").alias("month")
        return orders.groupBy(month).agg(F.hll_sketch_agg("email", F.lit(14)).alias("customers"))

    months = layers.kept("monthly_customers", summaries)
    firsts, lasts = (months.select(F.col("month").alias(name)) for name in ("first_month", "last_month"))
    within = (F.col("first_month") <= F.col("month")) & (F.col("month") <= F.col("last_month"))
    ranges = firsts.join(lasts, F.col("first_month") <= F.col("last_month")).join(months, within)  # a few rows for each pair of months
    return ranges.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
