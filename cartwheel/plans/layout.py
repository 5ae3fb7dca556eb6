"""Names, columns and shared calculations of both layers' tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import percent_of, round_money

MEASURE = T.DecimalType(18, 2)
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
ADDRESS_COLS = ["address_line", "city", "state", "country", "postal_code"]
ADDRESS_REQUIRED = ["address_line", "city", "country", "postal_code"]
USER_VALUES = ["first_name", "last_name", "phone_number", *ADDRESS_COLS]
DEFAULT_PAYMENT_METHOD = "Credit Card"
DEFAULT_ORDER_STATUS = "Pending"
IN_STOCK = "In Stock"

OP_TABLES = [
    "availability_statuses",
    "payment_methods",
    "order_statuses",
    "addresses",
    "users",
    "categories",
    "brands",
    "products",
    "product_properties",
    "promotions",
    "orders",
    "order_details",
    "reviews",
]
OP_COLUMNS = {
    "availability_statuses": "availability_status_id availability_status_name".split(),
    "payment_methods": "payment_method_id payment_method_name".split(),
    "order_statuses": "order_status_id order_status_name".split(),
    "addresses": "address_id address_line city state country postal_code".split(),
    "users": "user_id email first_name last_name phone_number address_id".split(),
    "categories": "category_id name parent_category_id".split(),
    "brands": "brand_id name description".split(),
    "products": "product_id sku name category_id brand_id description price availability_status_id".split(),
    "product_properties": "property_id product_id sku property_name property_value".split(),
    "promotions": "promotion_id code discount_percent start_date end_date is_active".split(),
    "orders": "order_id user_id email created_at payment_method_id payment_method_name order_status_id order_status_name promotion_id promotion_code loaded_at".split(),
    "order_details": "order_detail_id order_id product_id email created_at sku quantity loaded_at".split(),
    "reviews": "review_id user_id product_id email sku rating comment loaded_at".split(),
    "order_totals": "order_id total_amount".split(),
}
DW_TABLES = [
    "dim_time",
    "dim_address",
    "dim_customer",
    "dim_category",
    "dim_brand",
    "dim_availability_status",
    "dim_product",
    "dim_promotion",
    "dim_payment_method",
    "dim_order_status",
    "fact_sales",
    "fact_order_details",
    "fact_promotion_effectiveness",
]
DW_COLUMNS = {
    "dim_time": "time_key year quarter month day week".split(),
    "dim_address": "address_key address_id address_line city state country postal_code".split(),
    "dim_customer": "customer_key email customer_full_name phone_number address_key record_start_date record_end_date is_active".split(),
    "dim_category": "category_key category_id category_name parent_category_key".split(),
    "dim_brand": "brand_key brand_id brand_name brand_description".split(),
    "dim_availability_status": "availability_status_key availability_status_name".split(),
    "dim_product": "product_key product_id sku product_name category_key brand_key current_price availability_status_key record_start_date record_end_date is_active".split(),
    "dim_promotion": "promotion_key promotion_id promotion_name discount_percent start_date end_date is_active".split(),
    "dim_payment_method": "payment_method_key payment_method_name".split(),
    "dim_order_status": "order_status_key order_status_name".split(),
    "fact_sales": "sales_key order_id email created_at order_date_key customer_key payment_method_key order_status_key promotion_key total_quantity total_revenue total_discount total_discount_compat line_count order_month".split(),
    "fact_order_details": "order_detail_key sales_key product_key product_id email created_at sku quantity unit_price line_total order_month".split(),
    "fact_promotion_effectiveness": "promotion_key promotion_name start_date_key end_date_key total_customers total_orders total_revenue total_discount total_quantity".split(),
}


def snapshot_winner_order() -> list[Column]:
    """Best row per stock code: 'In Stock' first, then the highest price with a
    NULL price first, then the remaining columns ascending, NULL first."""
    return [
        F.coalesce(F.col("availability_status_name") == F.lit(IN_STOCK), F.lit(False)).desc(),
        F.col("price").desc_nulls_first(),
        F.col("name").asc_nulls_first(),
        F.col("category_name").asc_nulls_first(),
        F.col("brand_name").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
        F.col("availability_status_name").asc_nulls_first(),
    ]


def order_totals(orders: DataFrame, details: DataFrame, prices: DataFrame) -> DataFrame:
    """Each order's total: the exact sum of quantity x current price over its
    loaded lines (repeated pairs included); 0.00 without lines.  The cast to
    decimal(10,2) raises on overflow under ANSI mode instead of rounding.

    Beside it stand what reports group orders by, the ``items`` and the cut
    ``since`` which the order has lines, so that they need no further join."""
    line_values = details.join(prices.select("product_id", "price"), "product_id").groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("_sum"), F.sum("quantity").cast("long").alias("items"),
        F.min("loaded_at").alias("since"))
    columns = ["order_id", "user_id", "promotion_id", "payment_method_name"]
    return orders.select(*columns, F.to_date("created_at").alias("order_date")).join(line_values, "order_id", "left").select(
        *columns, "order_date", "items", "since", F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(10,2)").alias("total_amount"))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: calendar year, quarter,
    month and day, and the ISO week (so 2024-12-30 is year 2024, week 1)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("time_key"))
    return days.select(
        "time_key",
        F.year("time_key").alias("year"),
        F.quarter("time_key").alias("quarter"),
        F.month("time_key").alias("month"),
        F.dayofmonth("time_key").alias("day"),
        F.weekofyear("time_key").alias("week"),
    )


def promotion_summary(totals: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per used promotion, over its orders that have loaded lines (each order
    once): first and last order date, distinct customers, orders, revenue,
    discount at the promotion's current percent (rounded once, at the end),
    items, and the cut ``since`` which there are such orders."""
    promoted = totals.filter("promotion_id is not null and since is not null")
    rows = promoted.join(promotions.select("promotion_id", "code", "discount_percent"), "promotion_id")
    return rows.groupBy(F.col("promotion_id").alias("promotion_key"), F.col("code").alias("promotion_name")).agg(
        F.min("order_date").alias("start_date_key"),
        F.max("order_date").alias("end_date_key"),
        F.count_distinct("user_id").alias("total_customers"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(MEASURE).alias("total_revenue"),
        round_money(F.sum(percent_of(F.col("total_amount"), F.col("discount_percent")))).cast(MEASURE)
        .alias("total_discount"),
        F.sum("items").cast("long").alias("total_quantity"),
        F.min("since").alias("since"),
    )
