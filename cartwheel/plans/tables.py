"""The loaded tables themselves, as their users see them.

Each function brings the layers up to the last feed cut (resuming committed
work) and returns one table with its public columns; internal bookkeeping
columns (load cut, ids kept for joins) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.pipeline import EVERY, refresh

OP_COLUMNS = {
    "availability_statuses": ["availability_status_id", "availability_status_name"],
    "payment_methods": ["payment_method_id", "payment_method_name"],
    "order_statuses": ["order_status_id", "order_status_name"],
    "addresses": ["address_id", "address_line", "city", "state", "country", "postal_code"],
    "users": ["user_id", "email", "first_name", "last_name", "phone_number", "address_id"],
    "categories": ["category_id", "name", "parent_category_id"],
    "brands": ["brand_id", "name", "description"],
    "products": ["product_id", "sku", "name", "category_id", "brand_id", "description", "price",
                 "availability_status_id"],
    "product_properties": ["property_id", "product_id", "sku", "property_name", "property_value"],
    "promotions": ["promotion_id", "code", "discount_percent", "start_date", "end_date", "is_active"],
    "orders": ["order_id", "email", "created_at", "payment_method_name", "order_status_name", "promotion_code"],
    "order_details": ["order_detail_id", "order_id", "email", "created_at", "sku", "quantity"],
    "reviews": ["review_id", "email", "sku", "rating", "comment"],
}


ISSUES = {"payment_methods": (), "order_statuses": (), "addresses": ("customer_issues",), "users": ("customer_issues",)}
"""Where the rows that a table refuses are reported, if not in ``issues``."""


def _op(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return refresh(spark, feed_dir, tables=ISSUES.get(name, ("issues",))).op_table(name).select(*OP_COLUMNS[name])


def _own(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """The rows that a table's own feed has, without names inferred from the catalogue."""
    return refresh(spark, feed_dir, tables=("issues",)).stored(name).where("own").select(*OP_COLUMNS[name])


def load_availability_statuses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Availability statuses: one row per distinct name with a stable id."""
    return _own(spark, feed_dir, "availability_statuses")


def load_payment_methods(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Payment methods: one row per distinct name with a stable id."""
    return _op(spark, feed_dir, "payment_methods")


def load_order_statuses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order statuses: one row per distinct name with a stable id."""
    return _op(spark, feed_dir, "order_statuses")


def load_addresses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct postal addresses split out of the customer feed."""
    return _op(spark, feed_dir, "addresses")


def load_users(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers upserted by email, each resolved to its address id."""
    return _op(spark, feed_dir, "users")


def load_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The category tree, children linked to parents by name at any depth."""
    return _own(spark, feed_dir, "categories")


def load_brands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Brands upserted by name with their latest description."""
    return _own(spark, feed_dir, "brands")


def sync_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The product catalogue after every full snapshot has been applied."""
    return _op(spark, feed_dir, "products")


def load_product_properties(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Name-value attributes of known products."""
    return _op(spark, feed_dir, "product_properties")


def load_promotions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Promotions upserted by code with typed dates and flag."""
    return _op(spark, feed_dir, "promotions")


def load_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders inserted once, with resolved method, status and promotion."""
    return _op(spark, feed_dir, "orders")


def load_order_details(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines matched to orders and products, inserted once per pair."""
    return _op(spark, feed_dir, "order_details")


def load_reviews(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reviews of known customers and products, never updated."""
    return _op(spark, feed_dir, "reviews")


def recompute_order_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order with its total at the products' current prices."""
    layers = refresh(spark, feed_dir)
    return layers.op_table("orders").join(layers.op_table("order_totals"), "order_id").select(
        "order_id", "email", "created_at", "total_amount")


def feed_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order, line and review feed rows that never load, with the first
    reason that applies: refused rows from the issue log plus rows still
    waiting for a customer, order or product after the last cut."""
    return refresh(spark, feed_dir).rejects()


def operational_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply every feed cut to the thirteen operational tables (resumable);
    returns each table's row count after each cut."""
    operational = [name for name in EVERY if not name.startswith("fact_")]
    return refresh(spark, feed_dir, tables=operational).row_counts(warehouse=False)


def warehouse_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh calendar, dimensions and facts after each cut (resumable);
    returns each table's row count after each refresh."""
    return refresh(spark, feed_dir).row_counts(warehouse=True)


DW_COLUMNS = {
    "dim_address": ["address_key", "address_id", "address_line", "city", "state", "country", "postal_code"],
    "dim_customer": ["customer_key", "email", "customer_full_name", "phone_number", "address_key",
                     "record_start_date", "record_end_date", "is_active"],
    "dim_category": ["category_key", "category_id", "category_name", "parent_category_key"],
    "dim_brand": ["brand_key", "brand_id", "brand_name", "brand_description"],
    "dim_availability_status": ["availability_status_key", "availability_status_name"],
    "dim_product": ["product_key", "product_id", "sku", "product_name", "category_key", "brand_key",
                    "current_price", "availability_status_key", "record_start_date", "record_end_date",
                    "is_active"],
    "dim_promotion": ["promotion_key", "promotion_id", "promotion_name", "discount_percent", "start_date",
                      "end_date", "is_active"],
    "dim_payment_method": ["payment_method_key", "payment_method_name"],
    "dim_order_status": ["order_status_key", "order_status_name"],
    "fact_sales": ["sales_key", "order_id", "email", "created_at", "order_date_key", "customer_key",
                   "payment_method_key", "order_status_key", "promotion_key", "total_quantity",
                   "total_revenue", "total_discount"],
    "fact_order_details": ["order_detail_key", "sales_key", "product_key", "email", "created_at", "sku",
                           "quantity", "unit_price", "line_total"],
    "fact_promotion_effectiveness": ["promotion_key", "promotion_name", "start_date_key", "end_date_key",
                                     "total_customers", "total_orders", "total_revenue", "total_discount",
                                     "total_quantity"],
}


def _dw(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return refresh(spark, feed_dir, tables=("issues",) if name.startswith("fact_") else ()).dw_table(name).select(*DW_COLUMNS[name])


def dim_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The calendar: day, week, month, quarter and year per date."""
    return refresh(spark, feed_dir, tables=()).dw_table("dim_time")


def dim_address(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type 1 address dimension."""
    return _dw(spark, feed_dir, "dim_address")


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type 2 customer dimension keyed by email."""
    return _dw(spark, feed_dir, "dim_customer")


def dim_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type 1 category dimension with parent surrogate keys."""
    return _dw(spark, feed_dir, "dim_category")


def dim_brand(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type 1 brand dimension."""
    return _dw(spark, feed_dir, "dim_brand")


def dim_availability_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert-only availability-status dimension."""
    return _dw(spark, feed_dir, "dim_availability_status")


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type 2 product dimension keyed by product id."""
    return _dw(spark, feed_dir, "dim_product")


def dim_promotion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Promotion dimension keyed by the source id, kept current."""
    return _dw(spark, feed_dir, "dim_promotion")


def dim_payment_method(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert-only payment-method dimension."""
    return _dw(spark, feed_dir, "dim_payment_method")


def dim_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert-only order-status dimension."""
    return _dw(spark, feed_dir, "dim_order_status")


def fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order-grain sales fact, discount counted once per order."""
    return _dw(spark, feed_dir, "fact_sales")


def fact_sales_compat(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order-grain sales fact whose discount is multiplied by the order's
    line count, as earlier warehouse loads stored it."""
    df = refresh(spark, feed_dir, tables=("issues",)).dw_table("fact_sales")
    return df.withColumn("total_discount", F.col("total_discount_compat")).select(*DW_COLUMNS["fact_sales"])


def fact_order_details(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Line-grain fact pointing at the active product version."""
    return _dw(spark, feed_dir, "fact_order_details")


def fact_order_details_compat(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Line-grain fact storing the operational product id as product key,
    as earlier warehouse loads did."""
    df = refresh(spark, feed_dir, tables=("issues",)).dw_table("fact_order_details")
    return df.withColumn("product_key", F.col("product_id")).select(*DW_COLUMNS["fact_order_details"])


def fact_promotion_effectiveness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per used promotion: dates, customers, orders, revenue, discount, items."""
    return _dw(spark, feed_dir, "fact_promotion_effectiveness")
