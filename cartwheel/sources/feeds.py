"""The twelve raw feeds of the shop and their business keys.

Each feed is a Parquet table with an ``extracted_at`` column naming the
monthly cut that delivered the row.  Reading a single cut filters on that
column, which Spark pushes down to the Parquet scan (and turns into partition
pruning when the feeds are stored partitioned by cut).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = [
    "availability_feed",
    "payment_method_feed",
    "order_status_feed",
    "category_feed",
    "brand_feed",
    "promotion_feed",
    "user_feed",
    "product_feed",
    "property_feed",
    "order_feed",
    "order_line_feed",
    "review_feed",
]

# Business key of each feed, used by the checks and by the loads.
FEED_KEYS = {
    "availability_feed": ["availability_status_name"],
    "payment_method_feed": ["payment_method_name"],
    "order_status_feed": ["order_status_name"],
    "category_feed": ["name"],
    "brand_feed": ["name"],
    "promotion_feed": ["code"],
    "user_feed": ["email"],
    "product_feed": ["sku"],
    "property_feed": ["sku", "property_name"],
    "order_feed": ["email", "created_at"],
    "order_line_feed": ["email", "created_at", "sku"],
    "review_feed": ["email", "sku"],
}


# Columns of each feed, in the order of its CSV exports.
FEED_SCHEMAS = {
    "availability_feed": "availability_status_name string, extracted_at timestamp_ntz",
    "payment_method_feed": "payment_method_name string, extracted_at timestamp_ntz",
    "order_status_feed": "order_status_name string, extracted_at timestamp_ntz",
    "category_feed": "name string, parent_category_name string, extracted_at timestamp_ntz",
    "brand_feed": "name string, description string, extracted_at timestamp_ntz",
    "promotion_feed": "code string, discount_percent decimal(5,2), start_date string, end_date string, "
                      "is_active string, extracted_at timestamp_ntz",
    "user_feed": "email string, first_name string, last_name string, phone_number string, address_line string, "
                 "city string, state string, country string, postal_code string, extracted_at timestamp_ntz",
    "product_feed": "sku string, name string, category_name string, brand_name string, description string, "
                    "price decimal(10,2), availability_status_name string, extracted_at timestamp_ntz",
    "property_feed": "sku string, property_name string, property_value string, extracted_at timestamp_ntz",
    "order_feed": "email string, created_at timestamp_ntz, payment_method_name string, order_status_name string, "
                  "promotion_code string, extracted_at timestamp_ntz",
    "order_line_feed": "email string, created_at timestamp_ntz, sku string, quantity int, extracted_at timestamp_ntz",
    "review_feed": "email string, sku string, rating int, comment string, extracted_at timestamp_ntz",
}


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(feed_dir, name))
