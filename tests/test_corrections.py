"""Corrections, deliveries and profiles against values worked out by hand.

All names and emails are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pytest

from cartwheel.plans import approx, quality, trends
from cartwheel.sources.feeds import FEED_SCHEMAS

C1, C2 = dt.datetime(2024, 2, 1, 2), dt.datetime(2024, 3, 1, 2)
T1, T2, T3 = dt.datetime(2024, 1, 10, 10), dt.datetime(2024, 2, 12, 11, 30), dt.datetime(2026, 1, 5, 9)
HOME = ("1 Elm St", "Porto", None, "Portugal", "04000")
ANA, ZOE = "ana@example.test", "zoë@example.test"
FEEDS = {
    "availability_feed": [("In Stock", C1)],
    "payment_method_feed": [("Credit Card", C1), ("PayPal", C1)],
    "order_status_feed": [("Pending", C1)],
    "category_feed": [("Face", None, C1)],
    "brand_feed": [("Luma", 'Glow, "bright"\nnew', C1)],
    "promotion_feed": [("SPRING", D("10.00"), "1/15/2024 9:00", "3/1/2024 14:00", "1", C1)],
    "user_feed": [(ANA, "Ana", "Silva", None, *HOME, C1), (ZOE, "Zoë", "", "555", *HOME, C1)],
    "product_feed": [("P1", "Serum", "Face", "Luma", None, D(p), "In Stock", c) for p, c in (("10.00", C1), ("12.00", C2))],
    "property_feed": [("P1", "Size", "30 ml", C1)],
    "order_feed": [
        (ANA, T1, "PayPal", "Pending", "SPRING", C1), (ZOE, T2, "paypal ", "Pending", None, C2), (ANA, T3, "PayPal", "Pending", None, C2),
        ("ZOË@EXAMPLE.TEST ", T1, "PayPal", "Pending", None, C1), ("zoe@example.test", T1, "PayPal", "Pending", None, C1),
    ],
    "order_line_feed": [
        (ANA, T1, "P1", 2, C1), (ZOE, T2, "P1", 1, C2), (ANA, T3, "P1", 3, C2),
        (ANA, T2, "P1", 2, C1), (ANA, T2, "P1", 5, C1), (ANA, T2, "P1", 9, C2), (ANA, T2, "p1", 9, C2),
    ],
    "review_feed": [(ANA, "P1", 5, "", C1), (ZOE, "P1", 4, None, C2)],
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("corrected"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_new_customers_periods_and_profile(spark, feed_dir):
    # Ana came with SPRING (24.00 now) and bought for 36.00 later; Zoë came without a promotion.
    assert rows(trends.promotion_new_customers(spark, feed_dir)) == [
        ("SPRING", 1, 1, D("24.00"), 1, D("36.00")), (None, 1, 0, D("12.00"), 0, D("0.00"))]
    periods = {r[:2]: r[2] for r in rows(approx.distinct_customers_by_period(spark, feed_dir))}
    jan, feb, late = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2026, 1, 1)
    assert periods == {(jan, jan): 3, (feb, feb): 1, (late, late): 1, (jan, feb): 4, (feb, late): 2, (jan, late): 4}
    profile = {r[:3]: r[3:] for r in rows(quality.feed_profile(spark, feed_dir))}
    assert profile["order_line_feed", C2, "quantity"] == (4, 0, 3, 3) and profile["user_feed", C1, "phone_number"] == (2, 1, 1, 1)
    assert profile["user_feed", C1, "state"] == (2, 2, 0, 0) and profile["order_line_feed", C2, "email"] == (4, 0, 2, 1)
