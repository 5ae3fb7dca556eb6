"""Row choice, versioning, text and exact-arithmetic functions on small frames."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.columns import decimal_text, full_name_lenient, full_name_strict, parse_feed_date
from cartwheel.functions.exact import with_rounded_quotient
from cartwheel.operators.merge import best_row_per_key
from cartwheel.plans.analytics import tree_paths
from cartwheel.plans.history import versions
from cartwheel.plans.layout import snapshot_winner_order


def test_snapshot_winner_prefers_in_stock_then_null_price(spark):
    rows = spark.createDataFrame(
        [
            ("S1", "n", "c", "b", "d", Decimal("30.00"), "Out of Stock"),
            ("S1", "n", "c", "b", "d", Decimal("10.00"), "In Stock"),
            ("S1", "n", "c", "b", "d", Decimal("20.00"), "In Stock"),
            ("S2", "n", "c", "b", "d", Decimal("5.00"), "In Stock"),
            ("S2", "n", "c", "b", "d", None, "In Stock"),
        ],
        "sku string, name string, category_name string, brand_name string, description string, "
        "price decimal(10,2), availability_status_name string",
    )
    out = {r["sku"]: r for r in best_row_per_key(rows, ["sku"], snapshot_winner_order(), "n").collect()}
    assert out["S1"]["price"] == Decimal("20.00") and out["S1"]["n"] == 3
    assert out["S2"]["price"] is None


def test_rounded_quotient_is_exact_and_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.005"), 1), (Decimal("1.00"), 3), (Decimal("-0.125"), 1), (Decimal("2"), 0)],
        "n decimal(20,6), d long")
    got = [r["q"] for r in with_rounded_quotient(df, F.col("n"), F.col("d"), "q").collect()]
    assert got == [Decimal("0.01"), Decimal("0.33"), Decimal("-0.13"), None]


def test_text_helpers(spark):
    df = spark.createDataFrame([("Ana", None, Decimal("35.174400")), ("A", "B", Decimal("12.000000"))],
                               "f string, l string, x decimal(38,6)")
    rows = df.select(full_name_lenient("f", "l").alias("lenient"), full_name_strict("f", "l").alias("strict"),
                     decimal_text(F.col("x")).alias("t")).collect()
    assert rows[0]["lenient"] == "Ana " and rows[0]["strict"] is None and rows[0]["t"] == "35.1744"
    assert rows[1]["t"] == "12"
    d = spark.createDataFrame([("7/3/2024 14:00",), ("7/3/2024",), (None,)], "s string")
    assert [r[0] for r in d.select(parse_feed_date("s")).collect()] == [dt.date(2024, 7, 3), None, None]


def test_tree_paths_depth_and_cycles(spark):
    nodes = spark.createDataFrame(
        [(1, None, "Face"), (2, 1, "Serums"), (3, 2, "Vitamin C"), (4, 5, "Loop A"), (5, 4, "Loop B"),
         (6, 4, "Under loop")],
        "id long, parent long, name string")
    out = {r["id"]: r for r in tree_paths(nodes, "id", "parent", "name").collect()}
    assert out[3]["names"] == ["Face", "Serums", "Vitamin C"] and not out[3]["in_cycle"]
    assert out[1]["names"] == ["Face"]
    assert out[4]["in_cycle"] and out[5]["in_cycle"] and out[6]["in_cycle"]


def test_versions_follow_changes_and_nulls(spark):
    t0, t1, t2 = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    rows = [("a", t0, "1"), ("a", t1, None), ("a", t2, None), ("b", t0, None), ("b", t2, None), ("c", t1, "3")]
    found = versions(spark.createDataFrame(rows, "email string, extracted_at timestamp_ntz, phone string"), "email", ["phone"]).collect()
    assert sorted((r.email, r.record_start_date, r.record_end_date, r.is_active) for r in found) == [
        ("a", t0, t1, False), ("a", t1, None, True), ("b", t0, None, True), ("c", t1, None, True)]
