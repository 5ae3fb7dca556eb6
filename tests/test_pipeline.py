"""End-to-end load of three small feed cuts built here, with odd rows.

All names, emails and phone numbers below are made up for the test.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import analytics, reports, strict, tables, trends
from cartwheel.plans.history import History
from cartwheel.plans.layout import DW_TABLES, OP_TABLES
from cartwheel.plans.pipeline import refresh
from cartwheel.sources.csv import write_csv
from cartwheel.sources.feeds import FEED_SCHEMAS
from cartwheel.streaming import loads
from cartwheel.streaming.loads import stream_daily_order_counts, stream_order_line_load, stream_order_load

C1 = dt.datetime(2024, 2, 1, 2, 0)
C2 = dt.datetime(2024, 3, 1, 2, 0)
C3 = dt.datetime(2024, 4, 1, 2, 0)
T1 = dt.datetime(2024, 1, 10, 10, 0)
T2 = dt.datetime(2024, 1, 12, 11, 30)
T3 = dt.datetime(2024, 1, 20, 9, 15)
D = Decimal

SCHEMAS = FEED_SCHEMAS

ADDR_A = ("1 Elm St", "Porto", None, "Portugal", "04000")
ADDR_B = ("2 Oak Ave", "Austin", "TX", "USA", "73301")
ADDR_Z = ("3 Pine Rd", "Lyon", None, "France", "69001")


def products(cut, with_p2=True, p1_price="10.00"):
    rows = [
        ("P1", "Serum One", "Vitamin C", "Luma", "A serum", D(p1_price), "In Stock", cut),
        ("P1", "Serum One", "Vitamin C", "Luma", "A serum", D("30.00"), "Out of Stock", cut),
        ("P3", "Bad Price", "Face", "Luma", None, D("0.00"), "In Stock", cut),
        ("P4", "Lip Balm", "Lips", "NewBrand", None, D("5.00"), "Preorder", cut),
    ]
    if with_p2:
        rows.append(("P2", "Cream Two", "Face", "Luma", "A cream", D("20.00"), "In Stock", cut))
    return rows


FEEDS = {
    "availability_feed": [("In Stock", C1), ("Out of Stock", C1), (None, C1), ("In Stock", C2)],
    "payment_method_feed": [("Credit Card", C1), ("PayPal", C1)],
    "order_status_feed": [("Pending", C1), ("Delivered", C1)],
    "category_feed": [
        ("Face", None, C1), ("Serums", "Face", C1), ("Vitamin C", "Serums", C1), ("Lips", "Lips", C1),
        ("Orphan", "Nowhere", C1), ("Lips", None, C2),
        ("Serums", "Lips", C2), ("Serums", "Nowhere", C2), ("Torn", "Face", C2), ("Torn", "Lips", C2),
    ],
    "brand_feed": [("Luma", 'Glow, "bright"', C1), ("LUMA", None, C1), ("Luma", None, C2)],
    "promotion_feed": [
        ("SPRING", D("10.00"), "1/15/2024 9:00", "3/1/2024 14:00", "1", C1),
        ("BAD", D("101.00"), "1/15/2024 9:00", "3/1/2024 14:00", "0", C1),
        ("WEIRD", D("5.00"), "not a date", "3/1/2024 14:00", "", C1),
    ],
    "user_feed": [
        ("a@example.test", "Ana", "Silva", "5551234567", *ADDR_A, C1),
        ("a@example.test", "Ana", "Silva", "5551234567", *ADDR_A, C1),
        ("b@example.test", "Ben", None, "5550000000", *ADDR_B, C1),
        ("b@example.test", "Ben", "Ode", "5550000000", *ADDR_B, C2),
        ("c@example.test", "Cy", "One", None, *ADDR_B, C1),
        ("c@example.test", "Cy", "Two", None, *ADDR_B, C1),
        ("a@example.test", "Ana", "Silva", None, *ADDR_A, C2),
        ("z@example.test", "Zoe", "Late", "5559999999", *ADDR_Z, C2),
    ],
    "product_feed": products(C1) + products(C2, p1_price="12.00") + products(C3, with_p2=False, p1_price="12.00"),
    "property_feed": [("P1", "Size", "30 ml", C1), ("NOPE", "Size", "1", C1), ("P1", "Size", "50 ml", C2)],
    "order_feed": [
        ("a@example.test", T1, "PayPal", "Delivered", "SPRING", C1),
        ("a@example.test", T1, "PayPal", "Delivered", "SPRING", C1),
        ("z@example.test", T3, "PayPal", "Pending", None, C1),
        ("b@example.test", T2, "Bitcoin", "Lost", "NOPE", C2),
        ("a@example.test", T1, "PayPal", "Pending", "SPRING", C2),
        (None, None, None, None, None, C2),
    ],
    "order_line_feed": [
        ("a@example.test", T1, "P1", 2, C1),
        ("a@example.test", T1, "P2", 1, C1),
        ("a@example.test", T1, "P2", 1, C1),
        ("z@example.test", T3, "P1", 1, C1),
        ("b@example.test", T2, "P1", 0, C2),
        ("b@example.test", T2, "P2", 1, C2),
        ("a@example.test", T1, "P4", 3, C2),
        ("a@example.test", T1, "P1", 9, C2),
        ("a@example.test", T1, "p1 ", 1, C2),
    ],
    "review_feed": [
        ("a@example.test", "P1", 5, None, C1),
        ("a@example.test", "P1", 5, None, C1),
        ("a@example.test", "P1", 0, "bad", C1),
        ("a@example.test", "P1", 5, None, C2),
        ("b@example.test", "P2", 4, "  ", C2),
    ],
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


@pytest.fixture(scope="module")
def layers(spark, feed_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("state"))
    return refresh(spark, feed_dir, root)


def rows_by(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_users_upsert_conflict_and_rejects(layers):
    users = rows_by(layers.op_table("users"), "email")
    assert set(users) == {"a@example.test", "b@example.test", "z@example.test"}
    assert users["a@example.test"]["phone_number"] is None
    assert users["b@example.test"]["last_name"] == "Ode"
    addrs = layers.op_table("addresses").collect()
    assert len(addrs) == 3
    a_addr = [r for r in addrs if r["city"] == "Porto"][0]
    assert users["a@example.test"]["address_id"] == a_addr["address_id"]


def test_categories_any_depth_and_rejects(layers):
    cats = rows_by(layers.op_table("categories"), "name")
    assert cats["Vitamin C"]["parent_category_id"] == cats["Serums"]["category_id"]
    assert cats["Serums"]["parent_category_id"] == cats["Face"]["category_id"]
    assert "Orphan" not in cats
    assert cats["Lips"]["parent_category_id"] is None
    reasons = {r["reason"] for r in layers.stored("issues").filter(F.col("table_name") == "categories").collect()}
    assert reasons == {"self_parent", "unknown_parent", "conflict"} and "Torn" not in cats


def test_products_best_row_stubs_and_refused_cut(layers):
    prods = rows_by(layers.op_table("products"), "sku")
    assert set(prods) == {"P1", "P2", "P4"}
    assert prods["P1"]["price"] == D("12.00")
    brands = rows_by(layers.op_table("brands"), "name")
    assert brands["NewBrand"]["description"] is None and brands["Luma"]["description"] is None
    assert "Preorder" in rows_by(layers.op_table("availability_statuses"), "availability_status_name")
    refused = layers.stored("issues").filter(F.col("reason") == "refused_cut").collect()
    assert [r["extracted_at"] for r in refused] == [C3]


def test_promotions_typed_and_rejected(layers):
    promos = rows_by(layers.op_table("promotions"), "code")
    assert set(promos) == {"SPRING"}
    assert promos["SPRING"]["start_date"] == dt.date(2024, 1, 15) and promos["SPRING"]["is_active"] is True


def test_orders_insert_once_defaults_and_retry(layers):
    orders = rows_by(layers.op_table("orders"), "email", "created_at")
    assert set(orders) == {("a@example.test", T1), ("z@example.test", T3), ("b@example.test", T2)}
    a = orders[("a@example.test", T1)]
    assert (a["order_status_name"], a["promotion_code"]) == ("Delivered", "SPRING")
    b = orders[("b@example.test", T2)]
    assert (b["payment_method_name"], b["order_status_name"], b["promotion_code"]) == ("Credit Card", "Pending", None)
    assert orders[("z@example.test", T3)]["loaded_at"] == C2


def test_lines_pairs_totals_and_rejects(layers, spark, feed_dir):
    lines = layers.op_table("order_details").collect()
    a_lines = sorted((r["sku"], r["quantity"]) for r in lines if r["email"] == "a@example.test")
    assert a_lines == [("P1", 2), ("P2", 1), ("P2", 1), ("P4", 3)]
    totals = rows_by(tables.recompute_order_totals(spark, feed_dir), "email", "created_at")
    assert totals[("a@example.test", T1)]["total_amount"] == D("79.00")
    rejects = tables.feed_rejects(spark, feed_dir).collect()
    reasons = sorted((r["feed"], r["reason"]) for r in rejects)
    assert ("line", "rule") in reasons and ("line", "unknown_product") in reasons
    assert ("order", "null_key") in reasons


def test_reviews_null_safe_dedup(layers):
    reviews = layers.op_table("reviews").collect()
    assert sorted((r["email"], r["rating"], r["comment"]) for r in reviews) == [
        ("a@example.test", 5, None), ("a@example.test", 5, None), ("b@example.test", 4, "  ")]


def test_facts_frozen_discount_and_lines(layers):
    sales = rows_by(layers.dw_table("fact_sales"), "email", "created_at")
    a = sales[("a@example.test", T1)]
    assert a["total_revenue"] == D("60.00") and a["total_discount"] == D("6.00")
    assert a["total_discount_compat"] == D("18.00")
    lines = layers.dw_table("fact_order_details").filter(F.col("email") == "a@example.test").collect()
    assert sorted(r["sku"] for r in lines) == ["P1", "P4"]


def test_dimensions_history(layers, spark, feed_dir):
    cust = layers.dw_table("dim_customer").filter(F.col("email") == "a@example.test").collect()
    assert len(cust) == 2 and sum(r["is_active"] for r in cust) == 1
    prod = layers.dw_table("dim_product").filter(F.col("sku") == "P1").collect()
    assert sorted(r["current_price"] for r in prod) == [D("10.00"), D("12.00")]
    assert analytics.scd2_integrity_check(spark, feed_dir).count() == 0
    history = analytics.product_price_history(spark, feed_dir).filter(F.col("sku") == "P1").collect()
    assert sorted(str(r["price_change"]) for r in history) == ["2.00", "None"]


def test_reports_and_reconciliation(layers, spark, feed_dir):
    pay = rows_by(reports.revenue_by_payment_oltp(spark, feed_dir), "payment_method_name")
    assert pay["PayPal"]["total_revenue"] == D("91.00")
    promo = reports.promotion_effectiveness_oltp(spark, feed_dir).collect()[0]
    assert promo["total_discount"] == D("7.9") and promo["promotion_status"] == "Active"
    recon = reports.reconcile_layers(spark, feed_dir).collect()
    assert any(r["report"] == "revenue_by_payment" and r["measure"] == "total_revenue" for r in recon)
    view = reports.combined_performance(spark, feed_dir)
    assert spark.table("combined_performance").count() == view.count()


def test_streams_match_batch_loads_one_file_per_batch(spark, feed_dir, layers, tmp_path_factory):
    # The same feeds, with orders and lines stored as one file per cut so the
    # stream sees several micro-batches.
    d = str(tmp_path_factory.mktemp("stream_feeds"))
    for name, rows in FEEDS.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        if name in ("order_feed", "order_line_feed"):
            for cut in (C1, C2, C3):
                df.filter(F.col("extracted_at") == F.lit(cut)).coalesce(1).write.mode("append").parquet(
                    f"{d}/{name}.parquet")
        else:
            df.coalesce(1).write.parquet(f"{d}/{name}.parquet")
    orders = stream_order_load(spark, d, max_files_per_trigger=1)
    batch = layers.op_table("orders").select(*orders.columns)
    assert orders.exceptAll(batch).count() == 0 and batch.exceptAll(orders).count() == 0
    lines = stream_order_line_load(spark, d, max_files_per_trigger=1)
    batch_lines = layers.op_table("order_details").select(*lines.columns)
    assert lines.exceptAll(batch_lines).count() == 0 and batch_lines.exceptAll(lines).count() == 0
    counts = {r["order_date"]: (r["orders"], r["customers"])
              for r in stream_daily_order_counts(spark, d, max_files_per_trigger=1).collect()}
    assert counts == {T1.date(): (1, 1), T2.date(): (1, 1), T3.date(): (1, 1)}
    again = stream_order_load(spark, d, max_files_per_trigger=1)
    assert again.count() == orders.count()


def test_later_delivery_is_loaded_and_ids_stay(spark, layers, tmp_path_factory):
    d, root = str(tmp_path_factory.mktemp("growing")), str(tmp_path_factory.mktemp("growing_state"))
    for cuts in ([C1], [C2, C3]):
        for name, rows in FEEDS.items():
            new = spark.createDataFrame([r for r in rows if r[-1] in cuts], SCHEMAS[name])
            new.coalesce(1).write.mode("append").parquet(f"{d}/{name}.parquet")
        found = refresh(spark, d, root)
        if cuts == [C1]:
            first = {n: set(found.op_table(n).collect()) for n in ("orders", "order_details", "addresses")}
            assert len(first["orders"]) == 1
    for name, before in first.items():
        after = set(found.op_table(name).collect())
        assert before <= after and after == set(layers.op_table(name).collect()), name


def test_two_runs_on_one_state_folder_share_the_tables(spark, feed_dir, layers, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shared"))
    runs = [refresh(spark, feed_dir, root) for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        counts = list(pool.map(lambda run: run.op_table("users").count(), runs))
    assert counts == [3, 3] and refresh(spark, feed_dir, root).op_table("users").count() == 3


def test_load_queries_return_names_of_their_own_feed_only(spark, feed_dir, layers):
    assert set(rows_by(tables.load_brands(spark, feed_dir), "name")) == {"Luma", "LUMA"}
    assert "NewBrand" in rows_by(tables.dim_brand(spark, feed_dir), "brand_name")
    assert "Preorder" not in rows_by(tables.load_availability_statuses(spark, feed_dir), "availability_status_name")
    assert set(rows_by(tables.load_categories(spark, feed_dir), "name")) == {"Face", "Serums", "Vitamin C", "Lips"}


def test_csv_deliveries_give_the_same_tables(spark, layers, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("csv"))
    for name, rows in FEEDS.items():
        write_csv(spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1), f"{d}/{name}.csv")
    loaded = refresh(spark, d, str(tmp_path_factory.mktemp("csv_state")), csv=True)
    for name in ("users", "products", "promotions", "orders", "order_details", "reviews"):
        assert set(loaded.op_table(name).collect()) == set(layers.op_table(name).collect()), name


def test_calendar_range_admits_or_shuts_out_sales(spark, feed_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("calendar"))
    short = refresh(spark, feed_dir, root, calendar_range=(dt.date(2024, 1, 11), dt.date(2024, 1, 31)))
    assert set(rows_by(short.dw_table("fact_sales"), "email")) == {"b@example.test", "z@example.test"}
    assert short.dw_table("dim_time").count() == 21


def test_refused_rows_have_their_reason(layers):
    found = {(r["feed"], r["email"], r["sku"], r["reason"]) for r in layers.rejects().collect()}
    assert found == {
        ("order", None, None, "null_key"),
        ("line", "b@example.test", "P1", "rule"),
        ("line", "a@example.test", "p1 ", "unknown_product"),
        ("review", "a@example.test", "P1", "rule"),
    }


def test_tree_paths_of_a_deep_tree_and_a_cycle(spark):
    rows = [(i, i - 1 if i else None, str(i)) for i in range(600)] + [(1000, 1001, "x"), (1001, 1000, "y"), (1002, 1001, "z")]
    paths = rows_by(analytics.tree_paths(spark.createDataFrame(rows, "id long, up long, name string"), "id", "up", "name"), "id")
    assert paths[599]["names"] == [str(i) for i in range(600)] and paths[0]["ids"] == [0]
    assert [paths[i]["in_cycle"] for i in (0, 599, 1000, 1001, 1002)] == [False, False, True, True, True]


def test_reports_by_hand(spark, feed_dir, layers):
    olap = rows_by(reports.revenue_by_payment_olap(spark, feed_dir), "payment_method_name")
    assert {k: r["total_revenue"] for k, r in olap.items()} == {"PayPal": D("72.00"), "Credit Card": D("20.00")}
    oltp = rows_by(reports.customer_revenue_oltp(spark, feed_dir), "user_email")
    assert {k: r["total_revenue"] for k, r in oltp.items()} == {
        "a@example.test": D("79.00"), "b@example.test": D("20.00"), "z@example.test": D("12.00")}
    months = analytics.monthly_revenue(spark, feed_dir).collect()
    assert len(months) == 1 and months[0]["orders"] == 3


def test_catalogue_changes(spark):
    def item(sku, cut, price="5.00", status="In Stock"):
        return (sku, f"Item {sku}", None, None, None, D(price), status, cut)

    rows = [item("kept", C1), item("gone", C1), item("back", C1), item(None, C1)]
    rows += [item("kept", C2, "6.00", None), item("kept", C2, "5.50", None), item("gone", C2), item("new", C2)]
    rows += [item("kept", C3, "6.00", None), item("back", C3), item("new", C3)]
    log = trends.catalogue_changes(spark.createDataFrame(rows, SCHEMAS["product_feed"]))
    assert {tuple(r) for r in log.collect()} == {
        (C2, "kept", "changed", "price,availability_status_name", D("5.00"), D("6.00"), "In Stock", None),
        (C2, "back", "withdrawn", None, D("5.00"), None, "In Stock", None),
        (C2, "new", "added", None, None, D("5.00"), None, "In Stock"),
        (C3, "back", "returned", None, None, D("5.00"), None, "In Stock"),
        (C3, "gone", "withdrawn", None, D("5.00"), None, "In Stock", None),
    }


def test_retention_baskets_and_prices_of_the_time(spark, feed_dir, layers):
    cohorts = trends.customer_retention_by_cohort(spark, feed_dir).collect()
    assert [tuple(r) for r in cohorts] == [(dt.date(2024, 1, 1), 0, 3, 3, 3, 1.0)]
    pairs = rows_by(trends.products_bought_together(spark, feed_dir), "sku_a", "sku_b")
    assert set(pairs) == {("P1", "P2"), ("P1", "P4"), ("P2", "P4")}
    assert tuple(pairs["P1", "P2"])[2:] == (1, 2, 2, 1 / 3, 1 / 2, 1 / 2, 3 / 4)
    values = rows_by(trends.order_value_at_order_time(spark, feed_dir), "email")
    assert tuple(values["a@example.test"])[2:] == (D("75.00"), D("79.00"), D("4.00"), 4)
    assert tuple(values["b@example.test"])[2:] == (D("20.00"), D("20.00"), D("0.00"), 1)


def test_lines_are_dealt_by_order_once(layers):
    plan = layers._order_details()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(email" not in plan  # found_orders has them by order already


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_sales_and_totals_need_no_shuffle_by_customer_or_product(layers):
    for rows in (layers._fact_sales(), layers._order_totals(), layers._orders()):
        plan = plan_of(rows)
        assert "hashpartitioning(email" not in plan and "hashpartitioning(product_id" not in plan
    assert plan_of(reports.revenue_by_payment_oltp_from(layers)).count("FileScan") == 1  # totals have what orders are grouped by


def test_ids_that_follow_from_other_columns_are_not_stored(spark, layers):
    expected = {
        "orders": {"order_id", "user_id"}, "order_details": {"order_id", "order_detail_id", "product_id"}, "fact_sales": {"sales_key", "customer_key"},
        "fact_order_details": {"order_detail_key", "sales_key", "product_id", "product_key", "line_total"},
    }
    for name, ids in expected.items():
        stored = spark.read.parquet(*{str(Path(f.removeprefix("file:")).parent) for f in layers.stored(name).inputFiles()})
        assert not ids & set(stored.columns) and ids <= set(layers.stored(name).columns)


def test_prices_of_the_time_are_joined_from_a_table_of_changes(spark, feed_dir):
    values = trends.order_value_at_order_time(spark, feed_dir)
    assert "collect_list" not in plan_of(values)  # Spark splits a frequent stock code only between joined tables, not below a grouping


def test_pairs_are_not_joined_from_lines(spark):
    lines = spark.createDataFrame([(1, "A"), (1, "B"), (1, "A"), (2, "B"), (2, "A"), (3, "C"), (3, "b")], "order_id long, sku string")
    found = trends.pairs_in_baskets(lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == plan.count("BroadcastHashJoin") and "order_id" not in "".join(x for x in plan.splitlines() if "Join" in x)
    assert {tuple(r)[:5] for r in found.collect()} == {("A", "B", 2, 2, 2), ("C", "b", 1, 1, 1)}


def test_strict_load_judges_references_by_what_it_has_written(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("strict"))
    item = ("Serum", "Face", "Luma", None, D("10.00"), "In Stock")
    feeds = {
        "payment_method_feed": [("PayPal", C1)],
        "order_status_feed": [("Pending", C1)],
        "user_feed": [("a@example.test", "Ana", "Silva", None, *ADDR_A, C1), ("b@example.test", "Ben", None, None, *ADDR_B, C2)],
        "product_feed": [("P1", *item, C1), ("P2", *item, C1), ("P2", *item, C2), ("P1", *item, C3)],
        "order_feed": [
            ("a@example.test", T1, "PayPal", "Pending", None, C1),
            ("b@example.test", T2, "PayPal", "Pending", None, C2),
            ("a@example.test", T3, "PayPal", "Pending", None, C2),
        ],
        "order_line_feed": [("a@example.test", T1, "P1", 1, C1), ("a@example.test", T3, "P1", 1, C2), ("a@example.test", T1, "P2", 1, C3)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(feeds.get(name, []), schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    report = {(r["table_name"][:-5], r["extracted_at"]): r["violations"] for r in strict.validated_load(spark, d).collect()}
    assert report == {
        ("payment_method", C1): 0, ("order_status", C1): 0, ("user", C1): 0, ("user", C2): 1,
        ("product", C1): 0, ("product", C2): 1,  # a line refers to P1, which is missing
        ("product", C3): 0, ("order", C1): 0,
        ("order", C2): 1,  # the customer's cut was refused
        ("order_line", C1): 0, ("order_line", C2): 1,  # and so was this order's
        ("order_line", C3): 1,  # P2 is gone
    }


def files_under(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_each_delivery_adds_its_own_cuts_only(spark, feed_dir, layers, tmp_path_factory, monkeypatch):
    root = str(tmp_path_factory.mktemp("steps"))
    assert refresh(spark, feed_dir, root, until=C1).op_table("orders").count() == 1
    first = files_under(root)

    def fail(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(History, "_fact_sales", fail)
        with pytest.raises(RuntimeError, match="stopped"):  # nothing is marked, so nothing counts
            refresh(spark, feed_dir, root, until=C2)
    for cut in (C2, None):
        loaded = refresh(spark, feed_dir, root, until=cut)
    assert {p: files_under(root).get(p) for p in first} == first
    marks = [p.name for p in Path(root).rglob("marks/2*")]
    assert len(marks) == 3
    for name in OP_TABLES:
        assert sorted(map(repr, loaded.op_table(name).collect())) == sorted(map(repr, layers.op_table(name).collect())), name
    for name in DW_TABLES:
        assert sorted(map(repr, loaded.dw_table(name).collect())) == sorted(map(repr, layers.dw_table(name).collect())), name
    for warehouse in (True, False):
        assert sorted(loaded.row_counts(warehouse).collect()) == sorted(layers.row_counts(warehouse).collect())
    assert sorted(loaded.stored("issues").collect()) == sorted(layers.stored("issues").collect())


def test_a_table_is_loaded_without_those_it_does_not_need(spark, feed_dir, layers, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("few"))
    few = refresh(spark, feed_dir, root, tables=["customer_issues"])
    assert sorted(map(repr, few.op_table("addresses").collect())) == sorted(map(repr, layers.op_table("addresses").collect()))
    assert {p.name for p in Path(root).rglob("_tables/*") if not p.name.startswith(".")} == {"addresses", "customer_issues"}
    whole = refresh(spark, feed_dir, root)  # the others follow
    assert {p.name for p in Path(root).rglob("_tables/*")} >= {"orders", "fact_sales", "issues", "waiting_lines"}
    assert sorted(whole.stored("issues").collect()) == sorted(layers.stored("issues").collect())


def test_stream_decides_whole_cuts_and_retries_at_all(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("late_customer"))
    late = {"order_feed": [("new@example.test", T1, "PayPal", "Pending", None, C1)], "order_line_feed": [("new@example.test", T1, "P1", 1, C1)],
            "user_feed": [("new@example.test", "New", "One", None, *ADDR_A, C2)], "review_feed": [], "property_feed": []}
    for name, rows in (FEEDS | late).items():
        kept = [r for r in rows if r[-1] in (C1, C2)]
        spark.createDataFrame(kept, SCHEMAS[name]).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    assert stream_order_load(spark, d, complete=False).count() == 0  # the first cut may still go on
    assert [r.email for r in stream_order_load(spark, d).collect()] == ["new@example.test"]
    assert [r.sku for r in stream_order_line_load(spark, d).collect()] == ["P1"]


def test_a_stream_that_comes_at_once_takes_one_load(spark, feed_dir, layers, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "state_root", lambda spark, feeds: str(tmp_path))
    columns = ["email", "created_at", "sku", "quantity"]
    assert sorted(stream_order_line_load(spark, feed_dir).collect()) == sorted(layers.op_table("order_details").select(columns).collect())
    assert len(list(tmp_path.rglob("load-*"))) == 1
