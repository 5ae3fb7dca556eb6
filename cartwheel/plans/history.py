"""Both layers from the feed cuts that were delivered since the last load.

The cut at which a row enters a table follows from the rows it refers to: an
order loads when its customer is known, a line when its order and product are.
So any number of new cuts is worked out in one pass over their rows, with the cut
at which each row arrived.  Only the catalogue needs rounds: a snapshot that
withdraws a product in use is refused as a whole, which changes what later
snapshots find.  These rounds run on one row per stock code.

Tables that only grow (``LOGS``) keep one folder for each load, partitioned by cut
or order month.  What a later load has to know besides (``CARRIED``) is written by
each load: rows that still wait, and how each stock code fares.  Everything else
follows from these and is written when it is first asked for.

Ids are hashes of business keys.  They are the same on every run and don't
change when later cuts are delivered.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions.columns import (
    flag_is_valid,
    full_name_strict,
    parse_feed_date,
    parse_flag,
    percent_of,
    round_money,
)
from cartwheel.operators.merge import best_row_per_key
from cartwheel.plans.layout import (
    ADDRESS_COLS,
    ADDRESS_REQUIRED,
    CALENDAR_END,
    CALENDAR_START,
    DEFAULT_ORDER_STATUS,
    DEFAULT_PAYMENT_METHOD,
    DW_COLUMNS,
    DW_TABLES,
    MEASURE,
    OP_COLUMNS,
    OP_TABLES,
    USER_VALUES,
    calendar,
    order_totals,
    promotion_summary,
    snapshot_winner_order,
)
from cartwheel.sources.files import Folder

CUT = "extracted_at"
LAYOUT = 7
"""To be raised when the stored tables change, so that older ones are not read."""
LOGS = {
    "addresses": "since", "user_rows": CUT, "winners": CUT, "catalogue": CUT, "property_rows": CUT, "orders": "loaded_at", "order_details": "loaded_at",
    "reviews": "loaded_at", "fact_sales": "since", "fact_order_details": "since", "issues": CUT, "customer_issues": CUT,
}
"""Tables that only grow, and the cut of their rows."""
LARGE = {"orders", "order_details", "fact_sales", "fact_order_details"}
"""Tables that are written as their rows lie: more files, but no shuffle of all rows for the sake of fewer."""
SPELLS = "array<struct<since:timestamp_ntz,until:timestamp_ntz>>"
CARRIED = ["stock_codes", "waiting_orders", "waiting_lines", "waiting_reviews"]


def stable_id(*parts: str | Column) -> Column:
    """A positive 63-bit id from a business key; NULL parts count as such."""
    columns = [F.col(p) if isinstance(p, str) else p for p in parts]
    hashed = F.xxhash64(*[x for c in columns for x in (c.isNull(), c)])
    return hashed.bitwiseAND(F.lit((1 << 63) - 1))


def id_of_name(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), stable_id(name))


def derived_columns(table: str) -> dict[str, Column]:
    """Columns that a table is read with but that aren't stored, mostly ids: hashes take more room than all other columns, and these follow from them."""
    order = stable_id("email", "created_at")
    version = F.when(F.col("customer_since").isNotNull(), stable_id("email", "customer_since"))
    product = stable_id("sku", "product_since")
    product_version = F.when(F.col("version_since").isNotNull(), stable_id(product, "version_since"))
    found = {
        "orders": {"order_id": order, "user_id": stable_id("email")},
        "order_details": {"order_id": order, "product_id": product, "order_detail_id": stable_id(order, product, F.col("place") + 1)},
        "fact_sales": {"order_id": order, "sales_key": stable_id(order), "customer_key": version},
        "fact_order_details": {
            "sales_key": stable_id(order), "order_detail_key": stable_id(stable_id(order), product), "product_id": product, "product_key": product_version,
            "line_total": (F.col("quantity") * F.col("unit_price")).cast(MEASURE),
        },
    }
    return found.get(table, {})


def _extremes(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The least and the greatest row of every key and cut: the same unless rows differ."""
    state = F.struct(*values)
    return rows.groupBy(*key, CUT).agg(F.min(state).alias("_least"), F.max(state).alias("_greatest"))


def agreed_rows(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key and cut; keys whose rows differ within a cut are left out."""
    return _extremes(rows, key, values).where("_least <=> _greatest").select(*key, CUT, "_least.*")


def differing_keys(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The keys and cuts that ``agreed_rows`` leaves out."""
    return _extremes(rows, key, values).where("not _least <=> _greatest").select(*key, CUT)


def noted(table: str, reason: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``issues``."""
    item = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    return rows.select(CUT, F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), item.alias("item"))


def latest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The last row of every key, with its first cut as ``since``."""
    values = [c for c in rows.columns if c not in key]
    packed = F.max_by(F.struct(*values), CUT).alias("_last")
    return rows.groupBy(*key).agg(packed, F.min(CUT).alias("since")).select(*key, "_last.*", "since")


def as_of(history: str, cut: str | Column) -> Column:
    """The last entry of an array of (cut, ...) that is not after ``cut``."""
    at = F.col(cut) if isinstance(cut, str) else cut
    return F.array_max(F.filter(F.col(history), lambda entry: entry[CUT] <= at))


def versions(rows: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Type 2 versions of a key: its rows where a tracked value differs from the
    row before, NULL counting as a value, and the time until the next."""
    by_key = Window.partitionBy(key).orderBy(CUT)
    state = F.struct(*tracked)
    changed = rows.withColumn("_before", F.lag(state).over(by_key)).where(~F.col("_before").eqNullSafe(state))
    return changed.drop("_before").withColumns(
        {"record_start_date": F.col(CUT), "record_end_date": F.lead(CUT).over(by_key)}
    ).withColumn("is_active", F.col("record_end_date").isNull())


class History:
    """The tables of both layers; see the module's notes.

    ``calendar_range`` bounds the days that sales may fall on.  ``before`` holds
    the tables after an earlier cut, which this load goes on from; ``delivered``
    lists the cuts of each feed.  ``folder`` takes the new tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: dict[str, DataFrame],
        folder: str,
        calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
        *,
        delivered: dict[str, list[dt.datetime]],
        before: History | None = None,
    ):
        self.spark, self.calendar_range, self.before = spark, calendar_range, before
        self.cuts = sorted({c for cuts in delivered.values() for c in cuts})
        self.delivered = delivered
        last = before.cuts[-1] if before else None
        self.new_cuts = [c for c in self.cuts if before is None or c > last]
        self.catalogue_cuts = [c for c in sorted(delivered.get("product_feed", [])) if c in self.new_cuts]
        until = F.col(CUT) <= F.lit(self.cuts[-1]) if self.cuts else F.lit(False)
        self.feeds = {name: rows.where(until) for name, rows in feeds.items()}
        self.new = {name: rows.where(F.col(CUT) > F.lit(last)) if before else rows for name, rows in self.feeds.items()}
        self.files = Folder(spark, folder)
        self._frames: dict[str, DataFrame] = {}
        self._locks: defaultdict[str, RLock] = defaultdict(RLock)

    def added(self, name: str) -> DataFrame:
        """What this load adds to a table, written by whoever needs it first."""
        with self._locks[name]:  # tables may be asked for from several threads
            return self._added(name)

    def kept(self, name: str, build: Callable[[], DataFrame], cut: str | None = None) -> DataFrame:
        """A table that follows from these, written beside them once, with a folder for each value of ``cut``."""
        with self._locks[name]:
            return self._added(name, build, cut)

    def _added(self, name: str, build: Callable[[], DataFrame] | None = None, cut: str | None = None) -> DataFrame:
        if name not in self._frames:
            written = Folder(self.spark, f"{self.files.path}/_tables")
            if not written.has(name):
                rows: DataFrame = (build() if build else getattr(self, f"_{name}")()).drop(*derived_columns(name))
                place = f"{name}-{uuid.uuid4().hex}"  # its own, since others may write the same table now
                by, cut = None, cut or LOGS.get(name)
                if cut:
                    by = "order_month" if name.startswith("fact_") else "load_cut"
                    if by == "load_cut":
                        rows = rows.withColumn(by, F.date_format(cut, "yyyy-MM-dd"))
                    if name not in LARGE:
                        rows = rows.hint("rebalance", by)  # few files for each cut or month
                writer = (rows.write.partitionBy(by) if by else rows.write).option("compression", "zstd")
                writer.parquet(f"{self.files.path}/{place}")
                written.write_new(name, json.dumps({"place": place, "schema": rows.schema.jsonValue()}))
            table = json.loads(written.read(name))
            schema = StructType.fromJson(table["schema"])
            stored = self.spark.read.schema(schema).parquet(f"{self.files.path}/{table['place']}").drop("load_cut")
            self._frames[name] = stored.withColumns(derived_columns(name)) if derived_columns(name) else stored
        return self._frames[name]

    def stored(self, name: str) -> DataFrame:
        """A table of this module after this load."""
        if self.before and name in LOGS:
            return self.before.stored(name).unionByName(self.added(name))
        return self.added(name)

    def without_earlier(self, rows: DataFrame, name: str, key: list[str]) -> DataFrame:
        """Rows whose key the table ``name`` did not have before."""
        return rows.join(self.before.stored(name).select(*key), key, "left_anti") if self.before else rows

    def with_waiting(self, rows: DataFrame, name: str) -> DataFrame:
        """New rows and those that still waited before."""
        return rows.unionByName(self.before.stored(name).select(*rows.columns)) if self.before else rows

    # ------------------------------------------------------------ lookups, customers, promotions
    def _names(self, feed: str, column: str) -> DataFrame:
        return self.feeds[feed].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.min(CUT).alias("since"))

    def inferred(self, column: str) -> DataFrame:
        """Names that accepted catalogue snapshots use, with the first such cut."""
        used = self.stored("catalogue").where(F.col(column).isNotNull())
        return used.groupBy(F.col(column).alias("name")).agg(F.min(CUT).alias("since"))

    def _with_inferred(self, own: DataFrame, column: str) -> DataFrame:
        """Own names and inferred ones; ``own`` marks those that their own feed has."""
        inferred = self.inferred(column).withColumnRenamed("since", "inferred_since")
        return own.join(inferred, "name", "full").withColumns(
            {"own": F.col("since").isNotNull(), "since": F.least("since", "inferred_since")}
        )

    def _availability_statuses(self) -> DataFrame:
        named = self._with_inferred(self._names("availability_feed", "availability_status_name"), "availability_status_name")
        return named.select(stable_id("name").alias("availability_status_id"), F.col("name").alias("availability_status_name"), "own", "since")

    def _payment_methods(self) -> DataFrame:
        named = self._names("payment_method_feed", "payment_method_name")
        return named.select(stable_id("name").alias("payment_method_id"), F.col("name").alias("payment_method_name"), "since")

    def _order_statuses(self) -> DataFrame:
        named = self._names("order_status_feed", "order_status_name")
        return named.select(stable_id("name").alias("order_status_id"), F.col("name").alias("order_status_name"), "since")

    def _addresses(self) -> DataFrame:
        complete = self.new["user_feed"].dropna(subset=ADDRESS_REQUIRED)
        found = complete.groupBy(*ADDRESS_COLS).agg(F.min(CUT).alias("since"))
        named = found.select(stable_id(*ADDRESS_COLS).alias("address_id"), *ADDRESS_COLS, "since")
        return self.without_earlier(named, "addresses", ["address_id"])

    def _user_rows(self) -> DataFrame:
        agreed = agreed_rows(self.new["user_feed"].where("email is not null"), ["email"], USER_VALUES)
        valid = agreed.dropna(subset=["first_name", "last_name", *ADDRESS_REQUIRED])
        return valid.select("email", CUT, "first_name", "last_name", "phone_number", stable_id(*ADDRESS_COLS).alias("address_id"))

    def _users(self) -> DataFrame:
        return latest(self.stored("user_rows"), ["email"]).withColumn("user_id", stable_id("email"))

    def _promotion_rows(self) -> DataFrame:
        values = ["discount_percent", "start_date", "end_date", "is_active"]
        agreed = agreed_rows(self.feeds["promotion_feed"].where("code is not null"), ["code"], values)
        typed = agreed.where(flag_is_valid("is_active") & F.col("discount_percent").between(0, 100)).select(
            "code", CUT, "discount_percent", parse_feed_date("start_date").alias("start_date"),
            parse_feed_date("end_date").alias("end_date"), parse_flag("is_active").alias("is_active"),
        )
        return typed.dropna(subset=["start_date", "end_date"])

    def _promotions(self) -> DataFrame:
        rows = self.stored("promotion_rows")
        history = rows.groupBy("code").agg(F.collect_list(F.struct(CUT, "discount_percent")).alias("percents"))
        return latest(rows, ["code"]).join(history, "code").withColumn("promotion_id", stable_id("code"))

    # ------------------------------------------------------------ catalogue
    def brand_rows(self) -> DataFrame:
        return agreed_rows(self.feeds["brand_feed"].where("name is not null"), ["name"], ["description"])

    def _brands(self) -> DataFrame:
        named = self._with_inferred(latest(self.brand_rows(), ["name"]).select("name", "description", "since"), "brand_name")
        return named.select(stable_id("name").alias("brand_id"), "name", "description", "own", "since")

    def _category_rows(self) -> DataFrame:
        """The rows that put a name into the tree, with its parent or none.

        A child joins the tree if its parent is in it at that cut, at any depth.
        Names that get different parents within a cut are left as they were.
        """
        rows = self.feeds["category_feed"].where("name is not null and not name <=> parent_category_name")
        rows = rows.select("name", F.col("parent_category_name").alias("parent"), CUT).distinct()
        children = agreed_rows(rows.where("parent is not null"), ["name"], ["parent"])
        inferred = self.inferred("category_name").select(F.col("name").alias("parent"), F.col("since").alias("inferred"))
        known = roots = rows.where("parent is null").groupBy("name").agg(F.min(CUT).alias("since"))
        size = None
        while True:  # a round per level of the tree
            known = known.checkpoint()
            state = known.agg(F.count("*"), F.sum(F.unix_date(F.to_date("since")))).first()
            parents = known.select(F.col("name").alias("parent"), F.col("since").alias("own"))
            placed = (
                children.join(parents, "parent", "left").join(inferred, "parent", "left")
                .where(f"own <= {CUT} or inferred < {CUT}")
            )
            if state == size:
                break
            size = state
            known = known.union(placed.select("name", CUT)).groupBy("name").agg(F.min("since").alias("since"))
        return roots.select("name", F.col("since").alias(CUT), F.lit(None).cast("string").alias("parent")).union(placed.select("name", CUT, "parent"))

    def _categories(self) -> DataFrame:
        last = F.max_by("parent", F.when(F.col("parent").isNotNull(), F.col(CUT))).alias("parent")
        rows = self.added("category_rows").groupBy("name").agg(F.min(CUT).alias("since"), last)
        named = self._with_inferred(rows, "category_name")
        parent = id_of_name("parent")
        return named.select(stable_id("name").alias("category_id"), "name", parent.alias("parent_category_id"), "own", "since")

    def _winners(self) -> DataFrame:
        """The row that counts for each stock code of each new snapshot."""
        rows = self.new["product_feed"].where("sku is not null")
        return best_row_per_key(rows, [CUT, "sku"], snapshot_winner_order())

    def _stock_codes(self) -> DataFrame:
        """Per stock code, the cuts at which it counts as a product: ``spells`` of (since, until).

        A snapshot that would withdraw a product which a line, review or
        property refers to is refused; so are all its other changes.
        """
        lines = self.added("found_orders").groupBy("sku").agg(F.min(F.array_min("lines.ready")).alias("ready")).where("ready is not null")
        reviews = self._found_users().where("ready is not null").groupBy("sku").agg(F.min("ready").alias("ready"))
        used = lines.union(reviews).groupBy("sku").agg(F.min("ready").alias("ready"))
        described = self._agreed_properties().groupBy("sku").agg(F.collect_set(CUT).alias("described"))
        listed = self.added("winners").groupBy("sku").agg(
            F.collect_set(CUT).alias("listed"), F.collect_set(F.when(F.col("price") > 0, F.col(CUT))).alias("priced")
        )
        codes = listed.join(used, "sku", "full").join(described, "sku", "full")
        if self.before:
            known = self.before.stored("stock_codes").select("sku", "since", "used", "closed", F.col("ready").alias("was_ready"), F.col("accepted").alias("was_accepted"))
            codes = codes.join(known, "sku", "full").withColumn("ready", F.least("ready", "was_ready"))
        else:
            codes = codes.selectExpr("*", "cast(null as timestamp_ntz) since", "false used", f"cast(null as {SPELLS}) closed", "cast(null as array<timestamp_ntz>) was_accepted")
        codes = codes.checkpoint()
        refused: list = []
        while True:
            state = codes.select("*", self._followed(refused).alias("state"))
            first = state.agg(F.min("state.broken")).first()[0]
            if first is None:
                break
            refused.append(first)
        last = F.when(F.col("state.since").isNotNull(), F.array(F.struct("state.since", F.lit(None).cast("timestamp_ntz").alias("until"))))
        spells = F.concat("state.closed", F.coalesce(last, F.slice("state.closed", 1, 0)))
        accepted = F.array(*[F.lit(c) for c in self.catalogue_cuts if c not in refused]).cast("array<timestamp_ntz>")
        return state.select(
            "sku", "state.since", "state.used", "state.closed", "ready", spells.alias("spells"),
            F.concat(F.coalesce("was_accepted", F.slice(accepted, 1, 0)), accepted).alias("accepted"),
        )

    def _followed(self, refused: list) -> Column:
        """A stock code's fate over the new cuts, given the refused ones; ``broken`` is
        the first other cut that withdraws it while it is in use."""
        start = F.struct(
            "since", F.coalesce("used", F.lit(False)).alias("used"), F.lit(None).cast("timestamp_ntz").alias("broken"),
            F.coalesce("closed", F.array().cast(SPELLS)).alias("closed"),
        )
        synced = {c for c in self.catalogue_cuts if c not in refused}
        cuts = F.array(*[F.struct(F.lit(c).cast("timestamp_ntz").alias("cut"), F.lit(c in synced).alias("synced")) for c in self.new_cuts])
        cuts = cuts.cast("array<struct<cut:timestamp_ntz,synced:boolean>>")

        def has(column: str, cut: Column) -> Column:
            return F.coalesce(F.array_contains(column, cut), F.lit(False))

        def follow(state: Column, at: Column) -> Column:
            cut = at["cut"]
            gone = at["synced"] & state["since"].isNotNull() & ~has("listed", cut)
            spell = F.array(F.struct(state["since"].alias("since"), cut.alias("until")))
            since = F.when(gone, F.lit(None)).otherwise(
                F.coalesce(state["since"], F.when(at["synced"] & has("priced", cut), cut))
            )
            used = since.isNotNull() & (
                (state["used"] & ~gone) | F.coalesce(F.col("ready") <= cut, F.lit(False)) | has("described", cut)
            )
            return F.struct(
                since.cast("timestamp_ntz").alias("since"),
                used.alias("used"),
                F.coalesce(state["broken"], F.when(gone & state["used"], cut)).alias("broken"),
                F.when(gone, F.concat(state["closed"], spell)).otherwise(state["closed"]).alias("closed"),
            )

        return F.aggregate(cuts, start.cast(f"struct<since:timestamp_ntz,used:boolean,broken:timestamp_ntz,closed:{SPELLS}>"), follow)

    def _catalogue(self) -> DataFrame:
        """The winning rows of accepted new snapshots; ``spell`` is the cut since which the product exists."""
        rows = self.added("winners").join(self.added("stock_codes").select("sku", "spells", "accepted"), "sku").where(F.array_contains("accepted", F.col(CUT)))
        spell = F.filter("spells", lambda s: (s["since"] <= F.col(CUT)) & (s["until"].isNull() | (s["until"] > F.col(CUT))))
        return rows.withColumn("spell", F.get(spell, 0)["since"]).drop("spells", "accepted")

    def _product_rows(self) -> DataFrame:
        codes = self.stored("stock_codes").select("sku", "spells")
        until = F.get(F.filter("spells", lambda s: s["since"] == F.col("spell")), 0)["until"]
        return (
            self.stored("catalogue").where("price > 0 and spell is not null").join(codes, "sku")
            .withColumns({"product_id": stable_id("sku", "spell"), "since": F.col("spell"), "until": until})
            .drop("spell", "spells")
        )

    def _products(self) -> DataFrame:
        """Products of any time; those with ``until`` are withdrawn."""
        return latest(self.stored("product_rows").drop("since"), ["product_id"]).withColumns(
            {
                "category_id": id_of_name("category_name"),
                "brand_id": id_of_name("brand_name"),
                "availability_status_id": id_of_name("availability_status_name"),
            }
        )

    def _prices(self) -> DataFrame:
        """Each product's ``price`` now, and its ``prices`` since the cuts that changed it.

        A narrow table, so that lines find their prices without being shuffled unless there are very many products.
        """
        changes = versions(self.stored("product_rows").select("product_id", CUT, "price"), "product_id", ["price"])
        return changes.groupBy("product_id").agg(F.max_by("price", CUT).alias("price"), F.collect_list(F.struct(CUT, "price")).alias("prices"))

    def _product_after(self, ready: Column) -> Column:
        """The first of a stock code's ``spells`` that a row finds once it is ``ready``, and the cut ``at`` which it does."""
        later = F.filter("spells", lambda s: s["until"].isNull() | (s["until"] > ready))
        found = F.array_min(F.transform(later, lambda s: F.struct(F.greatest(s["since"], ready).alias("at"), s["since"].alias("since"))))
        return F.when(ready.isNotNull(), found)

    def _resolved(self, rows: DataFrame) -> DataFrame:
        """Adds the product and the cut at which rows that are ``ready`` find it, null for those that find none."""
        codes = self.added("stock_codes").select("sku", "spells")
        product = F.when(F.col("_found").isNotNull(), stable_id("sku", "_found.since"))
        return rows.join(codes, "sku", "left").withColumn("_found", self._product_after(F.col("ready"))).select(
            *rows.columns, F.col("_found.at").alias("loaded_at"), product.alias("product_id")
        )

    def _agreed_properties(self) -> DataFrame:
        rows = self.new["property_feed"].where("sku is not null and property_name is not null")
        return agreed_rows(rows, ["sku", "property_name"], ["property_value"])

    def _property_rows(self) -> DataFrame:
        """Properties load only at the cut that brings them, if the product exists then."""
        found = self._resolved(self._agreed_properties().withColumn("ready", F.col(CUT)))
        return found.where(f"loaded_at = {CUT}").drop("ready", "loaded_at")

    def _product_properties(self) -> DataFrame:
        rows = latest(self.stored("property_rows"), ["product_id", "sku", "property_name"])
        return rows.withColumn("property_id", stable_id("product_id", "property_name"))

    # ------------------------------------------------------------ orders, lines, reviews
    def customer_versions(self) -> DataFrame:
        """Per customer, the cuts at which a ``version`` began; there is none before the first."""
        return self.stored("dim_customer").groupBy("email").agg(F.sort_array(F.collect_list(CUT)).alias("versions"))

    def _sent_orders(self) -> DataFrame:
        """Per order in the new cuts, its ``first`` row and the cuts that were ``refused`` because their rows differ.

        On a first load they have their customer's ``versions`` too, so orders are dealt only here.
        """
        key, values = ["email", "created_at"], ["payment_method_name", "order_status_name", "promotion_code"]
        sent = self.new["order_feed"].dropna(subset=key).repartition("email")  # once for both groupings and the customers
        agreed = F.col("_least").eqNullSafe(F.col("_greatest"))
        found = _extremes(sent, key, values).groupBy(*key).agg(
            F.min_by(F.struct(CUT, "_least.*"), F.when(agreed, F.col(CUT))).alias("first"), F.collect_list(F.when(~agreed, F.col(CUT))).alias("refused")
        )
        return found if self.before else found.join(self.customer_versions(), "email", "left")

    def first_orders(self) -> DataFrame:
        """The row that decides an order not loaded before: its first cut's, unless rows differ there.

        ``versions`` are its customer's, null as long as there is none.
        """
        return self.added("first_orders") if self.before else self._first_sent("versions")

    def _first_sent(self, *more: str) -> DataFrame:
        return self.added("sent_orders").where("first is not null").select("email", "created_at", "first.*", *more)

    def _first_orders(self) -> DataFrame:
        key, rows = ["email", "created_at"], self.with_waiting(self._first_sent(), "waiting_orders")
        values = [c for c in rows.columns if c not in key]
        first = rows.groupBy(*key).agg(F.min_by(F.struct(*values), CUT).alias("_first")).select(*key, "_first.*")
        return self.without_earlier(first, "orders", key).join(self.customer_versions(), "email", "left")

    def _waiting_orders(self) -> DataFrame:
        return self.first_orders().where("versions is null").drop("versions")

    def _orders(self) -> DataFrame:
        known = self.first_orders().where("versions is not null")
        orders = known.withColumns({"loaded_at": F.greatest(CUT, F.get("versions", 0)), "decided": F.col(CUT)}).drop(CUT)
        for table, name, id_column, default in (
            ("payment_methods", "payment_method_name", "payment_method_id", DEFAULT_PAYMENT_METHOD),
            ("order_statuses", "order_status_name", "order_status_id", DEFAULT_ORDER_STATUS),
        ):
            lookup = self.stored(table).select(F.col(name).alias("_name"), F.col(id_column).alias("_id"), F.col("since").alias("_since"))
            known = F.col("_since") <= F.col("loaded_at")
            orders = orders.join(lookup, (F.col(name) == F.col("_name")) & known, "left").withColumn(
                name, F.coalesce("_name", F.lit(default))
            ).drop("_name", "_id", "_since")
            orders = orders.join(lookup, (F.col(name) == F.col("_name")) & known, "left").withColumnRenamed("_id", id_column).drop("_name", "_since")
        # Most orders have no promotion; only the others are matched.
        codes = self.stored("promotions").select(F.col("code").alias("promotion_code"), "promotion_id", "since")
        plain = orders.where("promotion_code is null").withColumn("promotion_id", F.lit(None).cast("long"))
        coded = orders.where("promotion_code is not null").join(codes, "promotion_code", "left")
        known = F.col("since") <= F.col("loaded_at")
        coded = coded.withColumns(
            {"promotion_id": F.when(known, F.col("promotion_id")), "promotion_code": F.when(known, F.col("promotion_code"))}
        ).drop("since")
        return plain.unionByName(coded)

    def _found_orders(self) -> DataFrame:
        """New and waiting lines by order and stock code, each with the cut since which it and its order are there.

        So what follows for an order's lines follows from single rows, and lines are dealt by order only here.
        """
        order = ["email", "created_at"]
        lines = self.new["order_line_feed"].where("email is not null and created_at is not null and sku is not null and quantity > 0")
        orders = self.stored("orders").select(*order, F.col("loaded_at").alias("_ordered"))
        found = self.with_waiting(lines, "waiting_lines").repartition(*order).join(orders, order, "left")
        ready = F.when(F.col("_ordered").isNotNull(), F.greatest(CUT, "_ordered")).alias("ready")
        return found.groupBy(*order, "sku").agg(F.collect_list(F.struct(ready, "quantity", CUT)).alias("lines"))

    def _found_products(self) -> DataFrame:
        """The same lines, each with the product that it finds, if any."""
        codes = self.added("stock_codes").select("sku", "spells")
        found = F.transform("lines", lambda line: F.struct(self._product_after(line["ready"]).alias("found"), line["quantity"].alias("quantity"), line[CUT].alias(CUT)))
        return self.added("found_orders").join(codes, "sku", "left").select("email", "created_at", "sku", found.alias("lines"))

    def found_lines(self) -> DataFrame:
        """New and waiting lines one by one, with the cut at which they load."""
        lines = self._found_products().select("email", "created_at", "sku", F.explode("lines").alias("line"))
        return lines.select("email", "created_at", "sku", "line.quantity", f"line.{CUT}", F.col("line.found.at").alias("loaded_at"))

    def _waiting_lines(self) -> DataFrame:
        return self.found_lines().where("loaded_at is null").select(self.feeds["order_line_feed"].columns)

    def _order_details(self) -> DataFrame:
        """The lines that first name a product on an order, repeats included; ``copies`` counts these."""
        order = ["email", "created_at"]
        found = F.filter("lines", lambda line: line["found"].isNotNull())
        found = F.array_sort(F.transform(found, lambda line: F.struct(line["found"]["at"].alias("at"), line["quantity"].alias("quantity"), line["found"]["since"].alias("since"))))
        rows = self._found_products().select(*order, "sku", found.alias("lines"))
        # A stock code that was withdrawn and came back is another product.
        rows = rows.select("*", F.explode(F.array_distinct("lines.since")).alias("since"))
        rows = rows.withColumn("lines", F.filter("lines", lambda line: line["since"] == F.col("since")))
        rows = rows.withColumn("lines", F.filter("lines", lambda line: line["at"] == F.col("lines")[0]["at"]))
        rows = rows.select(*order, "sku", F.col("since").alias("product_since"), F.size("lines").cast("long").alias("copies"), F.posexplode("lines").alias("place", "line"))
        rows = rows.withColumn("product_id", stable_id("sku", "product_since"))
        return self.without_earlier(rows, "order_details", [*order, "product_id"]).select(
            "product_id", *order, "sku", "product_since", "line.quantity", "copies", "place", F.col("line.at").alias("loaded_at")
        )

    def _found_users(self) -> DataFrame:
        """New and waiting reviews, with their customer and the cut since which both are there."""
        users = self.stored("users").select("email", "user_id", "since")
        valid = self.new["review_feed"].where("email is not null and sku is not null and rating between 1 and 5")
        found = self.with_waiting(valid, "waiting_reviews").join(users, "email", "left")
        return found.withColumn("ready", F.when(F.col("user_id").isNotNull(), F.greatest(CUT, "since"))).drop("since")

    def _found_reviews(self) -> DataFrame:
        return self._resolved(self._found_users())

    def _waiting_reviews(self) -> DataFrame:
        return self.added("found_reviews").where("loaded_at is null").select(self.feeds["review_feed"].columns)

    def _reviews(self) -> DataFrame:
        content = ["user_id", "product_id", "rating", "comment"]
        found = self.added("found_reviews").where("loaded_at is not null").withColumn("_id", stable_id(*content))
        if self.before:
            known = self.before.stored("reviews").select(stable_id(*content).alias("_id"))
            found = found.join(known, "_id", "left_anti")
        same = Window.partitionBy(*content)
        found = found.withColumn("_first", F.min("loaded_at").over(same)).where("loaded_at = _first")
        numbered = found.withColumn("_n", F.row_number().over(same.orderBy(CUT)))
        return numbered.select(
            stable_id(*content, "_n").alias("review_id"), "user_id", "product_id",
            "email", "sku", "rating", "comment", "loaded_at",
        )

    def _order_totals(self) -> DataFrame:
        return order_totals(self.stored("orders"), self.stored("order_details"), self.stored("prices"))

    def op_table(self, name: str) -> DataFrame:
        """An operational table after the last cut."""
        rows = self.stored(name)
        if name == "products":
            rows = rows.where("until is null")
        return rows.select(*OP_COLUMNS[name])

    def op_table_at(self, name: str, cut: dt.datetime) -> DataFrame:
        """The rows that a table had after a cut, with the values they have now."""
        rows = self.stored(name)
        arrived = "since" if "since" in rows.columns else "loaded_at"
        rows = rows.where(F.col(arrived) <= F.lit(cut))
        if name == "products":
            rows = rows.where(F.col("until").isNull() | (F.col("until") > F.lit(cut)))
        return rows.select(*OP_COLUMNS[name])

    def rejects(self) -> DataFrame:
        """Order, line and review rows that never load, with the first reason that applies."""
        users = self.stored("users").select("email", F.lit(True).alias("_user"))
        orders = self.stored("orders").select("email", "created_at", "order_id", F.col("loaded_at").alias("_ordered"))
        codes = self.stored("stock_codes").select("sku", F.col("spells").alias("_spells"))
        key, values = ["email", "created_at"], ["payment_method_name", "order_status_name", "promotion_code"]

        sent = self.feeds["order_feed"]
        refused = differing_keys(sent, key, values).join(self.stored("orders").select(*key, F.col("decided").alias("_decided")), key, "left")
        refused = refused.where(f"_decided is null or {CUT} < _decided").select(*key, CUT, F.lit(True).alias("_refused"))
        order_rows = sent.join(users, "email", "left").join(refused, [*key, CUT], "left").withColumn(
            "reason",
            F.when(F.col("email").isNull() | F.col("created_at").isNull(), "null_key").when(F.col("_user").isNull(), "unknown_user").when(F.col("_refused"), "conflict"),
        ).select(F.lit("order").alias("feed"), *key, F.lit(None).cast("string").alias("sku"), CUT, "reason")

        # A row finds its product if that exists at some time after the row is ready.
        def found(ready: Column) -> Column:
            return F.coalesce(F.exists("_spells", lambda s: s["until"].isNull() | (s["until"] > ready)), F.lit(False))

        lines = self.feeds["order_line_feed"].join(users, "email", "left").join(orders, key, "left").join(codes, "sku", "left")
        line_rows = lines.withColumn(
            "reason",
            F.when(F.col("email").isNull() | F.col("created_at").isNull() | F.col("sku").isNull(), "null_key").when(F.col("_user").isNull(), "unknown_user")
            .when(F.col("order_id").isNull(), "unknown_order").when(~found(F.greatest(CUT, "_ordered")), "unknown_product")
            .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), "rule"),
        ).select(F.lit("line").alias("feed"), *key, "sku", CUT, "reason")

        reviews = self.feeds["review_feed"].join(users, "email", "left").join(codes, "sku", "left")
        review_rows = reviews.withColumn(
            "reason",
            F.when(F.col("email").isNull() | F.col("sku").isNull(), "null_key").when(F.col("_user").isNull(), "unknown_user")
            .when(~found(F.col(CUT)), "unknown_product").when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), "rule"),
        ).select(F.lit("review").alias("feed"), "email", F.lit(None).cast("timestamp_ntz").alias("created_at"), "sku", CUT, "reason")
        every = order_rows.union(line_rows).union(review_rows).where("reason is not null")
        return every.select("feed", "email", "created_at", "sku", CUT, "reason")

    # ------------------------------------------------------------ warehouse
    def _dim_time(self) -> DataFrame:
        return calendar(self.spark, *self.calendar_range)

    def _dim_address(self) -> DataFrame:
        return self.stored("addresses").withColumn("address_key", F.col("address_id"))

    def _dim_customer(self) -> DataFrame:
        rows = self.stored("user_rows").select(
            "email", CUT, full_name_strict("first_name", "last_name").alias("customer_full_name"), "phone_number",
            F.col("address_id").alias("address_key"),
        )
        found = versions(rows, "email", ["customer_full_name", "phone_number", "address_key"])
        return found.withColumns({"customer_key": stable_id("email", CUT), "since": F.col(CUT)})

    def _dim_category(self) -> DataFrame:
        return self.stored("categories").select(
            F.col("category_id").alias("category_key"), "category_id", F.col("name").alias("category_name"),
            F.col("parent_category_id").alias("parent_category_key"), "since",
        )

    def _dim_brand(self) -> DataFrame:
        return self.stored("brands").select(
            F.col("brand_id").alias("brand_key"), "brand_id", F.col("name").alias("brand_name"),
            F.col("description").alias("brand_description"), "since",
        )

    def _dim_availability_status(self) -> DataFrame:
        return self.stored("availability_statuses").withColumnRenamed("availability_status_id", "availability_status_key")

    def _dim_payment_method(self) -> DataFrame:
        return self.stored("payment_methods").withColumnRenamed("payment_method_id", "payment_method_key")

    def _dim_order_status(self) -> DataFrame:
        return self.stored("order_statuses").withColumnRenamed("order_status_id", "order_status_key")

    def _dim_promotion(self) -> DataFrame:
        return self.stored("promotions").withColumns({"promotion_key": F.col("promotion_id"), "promotion_name": F.col("code")})

    def _dim_product(self) -> DataFrame:
        rows = self.stored("product_rows").select(
            "product_id", "sku", CUT, F.col("name").alias("product_name"), id_of_name("category_name").alias("category_key"),
            id_of_name("brand_name").alias("brand_key"), F.col("price").alias("current_price"),
            id_of_name("availability_status_name").alias("availability_status_key"),
        )
        tracked = ["product_name", "category_key", "brand_key", "current_price", "availability_status_key"]
        found = versions(rows, "product_id", tracked)
        return found.withColumns({"product_key": stable_id("product_id", CUT), "since": F.col(CUT)})

    def _priced_lines(self) -> DataFrame:
        """New order lines at the price in force when they were loaded."""
        prices = self.stored("prices").select("product_id", "prices")
        return self.added("order_details").join(prices, "product_id").withColumn("unit_price", as_of("prices", "loaded_at")["price"]).drop("prices")

    def _fact_sales(self) -> DataFrame:
        """An order as it stood when its first lines were loaded."""
        sums = self.line_sums(self._priced_lines().withColumn("since", F.col("loaded_at")))
        first = F.min_by(F.struct(*[c for c in sums.columns if c != "order_id"]), "since").alias("_first")
        sums = self.without_earlier(sums.groupBy("order_id").agg(first).select("order_id", "_first.*"), "fact_sales", ["order_id"])
        return self.sales_of(sums, self._on_calendar("order_date_key"))

    def _on_calendar(self, day: str | Column) -> Column:
        return F.to_date(day).between(*map(F.lit, self.calendar_range))

    def line_sums(self, lines: DataFrame) -> DataFrame:
        """Per order and ``since``: items, lines and value at ``unit_price``.

        Lines are dealt by order here, which also serves to group or join the sums by order.
        """
        return lines.select("order_id", "since", "quantity", "unit_price").repartition("order_id").groupBy("order_id", "since").agg(
            F.sum("quantity").cast("long").alias("total_quantity"), F.count("*").alias("line_count"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)").alias("_total"),
        )

    def sales_of(self, sums: DataFrame, on_days: Column) -> DataFrame:
        """Rows of the sales fact for the orders in ``sums``, as things stood at ``since``."""
        orders = self.stored("orders").join(sums, "order_id").withColumn("order_date_key", F.to_date("created_at"))
        orders = orders.where(on_days)
        if self.before:  # customers may have newer versions than when their orders were loaded
            orders = orders.drop("versions").join(self.customer_versions(), "email", "left")
        percents = self.stored("promotions").select("promotion_id", "percents")
        plain = orders.where("promotion_id is null").withColumn("_percent", F.lit(None).cast("decimal(5,2)"))
        coded = orders.where("promotion_id is not null").join(percents, "promotion_id", "left")
        coded = coded.withColumn("_percent", as_of("percents", "since")["discount_percent"]).drop("percents")

        def discount(amount: Column) -> Column:
            return F.coalesce(round_money(percent_of(amount, F.col("_percent"))), F.lit(0)).cast(MEASURE)

        version = F.array_max(F.filter("versions", lambda begun: begun <= F.col("since")))
        return plain.unionByName(coded).withColumn("customer_since", version).select(
            stable_id("order_id").alias("sales_key"), "order_id", "email", "created_at", "order_date_key",
            "customer_since", F.when(F.col("customer_since").isNotNull(), stable_id("email", "customer_since")).alias("customer_key"),
            F.col("payment_method_id").alias("payment_method_key"), F.col("order_status_id").alias("order_status_key"),
            F.col("promotion_id").alias("promotion_key"), "total_quantity", F.col("_total").cast(MEASURE).alias("total_revenue"),
            discount(F.col("_total")).alias("total_discount"),
            discount(F.col("_total") * F.col("line_count")).alias("total_discount_compat"), "line_count",
            F.date_format("order_date_key", "yyyy-MM").alias("order_month"), "since",
        )

    def _fact_order_details(self) -> DataFrame:
        """Every order with lines on a day of the calendar has a sale."""
        return self.sold_lines(self._priced_lines().where(self._on_calendar("created_at")))

    def sold_lines(self, lines: DataFrame) -> DataFrame:
        """One row per sale and product, from lines of orders with a sale; products named twice on an order at once are left out."""
        found = self.stored("dim_product").groupBy("product_id").agg(F.collect_list(F.struct(CUT, "product_key")).alias("_versions"))
        lines = lines.where("copies = 1").withColumn("sales_key", stable_id("order_id")).join(found, "product_id", "left")
        return lines.withColumn("_version", as_of("_versions", "loaded_at")).select(
            stable_id("sales_key", "product_id").alias("order_detail_key"), "sales_key", F.col("_version.product_key").alias("product_key"),
            "product_id", "product_since", F.col(f"_version.{CUT}").alias("version_since"), "email", "created_at", "sku",
            "quantity", "unit_price", (F.col("quantity") * F.col("unit_price")).cast(MEASURE).alias("line_total"),
            F.date_format("created_at", "yyyy-MM").alias("order_month"), F.col("loaded_at").alias("since"),
        )

    def current_lines(self) -> DataFrame:
        """All order lines at the products' prices after the last cut."""
        prices = self.stored("prices").select("product_id", F.col("price").alias("unit_price"))
        return self.stored("order_details").join(prices, "product_id").withColumn("since", F.lit(self.cuts[-1]).cast("timestamp_ntz"))

    def _fact_promotion_effectiveness(self) -> DataFrame:
        return promotion_summary(self.stored("order_totals"), self.stored("promotions"))

    def dw_table(self, name: str) -> DataFrame:
        """A warehouse table after the last refresh."""
        return self.stored(name).select(*DW_COLUMNS[name])

    # ------------------------------------------------------------ what was refused
    def _customer_issues(self) -> DataFrame:
        """The part of ``issues`` on addresses and customers."""
        rows = self.new["user_feed"]
        no_address = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in ADDRESS_REQUIRED])
        return reduce(DataFrame.unionByName, [
            noted("addresses", "not_null", rows.where(no_address), ["email", *ADDRESS_COLS]),
            noted("users", "not_null", rows.where(F.col("first_name").isNull() | F.col("last_name").isNull() | no_address), ["email"]),
            noted("users", "conflict", differing_keys(rows.dropna(subset=["email"]), ["email"], USER_VALUES), ["email"]),
        ])

    def _issues(self) -> DataFrame:
        """New feed rows that did not load, or not as they came, with the reason and their key.

        ``waiting`` rows did not load with their own cut and are tried again at every later one.
        """
        found = [self.added("customer_issues")]

        def note(table: str, reason: str, rows: DataFrame, key: list[str]) -> None:
            found.append(noted(table, reason, rows, key))

        def conflicts(table: str, rows: DataFrame, key: list[str], values: list[str]) -> None:
            note(table, "conflict", differing_keys(rows.dropna(subset=key), key, values), key)

        new = self.new
        tree = new["category_feed"].select("name", F.col("parent_category_name").alias("parent"), CUT)
        note("categories", "self_parent", tree.where("name = parent"), ["name"])
        children = tree.where("name is not null and parent is not null and name != parent")
        conflicts("categories", children, ["name"], ["parent"])
        named = self.stored("categories").select(F.col("name").alias("parent"), "since")
        note("categories", "unknown_parent", children.join(named, "parent", "left").where(f"since is null or since > {CUT}"), ["name", "parent"])
        conflicts("brands", new["brand_feed"], ["name"], ["description"])
        promotion = ["discount_percent", "start_date", "end_date", "is_active"]
        conflicts("promotions", new["promotion_feed"], ["code"], promotion)
        loaded = self.stored("promotion_rows").select("code", CUT)
        note("promotions", "rule", new["promotion_feed"].where("code is not null").join(loaded, ["code", CUT], "left_anti"), ["code", *promotion])
        note("products", "price", self.added("winners").where("price is null or price <= 0"), ["sku", "price"])
        accepted = self.added("stock_codes").select(F.explode("accepted").alias(CUT)).distinct()
        note("products", "refused_cut", new["product_feed"].select(CUT).distinct().join(accepted, CUT, "left_anti"), [CUT])
        conflicts("product_properties", new["property_feed"], ["sku", "property_name"], ["property_value"])
        known = self.added("property_rows").select("sku", "property_name", CUT)
        note("product_properties", "unknown_product", self._agreed_properties().join(known, ["sku", "property_name", CUT], "left_anti"), ["sku", "property_name"])
        order = ["email", "created_at"]
        note("orders", "conflict", self.added("sent_orders").select(*order, F.explode("refused").alias(CUT)), order)
        fresh = F.col(CUT) >= F.lit(self.new_cuts[0])
        late = F.col("loaded_at").isNull() | (F.col("loaded_at") > F.col(CUT))
        note("orders", "waiting", self.first_orders().where(fresh).where(f"versions is null or versions[0] > {CUT}"), order)
        note("order_details", "quantity", new["order_line_feed"].where("quantity is null or quantity <= 0"), [*order, "sku", "quantity"])
        note("order_details", "waiting", self.found_lines().where(fresh & late), [*order, "sku"])
        pairs = self.added("order_details").where("copies > 1").select("email", "created_at", "sku", F.col("loaded_at").alias(CUT)).distinct()
        note("order_details", "repeated_pair", pairs, [*order, "sku"])
        note("reviews", "rule", new["review_feed"].where("rating is null or rating not between 1 and 5"), ["email", "sku", "rating"])
        note("reviews", "waiting", self.added("found_reviews").where(fresh & late), ["email", "sku"])
        outside = self.added("order_details").where(~self._on_calendar("created_at")).groupBy("order_id", *order).agg(F.min("loaded_at").alias(CUT))
        note("fact_sales", "outside_calendar", self.without_earlier(outside, "order_details", ["order_id"]), order)
        note("fact_order_details", "repeated_pair", pairs, [*order, "sku"])
        return reduce(DataFrame.unionByName, found)

    # ------------------------------------------------------------ rows per cut
    def row_counts(self, warehouse: bool) -> DataFrame:
        """(extracted_at, table_name, row_count) after every cut."""
        changes = []
        for name in DW_TABLES if warehouse else OP_TABLES:
            rows = self.stored(name)
            since = "since" if "since" in rows.columns else "loaded_at"
            if name == "dim_time":
                rows, since = rows.withColumn("since", F.lit(self.cuts[0]).cast("timestamp_ntz")), "since"
            if name == "products":
                rows = self.stored("product_rows").select("product_id", "since", "until").distinct()
                ended = rows.where("until is not null").groupBy(F.col("until").alias("at")).agg((-F.count("*")).alias("n"))
                changes.append(ended.withColumn("table_name", F.lit(name)))
            changes.append(rows.groupBy(F.col(since).alias("at")).agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name)))
        names = DW_TABLES if warehouse else OP_TABLES
        every = self.spark.createDataFrame([(c, n) for c in self.cuts for n in names], "extracted_at timestamp_ntz, table_name string")
        changed = reduce(DataFrame.unionByName, changes)
        return every.join(changed, (every.table_name == changed.table_name) & (changed["at"] <= every.extracted_at), "left").groupBy(
            every.extracted_at, every.table_name
        ).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))
