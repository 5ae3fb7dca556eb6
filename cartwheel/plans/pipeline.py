"""Access to both layers, for every report and load.

``refresh`` loads the cuts that were delivered since the last time, in one pass
(see ``plans.history``), and then marks them, one small file for each cut.  A cut
counts as loaded once it is marked.  A job that names the ``tables`` it needs leaves
the others for whoever asks for them first.  A run that stopped before marking leaves
nothing behind that others read; one that stopped while marking is completed by the next.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Iterable
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.concurrency import parallel
from cartwheel.plans.history import CARRIED, CUT, LAYOUT, LOGS, History
from cartwheel.plans.layout import CALENDAR_END, CALENDAR_START
from cartwheel.session import apply_job_conf, state_root
from cartwheel.sources.csv import read_csv_feed
from cartwheel.sources.feeds import FEEDS, feed_path, read_feed
from cartwheel.sources.files import Folder

EVERY = (*LOGS, *CARRIED)
"""The tables from which all others follow."""
Rows = dict[str, dict[str, int]]
"""Rows of each feed by cut."""


def counted_rows(feeds: dict[str, DataFrame]) -> Rows:
    counted = reduce(DataFrame.union, [f.groupBy(CUT).count().select(F.lit(name), CUT, "count") for name, f in feeds.items()])
    found: Rows = {name: {} for name in feeds}
    for name, cut, n in counted.collect():  # one per feed and month
        found[name][cut.isoformat()] = n
    return found


def delivered_rows(spark: SparkSession, feeds: dict[str, DataFrame], paths: list[str], root: str) -> Rows:
    """Counts the rows of every cut once, and again when a feed's files have changed."""
    stamp = hashlib.sha256(repr([Folder(spark, p).state() for p in paths]).encode()).hexdigest()[:16]
    known = Folder(spark, f"{root}/deliveries")
    if not known.has(stamp):
        known.write_new(stamp, json.dumps(counted_rows(feeds)))
    return json.loads(known.read(stamp))


def load(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    rows: Rows,
    root: str,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    until: dt.datetime | None = None,
    tables: Iterable[str] = EVERY,
) -> History:
    """The layers after the last cut in ``rows``, or after ``until``.

    ``tables`` are written before new cuts are marked, others when they are first asked for.

    Loaded cuts stay as they are.  If one of them has other rows now, or one was
    delivered before the last loaded one, everything is loaded anew beside it.
    """
    by_cut = {c: {f: n[c] for f, n in rows.items() if c in n} for c in sorted({c for n in rows.values() for c in n})}
    if until:
        by_cut = {c: n for c, n in by_cut.items() if c <= until.isoformat()}
    for attempt in count():
        folder = Folder(spark, f"{root}/{attempt}")
        marks = Folder(spark, f"{folder.path}/marks")
        marked = marks.names()
        state = json.loads(marks.read(marked[-1])) if marked else {"loads": [], "rows": {}}
        if all(by_cut.get(c, n) == n for c, n in state["rows"].items()) and list(by_cut)[: len(state["rows"])] == list(state["rows"])[: len(by_cut)]:
            break

    def mark(state: dict) -> None:
        for cut in state["loads"][-1]["cuts"]:
            marks.write_new(cut.replace(":", "-"), json.dumps(state))

    def opened(entry: dict, before: History | None) -> History:
        last = entry["cuts"][-1]
        delivered = {f: [dt.datetime.fromisoformat(c) for c in n if c <= last] for f, n in rows.items()}
        return History(spark, feeds, f"{folder.path}/{entry['folder']}", calendar_range, delivered=delivered, before=before)

    if state["loads"] and len(marked) < len(state["rows"]):
        mark(state)
    history = None
    for entry in state["loads"]:
        history = opened(entry, history)
    new = [c for c in by_cut if c not in state["rows"]]
    if new or history is None:
        entry = {"folder": f"load-{len(state['loads'])}-{uuid.uuid4().hex[:8]}", "cuts": new}
        if not new:
            return History(spark, feeds, f"{folder.path}/{entry['folder']}", calendar_range, delivered={})
        history = opened(entry, history)
    steps = [partial(history.stored, name) for name in tables]
    if steps:
        parallel(*steps)
    if new:
        mark({"loads": [*state["loads"], entry], "rows": by_cut})
    return history


def refresh(
    spark: SparkSession,
    feed_dir: str,
    root: str | None = None,
    *,
    csv: bool = False,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    until: dt.datetime | None = None,
    tables: Iterable[str] = EVERY,
) -> History:
    """The layers as they are after the last cut in ``feed_dir``, with at least ``tables`` written.

    The feeds are Parquet, or with ``csv`` the shop's CSV exports.  Sales on
    days outside ``calendar_range`` stay out of the facts.
    """
    apply_job_conf(spark)
    read = read_csv_feed if csv else read_feed
    feeds = {name: read(spark, feed_dir, name) for name in FEEDS}
    first, last = calendar_range
    place = f"{root or state_root(spark, feed_dir)}/history-{LAYOUT}-{first:%Y%m%d}-{last:%Y%m%d}{'-csv' * csv}"
    paths = [feed_path(feed_dir, name).replace(".parquet", ".csv" if csv else ".parquet") for name in FEEDS]
    return load(spark, feeds, delivered_rows(spark, feeds, paths, place), place, calendar_range, until, tables)
