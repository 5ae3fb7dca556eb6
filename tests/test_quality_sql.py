"""Feed checks against their DuckDB statements on the smallest feeds."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from cartwheel.plans import quality, quality_sql
from cartwheel.sources.feeds import FEEDS

CASES = [
    ("check_not_null", quality.check_not_null, quality_sql.CHECK_NOT_NULL),
    ("check_unique", quality.check_unique, quality_sql.CHECK_UNIQUE),
    ("check_rule", quality.check_rule, quality_sql.CHECK_RULE),
    ("duplicate_feed_rows", quality.duplicate_feed_rows, quality_sql.DUPLICATE_FEED_ROWS),
    ("late_order_lines", quality.late_order_lines, quality_sql.LATE_ORDER_LINES),
    ("product_snapshot_winners", quality.product_snapshot_winners, quality_sql.PRODUCT_SNAPSHOT_WINNERS),
]


def normal(v):
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


@pytest.fixture(scope="module")
def feeds_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def con(feeds_dir):
    c = duckdb.connect()
    for f in FEEDS:
        c.execute(f"create view {f} as select * from read_parquet('{feeds_dir}/{f}.parquet')")
    return c


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, con, feeds_dir, name, job, sql):
    got = sorted((tuple(normal(v) for v in r) for r in job(spark, feeds_dir).collect()), key=repr)
    want = sorted((tuple(normal(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
