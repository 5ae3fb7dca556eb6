"""CSV export conventions survive a typed re-read."""

import datetime as dt
from decimal import Decimal

from cartwheel.plans.exports import rows_differing
from cartwheel.sources.csv import read_csv, write_csv


def test_roundtrip_keeps_nulls_empties_quotes_and_breaks(spark, scratch):
    # Made-up review texts with the awkward characters real comments carry.
    rows = [
        ("a@example.test", "Loved it, \"really\"", Decimal("12.50"), 3, dt.datetime(2024, 7, 3, 14, 5)),
        ("b@example.test", "", None, None, dt.datetime(2024, 12, 30, 2, 0)),
        ("c@example.test", None, Decimal("0.00"), 0, None),
        (" d@example.test ", "two\nlines ✨ curly ’ apostrophe", Decimal("-1.00"), -5, dt.datetime(2025, 1, 1, 0, 0)),
        ("e@example.test", "   ", Decimal("99999999.99"), 7, dt.datetime(2024, 2, 1, 2, 0)),
    ]
    schema = "email string, comment string, price decimal(10,2), qty int, at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0
    got = {r["email"]: r for r in back.collect()}
    assert got["b@example.test"]["comment"] == "" and got["c@example.test"]["comment"] is None
    assert got["e@example.test"]["comment"] == "   "


def test_differing_rows_are_counted_in_both_directions(spark):
    one = spark.createDataFrame([("a", None), ("a", None), ("", "b"), ("c", "d")], "x string, y string")
    other = spark.createDataFrame([("a", None), (None, "a"), ("", "b"), (None, "b")], one.schema)
    assert rows_differing(one, other) == (4, 4, 4)
    assert rows_differing(one, one.orderBy("x")) == (4, 4, 0)
    assert rows_differing(one, one.limit(0)) == (4, 0, 4)
