"""Scalar column helpers, all built-in Spark expressions (JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Month-first feed time format, e.g. '7/3/2024 14:00'.
FEED_TIME_FORMAT = "M/d/yyyy H:mm"
# Text form of timestamps inside report keys.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def key_text(*cols: str | Column) -> Column:
    """Business key as text: parts joined by '|', NULL parts empty,
    timestamps as yyyy-MM-dd HH:mm:ss."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def full_name_strict(first: str, last: str) -> Column:
    """``first || ' ' || last``: NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def full_name_lenient(first: str, last: str) -> Column:
    """``CONCAT(first, ' ', last)``: a NULL part counts as empty text."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def parse_feed_date(c: str) -> Column:
    """Calendar date of month-first feed text with a time; NULL if unparsable."""
    return F.to_date(F.try_to_timestamp(F.col(c), F.lit(FEED_TIME_FORMAT)))


def parse_flag(c: str) -> Column:
    """'1' -> true, '0' -> false, NULL or '' -> NULL (other text: NULL too;
    use :func:`flag_is_valid` to tell those apart)."""
    return F.when(F.col(c) == "1", F.lit(True)).when(F.col(c) == "0", F.lit(False))


def flag_is_valid(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).isin("0", "1", "")


def round_money(x: Column, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(x, scale)


def percent_of(amount: Column, percent: Column) -> Column:
    """Exact ``amount * percent / 100`` in decimals (no floating point)."""
    return amount * percent / F.lit(100).cast(T.DecimalType(3, 0))


def decimal_text(c: Column) -> Column:
    """Plain decimal text without exponent or trailing fractional zeros."""
    s = c.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(s.contains("."), trimmed).otherwise(s)
