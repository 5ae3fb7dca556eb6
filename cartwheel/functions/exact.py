"""Exact decimal results where Spark's own operators would round early.

``avg`` of a decimal rounds its quotient at a fixed scale and ``avg`` of an
integer is a double; a mean "rounded half away from zero to 2 places from
the exact value" is instead computed from the exact sum and count with
integer division (``div`` on decimals is exact).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fractional digits kept when scaling a numerator to an integer.
NUM_SCALE = 8


def with_rounded_quotient(df: DataFrame, num: Column, den: Column, out: str, scale: int = 2) -> DataFrame:
    """Add ``out`` = ``num / den`` rounded half away from zero to ``scale``
    places, computed exactly.  ``num`` may carry up to ``NUM_SCALE``
    fractional digits; ``den`` is an integer.  NULL when ``den`` is 0/NULL."""
    u, d = f"_{out}_u", f"_{out}_d"
    shift = NUM_SCALE - scale
    df = df.withColumn(u, (num.cast(T.DecimalType(38, NUM_SCALE)) * F.lit(10 ** NUM_SCALE))
                       .cast(T.DecimalType(38, 0)))
    df = df.withColumn(d, (den.cast(T.DecimalType(38, 0)) * F.lit(10 ** shift)).cast(T.DecimalType(38, 0)))
    q = F.expr(f"(2 * abs(`{u}`) + `{d}`) div (2 * `{d}`)")
    signed = F.when(F.col(u) < 0, -q).otherwise(q)
    value = (signed.cast(T.DecimalType(38, 0)) / F.lit(10 ** scale)).cast(T.DecimalType(38, scale))
    df = df.withColumn(out, F.when(F.col(d) == 0, F.lit(None).cast(T.DecimalType(38, scale))).otherwise(value))
    return df.drop(u, d)
