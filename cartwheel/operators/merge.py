"""Choosing one row of several."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_row_per_key(df: DataFrame, key: list[str], order: list[Column], count_col: str | None = None) -> DataFrame:
    """``DISTINCT ON (key) ... ORDER BY``: keep the first row of each key.

    Spark plans ``row_number() == 1`` over a key-partitioned window as a
    per-key top-1 (``WindowGroupLimit``), so only one row per key survives
    the sort.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return out.filter(F.col("_rank") == 1).drop("_rank")
