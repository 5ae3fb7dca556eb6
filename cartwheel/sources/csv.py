"""CSV export and typed import in the shop's conventions.

Header row, comma delimiter, UTF-8; a field holding a comma, double quote or
line break is quoted with inner quotes doubled; NULL is an empty unquoted
field and an empty string a quoted one; timestamps are month-first without
padding (``M/d/yyyy H:mm``); decimals are plain.  Reading binds columns by
position to a declared schema (header names are ignored), reads quoted line
breaks (``multiLine``) and fails on any malformed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import FEED_TIME_FORMAT
from cartwheel.sources.feeds import FEED_SCHEMAS

# Marks a quoted empty field while reading, so that it can become '' again
# instead of NULL (Spark maps both empty forms to its null value).
EMPTY_MARK = "\u0001empty\u0001"


def csv_options() -> dict[str, object]:
    return {
        "header": True, "sep": ",", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": FEED_TIME_FORMAT,
        "timestampFormat": FEED_TIME_FORMAT,
    }


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**csv_options()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    options = csv_options() | {"emptyValue": EMPTY_MARK}
    raw = spark.read.schema(schema).options(**options, enforceSchema=True, multiLine=True, mode="FAILFAST").csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def read_csv_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """A feed from its CSV exports, ``<name>.csv``: one file or a folder of them."""
    schema = T.StructType.fromDDL(FEED_SCHEMAS[name])
    return read_csv(spark, f"{feed_dir.rstrip('/')}/{name}.csv", schema)
