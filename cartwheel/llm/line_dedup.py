"""Removal of passages that repeat earlier text.

Texts are taken apart at line feeds and sentence ends.  Every three consecutive
parts form a window, and so do one or two that hold fifty words.  Where a window
occurs again, in the same document or another, the parts of the later occurrence
go; windows that overlap there take out one whole passage.  A single short part
that repeats, such as a heading, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table

WINDOW = 3
"""Parts in a window of any length."""
LONG = 50
"""Words from which on fewer parts are a window too."""
PART_ENDS = r"(?<=\n)|(?<=[.!?][\"')\]\u201d\u2019\u00bb]?[\x20\t])|(?<=[\u3002\uff01\uff1f])(?!\n)"
BLANK = " \t\r\n"
HOT = 1000
"""A window that makes up more than one in ``HOT`` of a sample's is matched by broadcast: there are at most so many."""
SAMPLED_TEXTS = 20_000


def _spaced(part: Column) -> Column:
    return F.when(part.contains("\t") | part.contains("\r"), F.translate(part, "\t\r", "  ")).otherwise(part)


def _part_hashes(texts: DataFrame) -> DataFrame:
    """(key, version, hashes, words) of each text's parts, blanks around them aside."""
    parts = F.transform(F.split("text", PART_ENDS, -1), lambda part: F.btrim(part, F.lit(BLANK)))
    return texts.where("text is not null").select("key", "version", parts.alias("parts")).select(
        "key",
        "version",
        F.transform("parts", lambda part: F.xxhash64(part)).alias("hashes"),
        F.transform("parts", lambda part: F.size(F.array_remove(F.split(_spaced(part), " "), ""))).alias("words"),
    )


def _windows(parts: DataFrame) -> DataFrame:
    """(one, two, place, size) of every window; ``one`` and ``two`` are hashes of its parts."""

    def after(column: str, n: int) -> Column:
        return F.slice(column, n + 1, F.size(column)).alias(f"{column}{n}")

    lined_up = F.arrays_zip(*[after(c, n) for c in ("hashes", "words") for n in range(WINDOW)])
    each = parts.select("key", "version", F.posexplode(lined_up).alias("at", "part")).select("key", "version", "at", "part.*")

    def window(size: int) -> Column:
        hashes = [F.col(f"hashes{n}") for n in range(size)]
        fits = hashes[-1].isNotNull()
        if size < WINDOW:
            fits &= sum((F.col(f"words{n}") for n in range(1, size)), F.col("words0")) >= LONG
        hashed = {"one": F.xxhash64(F.lit(size), *hashes), "two": F.hash(*reversed(hashes), F.lit(size))}
        return F.when(fits, F.struct(*[value.alias(name) for name, value in hashed.items()], F.lit(size).alias("size")))

    found = each.select("key", "version", "at", F.explode(F.array(*[window(n + 1) for n in range(WINDOW)])).alias("window"))
    return found.where("window is not null").select("window.one", "window.two", F.struct("key", "version", "at").alias("place"), "window.size")


def _joined(parts: Column, kept: Column) -> Column:
    """The kept parts as they stood.  Text before and after a gap stays on
    separate lines if it was, and nothing parts the end from a passage cut there."""

    def piece(i: Column, n: Column) -> Column:
        part, following = F.get(parts, i), F.get(kept, n + 1)
        gap = F.slice(parts, i + 2, F.greatest(following - i - 1, F.lit(0)))
        ended = ~part.endswith("\n") & F.exists(gap, lambda p: p.endswith("\n"))
        return F.when(ended, F.concat(part, F.lit("\n"))).otherwise(part)

    text = F.array_join(F.transform(kept, piece), "")
    whole_end = F.element_at(kept, -1) == F.size(parts) - 1
    return F.when(F.size(kept) == 0, "").when(whole_end, text).otherwise(F.regexp_replace(text, r"[\x20\t\n]\z", ""))


def drop_repeated_lines(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", removed: str = "n_removed"
) -> DataFrame:
    """Replaces ``text`` by its parts that no later occurrence of a window covers,
    and adds the number of parts removed.

    The first occurrence is the one in the document with the smallest key, and
    the first one there; it keeps all its parts, even where a repetition
    overlaps it.  Blanks around a part don't count when parts are compared.  A
    text of one or two parts and fewer than fifty words has no window and stays
    as it is; null stays null.  Rows with the same key and text count as one
    document.  An input column named like ``removed`` is replaced.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), (F.xxhash64(F.col(text)) % 32768).cast("short").alias("version")
    )
    given = F.col(f"row.`{text}`")
    # Texts are taken apart once; all passes over their windows read the hashes.
    parts = _part_hashes(rows.select("key", "version", given.alias("text"))).checkpoint()
    windows = _windows(parts)
    # Windows that many texts share would fill one task; a sample shows which they are.
    share = min(1.0, SAMPLED_TEXTS / max(parts.count(), 1))
    sampled = _windows(parts.where(F.pmod(F.xxhash64("key", "version"), F.lit(1 << 20)) <= share * (1 << 20))).select("one").checkpoint()
    frequent = sampled.groupBy("one").count().where(F.col("count") > sampled.count() / HOT).collect()  # HOT rows at most
    hot = windows.where(F.col("one").isin([r.one for r in frequent])).groupBy("one", "two").agg(F.min("place").alias("first")).checkpoint()
    marked = windows.join(F.broadcast(hot), ["one", "two"], "left")
    # The first places of hot windows are known, so their rows may go anywhere.
    spread = F.when(F.col("first").isNotNull(), F.xxhash64("place")).otherwise(F.lit(0))
    here = Window.partitionBy("one", "two", "spread")
    met = marked.withColumn("spread", spread).withColumn("first", F.coalesce("first", F.min("place").over(here)))
    same_text = F.expr("place.key <=> first.key and place.version = first.version")
    begin = F.when(same_text, F.greatest("place.at", F.col("first.at") + F.col("size"))).otherwise(F.col("place.at"))
    covered = (
        met.where("place != first")
        .select("place.key", "place.version", F.explode(F.sequence(begin, F.col("place.at") + F.col("size") - 1)).alias("at"))
        .groupBy("key", "version")
        .agg(F.collect_set("at").alias("covered"))
        .withColumnsRenamed({"key": "of", "version": "of_version"})
    )
    joined = rows.join(covered, F.col("key").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    split = F.when(F.col("covered").isNotNull(), F.split(given, PART_ENDS, -1))
    joined = joined.withColumn("parts", split)
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "covered")
    shorter = F.when(F.col("covered").isNull(), given).otherwise(_joined(F.col("parts"), kept))
    columns = [shorter.alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns if c.lower() != removed.lower()]
    return joined.select(*columns, F.coalesce(F.size("covered"), F.lit(0)).alias(removed))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
