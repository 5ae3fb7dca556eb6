"""URL filtering by listed host rules and by associations mined from them.

Listed rules decide the pages of their hosts.  The pages they decide serve as
labels: frequent combinations of URL parts are mined from them, and those that
mostly go with one verdict become rules for the pages that no listed rule fits.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table, sample_by_class

HOST_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
VERDICT = "verdict "
"""Marks a page's verdict among its parts."""
OTHERWISE = "allow"
"""Verdict of a page that no rule of either kind fits."""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class MinedRule(NamedTuple):
    """A URL fits if it has a part of each of the groups ``parts``."""

    parts: tuple[tuple[str, ...], ...]
    verdict: str
    confidence: float
    support: float


def url_host(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the page's or a parent of it, and whose path begins the page's."""
    fits = []
    for rule in rules:
        domain, _, rest = rule.partition("/")
        of_host = (F.col(host) == domain) | F.col(host).endswith(f".{domain}")
        fits.append(F.when(of_host & F.col(path).startswith(f"/{rest}"), F.struct(F.lit(len(rule)), F.lit(rule).alias("rule"))))
    return F.array_max(F.array(*fits))["rule"]


def url_parts(url: str, host: str, path: str) -> Column:
    """All parts of a URL: labels of its host, path segments, file extension and
    parameter names.  Numbers count as one segment."""

    def named(kind: str) -> Callable[[Column], Column]:
        return lambda value: F.concat(F.lit(f"{kind} "), value)

    labels = F.reverse(F.split(F.col(host), r"\."))
    segments = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda s: s != "")
    names = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    extension = F.array(F.regexp_extract(path, r"[^/]\.([A-Za-z0-9]+)$", 1))
    parts = F.concat(
        F.transform(F.filter(labels, lambda s: s != ""), named("host")),
        F.transform(segments, named("path")),
        F.transform(F.filter(extension, lambda s: s != ""), named("extension")),
        F.transform(F.coalesce(names, F.array()), named("parameter")),
    )
    return F.array_distinct(parts)


def mine_rules(
    labelled: DataFrame,
    *,
    key: str,
    parts: str = "parts",
    verdict: str = "verdict",
    most_pages: int = 100_000,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_lift: float = 1.1,
) -> list[MinedRule]:
    """Rules from parts to a verdict, the most certain first.

    FP-growth finds the sets of parts that are frequent together with a verdict,
    over all parts of about ``most_pages`` pages, chosen by their key.  Parts too
    rare for any rule are dropped first, and parts that always come together count
    as one, any of which fits.  A rule is dropped if one with fewer of its parts is as
    certain.
    """
    chosen = sample_by_class(labelled.select(key, parts, verdict, F.lit(0).alias("_all")), "_all", key, most_pages)
    pages = chosen.select(F.xxhash64(key).cast("decimal(20,0)").alias("page"), F.col(parts).alias("parts"), F.col(verdict).alias("verdict")).checkpoint()
    total = pages.count()
    if not total:
        return []
    each = pages.select("page", F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("n"), F.sum("page").alias("pages"))
    together = each.where(F.col("n") >= min_support * total).groupBy("n", "pages").agg(F.sort_array(F.collect_list("part")).alias("group"))
    together = together.withColumn("part", F.col("group")[0]).checkpoint()
    group = {r.part: tuple(r.group) for r in together.collect()}
    frequent = together.agg(F.sort_array(F.collect_list("part")).alias("frequent"))
    items = F.concat(F.array_intersect("frequent", "parts"), F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items")
    baskets = pages.crossJoin(F.broadcast(frequent)).select(items)
    found = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    of_verdict = found.where(F.col("consequent")[0].startswith(VERDICT) & (F.col("lift") >= min_lift))
    rules = [
        MinedRule(tuple(group[p] for p in sorted(r.antecedent)), r.consequent[0].removeprefix(VERDICT), r.confidence, r.support)
        for r in of_verdict.collect()
    ]
    kept: dict[frozenset[str], MinedRule] = {}
    for rule in sorted(rules, key=lambda r: (len(r.parts), r.parts, r.verdict)):
        wider = (kept.get(frozenset(rule.parts) - {p}) for p in rule.parts)
        best = max((w.confidence for w in wider if w), default=0.0)
        if rule.confidence > best:
            kept[frozenset(rule.parts)] = rule
    return sorted(kept.values(), key=lambda r: (-r.confidence, -r.support, r.parts))


def mined_verdict(pages: DataFrame, parts: str, rules: list[MinedRule]) -> Column:
    """The verdict of the most certain rule all of whose parts a URL has, else null.

    An index from parts to rules finds them: a rule fits when it comes up once
    for each of its groups.
    """
    index = defaultdict(list)
    for number, rule in enumerate(rules):
        for place, group in enumerate(rule.parts):
            for part in group:
                index[part].append((number, place))
    shared = pages.sparkSession.sparkContext.broadcast((dict(index), [len(r.parts) for r in rules], [r.verdict for r in rules]))

    @F.pandas_udf("string")
    def judge(urls: pd.Series) -> pd.Series:
        postings, sizes, verdicts = shared.value
        out = []
        for url in urls:
            hits = Counter(number for number, _ in {hit for part in url for hit in postings.get(part, ())})
            out.append(min((n for n, count in hits.items() if count == sizes[n]), default=None))
        return pd.Series([None if n is None else verdicts[n] for n in out], dtype=object)

    return judge(F.col(parts))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], *, key: str = "page_id", url: str = "url", otherwise: str = OTHERWISE
) -> DataFrame:
    """(key, host, path, rule, verdict, decided_by) for every page.

    A null URL and one without :// have an empty host and path, which no rule
    fits, and get the verdict ``otherwise``.  Without pages that a listed rule
    decides, nothing is mined.
    """
    split = pages.select(F.col(key), F.col(url).alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    listed = split.select("*", listed_rule("host", "path", rules).alias("rule"), url_parts("url", "host", "path").alias("parts"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    listed = listed.withColumn("listed", verdicts[F.col("rule")])
    mined = mine_rules(listed.where("listed is not null"), key=key, verdict="listed")
    judged = listed.withColumn("mined", mined_verdict(listed, "parts", mined))
    return judged.select(
        key,
        "host",
        "path",
        "rule",
        F.coalesce("listed", "mined", F.lit(otherwise)).alias("verdict"),
        F.when(F.col("listed").isNotNull(), "listed").when(F.col("mined").isNotNull(), "mined").otherwise("none").alias("decided_by"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), HOST_RULES)
