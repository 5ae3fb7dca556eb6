"""Personal data in text, with native Spark expressions only.

Four strict patterns with checks (e-mail and IP addresses, card and phone
numbers) find the certain cases.  Loose patterns then propose further spans,
which may overlap: anything shaped like an address or a number.  Boosted trees
judge these by their format and surroundings.  They learn from the certain
addresses and phone numbers with their telltale mark taken away, so that they
also know (212) 555-0100 and name (at) example.com.  A proposal is added if its
score passes a threshold at which held-out ones were right often enough.

The trees are written out as one SQL expression, so a text is searched and
judged within its own row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import id_remainder, read_table

# The strict patterns.  A run of letters that can't match from its start can't
# from its middle, so matches begin at the start of a run or after the last match.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# The loose ones.
ADDRESS_LIKE = r"(?<![^\s@])(?:(?!\(at\)|\[at\])[^\s@]){1,64}+\s?(?:@|\(at\)|\[at\])\s?[^\s@]{3,64}"
NUMBER_LIKE = r"(?<![0-9])[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,24}+"

AT = r"\s?(?:@|\(at\)|\[at\])\s?"
COUNTRY_CODE = r"^\+[0-9]{1,3}[\x20.-]+(?=[(0-9])"

KINDS = ("email", "ip", "card", "phone", "address", "number")
CONTEXT = 16
"""Characters on either side of a proposal that the trees look at."""


class Found(NamedTuple):
    """A model: the trees' score of an array of features, and the least score to add a span."""

    score: Callable[[Column], Column]
    threshold: float


def _spans(gaps: Column, values: Column) -> Column:
    """The matches of a pattern as (start, end, value, before, after), from what
    stands between them.  Places count characters, the end is exclusive."""
    pairs = F.arrays_zip(gaps.alias("gap"), values.alias("value"), F.slice(gaps, 2, 1_000_000_000).alias("next"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(pair["next"], F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.aggregate(F.slice(pairs, 1, F.size(values)), start, add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether doubling every second digit from the right makes the digit sum a multiple of ten."""
    each = F.split(F.reverse(digits), "")
    worth = F.transform(
        each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0))
    )
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: ~v.rlike(r"(?:^|\.)0*+(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _count(value: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]", "")).cast("double")


def _unmarked(value: Column) -> Column:
    """A proposal without what tells a certain case: no leading plus, and every spelling of @ the same."""
    return F.regexp_replace(F.regexp_replace(value, r"^\+", ""), AT, "@")


def _features(span: Column) -> list[Column]:
    """Format of a proposal without its telltale mark, then its surroundings."""
    value, before, after = _unmarked(span["value"]), F.lower(span["before"]), span["after"]

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    return [
        F.length(value).cast("double"),
        _count(value, "0-9"),
        _count(value, "A-Za-z"),
        _count(value, "."),
        _count(value, r"\x20()/:-"),
        flag(value.startswith("(")),
        flag(value.contains("@")),
        F.size(F.split(value, "[^0-9]+")).cast("double"),
        flag(before.rlike(r"[\p{L}\p{N}_=\"'-]$")),
        flag(after.rlike(r"^[\p{L}\p{N}_=\"'-]")),
        flag(before.rlike("(?:call|phone|tel|mobile|fax|contact|mail|card|address)[^a-z]*$")),
        flag(before.rlike("(?:token|password|key|id|no|number|version|isbn)[^a-z]*$")),
    ]


def with_candidates(documents: DataFrame, text: str) -> DataFrame:
    """Adds ``_base``, the strict spans of each kind, and ``_loose``, the proposals."""
    content = F.coalesce(F.col(text), F.lit(""))
    digits = content.rlike("[0-9]")
    patterns = {
        "email": (EMAIL, content.contains("@")),
        "ip": (IP, digits),
        "card": (CARD, digits),
        "phone": (PHONE, content.contains("+")),
        "address": (ADDRESS_LIKE, content.contains("@") | content.contains("(at)") | content.contains("[at]")),
        "number": (NUMBER_LIKE, digits),
    }
    none = F.array().cast("array<string>")
    searched = documents.withColumns(
        {f"_{k}_values": F.when(has, F.regexp_extract_all(content, F.lit(p), F.lit(0))).otherwise(none) for k, (p, has) in patterns.items()}
    )
    searched = searched.withColumns(
        {f"_{k}_gaps": F.when(F.size(f"_{k}_values") > 0, F.split(content, p, -1)).otherwise(none) for k, (p, _) in patterns.items()}
    )
    spans = {k: _spans(F.col(f"_{k}_gaps"), F.col(f"_{k}_values")) for k in KINDS}
    strict = [F.filter(spans[k], lambda s: VALID[k](s["value"])) for k in VALID]
    return searched.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        F.struct(*[s.alias(k) for k, s in zip(VALID, strict, strict=True)]).alias("_base"),
        F.struct(*[spans[k].alias(k) for k in ("address", "number")]).alias("_loose"),
    )


def _overlaps(span: Column, base: Column, kinds: Iterable[str] = tuple(VALID)) -> Column:
    met = [F.exists(base[k], lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"])) for k in kinds]
    return reduce(Column.__or__, met)


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[int(split.featureIndex())] <= float(split.threshold()), left).otherwise(right)


def _examples(found: DataFrame, key: str) -> DataFrame:
    """(fold, label, span) of the proposals that teach something.

    Those that overlap a certain address or phone number are personal data; half
    of the phone numbers lose their country code.  Those that overlap no certain
    case are not, unless they are written like one of the former: an address
    with another spelling of @, or digits parted at the same places.  These may
    be just what is to be found.
    """
    fold = id_remainder(key, 5).alias("fold")
    each = found.select(fold, "_base", F.explode("_loose.address").alias("span"), F.lit("email").alias("kind")).union(
        found.select(fold, "_base", F.explode("_loose.number").alias("span"), F.lit("phone").alias("kind"))
    )
    of_kind = F.when(F.col("kind") == "email", _overlaps(F.col("span"), F.col("_base"), ["email"])).otherwise(
        _overlaps(F.col("span"), F.col("_base"), ["phone"])
    )
    value = F.col("span.value")
    national = (F.col("label") == 1) & (F.col("kind") == "phone") & (F.crc32(value) % 2 == 0)
    labelled = (
        each.withColumn("label", F.when(of_kind, 1.0).when(~_overlaps(F.col("span"), F.col("_base")), 0.0))
        .where("label is not null")
        .withColumn("span", F.col("span").withField("value", F.when(national, F.regexp_replace(value, COUNTRY_CODE, "")).otherwise(value)))
        .withColumn("shape", F.when(F.col("kind") == "phone", F.regexp_replace(_unmarked(value), "[0-9]", "9")))
        .select("fold", "label", "span", "kind", "shape")
        .checkpoint()
    )
    shapes = labelled.where("label = 1").where(F.col("shape").rlike("9[^9]+9+[^9]+9")).select("shape").distinct()
    right, other = labelled.where("label = 1"), labelled.where("label = 0")
    other = other.where((F.col("kind") == "phone") | ~_unmarked(value).rlike(EMAIL))
    other = other.join(F.broadcast(shapes), "shape", "left_anti")
    return right.select("fold", "label", "span").union(other.select("fold", "label", "span"))


def fit_proposals(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", precision: float = 0.98
) -> Found | None:
    """Boosted trees from the proposals in all texts.

    A fifth of the texts is held out to find the least score from which on
    ``precision`` of the proposals are right, if as many are personal data as
    are not.  None if there is no such score, or if the proposals are all of
    one sort.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    with_any = documents.select(key, text).where(content.rlike("[0-9@]|[(\\[]at[)\\]]"))
    proposals = (
        _examples(with_candidates(with_any, text), key)
        .select("fold", "label", array_to_vector(F.array(*_features(F.col("span")))).alias("features"))
        .checkpoint()
    )
    learned, held_out = proposals.where("fold != 0"), proposals.where("fold = 0")
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=1, cacheNodeIds=False).fit(learned)
    trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

    def score(features: Column) -> Column:
        margin = sum((weight * _tree(root, features) for weight, root in trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    # Rounded down, so that a score on the threshold passes it.
    rated = model.transform(held_out).select((F.floor(vector_to_array("probability")[1] * 1000) / 1000).alias("score"), "label")
    steps = rated.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    all_right = sum(step.right for step in steps)
    all_wrong = sum(step.n for step in steps) - all_right
    threshold, right, wrong = None, 0.0, 0.0
    for step in steps:  # at most 1,001
        right, wrong = right + step.right / max(all_right, 1), wrong + (step.n - step.right) / max(all_wrong, 1)
        if step.right and right >= precision * (right + wrong):
            threshold = step.score
    return None if threshold is None else Found(score, threshold)


def find_personal_data(documents: DataFrame, model: Found | None, *, text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds ``spans``: arrays of (start, end, value, ...) by kind.

    ``email``, ``ip``, ``card`` and ``phone`` hold the strict matches,
    ``address`` and ``number`` the proposals that the model accepts and that
    overlap none of these.  Null and empty texts have none.  An input column
    named like ``spans`` is replaced.
    """
    # Packed, the columns can't clash with those added here.
    found = with_candidates(documents.select(F.struct("*").alias("row")), f"row.`{text}`")

    def accepted(proposals: Column) -> Column:
        if model is None:
            return F.slice(proposals, 1, 0)
        free = F.filter(proposals, lambda s: ~_overlaps(s, F.col("_base")))
        # The features are worked out once; every tree then looks them up.
        described = F.transform(free, lambda s: F.struct(s.alias("span"), F.array(*_features(s)).alias("x")))
        return F.transform(F.filter(described, lambda d: model.score(d["x"]) >= model.threshold), lambda d: d["span"])

    added = {k: accepted(F.col("_loose")[k]) for k in ("address", "number")}
    columns = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() != spans.lower()]
    return found.select(
        *columns,
        F.struct(*[F.col("_base")[k].alias(k) for k in VALID], *[v.alias(k) for k, v in added.items()]).alias(spans),
    )


def _listed(spans: str, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by kind and place, joined by commas."""
    each = [F.transform(F.col(spans)[k], lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"])) for k in kinds]
    return F.array_join(F.concat(*each), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_proposals(documents)).select("doc_id", "spans")
    strict = tuple(VALID)
    return found.select(
        "doc_id",
        *[F.size(F.col("spans")[k]).cast("long").alias(f"n_{k}") for k in strict],
        F.sha2(_listed("spans", strict), 256).alias("base_sha256"),
        _listed("spans", KINDS).alias("spans"),
    )
