"""Text quality by compression.

Two Zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text that the "bad" dictionary shrinks more than the
"good" one resembles bad text.  The difference of the two compressed sizes,
divided by their sum, is turned into a probability by a logistic curve fitted
on labelled texts that neither dictionary has seen.  The curve also weighs how
far the text shrinks at all: endless repetition shrinks alike under both
dictionaries, so the difference alone would not give it away.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import id_remainder, read_table, sample_by_class

PIECE = 1000
"""Texts are compressed in pieces of this many bytes, each starting from the
dictionary alone, so that a long text does not outgrow its influence."""
DAMPING = 400
"""Bytes added to every size, so that a few bytes more or less decide nothing
about a very short text."""
DICTIONARY_BYTES = 64 * 1024
THRESHOLD = 0.7


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content)
    return zstandard.ZstdCompressor(
        level=3, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def size_measures(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised difference of its compressed sizes, the logarithm
    of its compression ratio, and 1.  An empty text has 0, 0, 1."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    out = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        pieces = [raw[at : at + PIECE] for at in range(0, len(raw), PIECE)]
        g = sum(len(with_good.compress(x)) for x in pieces)
        b = sum(len(with_bad.compress(x)) for x in pieces)
        both = g + b + DAMPING
        out[i, :2] = (g - b) / both, np.log(both / (2 * len(raw) + DAMPING))
    return out


def _dictionary(labelled: DataFrame, label: int, text: str, most_pieces: int) -> bytes:
    """A dictionary from a fixed choice of ``most_pieces`` pieces of the texts."""
    pieces = (
        labelled.where(F.col("_label") == label)
        .select(F.explode(F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece"))
        .orderBy(F.xxhash64("piece"), "piece")
        .limit(most_pieces)
        .collect()
    )
    samples = [r.piece.encode() for r in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their text itself serves as dictionary
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def _probability(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ weights, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights of P(y = 1) by Newton steps with a slight ridge; x ends in a column of ones."""
    scale = np.maximum(np.append(x[:, :-1].std(axis=0), 1), 1e-6)
    x = x / scale
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _probability(x, weights)
        gradient = x.T @ (importance * (y - p)) - 1e-2 * weights
        hessian = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_class: int = 3000,
    pieces_per_class: int = 4000,
) -> QualityModel:
    """Learns from at most about ``per_class`` labelled documents of each class.

    Half of them feed the dictionaries (``pieces_per_class`` pieces of 1,000
    characters each at most), the other half the curve.  If a class has no
    document, the model gives every text the share of label 1 among the labels
    (one half without any).
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    chosen = sample_by_class(known, "_label", "_key", per_class)
    shares = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    texts = (
        documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "_key")
        .withColumn("_fold", F.pmod(F.xxhash64("_key", F.lit("fold")), F.lit(2)))
    )
    ones, zeros = shares.get(1, 0), shares.get(0, 0)
    good = _dictionary(texts.where("_fold = 0"), 1, "_text", pieces_per_class)
    bad = _dictionary(texts.where("_fold = 0"), 0, "_text", pieces_per_class)
    always = QualityModel(b"", b"", (0.0, 0.0, float(np.log((ones + 0.5) / (zeros + 0.5)))))
    if not (good and bad):
        return always

    def measure(batches):
        for rows in batches:
            x = size_measures(rows["_text"], good, bad)
            yield pd.DataFrame({"difference": x[:, 0], "ratio": x[:, 1], "label": rows["_label"]})

    measured = (
        texts.where("_fold = 1")
        .select("_text", "_label")
        .mapInPandas(measure, "difference double, ratio double, label int")
        .toPandas()
    )
    y = measured["label"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return always
    # The sample holds both classes in equal parts; weigh them as the labels do.
    importance = np.where(y == 1, ones / y.sum(), zeros / (len(y) - y.sum())) * len(y) / (ones + zeros)
    x = np.column_stack([measured["difference"], measured["ratio"], np.ones(len(y))])
    return QualityModel(good, bad, tuple(map(float, _logistic(x, y, importance))))


def score_quality(documents: DataFrame, model: QualityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, the probability that a text is good, from the whole text.

    Null counts as empty.  An input column named like ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        good, bad, weights = shared.value
        x = size_measures(texts, good, bad) if good else np.tile([0.0, 0.0, 1.0], (len(texts), 1))
        return pd.Series(_probability(x, np.array(weights)))

    return documents.withColumn(score, rate(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document.

    A quarter of the documents, chosen by their id, is held out from learning.
    """
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", 4) != 2)
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(documents, labels))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
