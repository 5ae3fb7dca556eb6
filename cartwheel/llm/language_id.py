"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts, up to ``ORDER`` bytes long, counts
which byte follows.  A byte that its context has not been followed by costs an
escape and is looked up in the next shorter context, down to a uniform guess.
The counts stay frozen while texts are scored, so a byte's exact code length
depends only on itself and the ``ORDER`` bytes before it.  The language that
codes a text in the fewest bits wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import id_remainder, read_table, sample_by_class, spans_of

ORDER = 3
UNDETERMINED = "und"
BLOCK_BYTES = 1_000_000
"""Texts are scored together in blocks of about this size, which bounds memory."""


class Level(NamedTuple):
    """One language's contexts of one length, as sorted arrays."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    windows: np.ndarray  # a context and the byte after it
    bits: np.ndarray


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ORDER bytes before it, as one integer each,
    and where each text begins among them.  Zeros stand before a text's start."""
    pad = bytes(ORDER)
    raw = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.uint32)
    windows = np.zeros(max(len(raw) - ORDER, 0), np.uint32)
    for i in range(ORDER + 1):
        windows = (windows << np.uint32(8)) | raw[i : i + len(windows)]
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER)[:-1]]) if len(texts) else np.zeros(0, np.int64)
    inside = np.ones(len(windows), bool)  # drop the padding between two texts
    for gap in range(ORDER):
        at = (starts + sizes + gap)[:-1]
        inside[at] = False
    return windows[inside], np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def _levels(windows: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Context trees, shortest contexts first, from the longest windows' counts."""
    levels = []
    for order in range(ORDER + 1):
        mask = np.uint32((1 << 8 * (order + 1)) - 1)
        seen, where = np.unique(windows & mask, return_inverse=True)
        n = np.bincount(where, weights=counts, minlength=len(seen))
        contexts, of = np.unique(seen >> np.uint32(8), return_inverse=True)
        total, kinds = np.bincount(of, weights=n), np.bincount(of)
        levels.append(Level(contexts, -np.log2(kinds / (total + kinds)), seen, -np.log2(n / (total + kinds)[of])))
    return levels


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def code_lengths(levels: list[Level], windows: np.ndarray) -> np.ndarray:
    """Bits that one language's tree needs for the last byte of each window."""
    bits = np.full(len(windows), 8.0)
    for order, level in enumerate(levels):
        tail = windows & np.uint32((1 << 8 * (order + 1)) - 1)
        context, known = _find(level.contexts, tail >> np.uint32(8))
        window, followed = _find(level.windows, tail)
        bits = np.where(followed, level.bits[window], np.where(known, bits + level.escape_bits[context], bits))
    return bits


def fit_languages(
    texts: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 1500
) -> dict[str, list[Level]]:
    """Context trees from about ``per_language`` texts of every language.

    Spark counts the windows; only the counts of that bounded sample reach the
    driver.  Rows without text or language are left out.
    """
    known = texts.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    chosen = sample_by_class(known.where("_text is not null"), "_lang", "_key", per_language)

    def count(batches):
        for rows in batches:
            for language, part in rows.groupby("_lang"):
                windows, _ = byte_windows([t.encode() for t in part["_text"]])
                seen, n = np.unique(windows, return_counts=True)
                yield pd.DataFrame({"lang": language, "window": seen.astype(np.int64), "n": n})

    counts = (
        chosen.select("_lang", "_text")
        .mapInPandas(count, "lang string, window long, n long")
        .groupBy("lang", "window")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return {
        str(language): _levels(part["window"].to_numpy(np.uint32), part["n"].to_numpy(float))
        for language, part in sorted(counts.groupby("lang"))
    }


def predict_language(texts: pd.Series, model: dict[str, list[Level]]) -> pd.DataFrame:
    languages = list(model)
    out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
    lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not languages:
        return out
    raw = [texts.iloc[i].encode() for i in lettered]
    chosen, certainty = [], []
    for start, end in spans_of([len(t) for t in raw], BLOCK_BYTES):
        windows, starts = byte_windows(raw[start:end])
        codes, seen = pd.factorize(windows)
        bits = np.stack([np.add.reduceat(code_lengths(model[x], seen)[codes], starts) for x in languages], axis=1)
        best = bits.argmin(axis=1)
        chosen += [languages[i] for i in best]
        certainty += list(1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1))
    out.loc[lettered, "lang_pred"] = chosen
    out.loc[lettered, "score"] = certainty
    return out


def identify_language(documents: DataFrame, model: dict[str, list[Level]], *, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the language's share of the probability.

    A null text and one without any letter get ``und`` with score 0, as does
    every text if the model knows no language.  Languages that code a text in
    equally many bits are decided by name.  Input columns of these names are
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast({k: [tuple(x) for x in v] for k, v in model.items()})

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return predict_language(texts, {k: [Level(*x) for x in v] for k, v in shared.value.items()})

    kept = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    found = documents.select(F.struct("*").alias("row"), predict(F.col(text)).alias("found"))
    return found.select(*kept, "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, chosen by their id, is held out from learning.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(id_remainder("doc_id", 5) != 0))
    found = identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
