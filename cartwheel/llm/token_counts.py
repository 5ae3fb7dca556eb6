"""Token counts without token ids.

A tokenizer never joins text across white space, so a text has as many tokens
as its words have together.  Each distinct word is put through the tokenizer
once; texts only contribute how often each word occurs in them.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MOST_WORDS = 1_000_000
"""Words whose token counts a task remembers; beyond it starts over."""


def count_tokens(texts: pd.Series, tokenizer: Tokenizer, pieces: dict[str, int]) -> list[int]:
    """Tokens per text.  ``pieces`` holds the counts of words met before and grows."""
    # Rarer white space stays inside a word and is left to the tokenizer.
    frequencies = [Counter((t or "").replace("\n", " ").split(" ")) for t in texts]
    new = list(set().union(*frequencies) - pieces.keys())
    for at in range(0, len(new), 10_000):
        words = new[at : at + 10_000]
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        pieces.update(zip(words, map(len, found), strict=True))
    return [sum(pieces[word] * n for word, n in words.items()) for words in frequencies]


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, *, text: str = "text", count: str = "n_tokens"
) -> DataFrame:
    """Adds the number of tokens of each whole text, 0 for null and empty ones.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a model that drops or
    splits at white space.  Its special strings count as it counts them inside
    a text; none are added around it.  An input column named like ``count`` is
    replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces: dict[str, int] = {}
        for texts in batches:
            counts = []
            for at in range(0, len(texts), 500):
                counts += count_tokens(texts.iloc[at : at + 500], tokenizer, pieces)
                if len(pieces) > MOST_WORDS:
                    pieces.clear()
            yield pd.Series(counts, dtype="int64")

    return documents.withColumn(count, tokens(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, *, over: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``over`` tokens.

    The tokenizer is read from the folder in the variable TOKENIZER_DIR.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > over).alias("over_limit"),
    )
