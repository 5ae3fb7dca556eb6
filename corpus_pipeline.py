"""Turns a raw document table into training data, stage by stage.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last one adds the text's token ids.  ``run`` writes
every stage's result before the next one reads it, so a lost executor costs
part of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, line_dedup, piece_sampling, quality, simhash
from cartwheel.llm.common import read_table
from cartwheel.session import shared_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier, taught by all labels, rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model, score="_score")
    return scored.where(F.col("_score") >= quality.THRESHOLD).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages out that an earlier document has; every document stays, if only with an empty text."""
    shorter = line_dedup.drop_repeated_lines(docs, removed="_removed")
    length = F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    others = simhash.group_near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents in which a benchmark passage occurs."""
    matched = decontamination.match_benchmark(docs, read_table(spark, folder, "benchmark"), match="_match")
    return matched.where(F.size("_match.begins") == 0).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each text's sampled pieces, of the vocabulary in TOKENIZER_DIR."""
    return piece_sampling.sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``.

    Their results stay under ``corpus-pipeline`` in the cluster's shared folder,
    in a new sub-folder for each run.
    """
    place = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
