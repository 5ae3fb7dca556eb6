"""Predicting a review's star rating from its comment text.

A Spark ML pipeline: Unicode-aware tokenisation, hashed term frequencies,
IDF weighting and a multinomial logistic regression.  Every step is a
distributed Spark job (the regression aggregates gradients across
partitions), so training grows with the review feed.  Reviews are split into
training and held-out rows by a hash of the review itself, so a review
always lands on the same side; every review is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.feeds import read_feed

NUM_FEATURES = 1 << 18
HELD_OUT_PERCENT = 20


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews usable for learning: a rating from 1 to 5 and a non-blank comment."""
    split_bucket = F.pmod(F.xxhash64("email", "sku", "comment", "extracted_at"), F.lit(100))
    return reviews.filter(F.col("rating").between(1, 5) & F.col("comment").rlike(r"(?U)\S")).select(
        "email", "sku", "comment", "extracted_at",
        F.col("rating").cast(T.DoubleType()).alias("label"),
        F.when(split_bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def rating_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="comment", outputCol="tokens", pattern=r"(?U)[^\p{L}\p{N}']+", minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ])


def train_rating_model(reviews: DataFrame) -> PipelineModel:
    return rating_pipeline().fit(labelled_reviews(reviews).filter(F.col("split") == "train"))


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    scored = model.transform(labelled_reviews(reviews))
    return scored.select(
        "email", "sku", "extracted_at", "split",
        F.col("label").cast(T.IntegerType()).alias("rating"),
        F.col("prediction").cast(T.IntegerType()).alias("predicted_rating"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def review_rating_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train on the review feed and score every usable review; the
    ``split`` column marks the held-out rows for measuring accuracy."""
    reviews = read_feed(spark, feed_dir, "review_feed")
    model = train_rating_model(reviews)
    return score_reviews(model, reviews)


def held_out_accuracy(scored: DataFrame) -> float:
    row = scored.filter(F.col("split") == "test").agg(
        F.avg((F.col("rating") == F.col("predicted_rating")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)
