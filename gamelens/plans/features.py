"""Feature, label and split jobs of the sentiment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.labels import KNOWN_LABELS, class_weight, encode_label
from gamelens.operators import features as ops
from gamelens.plans.text import prepare_reviews
from gamelens.sources.tables import read_table

TEST_BUCKETS = 1024


def _cleaned_with_ids(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "review", *extra])
    return ops.cleaned_reviews(reviews, keep=("review_id", *extra))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "recommendation"])
    return reviews.select("review_id", "recommendation",
                          class_weight("recommendation").alias("class_weight"))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "recommendation"])
    return reviews.select("review_id", "recommendation", encode_label("recommendation").alias("label"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tokenize(_cleaned_with_ids(spark, folder)).select("review_id", "raw")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    tokens = ops.tokenize(_cleaned_with_ids(spark, folder))
    return ops.remove_stop_words(tokens).select("review_id", "words")


def hashed_term_counts(spark: SparkSession, folder: str, num_features: int = TEST_BUCKETS) -> DataFrame:
    words = ops.remove_stop_words(ops.tokenize(_cleaned_with_ids(spark, folder)))
    return ops.hashed_term_counts(words, num_features)


def featurize_reviews(spark: SparkSession, folder: str, num_features: int = TEST_BUCKETS) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "review", "recommendation"])
    return ops.featurize_reviews(reviews, num_features)


def term_counts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    words = ops.remove_stop_words(ops.tokenize(_cleaned_with_ids(spark, folder, ("recommendation",))))
    return ops.term_counts_by_label(words)


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    return ops.index_labels(read_table(spark, folder, "game_reviews", ["review", "recommendation"]))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id"])
    return ops.train_test_split(reviews, "review_id")


def known_label_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("recommendation").isin(*KNOWN_LABELS))


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows per label of the cleaned table, split on the cleaned text."""
    rows = known_label_rows(prepare_reviews(spark, folder))
    return ops.split_counts(ops.train_test_split(rows, "review"))
