"""Text features of the sentiment model and the train/test split.

Tokens are lower-cased runs of word characters; stop words come from Spark
ML's default English list; term counts are hashed into buckets with
MurmurHash3 (x86, 32-bit, seed 42) by Spark ML's ``HashingTF``.  All stages
are JVM transformers applied row by row, so none of them shuffles.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.labels import KNOWN_LABELS, class_weight, encode_label
from gamelens.functions.text import clean_review

SPLIT_SEED = 42
TRAIN_RATIO = 0.8
DEFAULT_NUM_FEATURES = 1024


def tokenizer(input_col: str = "review", output_col: str = "raw") -> RegexTokenizer:
    """Lower-case the text and split it on non-word characters, dropping empty tokens."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern="\\W",
                          gaps=True, toLowercase=True, minTokenLength=1)


def stop_words_remover(input_col: str = "raw", output_col: str = "words",
                       stop_words: list[str] | None = None) -> StopWordsRemover:
    """Drop stop words (case-insensitive), keeping order and repeats."""
    words = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words,
                            caseSensitive=False)


def hashing_tf(num_features: int = DEFAULT_NUM_FEATURES, input_col: str = "words",
               output_col: str = "features") -> HashingTF:
    """Raw term counts in ``num_features`` hashed buckets; no IDF, no normalization."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def model_text(text: Column | str = "review") -> Column:
    """Cleaned text for the ML stages, never NULL.

    Spark ML's tokenizer fails on NULL, and the optimizer may evaluate
    filters it infers from later steps before the NULL filter, so the
    cleaned text falls back to the empty string.  Rows without text are still
    removed before this column is used.
    """
    return F.coalesce(clean_review(text), F.lit(""))


def cleaned_reviews(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reviews with text, the text cleaned as the model reads it."""
    return (reviews.where(F.col("review").isNotNull())
            .select(*keep, model_text("review").alias("review"),
                    *[c for c in ("recommendation",) if c in reviews.columns and c not in keep]))


def tokenize(df: DataFrame, text: str = "review") -> DataFrame:
    """Add ``raw``: the lower-cased word tokens of ``text``."""
    return tokenizer(text, "raw").transform(df)


def remove_stop_words(df: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Add ``words``: ``raw`` without stop words."""
    return stop_words_remover("raw", "words", stop_words).transform(df)


def hashed_features(df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Add the sparse ``features`` vector of ``words``."""
    return hashing_tf(num_features).transform(df)


def sparse_parts(features: str = "features") -> tuple[Column, Column]:
    """Bucket indices (ascending) and counts of a sparse term-count vector."""
    parts = F.unwrap_udt(F.col(features))
    return parts["indices"], parts["values"]


def hashed_term_counts(df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES,
                       key: str = "review_id") -> DataFrame:
    """One row per (row, non-empty bucket): ``key``, ``bucket`` and ``count``."""
    vec = hashed_features(df, num_features)
    indices, values = sparse_parts()
    pairs = vec.select(key, F.explode(F.arrays_zip(indices.alias("bucket"),
                                                   values.alias("count"))).alias("p"))
    return pairs.select(key, F.col("p.bucket").cast("int").alias("bucket"),
                        F.col("p.count").cast("double").alias("count"))


def labelled(df: DataFrame) -> DataFrame:
    """Rows with one of the two known labels, with ``label`` and ``class_weight``."""
    return (df.where(F.col("recommendation").isin(*KNOWN_LABELS))
            .withColumn("label", encode_label("recommendation"))
            .withColumn("class_weight", class_weight("recommendation")))


def featurize_reviews(reviews: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """The training feature table: label, class weight and hashed term counts."""
    base = labelled(cleaned_reviews(reviews, keep=("review_id",)))
    vec = hashed_features(remove_stop_words(tokenize(base)), num_features)
    indices, values = sparse_parts()
    return vec.select("review_id", "label", "class_weight",
                      indices.cast("array<int>").alias("buckets"),
                      values.cast("array<double>").alias("counts"))


def term_counts_by_label(words: DataFrame) -> DataFrame:
    """Per (recommendation, term): rows holding the term and its total appearances.

    Each row's words are sorted, so a term's first appearance in the row is
    where it differs from its predecessor; the flag is set before exploding,
    so exploded rows stay small.  One pass with map-side partial aggregation
    gives both counts.
    """
    ordered = words.select("recommendation", F.array_sort("words").alias("_sorted"))
    flagged = F.transform("_sorted", lambda t, i: F.struct(
        t.alias("term"), ((i == 0) | (F.element_at("_sorted", i) != t)).alias("first")))
    tokens = ordered.select("recommendation", F.explode(flagged).alias("t"))
    return tokens.groupBy("recommendation", F.col("t.term").alias("term")).agg(
        F.count_if(F.col("t.first")).alias("reviews"), F.count(F.lit(1)).alias("occurrences"))


def index_labels(reviews: DataFrame) -> DataFrame:
    """Labels numbered by falling frequency, ties by label text, as a label indexer does.

    The distinct labels are few, so they are ranked in one small window.
    """
    counts = (reviews.where(F.col("review").isNotNull() & F.col("recommendation").isNotNull())
              .groupBy("recommendation").agg(F.count(F.lit(1)).alias("count")))
    order = Window.orderBy(F.desc("count"), F.asc("recommendation"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def split_side(key: Column | str, train_ratio: float = TRAIN_RATIO, seed: int = SPLIT_SEED) -> Column:
    """``train`` or ``test`` from a seeded md5 of the key, the same on any partitioning.

    A row is for training when the first 8 hex digits of md5('<seed>:' || key)
    fall below ``train_ratio`` times 2^32.
    """
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"train_ratio must lie between 0 and 1, not {train_ratio}")
    if train_ratio == 1:
        return F.lit("train")
    k = F.col(key) if isinstance(key, str) else key
    bound = format(math.ceil(train_ratio * 2 ** 32), "08x")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 8)
    return F.when(digest < F.lit(bound), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str, train_ratio: float = TRAIN_RATIO,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``; identical keys always land on the same side."""
    return df.withColumn("split", split_side(key, train_ratio, seed))


def split_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("split", "recommendation").agg(F.count(F.lit(1)).alias("count"))
