"""Review counting and date jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import highlights, popularity, reviews as ops, timeline
from gamelens.operators.recommend import recommend_games
from gamelens.sources.parquet import read_stored_reviews
from gamelens.sources.tables import read_table, table_path

# Default date window of the popularity report: October 2023 to March 2024.
DEFAULT_START = "2023-10-01"
DEFAULT_END = "2024-03-31"
# Default window of the review listing: the first ten days of January 2024.
LISTING_START = "2024-01-02"
LISTING_END = "2024-01-10"
# Reviews fetched before this time teach the recommender; later ones can test it.
RECOMMEND_UNTIL = "2024-01-01"


def popular_games(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    return popularity.popular_games(read_table(spark, folder, "game_reviews"), start, end)


def approx_popular_games(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, k: int = 100) -> DataFrame:
    return popularity.approx_popular_games(read_table(spark, folder, "game_reviews"), start, end, k)


def reviews_between(spark: SparkSession, folder: str, start: str = LISTING_START,
                    end: str = LISTING_END) -> DataFrame:
    return ops.reviews_between(read_table(spark, folder, "game_reviews"), start, end)


def review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.review_counts(read_table(spark, folder, "game_reviews", ["game_name"]))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.class_distribution(read_table(spark, folder, "game_reviews",
                                             ["review", "recommendation"]))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ops.normalize_dates(read_table(spark, folder, "game_reviews", ["review_id", "date"]))


def date_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.date_parse_report(read_table(spark, folder, "game_reviews", ["date"]))


def monthly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_review_counts(read_table(spark, folder, "game_reviews", ["game_name", "date"]))


def game_recommendation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ops.game_recommendation_rate(
        read_table(spark, folder, "game_reviews", ["game_name", "recommendation"]))


def monthly_recommendation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment trend: per game and month, reviews and the share that recommend it."""
    return ops.monthly_recommendation_rate(
        read_table(spark, folder, "game_reviews", ["game_name", "date", "recommendation"]))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How active each reviewer handle is: reviews, games and posting span."""
    return ops.reviewer_activity(read_table(spark, folder, "game_reviews", ["username", "game_name", "date"]))


def drop_null_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drop_null_reviews(read_table(spark, folder, "game_reviews"))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored review table with only its text and label columns."""
    return read_stored_reviews(spark, table_path(folder, "game_reviews"))


def review_helpfulness_by_game(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, median and 90th percentile of helpful votes and hours played of its reviews."""
    return highlights.review_helpfulness(read_table(spark, folder, "game_reviews"))


def most_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's ten reviews with the most helpful votes, as its page shows them."""
    return highlights.most_helpful_reviews(read_table(spark, folder, "game_reviews"))


def complaint_words_by_game(spark: SparkSession, folder: str) -> DataFrame:
    """For each game, the ten words that set its negative reviews apart."""
    return highlights.complaint_words(read_table(spark, folder, "game_reviews", ["game_name", "review", "recommendation"]))


def recommend_games_job(spark: SparkSession, folder: str, until: str = RECOMMEND_UNTIL) -> DataFrame:
    """Ten games for every reviewer, learnt from the reviews fetched before ``until``."""
    reviews = read_table(spark, folder, "game_reviews", ["username", "game_name", "scraped_at"])
    return recommend_games(reviews.where(F.col("scraped_at") < F.to_timestamp(F.lit(until))))


def worst_review_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The seven days with the most negative reviews of each game, to spot review bombing and broken updates."""
    return timeline.worst_weeks(read_table(spark, folder, "game_reviews"))


def release_reception(spark: SparkSession, folder: str) -> DataFrame:
    """How each release was received in its first 30 days and later."""
    return timeline.release_reception(read_table(spark, folder, "game_catalog", ["name", "release_date"]),
                                      read_table(spark, folder, "game_reviews"))
