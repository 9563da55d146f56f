"""Review table operators: NULL text, posting dates and per-game counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions.dates import ALL_PATTERNS, date_range, matched_pattern, parse_review_date
from gamelens.functions.labels import NOT_RECOMMENDED, RECOMMENDED


def drop_null_reviews(df: DataFrame, text: str = "review") -> DataFrame:
    """Rows with text; empty strings and repeated rows stay."""
    return df.where(F.col(text).isNotNull())


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per review_id: the version with the greatest ``scraped_at``.

    Versions with equal id and fetch time are identical, so any of them is
    the answer.  Partial aggregation drops older versions before the shuffle.
    """
    cols = rows.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("scraped_at"))
    return rows.groupBy("review_id").agg(best.alias("v")).select("v.*")


def with_review_date(reviews: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``review_date`` parsed from the display date, unless the table has it already."""
    if "review_date" in reviews.columns:
        return reviews
    return reviews.withColumn("review_date", parse_review_date(date_col))


def normalize_dates(reviews: DataFrame) -> DataFrame:
    """``review_id``, the display ``date`` and the parsed ``review_date`` (NULL if unreadable)."""
    return reviews.select("review_id", "date", parse_review_date("date").alias("review_date"))


def reviews_between(reviews: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Reviews posted from ``start`` to ``end``, both inclusive, with their parsed date."""
    s, e = date_range(start, end)
    dated = with_review_date(reviews)
    return dated.where(F.col("review_date").between(F.lit(s), F.lit(e)))


def review_counts(reviews: DataFrame) -> DataFrame:
    """Rows per exact ``game_name``; NULL texts, repeats and re-fetched ids all count."""
    return reviews.groupBy("game_name").agg(F.count(F.lit(1)).alias("count"))


def class_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews with text per exact recommendation value; NULL is its own group."""
    return drop_null_reviews(reviews).groupBy("recommendation").agg(F.count(F.lit(1)).alias("count"))


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per game and posting month; unreadable dates are left out."""
    dated = with_review_date(reviews).where(F.col("review_date").isNotNull())
    return (dated.groupBy("game_name", F.trunc("review_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def game_recommendation_rate(reviews: DataFrame) -> DataFrame:
    """Per game: all reviews, the two stated labels and the share that recommend it."""
    counts = reviews.groupBy("game_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("recommendation") == RECOMMENDED).alias("recommended"),
        F.count_if(F.col("recommendation") == NOT_RECOMMENDED).alias("not_recommended"))
    return counts.withColumn(
        "share", F.try_divide(F.col("recommended").cast("double"),
                              (F.col("recommended") + F.col("not_recommended")).cast("double")))


def monthly_recommendation_rate(reviews: DataFrame) -> DataFrame:
    """Per game and posting month: reviews, the two stated labels and the recommending share.

    Rows with an unreadable date are left out; other labels and NULL count
    only in ``reviews``.
    """
    dated = with_review_date(reviews).where(F.col("review_date").isNotNull())
    counts = dated.groupBy("game_name", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("recommendation") == RECOMMENDED).alias("recommended"),
        F.count_if(F.col("recommendation") == NOT_RECOMMENDED).alias("not_recommended"))
    return counts.withColumn(
        "share", F.try_divide(F.col("recommended").cast("double"),
                              (F.col("recommended") + F.col("not_recommended")).cast("double")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer handle: reviews, distinct games and first and last readable posting date.

    Rows without a handle are left out; repeats count as reviews.  Dates
    that cannot be read do not count towards the first and last date.
    """
    dated = with_review_date(reviews).where(F.col("username").isNotNull())
    return dated.groupBy("username").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("game_name").alias("games"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"))


def date_parse_report(reviews: DataFrame) -> DataFrame:
    """Rows read by each accepted date format, plus ``unparsed`` and ``null``.

    Every label appears, with count 0 when no row has it.  The label set is a
    fixed list of ten, so the zero rows come from a small literal table.
    """
    labels = list(ALL_PATTERNS) + ["unparsed", "null"]
    counts = (reviews.select(matched_pattern("date").alias("pattern"))
              .groupBy("pattern").agg(F.count(F.lit(1)).alias("count")))
    all_labels = reviews.sparkSession.createDataFrame([(p,) for p in labels], "pattern string")
    return (all_labels.join(counts, "pattern", "left")
            .select("pattern", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
