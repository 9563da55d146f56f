"""How a game's reviews change over time: its worst week, and the weeks after a release.

Reviews count once, in their latest version, on the day they were posted.  They
are counted per game and day first, so the rest works on days, however many reviews a game has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.labels import NOT_RECOMMENDED, RECOMMENDED
from gamelens.operators.reviews import latest_versions, with_review_date
from gamelens.operators.titles import release_date

WEEK = 7
LAUNCH_DAYS = 30


def daily_labels(reviews: DataFrame) -> DataFrame:
    """Per game and posting date: ``reviews``, ``recommended`` and ``not_recommended``; unreadable dates are left out."""
    latest = latest_versions(reviews.select("review_id", "scraped_at", "game_name", "date", "recommendation"))
    return (with_review_date(latest).where(F.col("review_date").isNotNull()).groupBy("game_name", "review_date")
            .agg(F.count("*").alias("reviews"), F.count_if(F.col("recommendation") == RECOMMENDED).alias("recommended"),
                 F.count_if(F.col("recommendation") == NOT_RECOMMENDED).alias("not_recommended")))


def worst_weeks(reviews: DataFrame) -> DataFrame:
    """For each game with a complaint, the seven days with the most complaints, the earliest on a tie.

    A span begins on a day with a complaint.  ``reviews`` are all of the span, ``all_complaints`` those of any day.
    """
    games = Window.partitionBy("game_name")
    span = games.orderBy("day").rangeBetween(0, WEEK - 1)
    spans = (daily_labels(reviews).withColumn("day", F.unix_date("review_date"))
             .select("game_name", "review_date", "not_recommended", "day", F.sum("not_recommended").over(span).alias("complaints"),
                     F.sum("reviews").over(span).alias("in_span"), F.sum("not_recommended").over(games).alias("all_complaints"))
             .where(F.col("not_recommended") > 0))
    worst = F.max(F.struct("complaints", (-F.col("day")).alias("earlier"), "review_date", "in_span", "all_complaints")).alias("w")
    return spans.groupBy("game_name").agg(worst).select(
        "game_name", F.col("w.review_date").alias("first_day"), "w.complaints", F.col("w.in_span").alias("reviews"), "w.all_complaints")


def release_reception(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each release, its reviews of the first 30 days and the later ones, with the share that recommends it.

    A review belongs to the latest release of its title on or before its posting date.
    """
    releases = games.select("name", release_date("release_date").alias("release_date")).where(F.col("release_date").isNotNull()).distinct()
    days = daily_labels(reviews)
    owned = (days.join(releases, (F.col("game_name") == F.col("name")) & (F.col("release_date") <= F.col("review_date")))
             .groupBy("name", "review_date", "reviews", "recommended", "not_recommended").agg(F.max("release_date").alias("release_date")))
    at_launch = F.datediff("review_date", "release_date") < LAUNCH_DAYS
    total = lambda column, when: F.sum(F.when(when, F.col(column)).otherwise(0))
    share = lambda when: F.try_divide(total("recommended", when).cast("double"), total("recommended", when) + total("not_recommended", when))
    counted = owned.groupBy("name", "release_date").agg(
        total("reviews", at_launch).alias("launch_reviews"), share(at_launch).alias("launch_share"),
        total("reviews", ~at_launch).alias("later_reviews"), share(~at_launch).alias("later_share"))
    return releases.join(counted, ["name", "release_date"], "left").fillna(0, ["launch_reviews", "later_reviews"])
