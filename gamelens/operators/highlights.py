"""What stands out per game: its most helpful reviews, how helpful they are, and what players complain about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.labels import NOT_RECOMMENDED
from gamelens.operators import features
from gamelens.operators.reviews import latest_versions
from gamelens.session import materialized

TOP = 10
SHARES = {"median": 0.5, "p90": 0.9}


def most_helpful_reviews(reviews: DataFrame, top: int = TOP) -> DataFrame:
    """Each game's reviews with the most helpful votes, in their latest version.

    Reviews whose latest text is NULL are left out; ties go to the smaller id.
    Ids are ranked first, and the texts are fetched for the winners alone.
    """
    slim = reviews.select("review_id", "scraped_at", "game_name", "helpful", F.col("review").isNotNull().alias("has_text"))
    order = Window.partitionBy("game_name").orderBy(F.desc_nulls_last("helpful"), "review_id")
    winners = (latest_versions(slim).where("has_text").withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= top).select("review_id", "scraped_at", "rank"))
    texts = reviews.select("review_id", "scraped_at", "game_name", "review", "recommendation", "helpful", "hours_played")
    return (texts.join(winners, ["review_id", "scraped_at"]).dropDuplicates(["review_id"])
            .select("game_name", "rank", "review_id", "review", "recommendation", "helpful", "hours_played"))


def _coarse(value: Column) -> Column:
    """A number that rises with ``value`` and takes few thousand values for common ones."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 1000)).cast("long")


def percentiles_by_group(values: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """Interpolated percentiles of ``value`` for each group of ``keys``, one column for each of ``shares``.

    A group of any size is counted per value and per coarse range of values;
    only the ranges that hold a wanted position are put in order, each on its own.
    NULL and NaN are left out, and a group without other values is missing.
    """
    known = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = materialized(known.groupBy(*keys, _coarse(F.col("value")).alias("range"), "value").agg(F.count("*").alias("n")), "value-counts")
    before = lambda *within: F.sum("n").over(Window.partitionBy(*keys, *within[:-1]).orderBy(within[-1])) - F.col("n")
    ranges = (counts.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
              .withColumn("before", before("range")).withColumn("total", F.sum("n").over(Window.partitionBy(*keys))))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), (F.lit(share) * (F.col("total") - 1)).alias("at")) for name, share in shares.items()])
    places = (ranges.select("*", F.explode(wanted).alias("w"))
              .select("*", F.explode(F.array_distinct(F.array(F.floor("w.at"), F.ceil("w.at")))).alias("place"))
              .where((F.col("before") <= F.col("place")) & (F.col("place") < F.col("before") + F.col("n")))
              .select(*keys, "range", "w.name", "w.at", (F.col("place") - F.col("before")).alias("inside"), "place"))
    ordered = (counts.join(places.select(*keys, "range").distinct(), [*keys, "range"], "left_semi")
               .withColumn("first", before("range", "value")))
    found = (places.join(ordered, [*keys, "range"])
             .where((F.col("first") <= F.col("inside")) & (F.col("inside") < F.col("first") + F.col("n"))))
    low, high = F.min("value"), F.max("value")
    each = found.groupBy(*keys, "name", "at").agg((low + (high - low) * (F.col("at") - F.floor("at"))).alias("value"))
    return each.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in shares])


def review_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per game: its reviews, and median and 90th percentile of their helpful votes and hours played.

    Each review counts once, in its latest version.
    """
    latest = materialized(latest_versions(reviews.select("review_id", "scraped_at", "game_name", "helpful", "hours_played")), "latest-votes")
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value"))
                         for name, column in (("helpful", "helpful"), ("hours", "hours_played"))])
    values = latest.select("game_name", F.explode(measures).alias("m")).select("game_name", "m.*")
    found = percentiles_by_group(values, ["game_name", "measure"], SHARES)
    wide = found.groupBy("game_name").agg(*[F.max(F.when(F.col("measure") == m, F.col(s))).alias(f"{m}_{s}")
                                            for m in ("helpful", "hours") for s in SHARES])
    games = latest.groupBy("game_name").agg(F.count("*").alias("reviews"))
    return games.join(wide, "game_name", "left").select("game_name", "reviews", "helpful_median", "helpful_p90", "hours_median", "hours_p90")


def complaint_words(reviews: DataFrame, top: int = TOP) -> DataFrame:
    """The words that set each game's negative reviews apart from those of other games.

    A word scores the reviews that hold it times the logarithm of all games over the games with the word.  Ties go to the
    word in more reviews, then to the first in code point order.
    """
    complaints = reviews.where((F.col("recommendation") == NOT_RECOMMENDED) & F.col("review").isNotNull())
    games = complaints.select("game_name").distinct().count()
    words = features.remove_stop_words(features.tokenize(features.cleaned_reviews(complaints, keep=("game_name",))))
    held = materialized(words.select("game_name", F.explode(F.array_distinct("words")).alias("word"))
                        .groupBy("game_name", "word").agg(F.count("*").alias("reviews")), "complaint-words")
    spread = held.groupBy("word").agg(F.count("*").alias("games"))
    score = F.round(F.col("reviews") * F.log(F.lit(float(games)) / F.col("games")), 6)
    order = Window.partitionBy("game_name").orderBy(F.desc("score"), F.desc("reviews"), "word")
    return (held.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("game_name", "rank", "word", "reviews", "score"))
