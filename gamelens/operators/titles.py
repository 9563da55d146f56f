"""The catalog's display text as typed columns, titles matched to it, and charts rebuilt from reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.links import app_id
from gamelens.operators.catalog import CHART_MAX_RANK
from gamelens.operators.reviews import review_counts

# Release dates as the store prints them, with the shape of text that each format reads.
RELEASE_PATTERNS = {
    "MMM d, yyyy": r"^[A-Za-z]{3} \d{1,2}, \d{4}\z",
    "d MMM, yyyy": r"^\d{1,2} [A-Za-z]{3}, \d{4}\z",
    "MMMM d, yyyy": r"^[A-Za-z]+ \d{1,2}, \d{4}\z",
}
# Digits, plain or in groups of three, perhaps in parentheses.
GROUPED = r"(\d+|\d{1,3}(,\d{3})+)"
COUNT_COLUMNS = ("number_of_reviews_from_purchased_people", "number_of_english_reviews")
REVIEW_CHART = "Review"


def release_date(text: Column | str) -> Column:
    """The date of a display text that is a date as a whole, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, pattern)) for pattern, shape in RELEASE_PATTERNS.items()])


def grouped_number(text: Column | str) -> Column:
    """The number of a display text such as ``1,234`` or ``(1,234)``, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(rf"^({GROUPED}|\({GROUPED}\))\z"), F.regexp_replace(c, "[(),]", "").try_cast("bigint"))


def genre_list(text: Column | str) -> Column:
    """The entries of a comma-separated list without surrounding spaces and empty ones; NULL stays."""
    return F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")


def typed_catalog(games: DataFrame) -> DataFrame:
    """One row per distinct catalog row, with lists, dates and numbers in place of their text, and ``app_id``."""
    return games.distinct().withColumns({
        "genres": genre_list("genres"), "release_date": release_date("release_date"),
        **{c: grouped_number(c) for c in COUNT_COLUMNS}, "app_id": app_id("link").try_cast("bigint")})


def title_key(title: Column | str) -> Column:
    """Lower-case letters and digits of a title, whatever the script; NULL if there are none."""
    return F.nullif(F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]", ""), F.lit(""))


def match_titles(reviews: DataFrame, rankings: DataFrame, games: DataFrame) -> DataFrame:
    """Titles of reviews and charts that the catalog does not hold as spelled, with the catalog name they mean.

    Spaces, marks and case don't count.  ``catalog_name`` is filled where just
    one name fits; ``candidates`` says how many do.  Rows are counted per title first, so a title with many reviews is one row in the joins.
    """
    counted = (review_counts(reviews).withColumnRenamed("count", "reviews").withColumn("chart_lines", F.lit(0))
               .unionByName(review_counts(rankings).withColumnRenamed("count", "chart_lines").withColumn("reviews", F.lit(0)))
               .groupBy(F.col("game_name").alias("title")).agg(F.sum("reviews").alias("reviews"), F.sum("chart_lines").alias("chart_lines")))
    names = games.select("name").distinct()
    unknown = counted.where("title is not null").join(names, F.col("title") == F.col("name"), "left_anti").withColumn("key", title_key("title"))
    keyed = names.groupBy(title_key("name").alias("key")).agg(F.count("*").alias("candidates"), F.min("name").alias("name"))
    return unknown.join(keyed, "key", "left").select(
        "title", F.when(F.col("candidates") == 1, F.col("name")).alias("catalog_name"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "reviews", "chart_lines")


def review_charts(reviews: DataFrame, games: DataFrame, rankings: DataFrame, size: int = CHART_MAX_RANK) -> DataFrame:
    """The most reviewed titles of each genre that has a chart, in the form of the chart table.

    Ties go to the first title in code point order.
    """
    listed = games.select(F.col("name").alias("game_name"), F.explode(genre_list("genres")).alias("genre")).distinct()
    charted = listed.join(rankings.select("genre").distinct(), "genre", "left_semi")
    order = Window.partitionBy("genre").orderBy(F.desc("count"), "game_name")
    return (charted.join(review_counts(reviews), "game_name").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= size).select("game_name", "genre", F.lit(REVIEW_CHART).alias("rank_type"), "rank"))
