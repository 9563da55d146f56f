"""Catalog and chart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import catalog as ops
from gamelens.operators import titles
from gamelens.operators.similar import similar_games
from gamelens.session import new_run_dir
from gamelens.sources.parquet import write_table
from gamelens.sources.tables import read_table, table_path

DEFAULT_KEYWORD = "co-op"
DEFAULT_PATTERN = "co_op"
DEFAULT_GENRE = "Action"
DEFAULT_RANK_TYPE = "Sales"


def keyword_search(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Full catalog rows holding the literal keyword in a searched field."""
    return ops.keyword_search(read_table(spark, folder, "game_catalog"), keyword)


def keyword_search_wildcards(spark: SparkSession, folder: str,
                             pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Full catalog rows where a searched field matches ``%pattern%`` as LIKE does."""
    return ops.keyword_search(read_table(spark, folder, "game_catalog"), pattern, wildcards=True)


def catalog_search_job(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                       template: str = ops.IMAGE_TEMPLATE,
                       placeholder: str = ops.IMAGE_PLACEHOLDER) -> DataFrame:
    """Search results as display cards with header image URLs."""
    games = read_table(spark, folder, "game_catalog")
    return ops.game_cards(ops.keyword_search(games, keyword), template, placeholder)


def game_cards(spark: SparkSession, folder: str, template: str = ops.IMAGE_TEMPLATE,
               placeholder: str = ops.IMAGE_PLACEHOLDER) -> DataFrame:
    cols = list(ops.CARD_COLUMNS)
    return ops.game_cards(read_table(spark, folder, "game_catalog", cols), template, placeholder)


def image_url(spark: SparkSession, folder: str, template: str = ops.IMAGE_TEMPLATE,
              placeholder: str = ops.IMAGE_PLACEHOLDER) -> DataFrame:
    return ops.image_urls(read_table(spark, folder, "game_catalog", ["link"]), template, placeholder)


def top_ranked(spark: SparkSession, folder: str, genre: str = DEFAULT_GENRE,
               rank_type: str = DEFAULT_RANK_TYPE) -> DataFrame:
    return ops.top_ranked(read_table(spark, folder, "game_rankings"), genre, rank_type)


def chart_cards(spark: SparkSession, folder: str, genre: str = DEFAULT_GENRE,
                rank_type: str = DEFAULT_RANK_TYPE, template: str = ops.IMAGE_TEMPLATE,
                placeholder: str = ops.IMAGE_PLACEHOLDER) -> DataFrame:
    return ops.chart_cards(read_table(spark, folder, "game_rankings"),
                           read_table(spark, folder, "game_catalog"), genre, rank_type,
                           template, placeholder)


def validate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return ops.validate_rankings(read_table(spark, folder, "game_rankings"),
                                 read_table(spark, folder, "game_catalog", ["name"]))


def ingest_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the catalog with typed columns as a table, to filter and sort games by; returns that table."""
    path = target or new_run_dir(spark, "typed-catalog")
    write_table(titles.typed_catalog(read_table(spark, folder, "game_catalog")), path)
    return spark.read.parquet(path)


def match_titles_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog name meant by each review or chart title that the catalog spells differently."""
    return titles.match_titles(read_table(spark, folder, "game_reviews", ["game_name"]),
                               read_table(spark, folder, "game_rankings", ["game_name"]),
                               read_table(spark, folder, "game_catalog", ["name"]))


def similar_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten games with a similar description for every catalog game, reviewed or not."""
    return similar_games(read_table(spark, folder, "game_catalog", ["name", "short_description", "long_description", "genres"]))


def build_review_charts_job(spark: SparkSession, folder: str, target_folder: str | None = None) -> DataFrame:
    """Rebuild every genre's review chart and write it as the chart table of ``target_folder``.

    Chart lookups over that folder read it in place of the stored charts.
    """
    target = target_folder or new_run_dir(spark, "review-charts")
    charts = titles.review_charts(read_table(spark, folder, "game_reviews", ["game_name"]),
                                  read_table(spark, folder, "game_catalog", ["name", "genres"]),
                                  read_table(spark, folder, "game_rankings", ["genre"]))
    write_table(charts, table_path(target, "game_rankings"))
    return read_table(spark, target, "game_rankings")
