"""Review text cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.sql import SQL_FUNCTION_NAME, register_sql_functions
from gamelens.functions.text import clean_review, expand_contractions, strip_punctuation
from gamelens.session import new_run_dir
from gamelens.sources.csv import read_csv
from gamelens.sources.parquet import write_table
from gamelens.sources.tables import REVIEWS_SCHEMA, read_table

REVIEWS_VIEW = "game_reviews"


def prepare_reviews_frame(reviews: DataFrame) -> DataFrame:
    """Cleaned ``review`` and unchanged ``recommendation`` for every row with text.

    One projection and one filter: no shuffle, and the NULL test reaches the
    scan.
    """
    return (reviews.where(F.col("review").isNotNull())
            .select(clean_review("review").alias("review"), "recommendation"))


def cleaning_report_frame(reviews: DataFrame) -> DataFrame:
    """One row: rows read, NULL texts dropped, rows changed by expansion, emptied and blank."""
    text = F.col("review")
    cleaned = clean_review(text)
    return reviews.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(text.isNull()).alias("null_dropped"),
        F.count_if(expand_contractions(text) != text).alias("expanded"),
        F.count_if(cleaned == "").alias("emptied"),
        F.count_if((cleaned != "") & cleaned.rlike("^[ \\t\\n\\x0B\\f\\r]+$")).alias("blank"),
    ).withColumn("rows_out", F.col("rows_in") - F.col("null_dropped"))


def expand_contractions_job(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "review"])
    return reviews.select("review_id", expand_contractions("review").alias("review"))


def strip_punctuation_job(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "review"])
    return reviews.select("review_id", strip_punctuation("review").alias("review"))


def sql_expand_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Expansion through SQL: the registered function over a registered view."""
    register_sql_functions(spark)
    read_table(spark, folder, "game_reviews").createOrReplaceTempView(REVIEWS_VIEW)
    return spark.sql(f"SELECT review_id, {SQL_FUNCTION_NAME}(review) AS review FROM {REVIEWS_VIEW}")


def prepare_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_reviews_frame(read_table(spark, folder, "game_reviews",
                                            ["review", "recommendation"]))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_report_frame(read_table(spark, folder, "game_reviews", ["review"]))


def prepare_reviews_job(spark: SparkSession, raw_csv: str, target: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Read a raw review CSV export, clean it and write the training table at ``target``.

    The export is read by header with multi-line quoted fields.  An existing
    target is refused unless ``mode`` says otherwise.  Returns the written table.
    """
    raw = read_csv(spark, raw_csv, multiline=True, schema=REVIEWS_SCHEMA, keep_empty=True)
    write_table(prepare_reviews_frame(raw), target, mode)
    return spark.read.parquet(target)


def prepare_review_table(spark: SparkSession, folder: str, target: str | None = None,
                         mode: str = "errorifexists") -> str:
    """Clean the stored review table into a Parquet training table; returns its path."""
    path = target or new_run_dir(spark, "cleaned-reviews")
    write_table(prepare_reviews(spark, folder), path, mode)
    return path


def parquet_sink(spark: SparkSession, folder: str, target: str | None = None,
                 mode: str = "errorifexists") -> DataFrame:
    """Write the cleaned reviews as Parquet into a fresh folder and read them back."""
    path = prepare_review_table(spark, folder, target, mode)
    return spark.read.parquet(path)
