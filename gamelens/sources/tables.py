"""The stored tables: their schemas and where a folder keeps them.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Columns are selected by name, so files may carry
extra columns in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("recommendation", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("hours_played", T.DoubleType()),
    T.StructField("helpful", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "name", "short_description", "long_description", "genres", "developer", "publisher",
    "release_date", "overall_player_rating", "number_of_reviews_from_purchased_people",
    "number_of_english_reviews", "link")])

RANKINGS_SCHEMA = T.StructType([
    T.StructField("game_name", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("rank_type", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])

SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("review", T.StringType()),
    T.StructField("recommendation", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("rank_type", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

TABLE_SCHEMAS = {
    "game_reviews": REVIEWS_SCHEMA,
    "game_catalog": CATALOG_SCHEMA,
    "game_rankings": RANKINGS_SCHEMA,
    "review_submissions": SUBMISSIONS_SCHEMA,
    "search_requests": REQUESTS_SCHEMA,
}


# Session setting: partitions into which review and submission rows are dealt
# after reading.  Unset, rows stay where the scan puts them, with no shuffle.
READ_PARTITIONS_KEY = "spark.gamelens.readPartitions"
ROW_HEAVY_TABLES = ("game_reviews", "review_submissions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared columns, by name.

    Only the requested columns reach the Parquet scan, so later filters and
    projections are pushed into it.  With ``spark.gamelens.readPartitions`` set,
    rows of the review and submission tables are dealt into that many
    partitions first, which helps where one large file feeds many cores, but
    keeps filters from the scan.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    wanted = list(columns) if columns is not None else schema.fieldNames()
    fields = {f.name: f.dataType for f in schema.fields}
    out = df.select([df[c].cast(fields[c]).alias(c) if c in fields else df[c] for c in wanted])
    partitions = spark.conf.get(READ_PARTITIONS_KEY, None) if name in ROW_HEAVY_TABLES else None
    # The test on the partition id is always true; filters don't move past it.
    return out.repartition(int(partitions)).where(F.spark_partition_id() >= 0) if partitions else out
