"""Streaming review cleaning, counting, late-row quarantine and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamelens.functions.text import clean_review
from gamelens.operators.model import score_reviews
from gamelens.operators.reviews import with_review_date
from gamelens.sources.tables import REVIEWS_SCHEMA, SUBMISSIONS_SCHEMA

LATE_AFTER_DAYS = 30


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first; all that wait, or ``files_per_batch``, per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, checkpoint: str, once: bool, query_name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def prepare_reviews_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           once: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Clean arriving reviews and append them to a Parquet table.

    The file sink commits each micro-batch in its own log, so readers of
    ``sink`` see every kept row exactly once across restarts.
    """
    stream = file_stream(spark, source, REVIEWS_SCHEMA, files_per_batch)
    cleaned = (stream.where(F.col("review").isNotNull())
               .select("review_id", "scraped_at", clean_review("review").alias("review"),
                       "recommendation"))
    writer = cleaned.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, once)


def review_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         once: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Running review counts per game, published to a table.

    The counts live in the query's state store (partially aggregated before
    the state shuffle).  Each micro-batch writes the games whose count
    changed into its own ``batch=<id>`` folder, overwriting it if the batch
    is replayed; ``read_running_counts`` takes each game's latest count.
    """
    counts = file_stream(spark, source, REVIEWS_SCHEMA, files_per_batch).groupBy("game_name").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, once)


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    published = spark.read.parquet(table)
    return (published.groupBy("game_name")
            .agg(F.max_by("count", "batch").cast("bigint").alias("count")))


def late_quarantine_stream(spark: SparkSession, source: str, counts_table: str, late_table: str,
                           checkpoint: str, late_after_days: int = LATE_AFTER_DAYS,
                           once: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Daily review counts per game, with late rows diverted to a side table.

    A row is late when its posting date cannot be read or lies more than
    ``late_after_days`` before the UTC day it was fetched.  Each micro-batch
    writes its late rows and its on-time partial counts into folders named
    by batch id, so a replayed batch overwrites its own output;
    ``read_daily_counts`` adds the partial counts up.
    """
    stream = with_review_date(file_stream(spark, source, REVIEWS_SCHEMA, files_per_batch))
    fetched_day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    late = F.col("review_date").isNull() | (
        F.col("review_date") < F.date_sub(fetched_day, late_after_days))
    flagged = stream.withColumn("late", late)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("late")).drop("late", "review_date")
             .write.mode("overwrite").parquet(f"{late_table}/batch={batch_id}"))
            (batch.where(~F.col("late")).groupBy("game_name", "review_date").count()
             .write.mode("overwrite").parquet(f"{counts_table}/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = flagged.writeStream.foreachBatch(split)
    return _start(writer, checkpoint, once)


def read_daily_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    parts = spark.read.parquet(counts_table)
    return (parts.groupBy("game_name", "review_date")
            .agg(F.sum("count").cast("bigint").alias("count")))


def watermarked_daily_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                    watermark: str = "30 days", once: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Daily per-game counts by posting date, finalized once the watermark passes a day.

    The event time is the start of the posting date in the session's zone.  Rows
    older than the watermark are dropped; finished days are appended to the
    sink.  Days within ``watermark`` of the latest posting date are still open
    and not in the sink yet.
    """
    stream = with_review_date(file_stream(spark, source, REVIEWS_SCHEMA, files_per_batch))
    events = (stream.where(F.col("review_date").isNotNull())
              .withColumn("event_time", F.to_timestamp("review_date")))
    daily = (events.withWatermark("event_time", watermark)
             .groupBy("event_time", "game_name").count()
             .select("game_name", F.to_date("event_time").alias("review_date"),
                     F.col("count").cast("bigint").alias("count")))
    writer = daily.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, once)


def score_submissions_stream(spark: SparkSession, model: PipelineModel, source: str, sink: str,
                             checkpoint: str, once: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Score arriving submissions with a model loaded once; append predictions to a table."""
    stream = file_stream(spark, source, SUBMISSIONS_SCHEMA, files_per_batch)
    scored = score_reviews(model, stream, keep=("submission_id",))
    writer = scored.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, once)
