"""Ingest jobs: a date-partitioned review table, and a latest-version review table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.operators.reviews import latest_versions, with_review_date
from gamelens.session import new_run_dir
from gamelens.sources.parquet import write_table
from gamelens.sources.tables import REVIEWS_SCHEMA, read_table

DATED_SCHEMA = T.StructType(REVIEWS_SCHEMA.fields + [T.StructField("review_date", T.DateType())])


def ingest_review_frame(reviews: DataFrame, target: str, quarantine: str,
                        mode: str = "errorifexists") -> None:
    """Parse posting dates once; write readable rows partitioned by date, the rest aside.

    Rows are dealt out by date before the write, so that each task writes whole
    days: few files per day.  Adaptive execution splits the parts that grow too
    large, so a busy day is shared by several tasks.  Unlike dealing by
    ranges, this needs no extra pass over the rows to find the ranges.
    """
    dated = with_review_date(reviews)
    good = dated.where(F.col("review_date").isNotNull())
    write_table(good.hint("rebalance", "review_date"), target, mode, partition_by=["review_date"])
    bad = dated.where(F.col("review_date").isNull()).drop("review_date")
    write_table(bad, quarantine, mode)


def read_dated_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The date-partitioned review table with its declared column types."""
    return spark.read.schema(DATED_SCHEMA).parquet(target).select(*DATED_SCHEMA.fieldNames())


def ingest_reviews(spark: SparkSession, folder: str, target: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Ingest the review table into fresh folders; returns the typed, partitioned table."""
    target = target or new_run_dir(spark, "reviews-by-date")
    quarantine = quarantine or new_run_dir(spark, "reviews-quarantine")
    ingest_review_frame(read_table(spark, folder, "game_reviews"), target, quarantine)
    return read_dated_reviews(spark, target)


# ----------------------------------------------------------------------------
# Latest version of every review
#
# <table>/rows/<seq>/range=<k>     rows of the id ranges that a merge rewrote
# <table>/snapshots/<seq>          for each range, the merge that wrote its current rows
# <table>/commits/<seq>            one entry for each finished merge, written last

ROWS_PER_RANGE = 1_000_000
COMMIT_SCHEMA = "seq long, batch string, width long"


def commits(spark: SparkSession, table: str) -> DataFrame:
    """The finished merges of a latest-version table: ``seq``, ``batch`` and the ``width`` of its id ranges."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{table}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def _last_commit(spark: SparkSession, table: str) -> Row | None:
    return commits(spark, table).agg(F.max_by(F.struct("seq", "width"), "seq").alias("last")).first()["last"]


def _snapshot(spark: SparkSession, table: str, seq: int) -> dict[int, int]:
    """The merge that wrote the current rows of each id range; one entry for ``ROWS_PER_RANGE`` rows or so."""
    return {r.id_range: r.written for r in spark.read.parquet(f"{table}/snapshots/{seq:06d}").collect()}


def _read_ranges(spark: SparkSession, table: str, written: dict[int, int]) -> DataFrame:
    if not written:
        return spark.createDataFrame([], REVIEWS_SCHEMA)
    return spark.read.schema(REVIEWS_SCHEMA).parquet(*[f"{table}/rows/{seq:06d}/id_range={k}" for k, seq in sorted(written.items())])


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: str, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """Merge one batch of fetched reviews into the table; returns the number of the merge.

    Only the id ranges that the batch touches are written again.  Ranges are of
    equal width, set by the first batch so that one holds about ``rows_per_range`` of its rows.
    New rows are written beside the old ones and count once the merge is listed among the commits.
    A batch already committed is skipped, and one interrupted before its commit
    is simply written again, so reruns and restarts leave the same table.
    Batches of one table are merged one at a time, in arrival order.
    """
    known = commits(spark, table).where(F.col("batch") == batch_id).first()
    if known:
        return known.seq
    last = _last_commit(spark, table)
    rows = batch.select(*REVIEWS_SCHEMA.fieldNames())
    if last:
        seq, width, written = last.seq + 1, last.width, _snapshot(spark, table, last.seq)
    else:
        ids = rows.agg(F.count("*").alias("n"), (F.max("review_id") - F.min("review_id") + 1).alias("span")).first()
        seq, width, written = 1, max(1, (ids.span or 1) * rows_per_range // max(ids.n, 1)), {}
    id_range = F.floor(F.col("review_id") / width).cast("long")
    touched = [r[0] for r in rows.select(id_range).distinct().collect()]
    # Dealt out by ranges of ids, all versions of a review meet in one task, so one shuffle serves the merge and the write.
    stored = _read_ranges(spark, table, {k: written[k] for k in touched if k in written})
    merged = latest_versions(stored.unionByName(rows).repartitionByRange("review_id"))
    if touched:
        write_table(merged.withColumn("id_range", id_range), f"{table}/rows/{seq:06d}", mode="overwrite", partition_by=["id_range"])
    current = written | dict.fromkeys(touched, seq)
    write_table(spark.createDataFrame(list(current.items()), "id_range long, written long").coalesce(1),
                f"{table}/snapshots/{seq:06d}", mode="overwrite")
    write_table(spark.createDataFrame([(seq, batch_id, width)], COMMIT_SCHEMA).coalesce(1), f"{table}/commits/{seq:06d}", mode="overwrite")
    return seq


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every review merged so far."""
    last = _last_commit(spark, table)
    return _read_ranges(spark, table, _snapshot(spark, table, last.seq) if last else {})
