"""Parquet tables written and read by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``.

    The default mode refuses an existing target and leaves it unchanged;
    ``overwrite`` replaces it, ``append`` adds files and ``ignore`` keeps the
    first contents.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored_reviews(spark: SparkSession, path: str,
                        columns: Sequence[str] = ("review", "recommendation")) -> DataFrame:
    """Read a stored review table, keeping only ``columns`` (selected by name)."""
    return spark.read.parquet(path).select(*columns)
