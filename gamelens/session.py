"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "gamelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution stays on so that joins against small tables become
    broadcast joins only after their real size is known, and skewed shuffle
    partitions are split at run time.  The UI is off; timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               # Listing a table of thousands of day folders takes a task each by default.
               .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "32")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  In local mode, when it is
    unset, a fresh folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs need a folder that all executors share")
    made = tempfile.mkdtemp(prefix="gamelens-")
    sc.setCheckpointDir(made)
    return made


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/gamelens/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(os.path.dirname(path.removeprefix("file:")), exist_ok=True)
    return path


def materialized(df, name: str = "intermediate"):
    """``df`` written once as a table in the shared folder and read back.

    Used where several branches of one job read the same intermediate
    result: the branches scan the written rows instead of recomputing them,
    and a lost executor re-reads them.  Writing a table computes ``df``
    once (a reliable checkpoint of an unpersisted result computes it twice).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
