"""Connected components of a large graph by joins, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.session import materialized


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges`` (``a``, ``b``).

    Every round gives a node the smallest label around it and then that
    label's own label, so long chains shrink by half or more.
    """
    both = materialized(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialized(both.groupBy("a").agg(F.min("b").alias("b"))
                          .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lowest = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                  F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        after = materialized(lowest.join(above, "component").select("node", "before", F.least("component", "above").alias("component")), "labels")
        if after.where("component < before").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
