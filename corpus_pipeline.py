"""Cleaning a document table for language-model training, and packing it.

Stages run one after another, each on all that the one before kept.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import decontamination, documents, jaccard_join, packing, secret_scan, toxicity
from gamelens.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    scored = toxicity.score(docs, toxicity.fit_documents(spark, docs, folder))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id.

    Near copies share 80% of their runs of five words.  Rows that repeat the id of a
    document that stays, stay with it.
    """
    groups = jaccard_join.link_documents(docs, words=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, documents.read(spark, folder, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mask and ``n_chars`` counted again."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep; every stage's rows are written and read again."""
    docs = documents.read(spark, folder)
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
