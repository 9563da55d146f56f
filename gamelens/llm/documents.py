"""Reading the document tables, labelled samples, and per-text columns computed in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelens.llm.hashing import blocks, text_buffer

BLOCK_BYTES = 8 << 20


def read(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """UTF-8 bytes of all texts (one column scan)."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def shard_count(size: int, shard_bytes: int) -> int:
    """Shards so that each holds about ``shard_bytes`` of work, however large the input."""
    return max(1, math.ceil(size / shard_bytes))


def with_text_columns(docs: DataFrame, compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]], added: str,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with columns computed from blocks of its texts, of ``block_bytes`` or of one text.

    ``compute`` gets the bytes of a block's texts and their offsets and returns
    one array for each column of ``added`` (a DDL string).  A column of ``docs``
    with such a name is replaced.
    """
    new = StructType.fromDDL(added)
    docs = docs.drop(*new.names)
    schema = StructType([*docs.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            yield pa.RecordBatch.from_arrays([*block.columns, *compute(*text_buffer(block["text"]))], schema.names)

    return docs.mapInArrow(run, schema)


def summed(rows: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], parts: int = 16, dtype: type = np.float32) -> np.ndarray:
    """The sum over all batches of ``rows`` of a vector of fixed length, a multiple of ``parts``.

    Tasks add up their batches, and each part of the vector is added up apart.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()),
                                              "sums": [x.astype(dtype).tobytes() for x in np.split(total, parts)]})

    def merge(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype) for x in group["sums"])
        return pa.table({"part": group["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    found = (rows.mapInArrow(add, "part int, sums binary").groupBy("part").applyInArrow(merge, "part int, sums binary")).collect()
    return np.frombuffer(b"".join(r.sums for r in sorted(found, key=lambda r: r.part)), dtype)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents at most, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null labels and texts are
    left out).  Only the chosen ids and labels are broadcast, so the bound on
    the sample bounds what is sent.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
