"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on integers, so results don't depend on how rows are dealt to
tasks.  Distances are taken between Walsh-Hadamard transforms of zero-padded
parts and entries, which are the squared distances times the padded width.  The
first coefficients, with the fewest sign changes, hold most of the distance, so
entries that are too far off drop out before the rest is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelens.llm import documents
from gamelens.session import materialized

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Largest component; squared distances of scaled ones then fit 64 bits.
LARGEST = 1 << 12


def _butterflies(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, a power of two long."""
    width, step = x.shape[-1], 1
    while step < width:
        pairs = x.reshape(*x.shape[:-1], width // (2 * step), 2, step)
        low, high = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([low + high, low - high], axis=-2).reshape(x.shape)
        step *= 2
    return x


@lru_cache(maxsize=8)
def _sequency(width: int) -> np.ndarray:
    """Order of the coefficients by the sign changes of their rows."""
    return np.argsort((np.diff(np.sign(_butterflies(np.eye(width, dtype=np.int64)))) != 0).sum(axis=1))


def transform(x: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard coefficients of the last axis, padded with zeros, in sequency order."""
    width = 1 << max(0, x.shape[-1] - 1).bit_length()
    padded = np.zeros((*x.shape[:-1], width), np.int64)
    padded[..., :x.shape[-1]] = x
    return _butterflies(padded)[..., _sequency(width)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each transformed row, the lowest on a tie, and its squared distance."""
    width = rows.shape[1]
    n = min(2, width)
    partial = ((rows[:, None, :n] - entries[:, :n]) ** 2).sum(axis=2)
    bound = ((rows - entries[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= bound[:, None])
    total = partial[row, entry]
    while n < width:
        total = total + ((rows[row, n:2 * n] - entries[entry, n:2 * n]) ** 2).sum(axis=1)
        near = total <= bound[row]
        row, entry, total, n = row[near], entry[near], total[near], 2 * n
    order = np.lexsort((entry, total, row))
    first = order[np.searchsorted(row, np.arange(len(rows)))]
    return entry[first], total[first] // width


def quantized(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and their scaled integer components by part."""
    sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(sizes == length)
    x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    fine = (np.abs(x) <= LARGEST).all(axis=1)  # false for NaN, which null components become
    width = -(-length // PARTS)
    parts = np.zeros((int(fine.sum()), PARTS * width), np.int64)
    parts[:, :length] = np.floor(x[fine] * SCALE)
    return at[fine], parts.reshape(-1, PARTS, width)


def _first_entries(vectors: DataFrame, length: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part, entry and position."""
    rank = lambda key: (key is None, key or 0)

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int | None, list[int]] = {}
        for batch in batches:
            at, parts = quantized(batch["embedding"], length)
            ids = batch["vec_id"].take(pa.array(at)).to_pylist()
            first = set(sorted({*ids, *best}, key=rank)[:ENTRIES])
            best = {key: own for key, own in best.items() if key in first}
            for k, key in enumerate(ids):
                if key in first:
                    own = parts[k].ravel().tolist()
                    best[key] = min(own, best.get(key, own))
        yield pa.RecordBatch.from_pydict({"vec_id": pa.array(best.keys(), pa.int64()),
                                          "parts": pa.array(best.values(), pa.list_(pa.int64()))})

    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(smallest, "vec_id long, parts array<long>")
            .groupBy("vec_id").agg(F.min("parts").alias("parts"))
            .orderBy(F.col("vec_id").asc_nulls_last()).limit(ENTRIES).collect())
    return np.array([r.parts for r in rows], np.int64).reshape(len(rows), PARTS, -(-length // PARTS)).swapaxes(0, 1)


def _refined(vectors: DataFrame, entries: np.ndarray, length: int) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""
    parts, n, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, codes = np.zeros((parts, n, width + 1), np.int64), transform(entries)
        for batch in batches:
            _, x = quantized(batch["embedding"], length)
            for p in range(parts):
                index, _ = nearest(transform(x[:, p]), codes[p])
                np.add.at(total[p], index, np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slots, "total": total.ravel()[slots]})

    sums = np.zeros(entries.size + parts * n, object)
    for r in (vectors.select("embedding").mapInArrow(add, "slot long, total long")
              .groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
        sums[r.slot] = int(r.total)
    sums = sums.reshape(parts, n, width + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), entries).astype(np.int64)


def fit(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[int, np.ndarray]:
    """The length of the vectors and the codebook entries, by part, entry and position.

    ``vectors`` has ``vec_id`` and ``embedding``.  The first entries are the parts
    of the vectors with the ``ENTRIES`` smallest ids; an id that repeats counts once,
    with its smallest vector, and null comes last.  With fewer ids there are fewer
    entries.  Every round is one pass over the vectors; only the codebooks reach the driver.
    """
    length = vectors.where(F.size("embedding") > 0).agg(
        F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id"))).first()[0] or 0
    entries = _first_entries(vectors, length) if length else np.zeros((PARTS, 0, 0), np.int64)
    for _ in range(rounds if entries.size else 0):
        entries = _refined(vectors, entries, length)
    return length, entries


def encode(vectors: DataFrame, length: int, entries: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits for each part) and ``error``, the squared distance to the entries.

    Left out are null vectors, those with null or non-finite components or
    components beyond ``LARGEST``, and those of another length than the vector of the
    smallest id.  Equal vectors have equal codes, and repeated rows stay.  A length
    that ``PARTS`` does not divide is filled up with zeros.  Other columns stay; ones
    named ``code`` or ``error`` are replaced.  An empty table gives no rows.
    """
    new = StructType.fromDDL("code string, error long")
    vectors = vectors.drop(*new.names)
    schema = StructType([*vectors.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = transform(entries)
        for batch in batches:
            at, x = quantized(batch["embedding"], length)
            found = [nearest(transform(x[:, p]), codes[p]) for p in range(PARTS)]
            indices = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                *batch.take(pa.array(at)).columns, pa.array([row.tobytes().hex() for row in indices], pa.string()),
                pa.array(sum(error for _, error in found), pa.int64())], schema.names)

    return vectors.mapInArrow(run, schema) if entries.size else vectors.sparkSession.createDataFrame([], schema)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a checksum of the codebooks."""
    vectors = documents.read(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    length, entries = fit(vectors)
    coded = materialized(encode(vectors, length, entries).drop("embedding"), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
