"""Text quality from pooled random-indexing word vectors and a small network.

Every token has a fixed sparse random vector; a word's vector is the sum of
those of the tokens around it and of its own.  A text is the mean of its word
vectors, scored by a two-layer network whose probabilities are set right by a
temperature fitted on texts that the network did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents
from gamelens.llm.hashing import blocks, span_hashes, text_buffer

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 50_000
BUCKETS = 1 << 14
WIDTH = 48
HIDDEN = 32
REACH = 2
PIECE = 1 << 18
THRESHOLD = 0.3
#: 0 for white space, 1 for letters, digits and all other characters, 2 for ASCII punctuation.
KINDS = np.array([0 if b <= 32 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
AGAIN = 0


def _signatures() -> np.ndarray:
    """A sparse random vector for each bucket: four entries of 1 or -1."""
    rng, rows = np.random.default_rng(11), np.zeros((BUCKETS, WIDTH), np.float32)
    rows[np.arange(BUCKETS)[:, None], rng.random((BUCKETS, WIDTH)).argsort(1)[:, :4]] = rng.choice([-1, 1], (BUCKETS, 4))
    return rows


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of letters or of punctuation, and each text's first token.

    A token equal to one of the two before it counts as a repeat, a token of its own.
    """
    kinds = KINDS[data]
    turn = np.ones(len(data) + 1, bool)
    turn[1:-1] = kinds[1:] != kinds[:-1]
    turn[offsets] = True
    edges = np.flatnonzero(turn)
    starts, ends = edges[:-1], edges[1:]
    real = kinds[starts] > 0
    starts, ends = starts[real], ends[real]
    first = np.searchsorted(starts, offsets)
    hashes = span_hashes(data, starts, ends)
    buckets = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    for back in (1, 2):
        again = (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
        buckets[back:][again] = AGAIN
    return buckets, first


def _sums(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by rising ``groups``."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(groups):
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        out[groups[starts]] = np.add.reduceat(rows, starts, axis=0)
    return out


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _word_vectors(texts: DataFrame) -> np.ndarray:
    """The context sums of all buckets over ``texts``, scaled to length one."""

    signatures = _signatures()

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((BUCKETS, WIDTH), np.float32)
        for block in blocks([batch], 1 << 20):
            buckets, first = _tokens(*text_buffer(block["text"]))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            around = signatures[buckets]
            for back in range(1, REACH + 1):
                near = (text[back:] == text[:-back])[:, None]
                around[back:] += near * signatures[buckets[:-back]]
                around[:-back] += near * signatures[buckets[back:]]
            order = np.argsort(buckets, kind="stable")
            total += _sums(around[order], buckets[order], BUCKETS)
        return total.ravel()

    rows = documents.summed(texts, count, parts=256)
    rows = np.resize(rows, (BUCKETS, WIDTH)) if len(rows) else np.zeros((BUCKETS, WIDTH), np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


def _pooled(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zero for a text without tokens."""
    buckets, first = _tokens(data, offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.zeros((len(first) - 1, WIDTH), np.float32)
    for at in range(0, len(buckets), PIECE):
        total += _sums(vectors[buckets[at:at + PIECE]], text[at:at + PIECE], len(total))
    return total / np.maximum(np.diff(first), 1).astype(np.float32)[:, None]


def _logits(layers: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """The network's output for each row, to the last bit the same wherever the row stands, unlike matrix products."""
    w1, b1, w2, b2 = layers
    return np.einsum("ij,j->i", np.tanh(np.einsum("ij,jk->ik", x, w1) + b1), w2) + b2


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 256, rate: float = 3e-3) -> tuple[np.ndarray, ...]:
    """A two-layer network fitted with Adam; the scaling of its input is folded into the first layer."""
    rng, mean, spread = np.random.default_rng(5), x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / spread
    layers = [rng.normal(0, WIDTH ** -0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, step = order[at:at + batch], step + 1
            hidden = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden ** 2)
            for k, slope in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum())):
                slope = slope + 1e-4 * layers[k]
                m, v = moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2
                layers[k] = layers[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    w1 = layers[0] / spread[:, None]
    return w1, layers[1] - mean @ w1, layers[2], layers[3]


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss on held-back texts."""
    loss = lambda t: np.mean(np.logaddexp(0, logits / t) - y * logits / t)
    return float(min(np.geomspace(0.5, 20, 120), key=loss)) if len(y) else 1.0


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 for good).

    The word vectors need no labels and come from all of ``docs``, the network from
    ``sample_rows`` labelled texts at most.  A fifth of the sampled texts is kept for the temperature; copies of a text
    fall on one side.  Without any labelled text the score is one half.
    """
    sample = documents.labelled_sample(docs, labels, sample_rows).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5))).persist()
    vectors = _word_vectors(docs.select("text"))
    pooled = documents.with_text_columns(
        sample, lambda data, offsets: [pa.array([x.tobytes() for x in _pooled(vectors, data, offsets)], pa.binary())], "pooled binary")
    rows = pooled.select("pooled", "label", "part").collect()
    sample.unpersist()
    x = np.frombuffer(b"".join(r.pooled for r in rows), np.float32).reshape(-1, WIDTH).astype(float)
    y, seen = np.array([r.label for r in rows], float), np.array([r.part > 0 for r in rows], bool)
    if not seen.any():
        return QualityModel(vectors, (np.zeros((WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())), 1.0)
    layers = _train(x[seen], y[seen])
    return QualityModel(vectors, layers, _temperature(_logits(layers, x[~seen]), y[~seen]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is good.

    Reads whole texts; null and empty texts have a zero vector and share one
    score.  Equal texts score alike.  Other columns stay; a column named
    ``quality`` is replaced.  An empty table gives no rows.
    """

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        logits = _logits(model.layers, _pooled(model.vectors, data, offsets)) / model.temperature
        return [pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))))]

    return documents.with_text_columns(docs, compute, "quality double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the four fifths of labels that are not held out."""
    docs, held_out = documents.read(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = documents.read(spark, folder, "labels").where(~held_out)
    model = fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
