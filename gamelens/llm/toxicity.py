"""Toxic passages as maximum-scoring segments of token log-odds.

Words and word stems that more toxic texts hold than others get log-odds with
a Dirichlet prior; all other words cost a little.  One linear scan finds every passage
whose score cannot grow by extending or trimming it.  Chance passages follow
an extreme-value law: their log-odds grow with the logarithm of the text's
length, so a logistic fit sets one against the other to give a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents
from gamelens.llm.hashing import blocks, text_buffer
from gamelens.llm.repeats import runs
from gamelens.llm.words import HashTable, plain_words

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Parts of the sample; each is scored with the words of the others to calibrate the model.
PARTS = 4
#: Leading bytes of a word that count as a stem.
STEMS = (4, 5, 6, 7, 8)
#: The prior adds this share of a word's count in all texts to either side.
PRIOR_SHARE = 0.2
#: What counts as toxic: log-odds of so much, and of so many standard errors.
LEAST_LOG_ODDS = 1.5
LEAST_Z = 2.7
#: What a word without toxic log-odds takes off a passage.
WORD_COST = 0.1
#: Words added to a text's length, so that chance weighs alike in very short texts.
EDGE_WORDS = 50
THRESHOLD = 0.7
ADDED = "toxicity double, toxic_passages array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    words: HashTable
    log_odds: np.ndarray
    scale: float = 1.0
    weights: tuple[float, float, float] = (0.0, 0.0, -5.0)


def maximal_segments(scores: Iterable[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a word sequence, in linear time.

    ``scores`` holds the rising positions with a positive score; every other
    position scores ``-cost``.  Returns start, end (exclusive) and score.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for at, score in scores:
        left = total - cost * (at - last - 1)
        total, last, start = left + score, at, at
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= left:
                j = found[j][4]
            if j < 0 or found[j][1] >= total:
                break
            left, start = found[j][0], found[j][2]
            del found[j:]
            j = len(found) - 1
        found.append((left, total, start, at + 1, j))
    return [(start, end, right - left) for left, right, start, end, _ in found]


def _evidence(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[tuple]]]:
    """Per text the joint log-odds of its passages and the logarithm of its length, and the passages."""
    forms, first = plain_words(data, offsets, STEMS)
    best = np.zeros(len(forms[0]))
    for hashes in forms:
        at, row = model.words.find(hashes)
        best[at] = np.maximum(best[at], model.log_odds[row])
    at = np.flatnonzero(best)
    cuts, scores = np.searchsorted(at, first), best[at].tolist()
    passages: list[list[tuple]] = [[] for _ in range(len(offsets) - 1)]
    weight = np.ones(len(passages))
    for text in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[text], cuts[text + 1]
        passages[text] = maximal_segments(zip((at[a:b] - first[text]).tolist(), scores[a:b], strict=True), WORD_COST)
        weight[text] = np.logaddexp.reduce([0.0, *(model.scale * s for _, _, s in passages[text])])
    weight[np.diff(cuts) == 0] = 0
    return np.stack([weight, np.log(np.diff(first) + EDGE_WORDS), np.ones_like(weight)], 1), passages


def _chance_scale(log_odds: np.ndarray, share: np.ndarray) -> float:
    """The positive root of E[exp(scale * score)] = 1 for words of texts that are not toxic."""
    low, high = 1e-3, 10.0
    for _ in range(60):
        mid = (low + high) / 2
        value = np.sum(share * np.exp(np.minimum(mid * log_odds, 600))) + (1 - share.sum()) * np.exp(-mid * WORD_COST)
        low, high = (mid, high) if value < 1 else (low, mid)
    return low


def _logistic(design: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights of a logistic fit by Newton steps."""
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + ridge * np.eye(len(w)), design.T @ (y - p) - ridge * w)
        w = w + np.clip(step, -2, 2)
    return tuple(w.tolist())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, part of the sample and word or stem, the toxic and the other texts that hold it."""
    for whole in blocks(batches, documents.BLOCK_BYTES):
        for part in range(PARTS):
            block = whole.filter(pc.equal(whole["part"], part))
            forms, first = plain_words(*text_buffer(block["text"]), STEMS)
            text = np.tile(np.repeat(np.arange(len(block)), np.diff(first)), len(forms))
            hashes = np.concatenate(forms)
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            once = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)]
            hashes, toxic = hashes[once], block["label"].to_numpy()[text[once]].astype(np.int64)
            starts = runs(hashes)
            texts = np.diff(np.append(starts, len(hashes)))
            toxic = np.add.reduceat(toxic, starts) if len(starts) else toxic
            yield pa.RecordBatch.from_pydict({"word": hashes[starts].view(np.int64), "part": np.full(len(starts), part, np.int32),
                                              "toxic": toxic, "clean": texts - toxic})


def _toxic_words(counts: DataFrame, left_out: int | None = None) -> ToxicityModel:
    """Words and stems with toxic log-odds in the sample without one of its parts, not calibrated yet."""
    if left_out is not None:
        counts = counts.where(F.col("part") != left_out)
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return ToxicityModel(HashTable(np.zeros(0, np.uint64)), np.zeros(0))
    prior, added = PRIOR_SHARE * (F.col("toxic") + F.col("clean")), PRIOR_SHARE * (toxic + clean)
    odds = lambda n, total: F.log((F.col(n) + prior) / (total + added - F.col(n) - prior))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    scored = (counts.where("toxic > 1").withColumn("log_odds", odds("toxic", toxic) - odds("clean", clean))
              .where((F.col("log_odds") >= LEAST_LOG_ODDS) & (F.col("log_odds") >= LEAST_Z * error))
              .select("word", "log_odds", ((F.col("clean") + prior) / (clean + added)).alias("share")).orderBy("word").collect())
    log_odds = np.array([r.log_odds for r in scored])
    words = HashTable(np.array([r.word for r in scored], np.int64).view(np.uint64))
    return ToxicityModel(words, log_odds, _chance_scale(log_odds, np.array([r.share for r in scored])))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 for toxic).

    Each text of the sample counts once.  All of them give the word scores.  For
    the calibration, each part of the sample is scored with the words of the
    other parts, so no text is judged by words learnt from it.  Without labels
    of both kinds no word scores, and every text gets the same low probability.
    """
    sample = (documents.labelled_sample(docs, labels, sample_rows).groupBy("text").agg(F.max("label").alias("label"))
              .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int")).persist())
    counts = (sample.mapInArrow(_word_counts, "word long, part int, toxic long, clean long")
              .groupBy("word", "part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist())
    model, rows = _toxic_words(counts), []
    for part in range(PARTS) if len(model.log_odds) else ():
        others = _toxic_words(counts, left_out=part)
        judged = documents.with_text_columns(
            sample.where(F.col("part") == part),
            lambda data, offsets, others=others: [pa.array(list(_evidence(others, data, offsets)[0]), pa.list_(pa.float64()))],
            "evidence array<double>")
        rows += [(*r.evidence, r.label) for r in judged.select("evidence", "label").collect()]
    counts.unpersist()
    sample.unpersist()
    if not rows:
        return model
    rows = np.array(sorted(rows), float)
    return ToxicityModel(model.words, model.log_odds, model.scale, _logistic(rows[:, :3], rows[:, 3]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (word positions and log-odds).

    Reads whole texts; null and empty texts have no passage and get a low
    score.  Equal texts score alike.  Other columns stay; columns named like
    the two are replaced.  An empty table gives no rows.
    """

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        evidence, passages = _evidence(model, data, offsets)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        value = 1 / (1 + np.exp(-np.clip(evidence @ np.array(model.weights), -50, 50)))
        return [pa.array(value), pa.array([[dict(zip(("start", "end", "score"), p, strict=True)) for p in x] for x in passages], kind)]

    return documents.with_text_columns(docs, compute, ADDED)


def held_out() -> Column:
    """The third of documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_documents(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """A model of ``docs`` from the folder's ``labels`` that are not held out."""
    labels = documents.read(spark, folder, "labels").where(~held_out())
    return fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and toxic passages."""
    docs = documents.read(spark, folder).select("doc_id", "text")
    return score(docs, fit_documents(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_passages")
