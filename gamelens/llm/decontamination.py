"""Finding benchmark items inside training texts with a BM25 index of the items.

The items are indexed once.  Every stretch of every text is a query: block
maxima bound its score for whole blocks of items, only blocks that can reach
an item's threshold have their postings read, and each item found is verified
by the word triples that its question and its answer share with the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents
from gamelens.llm.hashing import span_hashes, text_buffer
from gamelens.llm.words import HashTable, plain_words

K1, B = 1.2, 0.75
#: A query is two neighbouring stretches of so many words.
STRETCH = 64
#: Share of an item's BM25 score against itself that makes a candidate.
CANDIDATE_SHARE = 0.7
#: Share of the question's and of the answer's word triples that a text must hold.
OVERLAP = 0.6
BLOCKS = 16
#: Postings read at once, and bytes of texts searched at once.
POSTINGS = 1 << 18
TEXT_BYTES = 1 << 20
#: Bytes of items in one index; larger benchmarks are searched index by index.
INDEX_BYTES = 16 << 20
ADDED = "benchmark_items array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def question_and_answer(text: str) -> tuple[str, str]:
    """What comes up to the last question mark, or else before the last sentence, and the rest."""
    cut = text.rstrip().rfind("?", 0, -1) + 1
    if not cut:
        cut = max((m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)), default=len(text))
    return text[:cut], text[cut:]


def _triples(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words."""
    at = np.arange(max(0, len(words) - 2))
    return span_hashes(words, at, at + 3)


def _share(part: np.ndarray, triples: np.ndarray) -> float:
    """Share of ``part`` that is among the sorted ``triples``; 1 for an empty part."""
    if not len(part) or not len(triples):
        return float(not len(part))
    return float((triples[np.minimum(np.searchsorted(triples, part), len(triples) - 1)] == part).mean())


@dataclass(frozen=True)
class ItemIndex:
    """Postings of a bounded set of items, with the largest weight of each term in each block of items."""

    ids: list[int | None]
    parts: list[list[np.ndarray]]
    terms: HashTable
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int | None, str]]) -> ItemIndex:
        halves = [half for _, text in rows for half in question_and_answer(text)]
        (words,), first = plain_words(*text_buffer(pa.array(halves, pa.string())))
        parts = [np.split(_triples(words[a:c]), [max(0, b - a - 2)])  # a triple belongs where its last word is
                 for a, b, c in zip(first[:-2:2], first[1::2], first[2::2], strict=True)]
        lengths = np.diff(first[::2])
        terms, term = np.unique(words, return_inverse=True)
        pairs, count = np.unique(term * len(rows) + np.repeat(np.arange(len(rows)), lengths), return_counts=True)
        term, item = np.divmod(pairs, len(rows))
        held = np.bincount(term, minlength=len(terms))
        idf = np.log(1 + (len(rows) - held + 0.5) / (held + 0.5))
        weights = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / max(1, lengths.mean())))
        block_max = np.zeros((len(terms), BLOCKS), np.float32)
        np.maximum.at(block_max, (term, item * BLOCKS // len(rows)), weights)
        reach = np.minimum(1, 1.5 * STRETCH / np.maximum(lengths, 1))
        own = np.bincount(item, weights, minlength=len(rows))
        thresholds = np.where(lengths > 2, CANDIDATE_SHARE * reach * own, np.inf)
        return cls([i for i, _ in rows], parts, HashTable(terms),
                   np.searchsorted(term, np.arange(len(terms) + 1)), item, weights, block_max, thresholds)

    def candidates(self, words: np.ndarray, first: np.ndarray, postings: int = POSTINGS) -> dict[tuple[int, int], float]:
        """(text, item) -> an upper bound of the best score, for every pair that reaches the item's threshold.

        Whole stretches with about ``postings`` postings are read at once.
        """
        found: dict[tuple[int, int], float] = {}
        stretch_of_text = np.concatenate([[0], np.cumsum(-(-np.diff(first) // STRETCH) + 1)])  # an empty stretch ends each text
        at, term = self.terms.find(words)
        text = np.searchsorted(first, at, "right") - 1
        stretch = stretch_of_text[text] + (at - first[text]) // STRETCH
        read = np.cumsum(self.starts[term + 1] - self.starts[term])
        b = 0
        while b < len(stretch):
            # From the last stretch of the step before, so that all neighbours meet.
            a = int(np.searchsorted(stretch, stretch[b - 1])) if b else 0
            b = max(b, int(np.searchsorted(read, (read[a - 1] if a else 0) + postings)))
            b = int(np.searchsorted(stretch, stretch[min(b, len(stretch) - 1)], "right"))
            left, item, score = self._reached(stretch[a:b], term[a:b])
            owner = np.searchsorted(stretch_of_text, left, "right") - 1
            for pair, value in zip(zip(owner.tolist(), item.tolist(), strict=True), score.tolist(), strict=True):
                found[pair] = max(value, found.get(pair, 0.0))
        return found

    def _reached(self, stretch: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items that two neighbouring stretches may hold: the first of the two with a shared term, the item and the score.

        ``stretch`` is the stretch of each term, rising.
        """
        low, n = stretch[0], len(self.ids)
        begins = np.flatnonzero(np.concatenate([[True], stretch[1:] != stretch[:-1]]))
        bound = np.zeros((stretch[-1] - low + 3, BLOCKS), np.float32)  # an empty stretch on both sides
        bound[stretch[begins] - low + 1] = np.add.reduceat(self.block_max[term], begins, axis=0)
        least = np.full(BLOCKS, np.inf)
        np.minimum.at(least, np.arange(n) * BLOCKS // n, self.thresholds)
        open_ = bound[:-1] + bound[1:] >= least
        alive = (open_[:-1] | open_[1:])[stretch - low]
        some = alive.any(axis=1)
        stretch, term, alive = stretch[some], term[some], alive[some]
        size = self.starts[term + 1] - self.starts[term]
        posting = np.repeat(self.starts[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
        place = np.repeat(np.arange(len(term)), size)
        live = alive[place, self.items[posting] * BLOCKS // n]
        key, weight = (stretch[place] * n + self.items[posting])[live], self.weights[posting[live]]
        order = np.argsort(key)
        key = key[order]
        begins = np.flatnonzero(np.concatenate([[len(key) > 0], key[1:] != key[:-1]]))
        key, score = key[begins], np.add.reduceat(weight[order], begins) if len(begins) else weight
        following = np.minimum(np.searchsorted(key, key + n), len(key) - 1)
        score = score + np.where(key[following] == key + n, score[following], 0)
        left, item = np.divmod(key, n)
        kept = score >= self.thresholds[item]
        return left[kept], item[kept], score[kept]

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Per text the verified items."""
        (words,), first = plain_words(data, offsets)
        out: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        last, triples = -1, words
        for (text, item), score in sorted(self.candidates(words, first).items()):
            if text != last:
                last, triples = text, np.sort(_triples(words[first[text]:first[text + 1]]))
            question, answer = (_share(part, triples) for part in self.parts[item])
            if question >= OVERLAP and answer >= OVERLAP:
                out[text].append({"item_id": self.ids[item], "score": score, "question_overlap": question, "answer_overlap": answer})
        return out


def find_items(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` with ``benchmark_items``: the items of ``benchmark`` (``item_id``, ``text``) that each text holds.

    Case and punctuation don't count.  Null and empty texts hold nothing, null
    items and items of fewer than three words are never found, and equal items
    are all reported.  Other columns stay; a column named
    ``benchmark_items`` is replaced.  Scores are upper bounds of the best BM25
    score of a stretch.  An index holds ``index_bytes`` of items at most; a
    larger benchmark takes one pass over the texts for each index.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    shards = documents.shard_count(documents.text_bytes(items), index_bytes)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
    docs = docs.drop("benchmark_items")
    columns, found = docs.columns, None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        index = ItemIndex.build(sorted(((r.item_id, r.text) for r in rows), key=str)) if rows else None
        name = "benchmark_items" if not shard else "more_benchmark_items"
        compute = lambda data, offsets, index=index: [
            pa.array(index.matches(data, offsets) if index else [[] for _ in offsets[1:]], kind)]
        found = documents.with_text_columns(found or docs, compute, ADDED.replace("benchmark_items", name), TEXT_BYTES)
        if shard:
            found = found.select(*columns, F.concat("benchmark_items", name).alias("benchmark_items"))
    return found


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    found = find_items(documents.read(spark, folder).select("doc_id", "text"), documents.read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("item")).select("doc_id", "item.*")
