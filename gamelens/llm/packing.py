"""Packing documents into training windows next to their lexical neighbours.

Documents are dealt to shards.  Each shard has a BM25 inverted index of its
documents; the document at the start of a window is the query, and its unused
neighbours fill the window, best first.  The last one runs over into the next
window and is the query there, so windows are full and no token is lost.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelens.llm import documents
from gamelens.llm.hashing import span_hashes, text_buffer, word_spans

WINDOW = 4096
END_ID = 2
SHARD_BYTES = 6 << 20
#: Words given to the tokenizer at once, as what it returns takes far more memory than their ids, and turned into ids at once.
ENCODED_AT_ONCE, WORDS_AT_ONCE = 1 << 12, 1 << 17
K1, B = 1.2, 0.75
PLAIN_WORD = re.compile("([A-Za-z]+)([.,]?)").fullmatch
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + size``, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _token_ids(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and how many each has.

    Plain words, perhaps with a full stop or comma, go straight to the vocabulary model.
    """
    marks = {m: tokenizer.encode(m, add_special_tokens=False).ids for m in ("", ".", ",")}
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), ENCODED_AT_ONCE):
        part = words[at:at + ENCODED_AT_ONCE]
        plain = [PLAIN_WORD(word) for word in part]
        others = iter(tokenizer.encode_batch_fast([w for w, p in zip(part, plain, strict=True) if not p], add_special_tokens=False))
        coded = [[t.id for t in tokenizer.model.tokenize(p[1].lower())] + marks[p[2]] if p else next(others).ids for p in plain]
        ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
        counts.append(np.fromiter(map(len, coded), np.int64, len(coded)))
    return np.concatenate(ids), np.concatenate(counts)


def _tokens(ids: np.ndarray, begin: np.ndarray, held: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """The ids of a stream of words, given where each word's ids begin and how many there are."""
    parts = (stream[at:at + WORDS_AT_ONCE] for at in range(0, len(stream), WORDS_AT_ONCE))
    return np.concatenate([ids[_ranges(begin[part], held[part])] for part in parts])


class Neighbours:
    """A BM25 inverted index over the documents of a shard, each given by the numbers of its words."""

    def __init__(self, words: np.ndarray, first: np.ndarray, n_words: int):
        n, lengths = len(first) - 1, np.diff(first)
        pairs, count = np.unique(words * n + np.repeat(np.arange(n), lengths), return_counts=True)
        word, doc = np.divmod(pairs, n)
        held = np.bincount(word, minlength=n_words)
        weight = (np.log(1 + (n - held + 0.5) / (held + 0.5))[word] * count * (K1 + 1)
                  / (count + K1 * (1 - B + B * lengths[doc] / max(1, lengths.mean()))))
        shared = held[word] > 1
        self.n, self.doc, self.weight, word = n, doc[shared], weight[shared], word[shared]
        self.starts = np.searchsorted(word, np.arange(n_words + 1))
        order = np.argsort(self.doc, kind="stable")
        self.words, self.first = word[order], np.searchsorted(self.doc[order], np.arange(n + 1))

    def ranked(self, doc: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a word with the document, best first."""
        query = self.words[self.first[doc]:self.first[doc + 1]]
        at = _ranges(self.starts[query], self.starts[query + 1] - self.starts[query])
        score = np.bincount(self.doc[at], self.weight[at], minlength=self.n)
        score[used] = 0
        near = np.flatnonzero(score)
        return near[np.argsort(-score[near], kind="stable")]


def packing_order(index: Neighbours, sizes: np.ndarray, window: int) -> list[int]:
    """All documents of a shard, in the order in which they fill windows."""
    used, order, fill, next_ = np.zeros(len(sizes), bool), [], 0, 0
    size = sizes.tolist()
    while len(order) < len(size):
        if fill % window == 0 or not order:
            while used[next_]:
                next_ += 1
            query = next_
            used[query] = True
            order.append(query)
            fill += size[query]
        else:
            query = order[-1]
        placed, room = len(order), window - fill % window
        for doc in index.ranked(query, used).tolist():
            used[doc] = True
            order.append(doc)
            fill += size[doc]
            room -= size[doc]
            if room <= 0:
                break
        if len(order) == placed and len(order) < len(size):
            while used[next_]:
                next_ += 1
            used[next_] = True
            order.append(next_)
            fill += size[next_]
    return order


def _sequence_starts(total: int, window: int) -> np.ndarray:
    """Starts of full windows, and of ever smaller powers of two for what is left."""
    starts, at = list(range(0, total - total % window, window)), total - total % window
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array([*starts, total], np.int64)


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) in sequences of ``window`` tokens at most.

    A document's ids are those of the tokenizer without special tokens, then
    ``END_ID``; null and empty texts have that id alone.  Every id lies in one
    piece.  Sequences are full except the last few of a shard, whose lengths
    are powers of two, so none needs padding if ``window`` is one.  Rows that share a
    ``doc_id`` are packed apart; other columns are ignored; an empty table
    gives no rows.  The tokenizer must drop white space and case, and treat
    words and full stops and commas after them apart; others are refused.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    probe, trial = Tokenizer.from_str(definition), ["Several", "Plain,", "words.", "it's", "42"]
    if probe.encode(" ".join(trial), add_special_tokens=False).ids != _token_ids(probe, trial)[0].tolist():
        raise ValueError(f"{tokenizer_path} does not treat words apart")
    shards = documents.shard_count(documents.text_bytes(docs), shard_bytes)

    def fill(group: pa.Table) -> pa.Table:
        data, offsets = text_buffer(group["text"])
        starts, ends, first = word_spans(data, offsets)
        _, sample, words = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        ids, held = _token_ids(_tokenizer(definition), [raw[a:b].decode() for a, b in zip(
            starts[sample].tolist(), ends[sample].tolist(), strict=True)])
        del data, raw, starts, ends
        ids, held = np.append(ids, np.uint32(END_ID)), np.append(held, 1)  # the end is a word of its own
        begin = np.cumsum(held) - held
        sizes = np.diff(np.concatenate([[0], np.cumsum(held[words])])[first]) + 1
        order = np.array(packing_order(Neighbours(words, first, len(sample)), sizes, window))
        closed = np.insert(words, first[1:], len(sample))
        counts = np.diff(first) + 1
        stream = closed[_ranges((first[:-1] + np.arange(len(counts)))[order], counts[order])]
        tokens = _tokens(ids, begin, held, stream)
        doc_at = np.concatenate([[0], np.cumsum(sizes[order])])
        sequence_at = _sequence_starts(len(tokens), window)
        cuts = np.union1d(doc_at, sequence_at)
        at = cuts[:-1]
        place, sequence = np.searchsorted(doc_at, at, "right") - 1, np.searchsorted(sequence_at, at, "right") - 1
        raw = tokens.astype("<u4").tobytes()
        return pa.table({
            "doc_id": group["doc_id"].combine_chunks().take(pa.array(order[place])).cast(pa.int64()),
            "start": at - doc_at[place], "length": np.diff(cuts),
            "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(at.tolist(), cuts[1:].tolist(), strict=True)], pa.binary()),
            "doc_tokens": sizes[order[place]].astype(np.int64),
            "sequence_id": (group["shard"][0].as_py() << 32) + sequence, "offset": at - sequence_at[sequence]})

    return (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInArrow(fill, SCHEMA))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its ids."""
    pieces = pack(documents.read(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
