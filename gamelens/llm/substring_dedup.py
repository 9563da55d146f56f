"""Removing passages that earlier documents already hold.

Every window of ``window`` consecutive words gets a Rabin-Karp hash; Spark
counts the hashes in shards, and the windows of a document that repeat an
earlier one merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents
from gamelens.llm.hashing import text_buffer, window_hashes
from gamelens.llm.repeats import EARLIER_KEY, keyed_hashes, repeated_hashes

WINDOW = 20
SHARD_BYTES = 12 << 20
SCHEMA = ("doc_id long, n_words long, n_removed long, kept_text string, "
          "removed array<struct<start:long,end:long>>")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) what stays once repeated windows are removed.

    Words are runs without ASCII white space.  A window is removed when its
    words also start earlier: in a row of a smaller ``doc_id``, or earlier in
    the same text.  Windows are judged on the input, never on what is left.
    Null text and texts shorter than a window keep all their words; a null
    ``doc_id`` comes before all others; rows that share a ``doc_id`` are
    compared with other ids, not with one another; other columns are ignored;
    an empty table gives no rows.  Windows compare by 64-bit hashes, so of
    10**13 windows about one in two million is taken for a repeat by chance.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words joined
    by one space) and ``removed``, the maximal intervals of word indices.
    """
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("key"))
    shards = documents.shard_count(documents.text_bytes(docs), shard_bytes)
    hasher = keyed_hashes(lambda data, offsets: window_hashes(data, offsets, window))
    repeated = repeated_hashes(keyed.select("key", "text"), hasher, shards, EARLIER_KEY)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, known in zip(*(batch[c] for c in ("doc_id", "text", "repeated")), strict=True):
                data, offsets = text_buffer(pa.array([text.as_py()], pa.string()))
                words = data.tobytes().split()
                hashes, _ = window_hashes(data, offsets, window)
                again = np.ones(len(hashes), bool)
                again[np.unique(hashes, return_index=True)[1]] = False
                if known.is_valid:
                    again |= np.isin(hashes, np.frombuffer(known.as_py(), np.uint64))
                edge = np.zeros(len(words) + 1, np.int64)
                at = np.flatnonzero(again)
                edge[at] += 1
                edge[at + window] -= 1
                removed = np.cumsum(edge) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], removed]))).tolist()
                rows.append((doc_id.as_py(), len(words), int(removed.sum()),
                             b" ".join(compress(words, ~removed)).decode(),
                             [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)]))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "n_words", "n_removed", "kept_text", "removed"), r, strict=True)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                           ("kept_text", pa.string()),
                           ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return keyed.join(repeated, "key", "left").select("doc_id", "text", "repeated").mapInArrow(cut, SCHEMA)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat earlier passages and a digest of the words kept."""
    return remove_repeated_passages(documents.read(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
