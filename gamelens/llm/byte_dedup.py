"""Removing byte strings that occur more than once in a corpus.

Every string of 64 bytes has a hash, and the smallest one inside a window of 400
bytes is the window's anchor.  Neighbouring windows share an anchor, and such a
run of windows is looked up as a whole: bytes that are found again go at once.
Equal windows have equal anchors, so single windows need a hash only where their
anchor is also found between other bytes, at the edges of what is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents
from gamelens.llm.hashing import BYTE_VALUES, CHUNK, blocks, mix, powers, span_hashes, text_buffer, windows
from gamelens.llm.repeats import ANY_ENTRY, repeated_hashes, runs

WINDOW, ANCHOR = 400, 64
SHARD_BYTES = 4 << 20
#: Low bits of a hash that hold its position while the smallest is searched for.
PLACE_BITS = 24
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``data[i:i + size]`` for every i."""
    out = np.zeros(max(0, len(data) - size + 1), np.uint64)
    for at in range(0, len(out), CHUNK):
        part = BYTE_VALUES[data[at:at + CHUNK + size - 1]]
        power, inverse = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        n = len(part) - size + 1
        out[at:at + n] = mix((total[size:] - total[:n]) * inverse[:n])
    return out


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of ``values[i:i + size]`` for every i."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    rows = np.append(values, np.full(-len(values) % size, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, size)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[size - 1:size - 1 + n])


def anchored_runs(data: np.ndarray, at: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows, among those that start at ``at``, with one anchor in one place.

    Returns the first window of each run (an index of ``at``), start and end of
    the bytes that its windows cover, and hashes of the anchor and of those bytes.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    grams = rolling_hashes(data, anchor)
    least = sliding_minimum((grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low), window - anchor + 1)[at]
    first = runs(least)
    starts, ends = at[first], at[np.append(first, len(at))[1:] - 1] + window
    place = starts + ((least[first] - starts.astype(np.uint64)) & low).astype(np.int64)
    return first, starts, ends, mix(grams[place]), span_hashes(data, starts, ends)


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) the UTF-8 bytes that no repeated string covers.

    A string of ``window`` bytes is repeated if it also starts anywhere else, in
    the same text or another row; all its places go.  Strings are judged on the
    input.  Null texts count as empty, and texts shorter than a window stay
    whole.  Rows may share a ``doc_id`` or have none; other columns are ignored;
    an empty table gives no rows.  Strings compare by 64-bit hashes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, which may begin or end inside a character.
    """

    def pieces(block: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for piece in blocks([block], 1 << 20):
            data, offsets = text_buffer(piece["text"])
            at, text = windows(np.diff(offsets), window)
            if len(at):
                yield piece, data, at, piece["key"].to_numpy()[text]

    def joined(found: list[tuple[np.ndarray, ...]], columns: int) -> tuple[np.ndarray, ...]:
        """Keys, hashes and perhaps versions of all pieces, by key."""
        none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))[:columns]
        keys, *rest = (np.concatenate(x) for x in zip(none, *found, strict=True))
        order = np.argsort(keys, kind="stable")
        return keys[order], *(x[order] for x in rest)

    def run_entries(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Every run twice: its bytes, and its anchor with those bytes as the version."""
        found = []
        for _, data, at, keys in pieces(block):
            first, _, _, anchors, contents = anchored_runs(data, at, window, anchor)
            found.append((np.tile(keys[first], 2), np.concatenate([contents, anchors]),
                          np.concatenate([np.zeros_like(contents), contents | np.uint64(1)])))
        return joined(found, 3)

    def window_entries(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """The windows of runs whose anchor is also found between other bytes."""
        found = []
        for piece, data, at, keys in pieces(block):
            told = [np.frombuffer(x or b"", np.uint64) for x in piece["repeated"].to_pylist()]
            own = lambda hashes, keys: hashes ^ mix(keys.astype(np.uint64))
            known = own(np.concatenate(told), np.repeat(piece["key"].to_numpy(), [len(x) for x in told]))
            first, _, _, anchors, _ = anchored_runs(data, at, window, anchor)
            kept = np.repeat(np.isin(own(anchors, keys[first]), known), np.diff(np.append(first, len(at))))
            if kept.any():
                found.append((keys[kept], rolling_hashes(data, window)[at[kept]]))
        return joined(found, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, whole, known in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "repeated", "strings")), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if whole and len(data) >= window:
                    _, starts, ends, _, contents = anchored_runs(data, np.arange(len(data) - window + 1), window, anchor)
                    again = np.isin(contents, np.frombuffer(whole, np.uint64))
                    np.add.at(edge, starts[again], 1)
                    np.add.at(edge, ends[again], -1)
                if known:
                    at = np.flatnonzero(np.isin(rolling_hashes(data, window), np.frombuffer(known, np.uint64)))
                    edge[at] += 1
                    edge[at + window] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    doc_id = F.col("doc_id").cast("long")
    keyed = docs.select(doc_id.alias("doc_id"), "text", F.coalesce(doc_id, F.lit(-2**63)).alias("key"))
    shards = documents.shard_count(documents.text_bytes(docs), shard_bytes)
    told = keyed.join(repeated_hashes(keyed.select("key", "text"), run_entries, shards, ANY_ENTRY), "key", "left")
    # Both uses of ``told`` read the same columns, so that Spark shuffles the texts once.
    strings = repeated_hashes(told, window_entries, shards, ANY_ENTRY).withColumnRenamed("repeated", "strings")
    return told.join(strings, "key", "left").select("doc_id", "text", "repeated", "strings").mapInArrow(cut, SCHEMA)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes belong to repeated strings and a digest of the others."""
    return remove_repeated_strings(documents.read(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
