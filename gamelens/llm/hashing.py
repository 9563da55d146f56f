"""Rolling hashes over the UTF-8 bytes of Arrow text columns.

A prefix sum of ``byte * BASE**i`` modulo 2**64 gives the hash of any span as
a difference of two sums, so every word, byte string or word window of a block
is hashed with a few passes over the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 18
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64, for i below at least ``n``."""
    size = max(CHUNK, 1 << max(0, n - 1).bit_length())
    if size not in _powers:
        both = []
        for base in (BASE, pow(BASE, -1, 2**64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            both.append(np.multiply.accumulate(row))
        _powers[size] = both[0], both[1]
    return _powers[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of ``h`` so that any of them can pick a shard."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of each hold at most ``max_bytes``, or are one text."""
    for batch in batches:
        _, offsets = text_buffer(batch[column])
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run without separator bytes), and each text's first word."""
    inside = np.append(~separators[data], False)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for spans in rising order; equal contents hash alike."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        part = values[base:ends[stop - 1]]
        part = BYTE_VALUES[part] if part.dtype == np.uint8 else part
        power, inverse = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        first = starts[at:stop] - base
        out[at:stop] = (total[ends[at:stop] - base] - total[first]) * inverse[first]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64))


def windows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``size`` items inside each group of ``counts`` items, and their group."""
    n = np.maximum(counts - size + 1, 0)
    group = np.repeat(np.arange(len(counts)), n)
    first = np.cumsum(counts) - counts
    return np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n) + first[group], group


def window_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every window of ``size`` words of each text, and the text's index."""
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    at, text = windows(np.diff(first), size)
    return span_hashes(words, at, at + size), text
