"""Finding content hashes that several documents share, in hash shards.

Every block of documents sends each distinct hash once, so a passage that
fills a third of the corpus reaches its shard once per block; what a block can
decide alone goes straight back to its documents.  Hashes travel as packed
arrays, one row for a block and a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamelens.llm.hashing import blocks, text_buffer

BLOCK_BYTES = 8 << 20
NAMES = ["shard", "decided", "keys", "counts", "hashes", "versions"]
TYPES = [pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
PACKED = "shard long, decided boolean, keys binary, counts binary, hashes binary, versions binary"

EARLIER_KEY, ANY_ENTRY, OTHER_KEY = "earlier key", "any entry", "other key"

Entries = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]


def runs(values: np.ndarray) -> np.ndarray:
    """Indices at which a new value begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)


def _repeated(hashes: np.ndarray, keys: np.ndarray, than: str) -> np.ndarray:
    """For entries sorted by hash, then key: those that repeat an earlier key's, any other, or another key's entry."""
    first = runs(hashes)
    end = np.append(first, len(hashes))[1:]
    size = end - first
    if than == EARLIER_KEY:
        return keys != np.repeat(keys[first], size)
    return np.repeat(size > 1 if than == ANY_ENTRY else keys[first] != keys[end - 1], size)


def _one_each(keys: np.ndarray, hashes: np.ndarray, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by hash and version, one for each version of a hash; version 0 differs from every other."""
    order = np.lexsort((keys, versions, hashes))
    keys, hashes, versions = keys[order], hashes[order], versions[order]
    kept = np.ones(len(hashes), bool)
    kept[1:] = (hashes[1:] != hashes[:-1]) | (versions[1:] != versions[:-1]) | (versions[1:] == 0)
    return keys[kept], hashes[kept], versions[kept]


def _narrow(hashes: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each hash."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _widened(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").reshape(-1)


def _packed(shards: np.ndarray, keys: np.ndarray, hashes: np.ndarray, decided: bool,
            versions: np.ndarray | None = None, width: int = 8) -> list[tuple]:
    """One row for each shard: its keys, how many hashes each has, the hashes and perhaps their versions."""
    order = np.lexsort((keys, shards))
    shards, keys, hashes = shards[order], keys[order], hashes[order]
    versions = hashes[:0] if versions is None else versions[order]
    cuts = np.append(runs(shards), len(shards))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        starts = runs(keys[a:b])
        rows.append((int(shards[a]), decided, keys[a:b][starts].tobytes(),
                     np.diff(np.append(starts, b - a)).astype(np.int32).tobytes(), _narrow(hashes[a:b], width), versions[a:b].tobytes()))
    return rows


def _unpacked(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = lambda name: b"".join(group[name].to_pylist())
    return (np.repeat(np.frombuffer(data("keys"), np.int64), np.frombuffer(data("counts"), np.int32)),
            _widened(data("hashes"), width), np.frombuffer(data("versions"), np.uint64))


def _columns(rows: list[tuple]) -> list[pa.Array]:
    columns = list(zip(*rows, strict=True)) or [[] for _ in NAMES]
    return [pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)]


def keyed_hashes(hasher: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Entries:
    """Entries of a block under the ``key`` of their row."""

    def entries(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        block = block.take(pa.array(np.argsort(block["key"].to_numpy(), kind="stable")))
        hashes, text = hasher(*text_buffer(block["text"]))
        return block["key"].to_numpy()[text], hashes

    return entries


def repeated_hashes(docs: DataFrame, entries: Entries, shards: int, than: str, width: int = 8) -> DataFrame:
    """Per key, the hashes of its texts that are found elsewhere.

    ``entries`` gives the keys (long, rising) and hashes of a block of rows.
    ``than`` says what a hash must repeat: an entry of a smaller key
    (``EARLIER_KEY``), any other entry (``ANY_ENTRY``) or an entry of any other
    key (``OTHER_KEY``).  Hash shards send what they find to key shards, which
    return one row per key: ``key`` and ``repeated``, packed uint64 values in
    which a hash can come twice.

    ``entries`` may add versions (uint64).  Entries with the same hash and
    version then count as one, and one of their keys is told for all; version 0
    differs from every other.

    Hashes below ``256**width`` travel in ``width`` bytes each.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_BYTES):
            keys, hashes, *versions = entries(block)
            if versions:
                keys, hashes, versions = _one_each(keys, hashes, *versions)
                first = runs(hashes)
                sent = np.union1d(first, np.append(first, len(hashes))[1:] - 1)  # two versions tell that there are several
                versions = versions[sent]
            else:
                order = np.argsort(hashes, kind="stable")
                hashes, keys, versions = hashes[order], keys[order], None
                sent = runs(hashes)
            known = _repeated(hashes, keys, than)
            rows = _packed((hashes[sent] >> np.uint64(20)).astype(np.int64) % shards, keys[sent], hashes[sent], False, versions, width)
            keys, hashes = keys[known], hashes[known]
            rows += _packed(shards + keys % shards, keys, hashes, True, width=width)
            yield pa.RecordBatch.from_arrays(_columns(rows), NAMES)

    def settle(group: pa.Table) -> pa.Table:
        keys, hashes, versions = _unpacked(group, width)
        if not group["decided"][0].as_py():
            if len(versions):
                keys, hashes, _ = _one_each(keys, hashes, versions)
            else:
                order = np.lexsort((keys, hashes))
                hashes, keys = hashes[order], keys[order]
            known = _repeated(hashes, keys, than)
            hashes, keys = hashes[known], keys[known]
        return pa.Table.from_arrays(_columns(_packed(keys % shards, keys, hashes, True, width=width)), NAMES)

    def gather(group: pa.Table) -> pa.Table:
        keys, hashes, _ = _unpacked(group, width)
        order = np.argsort(keys, kind="stable")
        hashes, keys = hashes[order], keys[order]
        cuts = np.append(runs(keys), len(keys))
        return pa.table({
            "key": pa.array(keys[cuts[:-1]] if len(keys) else [], pa.int64()),
            "repeated": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})

    return (docs.mapInArrow(send, PACKED)
            .groupBy("shard").applyInArrow(settle, PACKED)
            .groupBy("shard").applyInArrow(gather, "key long, repeated binary"))
