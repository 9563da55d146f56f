"""Documents linked by the Jaccard similarity of their word n-grams.

The link matrix is the product of the document by n-gram incidence matrix with
its transpose, of which only entries that can reach the threshold are worked
out.  Hash shards of n-gram columns first tell which n-grams any other document
has; a document that shares too few for its size has no link at all.  The others
meet in the columns of their rarest n-grams, of which two linked documents
share at least one.  Since groups are wanted and not every link, each document
is first compared with one other of its columns.  What is left open goes through
a blocked product that counts the overlaps of documents in different groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import documents
from gamelens.llm.components import components
from gamelens.llm.hashing import mix, span_hashes, text_buffer, word_spans
from gamelens.llm.repeats import OTHER_KEY, repeated_hashes
from gamelens.llm.words import LOWER
from gamelens.session import materialized

WORDS, PERCENT = 4, 85
SHARD_BYTES = 12 << 20
#: Slots in which the documents of each n-gram are counted to tell rare ones from common ones.
SLOTS = 1 << 18
#: Rounds in which documents are compared with one other, before the blocked product.
HUB_ROUNDS = 2
#: Documents on either side of a block of the product.
BLOCK_ROWS = 1024
#: Bytes of an n-gram's hash, of which two sets of a thousand share one by chance once in 10**8 pairs.
HASH_BYTES = 6


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in rising order, and where each text's begin.

    A text with fewer words has all of them as its one n-gram.
    """
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    count = np.diff(first)
    n = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[text]
    hashes = span_hashes(span_hashes(data, starts, ends), at, np.minimum(at + words, first[text + 1]))
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    kept = np.ones(len(text), bool)
    kept[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[kept], np.searchsorted(text[kept], np.arange(len(n) + 1))


def _digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones, and the empty set has 0."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (``shingle``, ``node``, ``n``) for the rarest n-grams of each set, enough for any two linked sets to meet."""
    slots = lambda items: (items & np.uint64(SLOTS - 1)).astype(np.int64)
    flat = lambda column: column.flatten().to_numpy().view(np.uint64)
    common = documents.summed(sets.select("items"), lambda b: np.bincount(slots(flat(b["items"])), minlength=SLOTS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for items, n in zip(batch["items"], batch["n"].to_pylist(), strict=True):
                items = items.values.to_numpy().view(np.uint64)
                length = n - -(-percent * n // 100) + 1 - (n - len(items))
                rows.append(items[np.lexsort((items, common[slots(items)]))[:max(0, length)]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], pa.array(rows, pa.list_(pa.int64()))], ["node", "n", "rare"])

    return sets.mapInArrow(cut, "node long, n long, rare array<long>").select(F.explode("rare").alias("shingle"), "node", "n")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose sets overlap enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("items").alias(f"items_{name}"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b"))


def _block_links(percent: int):
    """Links between the two sides of a block, one for each row of the first side and group of the second."""

    def multiply(queries: pa.Table, index: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].to_numpy()
        lists = index["items"].combine_chunks()
        items, row = lists.flatten().to_numpy(), lists.value_parent_indices().to_numpy()
        order = np.argsort(items, kind="stable")
        items, row = items[order], row[order]
        node, n, group = (column(index, c) for c in ("node", "n", "component"))
        links: list[tuple[int, int]] = []
        for query, size, own, wanted in zip(*(column(queries, c).tolist() for c in ("node", "n", "component")), queries["items"], strict=True):
            wanted = wanted.values.to_numpy()
            start, end = np.searchsorted(items, wanted), np.searchsorted(items, wanted, "right")
            held = end - start
            at = np.repeat(start - np.cumsum(held) + held, held) + np.arange(held.sum())
            shared = np.bincount(row[at], minlength=len(node))
            linked = np.flatnonzero((100 * shared >= percent * (n + size - shared)) & (group != own))
            links += [(query, int(node[linked[k]])) for k in np.unique(group[linked], return_index=True)[1]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return multiply


def _fitting(placed: DataFrame, percent: int) -> DataFrame:
    """``placed`` with columns cut by the size of sets, so that only sets of similar size meet.

    Linked sets lie in the same or in neighbouring size bands.  Each set is in the columns of its
    band and the next, and only columns that join different groups are kept.
    """
    band = F.floor(F.log("n") / (1.001 * math.log(100 / percent) + 1e-6))  # a little wider than the ratio, against rounding
    cut = placed.withColumn("shingle", F.explode(F.array(F.xxhash64("shingle", band), F.xxhash64("shingle", band + 1))))
    mixed = cut.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return materialized(cut.join(mixed.select("shingle"), "shingle"), "fitting")


def _open_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links across groups among documents that columns connect: all but the largest group against all."""
    placed = _fitting(placed, percent)
    first = placed.groupBy("shingle").agg(F.min("node").alias("b"))
    areas = components(placed.join(first, "shingle").select(F.col("node").alias("a"), "b"))
    rows = materialized(placed.select("node", "component").distinct().join(areas.withColumnRenamed("component", "area"), "node"), "areas")
    parts = rows.groupBy("area", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("area").agg(F.max(F.struct("size", "component")).alias("most"), F.sum("size").alias("size"))
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    rows = rows.join(largest.select(
        "area", F.col("most.component").alias("most"), blocks(F.col("size")).alias("columns"),
        blocks(F.greatest(F.lit(1), F.col("size") - F.col("most.size"))).alias("lines")), "area").join(sets, "node")
    dealt = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    index = rows.withColumn("column", dealt(F.col("columns"))).withColumn("line", every(F.col("lines")))
    queries = rows.where("component != most").withColumn("line", dealt(F.col("lines"))).withColumn("column", every(F.col("columns")))
    names = ("area", "line", "column", "node", "component", "n", "items")
    side = lambda frame: frame.select(*(F.col(c).alias(c) for c in names)).groupBy("area", "line", "column")
    return side(queries).cogroup(side(index)).applyInArrow(_block_links(percent), "a long, b long")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets."""
    columns = materialized(_prefixes(sets, percent), "columns")
    groups = sets.select("node", F.col("node").alias("component"))
    for turn in range(HUB_ROUNDS + 1):
        placed = columns.join(groups, "node")
        mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        placed = materialized(placed.join(mixed.select("shingle"), "shingle"), "open")
        if placed.isEmpty():
            return groups
        if turn < HUB_ROUNDS:
            hubs = placed.groupBy("shingle").agg(F.min(F.struct(
                F.xxhash64("node", F.lit(turn)).alias("order"), F.col("node").alias("b"), F.col("n").alias("n_b"),
                F.col("component").alias("other"))).alias("hub")).select("shingle", "hub.*")
            fits = F.least("n", "n_b") * 100 >= percent * F.greatest("n", "n_b")
            pairs = (placed.join(hubs, "shingle").where((F.col("component") != F.col("other")) & fits)
                     .groupBy(F.col("node").alias("a")).agg(F.min_by("b", "order").alias("b")))
            links = _links(pairs, sets, percent)
        else:
            links = _open_links(placed, sets, percent)
        ends = groups.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
        links = links.join(ends, "a").join(ends.select(F.col("a").alias("b"), F.col("of_a").alias("of_b")), "b")
        joined = components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
        groups = materialized(groups.join(joined, "component", "left")
                              .select("node", F.coalesce("joined", "component").alias("component")), "groups")
    return groups


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The group of each row of ``docs`` (``doc_id``, ``text``) under links of ``percent`` Jaccard similarity.

    A text's set is that of its distinct runs of ``words`` words, without regard
    to the case of A-Z; a shorter text is one run.  No link between different
    sets is lost.  Null, empty and blank texts have no set and no link.  Rows
    that share a ``doc_id`` are rows of their own; a null ``doc_id`` names no
    group.  Other columns are ignored; an empty table gives no rows.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to.
    """

    def describe(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, first = shingle_sets(data, offsets, words)
        return [pa.array(np.diff(first)), pa.array(_digests(hashes, first))]

    def entries(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, first = shingle_sets(*text_buffer(block["text"]), words)
        digests, text = np.unique(_digests(hashes, first), return_index=True)
        size = np.diff(first)[text]
        at = np.repeat(first[text] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.repeat(digests, size), hashes[at] & np.uint64(256 ** HASH_BYTES - 1)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [np.unique(np.frombuffer(x, np.uint64)).view(np.int64) for x in batch["repeated"].to_pylist()]
            rows = pa.RecordBatch.from_arrays([batch["node"], batch["n"], pa.array(items, pa.list_(pa.int64()))], ["node", "n", "items"])
            yield rows.filter(pa.array(100 * np.array([len(x) for x in items], np.int64) >= percent * batch["n"].to_numpy()))

    rows = materialized(documents.with_text_columns(docs.select("doc_id", "text"), describe, "n_shingles long, node long").drop("text"), "sets")
    shards = documents.shard_count(documents.text_bytes(docs), shard_bytes)
    shared = repeated_hashes(docs.select("text"), entries, shards, OTHER_KEY, HASH_BYTES).withColumnRenamed("key", "node")
    sizes = rows.groupBy("node").agg(F.max("n_shingles").alias("n"))
    sets = materialized(shared.join(sizes, "node").select("node", "n", "repeated").mapInArrow(unpack, "node long, n long, items array<long>"), "shared")
    placed = rows.join(_groups(sets, percent), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its n-gram set and its group of near copies."""
    return link_documents(documents.read(spark, folder))
