"""Grouping the spelling variants of words that differ by one letter.

Two words differ by a single inserted, deleted or replaced letter exactly when
their common prefix and suffix together reach the longer one's length less one.
Such words agree in two of three parts, so only words that share two parts are
laid side by side, in padded matrices of letters that are compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.documents import shard_count
from gamelens.session import materialized

LETTER = "[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters that a word must have, and how often it must occur.
MIN_LETTERS, MIN_COUNT = 5, 3
#: How many times as frequent a variant must be to count as the proper form.
FORM_RATIO = 2
SEGMENTS = 3
#: Words of a block, and cells of the matrices that are compared at once.
BLOCK, CELLS = 128, 1 << 20
#: Words that share a key and are compared by one task, and rows of a task.
HOT_WORDS, SHARD_ROWS = 1 << 12, 1 << 17


def words(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_letters`` Latin letters in ``text``, with A-Z in lower case.

    Reads whole texts; null and empty ones have no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITALS, CAPITALS.lower())))


def _tiles(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Start and size of the two blocks of every comparison within groups of sorted rows."""
    single = counts <= BLOCK
    tiles = [np.stack([starts[single], counts[single]] * 2, axis=1)]
    for start, count in zip(starts[~single].tolist(), counts[~single].tolist(), strict=True):
        blocks = [(at, min(BLOCK, start + count - at)) for at in range(start, start + count, BLOCK)]
        tiles.append(np.array([(*a, *b) for a, b in combinations_with_replacement(blocks, 2)]))
    return np.concatenate(tiles)


def _common(letters: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Letters up to the first difference between each word of ``left`` and each of ``right``, tile by tile.

    Words are read from ``ends`` on, forwards or backwards by ``step``.
    """
    a, b = left[:, :, None], right[:, None, :]
    length = np.zeros(np.broadcast_shapes(a.shape, b.shape), np.int32)
    alive, last = np.ones(length.shape, bool), len(letters) - 1
    for k in range(int(sizes[left].max())):
        own, other = (np.where(k < sizes[x], letters[np.clip(ends[x] + step * k, 0, last)], fill) for x, fill in ((left, -1), (right, -2)))
        alive &= own[:, :, None] == other[:, None, :]
        if not alive.any():
            break
        length += alive
    return length


def _compare(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of near words among the rows of a shard, each pair once.

    The words of a key fill a tile, and tiles of one width are compared together.  A pair
    is reported for the part that holds the first difference, and by the task
    that has the blocks of both words.
    """
    texts = group["word"].to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes) - sizes
    size, part, key, home, mixed = (group[c].to_numpy() for c in ("size", "part", "key", "home", "mixed"))
    order = np.lexsort((key, size))
    starts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    counts = np.diff(np.append(starts, len(order)))
    tiles = _tiles(starts[counts > 1], counts[counts > 1])
    width = 1 << np.ceil(np.log2(np.maximum(tiles[:, 1], tiles[:, 3]))).astype(int)
    for w in np.unique(width).tolist():
        same, at = tiles[width == w], 0
        while at < len(same):
            longest = int(sizes[order[same[at, 0]]]) + 1
            chosen = same[at:at + max(1, CELLS // (w * (w + longest)))]
            at += len(chosen)
            own, other = (np.minimum(chosen[:, c, None] + np.arange(w), len(order) - 1) for c in (0, 2))
            left, right = order[own], order[other]
            prefix = _common(letters, sizes, left, right, first, 1)
            suffix = _common(letters, sizes, left, right, first + sizes - 1, -1)
            longer = np.maximum(sizes[left][:, :, None], sizes[right][:, None, :])
            inside = (np.arange(w) < chosen[:, 1, None])[:, :, None] & (np.arange(w) < chosen[:, 3, None])[:, None, :]
            t, x, y = np.nonzero((prefix + suffix >= longer - 1) & inside & (own[:, :, None] < other[:, None, :]))
            u, v, p = left[t, x], right[t, y], prefix[t, x, y]
            low, high = size[u] * part[u] // SEGMENTS, size[u] * (part[u] + 1) // SEGMENTS
            once = (p >= low) & ((p < high) | (part[u] == SEGMENTS - 1)) & (np.minimum(sizes[u], sizes[v]) == size[u])
            once &= (home[u] != home[v]) == mixed[u]
            yield u[once], v[once]


def near_words(counted: DataFrame, hot_words: int = HOT_WORDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two of the distinct words of ``counted`` (``word``, ``n``) one edit apart.

    Every pair comes in both directions.  Keys with more than ``hot_words`` words
    are split into blocks, and every two blocks meet in a task of their own.
    """
    size = F.length("word") - F.floor(F.col("k") / SEGMENTS)
    low, high = (F.floor(F.col("size") * (F.col("part") + k) / SEGMENTS).cast("int") for k in (0, 1))
    keyed = (counted.select("word", "n", F.explode(F.sequence(F.lit(0), F.lit(2 * SEGMENTS - 1))).alias("k"))
             .select("word", "n", size.cast("int").alias("size"), (F.col("k") % SEGMENTS).alias("part"))
             .withColumn("key", F.xxhash64("size", "part", F.substring("word", F.lit(1), low), F.right("word", F.col("size") - high))))
    hot = (keyed.groupBy("key").count().where(F.col("count") > hot_words)
           .select("key", F.ceil(F.col("count") / hot_words).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (keyed.join(hot, "key", "left")
              .withColumn("home", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("mixed", F.col("home") != F.col("other"))
              .withColumn("key", F.xxhash64("key", F.least("home", "other"), F.greatest("home", "other"))))
    shards = shard_count(counted.count() * 2 * SEGMENTS, shard_rows)
    kind = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        pairs = list(_compare(group))
        u, v = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
        word, near = pa.array(np.concatenate([u, v])), pa.array(np.concatenate([v, u]))
        return pa.Table.from_arrays([group["word"].take(word), group["word"].take(near), group["n"].take(near)], schema=kind)

    return (placed.withColumn("shard", F.pmod("key", F.lit(shards)))
            .select("word", "n", "size", "part", "key", "home", "mixed", "shard")
            .repartition(shards, "shard")  # by number, so that small shards are not put into one task
            .groupBy("shard").applyInArrow(compare, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its chain of forms; each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = materialized(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if steps.where("further is not null").isEmpty():
            return steps.drop("further")
        steps = steps.drop("further")


def group_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The frequent words of ``occurrences`` (``word``, a row for each time it is used) with their proper forms.

    A word's ``form`` is the most frequent word one edit away, the first in code point
    order on a tie, if it is ``FORM_RATIO`` times as frequent, else null.  ``root`` is where the forms
    lead in the end, the word itself if it has none.  ``n`` and ``form_n`` are uses, ``n_near`` the number of
    words one edit away.  Null words and those with fewer than ``min_letters``
    letters or ``min_count`` uses are left out; other columns are ignored; an empty table gives no rows.
    """
    counted = materialized(occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                           .where(F.col("n") >= min_count), "words")
    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counted.join(near, "word", "left").withColumn("is_form", -F.col("best.less") >= FORM_RATIO * F.col("n"))
    forms = materialized(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(F.col("is_form"), F.col("best.near")).alias("form"),
                                      F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")), "forms")
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
