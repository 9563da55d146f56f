"""Tokens, stop words, hashed counts, term counts and the split, against direct computations."""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover

from gamelens.operators import features as ops
from gamelens.plans import features as jobs


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, read as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[:4 * n]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


# Made-up reviews for the tests, with odd rows: an empty text, punctuation
# only, a repeated row and a NULL text.
ROWS = [(1, "Fun fun FUN, great co_op!", "Recommended"), (2, "", "Recommended"),
        (3, "?!...", "Not Recommended"), (4, "Boring; buggy. Refund!", "Not Recommended"),
        (4, "Boring; buggy. Refund!", "Not Recommended"), (5, None, "Recommended"),
        (6, "I'm not sure it's good at all", None)]


def reviews(spark):
    return spark.createDataFrame(ROWS, "review_id long, review string, recommendation string")


def expected_words(text):
    cleaned = re.sub(r"[^A-Za-z0-9_ \t\n\x0b\f\r]", "", text.replace("I'm", "I am").replace("it's", "it is"))
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    return [t for t in re.findall(r"[a-z0-9_]+", cleaned.lower()) if t not in stops]


def test_words_match_direct_tokenizing(spark):
    words = ops.remove_stop_words(ops.tokenize(ops.cleaned_reviews(reviews(spark), keep=("review_id",))))
    got = sorted((r.review_id, tuple(r.words)) for r in words.collect())
    want = sorted((i, tuple(expected_words(t))) for i, t, _ in ROWS if t is not None)
    assert got == want


def test_hashed_counts_match_murmur3(spark):
    words = ops.remove_stop_words(ops.tokenize(ops.cleaned_reviews(reviews(spark), keep=("review_id",))))
    for n in (1024, 4096):
        got = Counter((r["review_id"], r["bucket"], r["count"]) for r in ops.hashed_term_counts(words, n).collect())
        want = Counter()
        for i, t, _ in ROWS:
            if t is None:
                continue
            per = Counter(murmur3_32(w.encode("utf-8")) % n for w in expected_words(t))
            for b, c in per.items():
                want[(i, b, float(c))] += 1
        assert got == want


def test_featurized_buckets_are_ascending(spark, sf0001):
    rows = jobs.featurize_reviews(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r.buckets == sorted(set(r.buckets)) and len(r.buckets) == len(r.counts)
        assert r.class_weight == (0.15 if r.label == 0.0 else 0.85)


def test_term_counts_match_direct_counting(spark):
    words = ops.remove_stop_words(ops.tokenize(ops.cleaned_reviews(reviews(spark), keep=("recommendation",))))
    got = {(r.recommendation, r.term): (r.reviews, r.occurrences)
           for r in ops.term_counts_by_label(words).collect()}
    want = {}
    for _, t, label in ROWS:
        if t is None:
            continue
        ws = expected_words(t)
        for w in set(ws):
            r, o = want.get((label, w), (0, 0))
            want[(label, w)] = (r + 1, o + ws.count(w))
    assert got == want


def test_split_is_md5_threshold_and_partition_independent(spark, sf001):
    a = {r.review_id: r.split for r in jobs.train_test_split(spark, sf001).collect()}
    for rid, side in list(a.items())[:500]:
        digest = hashlib.md5(f"42:{rid}".encode()).hexdigest()[:8]
        assert side == ("train" if digest < "cccccccd" else "test")
    from gamelens.sources.tables import read_table
    shuffled = read_table(spark, sf001, "game_reviews", ["review_id"]).repartition(13)
    b = {r.review_id: r.split for r in ops.train_test_split(shuffled, "review_id").collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.75 < share < 0.85


def test_index_labels_ties_go_to_text_order(spark):
    df = spark.createDataFrame([("a", "Recommended"), ("b", "Not Recommended")],
                               "review string, recommendation string")
    got = {r["recommendation"]: r["index"] for r in ops.index_labels(df).collect()}
    assert got == {"Not Recommended": 0.0, "Recommended": 1.0}


def test_split_ratio_bounds(spark):
    ids = spark.range(200)
    sides = lambda ratio: {r[0] for r in ids.select(ops.split_side("id", ratio)).distinct().collect()}
    assert sides(1.0) == {"train"} and sides(0.0) == {"test"}
    with pytest.raises(ValueError):
        ops.split_side("id", 1.2)
