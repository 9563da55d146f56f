"""Toxicity and quality on made-up texts: held-out accuracy, and rows without words."""

import random

import pyarrow as pa

from gamelens.llm import quality, toxicity
from gamelens.llm.hashing import text_buffer

SCHEMA = "doc_id long, text string, toxicity string, quality int"


def made_up(n=500, seed=1):
    """Texts of random words; label 1 where some of a few invented slurs (toxic) or no symbol noise (good) is in."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        toxic, good = i % 5 == 0, i % 4 != 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Zorgbrat!", "zorgface", "vilekrunk,"]))
        rows.append((i, " ".join(words if good else [w + "%%%" for w in words]), int(toxic), int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up()
    docs = spark.createDataFrame([*((i, t, "x", 9) for i, t, _, _ in rows), (-1, None, None, None), (-2, "", None, None), (None, rows[0][1], None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in rows if i % 3], "doc_id long, toxic int, quality int")
    for module, column, name in ((toxicity, "toxic", "toxicity"), (quality, "quality", "quality")):
        model = module.fit(docs, labels.selectExpr("doc_id", f"{column} label"))
        found = {r.doc_id: r[name] for r in module.score(docs, model).collect()}
        truth = {i: (a if column == "toxic" else b) for i, _, a, b in rows}
        right = [(found[i] >= module.THRESHOLD) == bool(truth[i]) for i in truth if i % 3 == 0]
        assert sum(right) >= 0.95 * len(right)
        assert len(found) == docs.count() and all(0 <= v <= 1 for v in found.values())
        assert found[None] == found[0] and found[-1] == found[-2]
        assert module.score(docs.limit(0), model).collect() == []


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    for module in (toxicity, quality):
        assert module.score(docs, module.fit(docs, none)).count() == 1


def test_segments_match_all_pairs_search():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([3.0, 1.0, 0.5, -0.25, -0.25, -0.25, -0.25]) for _ in range(30)]
        found = toxicity.maximal_segments(((i, s) for i, s in enumerate(scores) if s > 0), 0.25)
        best = max((sum(scores[a:b]) for a in range(30) for b in range(a + 1, 31)), default=0)
        assert abs(max((s for _, _, s in found), default=0) - max(best, 0)) < 1e-9
        assert all(abs(sum(scores[a:b]) - s) < 1e-9 for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def best_first(scores, start=0):
    """Maximal segments by their definition: the best one, then those on either side of it."""
    spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    total, _, a, b = max(spans)
    return [*best_first(scores[:a], start), (start + a, start + b, total), *best_first(scores[b:], start + b)]


def test_all_maximal_segments_are_found():
    rng = random.Random(9)
    for _ in range(300):
        # Multiples of a power of two, so that sums are exact.
        scores = [rng.randint(1, 9999) / 4096 if rng.random() < 0.4 else -0.5 for _ in range(24)]
        assert toxicity.maximal_segments(((i, s) for i, s in enumerate(scores) if s > 0), 0.5) == best_first(scores)


def test_words_of_unlabelled_texts_have_vectors(spark):
    docs = spark.createDataFrame([(1, "good words here"), (2, "bad words there"), (3, "unlabelled zebra crossing"), (4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    buckets, _ = quality._tokens(*text_buffer(pa.array(["unlabelled zebra crossing"])))
    assert quality.fit(docs, labels).vectors[buckets].any(axis=1).all()
