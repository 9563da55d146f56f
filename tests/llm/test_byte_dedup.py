"""Repeated byte strings against a direct count of windows."""

from collections import Counter

from gamelens.llm.byte_dedup import remove_repeated_strings
from tests.llm.corpus import documents, made_up_texts


def expected(rows, window):
    seen = Counter(d[k:k + window] for _, d in rows for k in range(len(d) - window + 1))
    for i, data in rows:
        gone = set()
        for k in range(len(data) - window + 1):
            if seen[data[k:k + window]] > 1:
                gone.update(range(k, k + window))
        yield i, len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone)


def test_matches_direct_count(spark):
    texts = [*made_up_texts(), "abc" * 300]
    rows = [(7 * i, (t or "").encode()) for i, t in enumerate(texts)]
    docs = documents(spark, texts).repartition(4)
    for window, anchor in ((400, 64), (60, 16)):
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in remove_repeated_strings(docs, window, anchor, shard_bytes=20_000).collect()]
        assert sorted(found) == sorted(expected(rows, window))


def test_odd_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(500))
    docs = spark.createDataFrame([(None, text, 1), (3, text, 1), (3, "short", 1)], "doc_id long, text string, key int")
    assert sorted(r.n_removed for r in remove_repeated_strings(docs).collect()) == [0, 500, 500]
    assert remove_repeated_strings(docs.limit(0)).collect() == []
