"""Repeated passages against a direct count of word windows."""

from gamelens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, made_up_texts


def expected(rows, window):
    """Rows of (doc_id, text) -> (doc_id, words, kept text), window by window."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    seen = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            seen.setdefault(tuple(words[k:k + window]), []).append((-1 if i is None else i, k))
    out = []
    for i, words in split:
        at, gone = -1 if i is None else i, set()
        for k in range(len(words) - window + 1):
            if any(d < at or d == at and s < k for d, s in seen[tuple(words[k:k + window])]):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def result(df):
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in df.collect()], key=str)


def test_matches_direct_count_of_windows(spark):
    docs = documents(spark).repartition(5)
    rows = [(7 * i, t) for i, t in enumerate(made_up_texts())]
    for window, shard_bytes in ((20, 1000), (5, 10**6)):
        assert result(remove_repeated_passages(docs, window, shard_bytes)) == expected(rows, window)


def test_null_id_comes_first_and_clashing_columns_are_ignored(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text, 1, 2), (3, text + " more", 1, 2)], "doc_id long, text string, key int, repeated int")
    assert result(remove_repeated_passages(docs)) == expected([(None, text), (3, text + " more")], 20)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
