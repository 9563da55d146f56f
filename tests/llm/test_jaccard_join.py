"""Groups of near copies against a direct comparison of all pairs."""

import random

import numpy as np
import pytest

from gamelens.llm import jaccard_join, repeats
from gamelens.llm.jaccard_join import link_documents
from tests.llm.corpus import documents, made_up_texts


def expected(rows, words, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        w = (text or "").translate(lower).encode().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
                    changed = True
    return {(i, len(sets[i]), group[i]) for i in sets}


def near_copies(n=70, seed=2):
    """Edits of one text, some so strong that only a chain of links holds them together."""
    rng = random.Random(seed)
    base = [f"w{k}" for k in range(90)]
    for i in range(n):
        words = base[:]
        for k in range(rng.randint(0, 3)):
            words[rng.randrange(90)] = f"edit{i}x{k}"
        yield " ".join(words)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 8)
    texts = [*made_up_texts(), "ONE two THREE", "one TWO three", *near_copies()]
    docs = documents(spark, texts).repartition(4)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in link_documents(docs, shard_bytes=4000).collect()}
    assert found == expected([(7 * i, t) for i, t in enumerate(texts)], 4, 85)


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (5, None), (None, "")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in link_documents(docs).collect()), key=str)
    assert found == sorted([(None, 4), (4, 4), (4, 4), (5, 5), (None, None)], key=str)
    assert link_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_only_sets_of_similar_size_share_columns(spark, percent):
    rows = [(1, n, n, n) for n in range(1, 301)]
    cells = {}
    for r in jaccard_join._fitting(spark.createDataFrame(rows, "shingle long, node long, n long, component long"), percent).collect():
        cells.setdefault(r.node, set()).add(r.shingle)
    for a in range(1, 301):
        for b in range(a + 1, 301):
            met = bool(cells.get(a, set()) & cells.get(b, set()))
            assert met or 100 * a < percent * b
            assert not met or 100 * 100 * a > percent * percent * 0.99 * b


def test_hashes_travel_in_fewer_bytes():
    hashes = np.array([0, 1, 2**48 - 1, 2**40 + 7], np.uint64)
    data = repeats._narrow(hashes, jaccard_join.HASH_BYTES)
    assert len(data) == 6 * len(hashes)
    assert repeats._widened(data, jaccard_join.HASH_BYTES).tolist() == hashes.tolist()
    assert repeats._widened(b"", 6).tolist() == []
