"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
import re
from collections import Counter

import pytest

from gamelens.llm.spelling import group_variants, near_words, words
from tests.llm.corpus import documents, made_up_texts


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(seed: int = 5) -> Counter:
    rng = random.Random(seed)
    found = Counter()
    for _ in range(150):
        word = "".join(rng.choice("abéÿ") for _ in range(rng.randint(3, 11)))
        found[word] += rng.randint(1, 40)
        for _ in range(4):
            k = rng.randrange(len(word))
            found[word[:k] + rng.choice(["", "a", "b", word[k] * 2]) + word[k + 1:]] += rng.randint(1, 12)
    return found + Counter({"a" * 3000: 5, "a" * 3001: 2, "a" * 2999 + "b": 3, "漢字漢字漢": 4, "漢字漢字": 9})


@pytest.mark.parametrize(("hot_words", "shard_rows"), [(1 << 12, 1 << 17), (5, 300)])
def test_finds_every_pair_once_in_both_directions(spark, hot_words, shard_rows):
    counts = made_up_words()
    counted = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = Counter((r.word, r.near, r.near_n) for r in near_words(counted, hot_words, shard_rows).collect())
    assert found == Counter((a, b, counts[b]) for a in counts for b in counts if one_edit(a, b))


def test_forms_and_roots(spark):
    counts = made_up_words() + Counter({"stone": 100, "stonne": 40, "stonnne": 10, "sttonnne": 4, "lonely": 3})
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")]
    found = group_variants(spark.createDataFrame(rows, "word string, near string")).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert sorted(r.word for r in found) == sorted(kept)
    forms = {}
    for r in found:
        near = [w for w in kept if one_edit(w, r.word)]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        forms[r.word] = best if best and kept[best] >= 2 * r.n else None
        assert (r.n, r.n_near, r.form, r.form_n) == (kept[r.word], len(near), forms[r.word], kept.get(forms[r.word]))
    for r in found:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert r.root == root
    assert next(r.root for r in found if r.word == "sttonnne") == "stone"


def test_words_of_texts_and_empty_tables(spark):
    texts = [*made_up_texts(), "Ünder-Über ÉTÉ×÷Abc ß1ñ_Ź"]
    docs = documents(spark, texts)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = Counter((7 * i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter((r.doc_id, r.word) for r in words(docs).collect()) == wanted
    assert group_variants(words(docs.limit(0))).collect() == []
