"""Fingerprints: equal texts, edited texts, order, and the next document's start."""

import hashlib

from gamelens.llm.fingerprints import edited_fingerprints, likeness, with_fingerprint, with_next
from tests.llm.corpus import documents, made_up_texts


def test_edited_texts_and_neighbours(spark):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in edited_fingerprints(documents(spark, texts).repartition(3)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        cut, after = len(text) // 4, plain[(i + 1) % len(plain)]
        edited = text[:len(text) - cut] + after[:cut]
        row = rows[7 * i]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.n_chars == len(text) and 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.near_next == 1) == (row.fingerprint == rows[7 * ((i + 1) % len(plain))].fingerprint)
    by_text = {}
    for i, text in enumerate(plain):
        assert by_text.setdefault(text, rows[7 * i].fingerprint) == rows[7 * i].fingerprint


def test_blocks_follow_one_another(spark):
    docs = spark.createDataFrame([(i * i, f"t{i}") for i in range(20)] + [(None, "none")], "doc_id long, text string").repartition(4)
    found = {r.text: r.next_text for r in with_next(docs, ["text"], block_bytes=8).collect()}
    order = ["none", *(f"t{i}" for i in range(20))]
    assert found == dict(zip(order, [*order[1:], order[0]], strict=True))


def test_order_counts(spark):
    words = [f"w{i}" for i in range(60)]
    a, b = " ".join(words), " ".join([*words[30:], *words[:30]])
    c = " ".join(w for i in range(0, 60, 3) for w in (*words[i:i + 3], "x", "y"))
    row = spark.createDataFrame([(a, b, c)], "a string, b string, c string")
    for name in "abc":
        row = with_fingerprint(row, name, f"f{name}")
    near = row.select(likeness("fa", "fb"), likeness("fa", "fc")).first()
    assert near[0] > 0.8 and near[1] < 0.1
    assert edited_fingerprints(documents(spark, [])).collect() == []
