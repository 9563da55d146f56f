"""Packed pieces put together again give every document's ids."""

import os

import numpy as np
from tokenizers import Tokenizer

from gamelens.llm.packing import Neighbours, pack
from tests.llm.corpus import documents, made_up_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_and_full_sequences(spark):
    tokenizer, texts = Tokenizer.from_file(PATH), made_up_texts()
    pieces = pack(documents(spark, texts).repartition(3), PATH, window=256, shard_bytes=9000).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == 7 * i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert sum(n == 256 for n in sequences.values()) > 0.6 * len(sequences)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((p.doc_id or 0) for p in pack(docs, PATH).groupBy("doc_id").count().collect()) == [0, 1]
    assert pack(docs.limit(0), PATH).collect() == []


def test_all_words_of_a_document_count_for_its_neighbours():
    """Document 0 has 20 rare words, each in one other document, and 30 less rare ones that document 1 has too."""
    rare, common = list(range(20)), list(range(20, 50))
    docs = [rare + common, common, *([k] + list(range(50, 79)) for k in rare), *([k] * 30 for k in common), *([k] * 30 for k in common)]
    index = Neighbours(np.concatenate(docs), np.cumsum([0, *map(len, docs)]), 79)
    used = np.zeros(len(docs), bool)
    used[0] = True
    assert index.ranked(0, used)[0] == 1
