"""Token counts against encoding each whole text. All texts are made up."""

import os
import random

import pytest
from tokenizers import Tokenizer

from gamelens.llm.token_counts import count_tokens, piece_lengths
from tests.llm.corpus import documents, made_up_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts() -> list[str]:
    rng = random.Random(6)
    marks = [" ", "  ", "\n", "\r\n", "\t", " ", "　", "\x85", "\x1c", "a", "It's", "'s", "42", "…", "。", "漢字", "é", "-", "<|endoftext|>", "🙂", "|"]
    return ["".join(rng.choice(marks) for _ in range(rng.randint(0, 30))) for _ in range(400)] + ["wide " * 30_000, "x" * 70_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_whole_texts(spark, name):
    path, texts = os.path.join(FOLDER, name), made_up_texts() + odd_texts()
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), path).collect()}
    assert found == {7 * i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_empty_table_repeated_rows_and_clashing_names(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, n_tokens string")
    assert sorted(r.n_tokens for r in count_tokens(docs, path).collect()) == [0, 2, 2]
    assert count_tokens(docs.limit(0), path).collect() == []


def test_batches_do_not_change_lengths():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = [" word" * (k % 7) for k in range(50)]
    assert {tuple(piece_lengths(tokenizer, pieces, n)) for n in (1, 20, 1 << 20)} == {tuple(k % 7 for k in range(50))}
    assert len(piece_lengths(tokenizer, [])) == 0
