"""Benchmark items in texts against a direct count of shared word triples. All texts are made up."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from gamelens.llm.decontamination import TEXT_BYTES, ItemIndex, find_items, question_and_answer
from gamelens.llm.hashing import text_buffer
from gamelens.llm.words import plain_words


def test_finds_items_anywhere_and_only_them(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeiklmnorst") for _ in range(rng.randint(2, 7)))
    items = [(k, " ".join(word() for _ in range(rng.randint(8, 70))).capitalize() + "? " + " ".join(word() for _ in range(rng.randint(1, 9)))) for k in range(60)]
    filler = lambda n: " ".join(word() for _ in range(n))
    rows, wanted = [(900, None), (901, ""), (902, "short")], set()
    for i in range(120):
        text = filler(rng.randint(0, 300))
        if i % 3 == 0:
            text += " " + (items[i % 60][1].upper() if i % 2 else items[i % 60][1]) + ". " + filler(rng.randint(0, 200))
            wanted.add((i, i % 60))
        if i % 7 == 1:
            text += " " + question_and_answer(items[5][1])[0]  # a question without its answer
        rows.append((i, text))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, benchmark_items string")
    benchmark = spark.createDataFrame([*items, (None, None), (77, ""), (78, "one two")], "item_id long, text string")
    for index_bytes in (1 << 20, 6000):
        found = find_items(docs, benchmark, index_bytes).collect()
        assert len(found) == len(rows)
        assert {(r.doc_id, x.item_id) for r in found for x in r.benchmark_items} == wanted
    assert find_items(docs.limit(0), benchmark).collect() == []
    assert all(r.benchmark_items == [] for r in find_items(docs, benchmark.limit(0)).collect())


@pytest.mark.parametrize("postings", [1, 200, 1000, 1290, 4000])
def test_items_across_the_cuts_between_steps_are_found(postings):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeiklmnorst") for _ in range(6)) for _ in range(400)]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(60))) for k in range(40)]
    unknown = lambda: " ".join(["zzz"] * rng.randint(0, 90))
    texts = [" ".join(f"{unknown()} {items[rng.randrange(40)][1]}" for _ in range(12)) for _ in range(40)]
    (words,), first = plain_words(*text_buffer(pa.array(texts)))
    index = ItemIndex.build(items)
    found, whole = index.candidates(words, first, postings), index.candidates(words, first, 1 << 40)
    assert found.keys() == whole.keys() >= {(t, k) for t, text in enumerate(texts) for k, item in items if item in text}
    assert list(map(found.get, whole)) == pytest.approx(list(whole.values()))


def test_memory_is_bounded_for_common_words():
    """Every word of the text is in all of the items, so each has many postings."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeiklmnorst") for _ in range(5)) for _ in range(60)]
    index = ItemIndex.build([(k, " ".join(rng.sample(vocabulary, 50)) + f" own{k}") for k in range(500)])
    data, offsets = text_buffer(pa.array([" ".join(rng.choices(vocabulary, k=TEXT_BYTES // 6))]))
    tracemalloc.start()
    index.matches(data, offsets)
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()
