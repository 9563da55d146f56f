"""Vector codes against a plain computation with Python integers. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from gamelens.llm.vector_codes import coded_vectors, encode, fit, nearest, transform


def plain_codes(rows, rounds=6):
    """(id, code, error) of each usable row and the codebooks, by direct comparison with every entry."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    first = dict(sorted(dict(kept).items())[:16])
    books = [list(entries) for entries in zip(*(cut(v) for v in first.values()), strict=True)]
    assign = lambda v: [min((far(part, e), k) for k, e in enumerate(book)) for part, book in zip(cut(v), books, strict=True)]
    for _ in range(rounds):
        near = [(cut(v), assign(v)) for _, v in kept]
        for p, book in enumerate(books):
            for k in range(len(book)):
                own = [parts[p] for parts, found in near if found[p][1] == k]
                if own:
                    book[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted((i, "".join(f"{k:02x}" for _, k in assign(v)), sum(d for d, _ in assign(v))) for i, v in kept), books


@pytest.mark.parametrize("length", [8, 24, 40])
def test_codes_equal_a_plain_computation(spark, length):
    rng = random.Random(length)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(30)]
    rows = [(k, [x + rng.uniform(-0.2, 0.2) for x in rng.choice(centres)]) for k in range(500)]
    rows += [(500 + k, v) for k, (_, v) in enumerate(rows[:20])]
    rows += [(-3, None), (-2, [None] * length), (-1, [math.nan] + [0.0] * (length - 1)), (900, [math.inf] * length)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, code string").repartition(5)
    shape, entries = fit(vectors)
    wanted, books = plain_codes(rows)
    assert entries.tolist() == books
    assert sorted((r.vec_id, r.code, r.error) for r in encode(vectors, shape, entries).collect()) == wanted


def test_ties_go_to_the_lower_entry_and_transforms_keep_distances():
    rng = np.random.default_rng(2)
    rows, entries = rng.integers(-3, 4, (3000, 6)), rng.integers(-3, 4, (16, 6))
    index, far = nearest(transform(rows), transform(entries))
    plain = ((rows[:, None] - entries) ** 2).sum(axis=2)
    assert (index == plain.argmin(axis=1)).all() and (far == plain.min(axis=1)).all()


def test_few_repeated_and_odd_rows(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [0.5] * 9), (1, [0.5] * 9), (None, [0.25] * 9), (2, [1.0] * 8), (3, [])]
    vectors = spark.createDataFrame(rows, schema)
    length, entries = fit(vectors)
    assert (length, entries.shape) == (9, (8, 2, 2))
    found = encode(vectors, length, entries).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0)]
    empty = vectors.limit(0)
    assert encode(empty, *fit(empty)).collect() == []


def test_errors_by_label(spark, tmp_dir):
    rng = random.Random(1)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(16)], rng.choice([None, 1, 2])) for k in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    found, labels = coded_vectors(spark, tmp_dir).collect(), {i: label for i, _, label in rows}
    assert len(found) == 90
    for r in found:
        assert r.label_error == sum(o.error for o in found if labels[o.vec_id] == labels[r.vec_id])
