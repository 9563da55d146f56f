"""Metrics against direct computations, including degenerate inputs."""

from __future__ import annotations

import itertools

import pytest

from gamelens.operators import metrics


def scored(spark, rows):
    return spark.createDataFrame(rows, "label double, margin double, prediction double")


def brute_auc(rows):
    pos = [m for y, m, _ in rows if y == 1.0]
    neg = [m for y, m, _ in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


ROWS = [(1.0, 2.0, 1.0), (1.0, 0.5, 1.0), (1.0, -1.0, 0.0), (0.0, 0.5, 1.0), (0.0, -2.0, 0.0),
        (0.0, -1.0, 0.0), (0.0, -1.0, 0.0), (1.0, -1.0, 0.0), (0.0, 3.0, 1.0)]


def test_counts_and_ratios(spark):
    df = scored(spark, ROWS)
    c = metrics.confusion_counts(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 2, 2, 3)
    p = metrics.precision_recall_f1(df).first()
    assert p.precision == pytest.approx(0.5) and p.recall == pytest.approx(0.5) and p.f1 == pytest.approx(0.5)
    assert metrics.accuracy(df).first().accuracy == pytest.approx(5 / 9)
    assert metrics.balanced_accuracy(df).first().balanced_accuracy == pytest.approx((0.5 + 0.6) / 2)


def test_exact_auc_counts_ties_half(spark):
    df = scored(spark, ROWS)
    auc = metrics.roc_auc(df).first().auc
    assert auc == pytest.approx(brute_auc(ROWS))
    flipped = [(y, -m, p) for y, m, p in ROWS]
    assert metrics.roc_auc(scored(spark, flipped)).first().auc == pytest.approx(1 - auc)
    assert metrics.roc_auc_binned(df).first().auc == pytest.approx(auc, abs=0.01)


def test_degenerate_inputs_give_null(spark):
    none_positive = [(1.0, -1.0, 0.0), (0.0, -2.0, 0.0)]
    p = metrics.precision_recall_f1(scored(spark, none_positive)).first()
    assert p.precision is None and p.f1 is None and p.recall == 0.0
    one_class = [(0.0, 1.0, 1.0), (0.0, -1.0, 0.0)]
    assert metrics.roc_auc(scored(spark, one_class)).first().auc is None
    assert metrics.balanced_accuracy(scored(spark, one_class)).first().balanced_accuracy is None
    empty = scored(spark, [])
    c = metrics.confusion_counts(empty).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (0, 0, 0, 0)
    assert metrics.accuracy(empty).first().accuracy is None
