"""Linear SVMs fitted together: each equals Spark's own fit of the same rows."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from gamelens.operators import metrics, svm
from gamelens.operators import model as ops
from gamelens.operators.features import hashing_tf

GRID = [ops.Setting(n, intercept, reg, steps) for n in (32, 64) for intercept, reg in ((True, 0.01), (False, 0.0001)) for steps in (3, 6)]


def made_up_reviews(spark, n=900):
    """Invented reviews of a few words, some with the wrong label."""
    rng, rows = random.Random(5), []
    for i in range(n):
        good = rng.random() < 0.7
        words = rng.choices(["great", "lovely", "fun", "calm"] if good else ["broken", "boring", "refund"], k=rng.randint(0, 3)) + \
            rng.choices([f"word{k}" for k in range(60)], k=rng.randint(0, 5))
        rows.append((" ".join(words), "Recommended" if good != (i % 9 == 0) else "Not Recommended"))
    return spark.createDataFrame(rows, "review string, recommendation string")


def test_fits_equal_those_of_spark(spark):
    rows = made_up_reviews(spark)
    share = F.pmod(F.xxhash64("words"), F.lit(4))
    table, width = ops.training_table(rows, share, [s.num_features for s in GRID])
    models = svm.fit(table, width, GRID, [1] * len(GRID))
    areas = svm.roc_areas(table, width, models, 1)
    words = Pipeline(stages=ops.text_stages()).fit(rows).transform(ops.training_rows(rows)).withColumn("fold", share).cache()
    for setting, model, area in zip(GRID, models, areas, strict=True):
        hashed = hashing_tf(setting.num_features).transform(words)
        plain = LinearSVC(weightCol="class_weight", fitIntercept=setting.fit_intercept, regParam=setting.reg_param, maxIter=setting.max_iter, tol=setting.tol)
        # Spark's own fit can change with the partitions, by 0.05 in one of these settings.
        fits = (plain.fit(hashed.where("fold != 1").coalesce(1).repartition(n)) for n in (3, 1))
        assert any(np.allclose([*model.coefficients, model.intercept], [*fit.coefficients.toArray(), fit.intercept], rtol=0, atol=1e-6) for fit in fits), setting
        scored = model.transform(hashed.where("fold = 1")).withColumn("margin", ops.margin())
        assert area == pytest.approx(metrics.roc_auc_value(scored), abs=2e-3)


def test_all_settings_share_their_passes(spark, monkeypatch):
    rows, passes = made_up_reviews(spark, 200), []
    plain = svm._slopes
    monkeypatch.setattr(svm, "_slopes", lambda *args: passes.append(args[1].shape[1]) or plain(*args))
    ops.tune_classifier(rows, GRID)
    assert passes[0] == 4 and len(passes) < 60


def test_words_are_stored_in_blocks_of_rows(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = made_up_reviews(spark, 450).coalesce(1)
        table, width = ops.training_table(rows, None, [32, 64])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    blocks = [[np.frombuffer(values, kind) for values, kind in zip(row, svm.BLOCK.values(), strict=True)] for row in table.collect()]
    assert width == 64 and len(blocks) < 450 / 10 and sum(len(sign) for sign, *_ in blocks) == 450
    for _, _, _, words, buckets, places in blocks:
        by_row = sorted(zip(buckets.tolist(), np.repeat(np.arange(len(words)), words).tolist(), strict=True))
        assert by_row == list(zip(sorted(buckets.tolist()), places.tolist(), strict=True))


def test_sums_over_runs_with_empty_ones():
    values, picked, lengths = np.arange(15.0).reshape(5, 3), np.array([4, 0, 0, 2], np.uint16), np.array([0, 1, 0, 3, 0])
    sums = svm._run_sums(values, picked, lengths)
    assert sums.tolist() == [[0, 0, 0], [12, 13, 14], [0, 0, 0], [6, 9, 12], [0, 0, 0]] and not svm._run_sums(values, picked[:0], lengths * 0).any()
