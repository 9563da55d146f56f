"""The sentiment model: held-out quality, margins, save and load, label encoding."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from gamelens.operators import features as feats
from gamelens.operators import metrics
from gamelens.operators import model as ops
from gamelens.plans import model as jobs
from gamelens.plans.text import prepare_reviews


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    cleaned = prepare_reviews(spark, sf001).where(F.col("recommendation").isin("Recommended", "Not Recommended"))
    split = feats.train_test_split(cleaned, "review")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return ops.train_classifier(train, ops.Setting()), test


def test_held_out_auc(spark, fitted):
    model, test = fitted
    scored = ops.score_reviews(model, feats.labelled(test), keep=("label",))
    from gamelens.operators.metrics import roc_auc_value
    assert roc_auc_value(scored) >= 0.85


def test_margin_is_w_dot_x_plus_b(spark, fitted):
    model, test = fitted
    svc = next(s for s in model.stages if isinstance(s, LinearSVCModel))
    htf = next(s for s in model.stages if isinstance(s, HashingTF))
    rows = test.limit(200)
    with_features = model.transform(rows.select(feats.model_text("review").alias("review"))).collect()
    w, b = svc.coefficients.toArray(), svc.intercept
    for r in with_features:
        assert r.rawPrediction[1] == pytest.approx(float(r.features.toArray() @ w + b), abs=1e-9)
        assert r.features.size == htf.getNumFeatures()
    empty = spark.createDataFrame([("?!...",)], "review string")
    assert ops.score_reviews(model, empty).first().margin == pytest.approx(b)


def test_scores_survive_save_and_load(spark, fitted, tmp_dir):
    model, test = fitted
    ops.save_model(model, f"{tmp_dir}/m")
    ops.save_model(model, f"{tmp_dir}/m")
    loaded = ops.load_model(f"{tmp_dir}/m")
    a = ops.score_reviews(model, test, keep=("review",)).collect()
    b = ops.score_reviews(loaded, test, keep=("review",)).collect()
    assert [(r.review, r.margin) for r in a] == [(r.review, r.margin) for r in b]
    for r in a:
        assert r.prediction == (1.0 if r.margin > ops.THRESHOLD else 0.0)
        assert r.predicted_recommendation == ("Recommended" if r.prediction == 0.0 else "Not Recommended")


def test_label_encoding_is_fixed_when_classes_flip(spark):
    # Made-up reviews where the negative class is the majority.
    rows = [("awful broken refund", "Not Recommended")] * 30 + [("wonderful polished", "Recommended")] * 10
    df = spark.createDataFrame(rows, "review string, recommendation string")
    model = ops.train_classifier(df, ops.Setting(max_iter=10))
    probe = spark.createDataFrame([("awful",), ("wonderful",)], "review string")
    out = ops.score_reviews(model, probe, keep=("review",)).collect()
    assert {r.review: r.predicted_recommendation for r in out} == {
        "awful": "Not Recommended", "wonderful": "Recommended"}


def test_grid_has_the_distinct_settings():
    assert len(ops.GRID) == 24 and len(set(ops.GRID)) == 24
    assert {s.threshold for s in ops.GRID} == {ops.THRESHOLD}


def test_tuning_reports_every_setting(spark, sf0001):
    trained = jobs.trained_model(spark, sf0001)
    table = spark.read.parquet(trained.tuning_dir).collect()
    assert len(table) == 24 and all(0.0 <= r.validation_auc <= 1.0 for r in table)
    best = ops.best_setting(ops.load_model(trained.model_dir))
    top = max(table, key=lambda r: r.validation_auc)
    assert top.validation_auc == max(trained.tuning.validation_auc)
    top = max(trained.tuning.validation_auc)
    assert best in [x for x, auc in zip(trained.tuning.settings, trained.tuning.validation_auc, strict=True) if auc == top]


def test_later_sessions_find_the_newest_model(spark, sf0001, tmp_dir):
    reviews, folder, models = spark.read.parquet(f"{sf0001}/game_reviews.parquet"), f"{tmp_dir}/store", f"{tmp_dir}/models"
    reviews.where("review_id % 2 = 0").write.parquet(f"{folder}/game_reviews.parquet")
    grid = (ops.Setting(256, max_iter=5), ops.Setting(1024, max_iter=5))
    first = jobs.train_sentiment_job(spark, folder, models, grid).first()
    old = jobs.newest_model(spark, models)
    reviews.where("review_id % 2 = 1").write.mode("append").parquet(f"{folder}/game_reviews.parquet")
    second = jobs.train_sentiment_job(spark, folder, models, grid).first()
    later = spark.newSession()
    new = jobs.newest_model(later, models)
    assert new != old and second.n_train > first.n_train
    results = [jobs.evaluate_saved_model_job(later, sf0001, path).first() for path in (old, new)]
    assert results[0].n == results[1].n > 0 and results[1].accuracy >= 0.7
    assert jobs.trained_model(spark, folder).model_dir == new


def test_agreement_counts_every_labelled_review(spark, sf0001, fitted, tmp_dir):
    ops.save_model(fitted[0], f"{tmp_dir}/m")
    games = jobs.model_agreement_by_game(spark, sf0001, f"{tmp_dir}/m").agg(F.sum("scored").alias("n"), F.sum("agree").alias("agree")).first()
    labelled = spark.read.parquet(f"{sf0001}/game_reviews.parquet").where("review is not null and recommendation in ('Recommended', 'Not Recommended')")
    assert games.n == labelled.count() and games.agree / games.n >= 0.8


def test_scored_submissions_are_all_there(spark, sf0001, fitted, tmp_dir):
    ops.save_model(fitted[0], f"{tmp_dir}/m")
    scored = jobs.score_submissions_job(spark, sf0001, f"{tmp_dir}/m", f"{tmp_dir}/scored")
    assert scored.count() == spark.read.parquet(f"{sf0001}/review_submissions.parquet").count()


def test_tuning_does_not_depend_on_partitions(spark):
    # Made-up reviews.
    rows = spark.createDataFrame([(f"{'good fun' if i % 3 else 'bad dull'} word{i % 17} word{i % 5}", "Recommended" if i % 3 or i % 11 == 0 else "Not Recommended")
                                  for i in range(300)], "review string, recommendation string")
    grid = (ops.Setting(64, max_iter=5), ops.Setting(64, reg_param=10.0, max_iter=5))
    one, many = (ops.tune_classifier(rows.repartition(n), grid) for n in (1, 5))
    assert one.validation_auc == pytest.approx(many.validation_auc, abs=1e-3)


def test_saved_model_scores_every_submission_as_before(spark, sf0001):
    rows = jobs.model_roundtrip(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/review_submissions.parquet").count()
    assert all(r.margin_before == r.margin_after for r in rows)
    assert len({r.margin_before for r in rows}) > 10


def test_best_params_are_those_of_the_saved_model(spark, sf0001):
    best = jobs.trained_model(spark, sf0001).tuning.best
    assert [r.asDict() for r in jobs.best_params(spark, sf0001).collect()] == [vars(best)]


@pytest.mark.parametrize("stored_until", ["2019-03-01", "2025-01-01"])
def test_refresh_keeps_the_better_model(spark, sf001, tmp_dir, stored_until):
    jobs.save_to_models(spark, tmp_dir, *jobs.fit_until(spark, sf001, stored_until))
    before = jobs.newest_model(spark, tmp_dir)
    rows = {r.model: r for r in jobs.refresh_sentiment_model_job(spark, sf001, tmp_dir).collect()}
    better = "new" if rows["new"].auc > rows["stored"].auc else "stored"
    assert {m for m, r in rows.items() if r.kept} == {better}
    assert (jobs.newest_model(spark.newSession(), tmp_dir) == before) == (better == "stored")
    reviews = spark.read.parquet(f"{sf001}/game_reviews.parquet").where("scraped_at >= '2024-01-01' and review is not null")
    test = feats.labelled(reviews)
    kept = ops.load_model(jobs.newest_model(spark.newSession(), tmp_dir))
    assert metrics.roc_auc_value(ops.score_reviews(kept, test, keep=("label",))) == pytest.approx(rows[better].auc)
    assert rows["new"].auc >= 0.85 and rows["new"].n_test == test.count()


def test_a_model_counts_only_once_it_is_whole(spark, fitted, tmp_dir):
    jobs.save_to_models(spark, tmp_dir, fitted[0], 5)
    known = jobs.newest_model(spark, tmp_dir)
    ops.save_model(fitted[0], f"{tmp_dir}/half-written/model")  # as after a failure before the model is listed
    assert jobs.newest_model(spark, tmp_dir) == known
