"""Sentiment model jobs: train, tune, save, load, score and evaluate.

The jobs follow the app's order: a cleaned review table is prepared, the
classifier is tuned and saved, and later jobs load the saved pipeline.
The training job always trains on the reviews as they are.  It can save to a
folder of models, whose newest one any later session finds.  Jobs that only need
a model, and are given none, use the session's last one for the same reviews.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.labels import KNOWN_LABELS, encode_label
from gamelens.operators import features as feats
from gamelens.operators import metrics, mislabelled
from gamelens.operators import model as ops
from gamelens.plans.text import prepare_review_table
from gamelens.session import new_run_dir
from gamelens.sources.parquet import read_stored_reviews, write_table
from gamelens.sources.tables import read_table


# A refreshed model learns from reviews fetched before this time and is tested on later ones.
REFRESH_UNTIL = "2024-01-01"


@dataclass
class TrainedModel:
    model_dir: str
    tuning_dir: str
    cleaned_dir: str
    tuning: ops.TuningResult


_TRAINED: dict[tuple[str, str], TrainedModel] = {}
_CLEANED: dict[tuple[str, str], str] = {}


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, folder.rstrip("/")


def cleaned_table(spark: SparkSession, folder: str) -> str:
    """The session's cleaned review table for ``folder``, written on first use."""
    key = _key(spark, folder)
    if key not in _CLEANED:
        _CLEANED[key] = prepare_review_table(spark, folder)
    return _CLEANED[key]


def split_cleaned(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """Cleaned rows with a known label, with ``label``, ``class_weight`` and ``split``."""
    rows = read_stored_reviews(spark, cleaned_dir).where(F.col("recommendation").isin(*KNOWN_LABELS))
    return feats.train_test_split(feats.labelled(rows), "review")


def train_sentiment_model(spark: SparkSession, cleaned_dir: str, model_dir: str,
                          tuning_dir: str, grid=ops.GRID) -> ops.TuningResult:
    """Tune on the training side of the cleaned table, save the best pipeline and its tuning table."""
    train = split_cleaned(spark, cleaned_dir).where(F.col("split") == "train")
    result = ops.tune_classifier(train.select("review", "recommendation"), grid)
    ops.save_model(result.model, model_dir)
    write_table(ops.tuning_table(spark, result), tuning_dir, mode="overwrite")
    return result


def _train(spark: SparkSession, folder: str, cleaned: str, base: str, grid=ops.GRID) -> TrainedModel:
    """Train on a cleaned table, save under ``base`` and remember the model for the session."""
    model_dir, tuning_dir = f"{base}/model", f"{base}/tuning"
    result = train_sentiment_model(spark, cleaned, model_dir, tuning_dir, grid)
    trained = TrainedModel(model_dir, tuning_dir, cleaned, result)
    _CLEANED[_key(spark, folder)], _TRAINED[_key(spark, folder)] = cleaned, trained
    return trained


def trained_model(spark: SparkSession, folder: str) -> TrainedModel:
    """The session's tuned model for the reviews in ``folder``, training it on first use."""
    known = _TRAINED.get(_key(spark, folder))
    return known or _train(spark, folder, cleaned_table(spark, folder), new_run_dir(spark, "sentiment-model"))


VERSIONS_SCHEMA = "name string, saved_at timestamp, n_train bigint"


def add_model(spark: SparkSession, models_dir: str, name: str, n_train: int) -> None:
    """List the whole model saved as ``name`` in ``models_dir``; from then on it is the folder's model.

    Until then sessions find the model before it, so a failure while saving leaves a usable one.
    """
    row = spark.createDataFrame([(name, n_train)], "name string, n_train bigint")
    write_table(row.select("name", F.current_timestamp().alias("saved_at"), "n_train").coalesce(1), f"{models_dir}/versions", mode="append")


def _newest(spark: SparkSession, models_dir: str) -> Row:
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{models_dir}/versions")
    return versions.agg(F.max_by(F.struct("name", "n_train"), "saved_at").alias("v")).first().v


def newest_model(spark: SparkSession, models_dir: str) -> str:
    """The path of the model that was added last to ``models_dir``."""
    return f"{models_dir}/{_newest(spark, models_dir).name}/model"


_EVAL_SCHEMA = ("n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
                "precision double, recall double, f1 double, balanced_accuracy double, auc double")


def evaluate_split(spark: SparkSession, model: PipelineModel, cleaned_dir: str) -> DataFrame:
    """Held-out quality of a model on the test side of the cleaned table, in one row.

    Only one-row aggregates reach the driver.
    """
    rows = split_cleaned(spark, cleaned_dir)
    sizes = rows.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                     F.count_if(F.col("split") == "test").alias("n_test")).first()
    test = rows.where(F.col("split") == "test")
    scored = ops.score_reviews(model, test, keep=("label",)).cache()
    try:
        summary = metrics.evaluation_summary(scored).first()
        auc = metrics.roc_auc_value(scored)
    finally:
        scored.unpersist()
    values = (sizes["n_train"], sizes["n_test"], summary["tp"], summary["fp"], summary["fn"],
              summary["tn"], summary["precision"], summary["recall"], summary["f1"],
              summary["balanced_accuracy"], auc)
    return spark.createDataFrame([values], _EVAL_SCHEMA)


def train_sentiment_job(spark: SparkSession, folder: str, models_dir: str | None = None, grid=ops.GRID) -> DataFrame:
    """Prepare, tune, save and evaluate the classifier; one row of held-out results.

    With ``models_dir`` the model is added there and listed once it is whole;
    earlier ones stay.  ``newest_model`` finds it.
    """
    name = f"sentiment-{uuid.uuid4().hex[:12]}"
    base = f"{models_dir}/{name}" if models_dir else new_run_dir(spark, "sentiment-model")
    trained = _train(spark, folder, prepare_review_table(spark, folder), base, grid)
    found = evaluate_split(spark, ops.load_model(trained.model_dir), trained.cleaned_dir)
    if models_dir:
        add_model(spark, models_dir, name, found.first().n_train)
    return found.select("n_train", "n_test", "tp", "fp", "fn", "tn", "precision", "recall", "f1",
                        "balanced_accuracy", "auc")


def _labelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "game_reviews", ["review", "recommendation", "scraped_at"])
    return reviews.where(F.col("review").isNotNull() & F.col("recommendation").isin(*KNOWN_LABELS))


def fit_until(spark: SparkSession, folder: str, until: str) -> tuple[PipelineModel, int]:
    """A classifier with the fixed setting, fitted on all labelled reviews fetched before ``until``, and their number."""
    train = feats.cleaned_reviews(_labelled_reviews(spark, folder).where(F.col("scraped_at") < F.to_timestamp(F.lit(until))))
    return ops.train_classifier(train), train.count()


def save_to_models(spark: SparkSession, models_dir: str, model: PipelineModel, n_train: int) -> None:
    """Save a model in a folder of its own in ``models_dir``, then make it the folder's model."""
    name = f"sentiment-{uuid.uuid4().hex[:12]}"
    ops.save_model(model, f"{models_dir}/{name}/model")
    add_model(spark, models_dir, name, n_train)


def refresh_sentiment_model_job(spark: SparkSession, folder: str, models_dir: str, until: str = REFRESH_UNTIL) -> DataFrame:
    """Train on the reviews fetched before ``until`` and keep the better of the new and the stored model.

    Both are scored on the reviews fetched from ``until`` on.  The new model
    becomes that of ``models_dir`` only if its ROC area is higher.  Returns a row for each model: ``stored`` and ``new``.
    """
    stored = _newest(spark, models_dir)
    new, n_new = fit_until(spark, folder, until)
    test = (_labelled_reviews(spark, folder).where(F.col("scraped_at") >= F.to_timestamp(F.lit(until)))
            .withColumn("label", encode_label("recommendation")))
    n_test = test.count()
    before, after = (metrics.roc_auc_value(ops.score_reviews(model, test, keep=("label",)))
                     for model in (ops.load_model(newest_model(spark, models_dir)), new))
    better = after is not None and after > before
    if better:
        save_to_models(spark, models_dir, new, n_new)
    return spark.createDataFrame([("stored", stored.n_train, n_test, before, not better), ("new", n_new, n_test, after, better)],
                                 "model string, n_train bigint, n_test bigint, auc double, kept boolean")


def train_classifier(spark: SparkSession, folder: str,
                     setting: ops.Setting = ops.Setting()) -> DataFrame:
    """Fit one fixed setting on the training side; held-out ROC area and balanced accuracy."""
    cleaned = cleaned_table(spark, folder)
    train = split_cleaned(spark, cleaned).where(F.col("split") == "train")
    model = ops.train_classifier(train.select("review", "recommendation"), setting)
    return evaluate_split(spark, model, cleaned).select("n_train", "n_test", "auc",
                                                        "balanced_accuracy")


def tune_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Validation ROC area of every tried setting."""
    return spark.read.parquet(trained_model(spark, folder).tuning_dir)


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """Settings of the winning tuned model, read back from the saved pipeline."""
    return ops.best_params_table(spark, ops.load_model(trained_model(spark, folder).model_dir))


def _submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_submissions",
                      ["submission_id", "review", "recommendation"])


def score_submissions_job(spark: SparkSession, folder: str, model_dir: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Score every submitted review with the saved model and write the scored rows."""
    model = ops.load_model(model_dir or trained_model(spark, folder).model_dir)
    scored = ops.score_reviews(model, _submissions(spark, folder), keep=("submission_id",))
    path = target or new_run_dir(spark, "scored-submissions")
    write_table(scored, path)
    return spark.read.parquet(path)


def evaluate_saved_model_job(spark: SparkSession, folder: str,
                             model_dir: str | None = None) -> DataFrame:
    """How many labelled submissions the saved model gets right."""
    model = ops.load_model(model_dir or trained_model(spark, folder).model_dir)
    labelled = _submissions(spark, folder).where(F.col("recommendation").isin(*KNOWN_LABELS))
    scored = ops.score_reviews(model, labelled.withColumn("label", encode_label("recommendation")),
                               keep=("label",))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("prediction") == F.col("label")).alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                             F.col("n").cast("double")))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Margins of every submission under the in-memory and the saved-then-loaded model."""
    trained = trained_model(spark, folder)
    in_memory = trained.tuning.model
    path = new_run_dir(spark, "model-copy")
    ops.save_model(in_memory, path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    subs = _submissions(spark, folder).where(F.col("review").isNotNull())
    rows = subs.select("submission_id", feats.model_text("review").alias("review"))
    before = in_memory.transform(rows).select("submission_id", "review",
                                              ops.margin().alias("margin_before"))
    after = loaded.transform(before).select("submission_id", "margin_before",
                                            ops.margin().alias("margin_after"))
    return after


def score_reviews(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    model = ops.load_model(model_dir or trained_model(spark, folder).model_dir)
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "review"])
    return ops.score_reviews(model, reviews, keep=("review_id",))


def model_agreement_by_game(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Per game, how often the predicted recommendation equals the stated one."""
    model = ops.load_model(model_dir or trained_model(spark, folder).model_dir)
    reviews = read_table(spark, folder, "game_reviews", ["game_name", "review", "recommendation"])
    rows = reviews.where(F.col("recommendation").isin(*KNOWN_LABELS))
    scored = ops.score_reviews(model, rows, keep=("game_name", "recommendation"))
    return scored.groupBy("game_name").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("predicted_recommendation") == F.col("recommendation")).alias("agree")) \
        .withColumn("agreement", F.col("agree").cast("double") / F.col("scored").cast("double"))


def find_mislabelled_reviews_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Judge every labelled review by a model that never saw it, and write the suspect ones with their text to a table for checking."""
    reviews = read_table(spark, folder, "game_reviews", ["review_id", "review", "recommendation", "scraped_at"])
    judged, suspects = mislabelled.find_mislabelled(reviews)
    write_table(suspects, target or new_run_dir(spark, "suspect-reviews"))
    return judged
