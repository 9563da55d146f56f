"""Reviews whose stated recommendation contradicts their text, judged by models that never saw them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions.labels import KNOWN_LABELS
from gamelens.operators import features
from gamelens.operators import model as ops
from gamelens.operators.reviews import latest_versions
from gamelens.session import materialized

FOLDS = 5


def dealt_reviews(reviews: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The latest version of each review with text and a known label, and its ``fold``.

    Reviews whose cleaned texts are equal share a fold, so no model is fitted on a text that it judges.
    """
    latest = latest_versions(reviews.select("review_id", "scraped_at", "review", "recommendation"))
    fold = F.pmod(F.xxhash64(features.model_text("review")), F.lit(folds)).cast("int")
    return (latest.where(F.col("review").isNotNull() & F.col("recommendation").isin(*KNOWN_LABELS))
            .select("review_id", "review", "recommendation", fold.alias("fold")))


def judged_reviews(dealt: DataFrame, setting: ops.Setting = ops.Setting()) -> DataFrame:
    """``dealt`` without texts, each fold scored by a model fitted on the other folds.

    Adds ``margin``, ``predicted_recommendation`` and ``suspect``: whether that is not the stated one.
    Where all reviews lie in one fold there is nothing to learn from: they have no margin and are not suspect.
    """
    folds = sorted(r.fold for r in dealt.select("fold").distinct().collect())
    judged = [dealt.select("review_id", "recommendation", "fold", F.lit(None).cast("double").alias("margin"),
                           F.lit(None).cast("string").alias("predicted_recommendation"))]
    if len(folds) > 1:
        models = ops.train_without_folds(features.cleaned_reviews(dealt, keep=("recommendation", "fold")), folds, setting)
        judged = [ops.score_reviews(model, dealt.where(F.col("fold") == fold), keep=("review_id", "recommendation", "fold")).drop("prediction")
                  for fold, model in zip(folds, models, strict=True)]
    return reduce(DataFrame.unionAll, judged).withColumn(
        "suspect", F.coalesce(F.col("predicted_recommendation") != F.col("recommendation"), F.lit(False)))


def find_mislabelled(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All judged reviews, and the suspect ones with their text."""
    dealt = materialized(dealt_reviews(reviews), "dealt-reviews")
    judged = materialized(judged_reviews(dealt), "judged-reviews")
    suspects = judged.where("suspect").join(dealt.select("review_id", "review"), "review_id")
    return judged, suspects.select("review_id", "review", "recommendation", "predicted_recommendation", "margin")
