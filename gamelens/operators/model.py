"""The review sentiment classifier: a class-weighted linear SVM on hashed term counts.

Labels use a fixed encoding (0.0 ``Recommended``, 1.0 ``Not Recommended``)
rather than frequency order, so a model never inverts its classes when the
label balance changes.  Text is cleaned before it reaches the pipeline, both
when training and when scoring.

Tuning hashes the training rows once and fits an SVM for each setting in the
same passes, on a split that does not depend on partitions.
The saved model is the full best pipeline, refitted on all training rows:
tokenizer, stop words, hashing and SVM.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.functions.labels import decode_prediction
from gamelens.operators import svm
from gamelens.operators.features import hashing_tf, labelled, model_text, stop_words_remover, tokenizer

# Settings tried when tuning: buckets x intercept x regularization x iterations.
NUM_FEATURES_GRID = (1024, 2048, 4096)
FIT_INTERCEPT_GRID = (True, False)
REG_PARAM_GRID = (0.01, 0.0001)
MAX_ITER_GRID = (10, 15)
THRESHOLD = 0.0001
TOL = 1e-6
TUNE_TRAIN_RATIO = 0.8
TUNE_SEED = 42


@dataclass(frozen=True)
class Setting:
    num_features: int = 1024
    fit_intercept: bool = True
    reg_param: float = 0.01
    max_iter: int = 15
    threshold: float = THRESHOLD
    tol: float = TOL


GRID = tuple(Setting(n, fi, rp, mi) for n, fi, rp, mi in itertools.product(
    NUM_FEATURES_GRID, FIT_INTERCEPT_GRID, REG_PARAM_GRID, MAX_ITER_GRID))


def text_stages():
    return [tokenizer("review", "raw"), stop_words_remover("raw", "words")]


def training_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned reviews with a known label, with ``label`` and ``class_weight``."""
    rows = cleaned.where(F.col("review").isNotNull())
    return labelled(rows.withColumn("review", F.coalesce(F.col("review"), F.lit(""))))


def training_table(cleaned: DataFrame, fold: Column | None, bucket_counts: Sequence[int]) -> tuple[DataFrame, int]:
    """The hashed words of cleaned, labelled reviews with their ``fold``, for ``svm.fit``.

    Few large partitions are dealt into one for each core first: cutting texts into words is the dearest step.
    """
    cores = cleaned.sparkSession.sparkContext.defaultParallelism
    rows = training_rows(cleaned)
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.withColumn("_row", F.monotonically_increasing_id()).repartition(cores, "_row").drop("_row")
    words = PipelineModel(text_stages()).transform(rows)
    return svm.word_table(words.withColumn("fold", F.lit(0) if fold is None else fold), bucket_counts)


def full_pipeline(fitted: LinearSVCModel) -> PipelineModel:
    """Tokenizer, stop words, hashing and a fitted SVM."""
    return PipelineModel(text_stages() + [hashing_tf(fitted.numFeatures), fitted])


def train_classifier(cleaned: DataFrame, setting: Setting = Setting()) -> PipelineModel:
    """Fit the full pipeline with one setting on cleaned, labelled reviews."""
    table, width = training_table(cleaned, None, [setting.num_features])
    return full_pipeline(svm.fit(table, width, [setting], [None])[0])


def train_without_folds(cleaned: DataFrame, folds: Sequence[int], setting: Setting = Setting()) -> list[PipelineModel]:
    """For each of ``folds`` the pipeline fitted on the cleaned reviews of all others, by their column ``fold``."""
    table, width = training_table(cleaned, F.col("fold"), [setting.num_features])
    return [full_pipeline(m) for m in svm.fit(table, width, [setting] * len(folds), folds)]


@dataclass
class TuningResult:
    model: PipelineModel
    settings: list[Setting]
    validation_auc: list[float]

    @property
    def best(self) -> Setting:
        return best_setting(self.model)


def tune_classifier(cleaned: DataFrame, grid=GRID, train_ratio: float = TUNE_TRAIN_RATIO, seed: int = TUNE_SEED) -> TuningResult:
    """Pick the setting with the best validation ROC area on an inner split, then refit on all rows.

    The split is a seeded hash of a row's words, the same on any partitioning.
    Words are hashed and stored once, and all settings are fitted in the same passes over them.
    """
    share = F.pmod(F.xxhash64("words", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    table, width = training_table(cleaned, F.when(share < train_ratio, 0).otherwise(1), [s.num_features for s in grid])
    areas = dict(zip(grid, svm.roc_areas(table, width, svm.fit(table, width, grid, [1] * len(grid)), 1), strict=True))
    best = max(grid, key=areas.get)
    return TuningResult(full_pipeline(svm.fit(table, width, [best], [None])[0]), list(grid), [areas[s] for s in grid])


def tuning_table(spark, result: TuningResult) -> DataFrame:
    """One row per tried setting with its validation ROC area."""
    schema = T.StructType([
        T.StructField("num_features", T.IntegerType()), T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("reg_param", T.DoubleType()), T.StructField("max_iter", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()), T.StructField("validation_auc", T.DoubleType())])
    rows = [(s.num_features, s.fit_intercept, s.reg_param, s.max_iter, s.threshold, auc)
            for s, auc in zip(result.settings, result.validation_auc)]
    return spark.createDataFrame(rows, schema)


def best_setting(model: PipelineModel) -> Setting:
    """The settings of a fitted pipeline, read from its hashing and SVM stages."""
    htf = next(s for s in model.stages if isinstance(s, HashingTF))
    svc = next(s for s in model.stages if isinstance(s, LinearSVCModel))
    return Setting(htf.getNumFeatures(), svc.getFitIntercept(), svc.getRegParam(), svc.getMaxIter(),
                   svc.getThreshold(), svc.getTol())


def best_params_table(spark, model: PipelineModel) -> DataFrame:
    s = best_setting(model)
    schema = ("num_features int, fit_intercept boolean, reg_param double, max_iter int, "
              "threshold double, tol double")
    return spark.createDataFrame([(s.num_features, s.fit_intercept, s.reg_param, s.max_iter,
                                   s.threshold, s.tol)], schema)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the pipeline to ``path``, replacing an earlier model there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def margin():
    """The SVM margin w.x + b, the second entry of its raw prediction."""
    return vector_to_array("rawPrediction")[1]


def score_reviews(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every row with text: ``margin`` (w.x + b), ``prediction`` and its label text.

    The text is cleaned first, as in training; a label column is not needed.
    Keeping ``review`` keeps the cleaned text.
    Scoring is a row-by-row transform with no shuffle, so it scales with the
    input partitions.
    """
    svc = next(s for s in model.stages if isinstance(s, LinearSVCModel))
    threshold = svc.getThreshold()
    others = [c for c in keep if c != "review"]
    rows = df.where(F.col("review").isNotNull()).select(*others, model_text("review").alias("review"))
    scored = model.transform(rows)
    return (scored.select(*keep, margin().alias("margin"))
            .withColumn("prediction", F.when(F.col("margin") > F.lit(threshold), 1.0).otherwise(0.0))
            .withColumn("predicted_recommendation", decode_prediction("prediction")))
