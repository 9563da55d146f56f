"""Quality metrics of binary predictions; positive class is label 1.0.

Every metric works on any table with ``label``, ``prediction`` and (for the
ROC metrics) a raw ``margin`` column, and returns a one-row DataFrame.
Ratios with a zero denominator, and ROC areas of a single class, are NULL.
The counting metrics are one aggregate pass; the ROC areas use Spark ML's
distributed evaluator.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bins of the tuning evaluator's ROC curve.
TUNING_BINS = 1000


def _counts(label: str, prediction: str) -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
            F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
            F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
            F.count_if((y == 0.0) & (p == 0.0)).alias("tn")]


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``tp``, ``fp``, ``fn``, ``tn`` in one row; empty input gives four zeros."""
    return scored.agg(*_counts(label, prediction))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _prf(tp: Column, fp: Column, fn: Column) -> list[Column]:
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def _balanced(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    return ((_ratio(tp, tp + fn) + _ratio(tn, tn + fp)) / 2).alias("balanced_accuracy")


def precision_recall_f1(scored: DataFrame, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    c = confusion_counts(scored, label, prediction)
    return c.select(*_prf(F.col("tp"), F.col("fp"), F.col("fn")))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label; NULL for empty input."""
    return scored.agg(_ratio(F.count_if(F.col(prediction) == F.col(label)),
                             F.count(F.lit(1))).alias("accuracy"))


def balanced_accuracy(scored: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Mean of the true positive and true negative rates (the ROC area of 0/1 predictions)."""
    c = confusion_counts(scored, label, prediction)
    return c.select(_balanced(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


def evaluation_summary(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Confusion counts with precision, recall, F1 and balanced accuracy in one row."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select("tp", "fp", "fn", "tn", *_prf(tp, fp, fn), _balanced(tp, fp, fn, tn))


def roc_auc_value(scored: DataFrame, score: str = "margin", label: str = "label",
                  bins: int = 0) -> float | None:
    """Area under the ROC curve of ``score``; ``bins=0`` is exact, ties counting half.

    Returns None when either class is absent.
    """
    data = scored.select(F.col(score).cast("double").alias("score"),
                         F.col(label).cast("double").alias("label"))
    present = data.agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                       F.count_if(F.col("label") == 0.0).alias("neg")).first()
    if not present["pos"] or not present["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=bins)
    return float(evaluator.evaluate(data))


def _one_value(scored: DataFrame, name: str, value: float | None) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.DoubleType())])
    return scored.sparkSession.createDataFrame([(value,)], schema)


def roc_auc(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve of the raw score, over all thresholds."""
    return _one_value(scored, "auc", roc_auc_value(scored, score, label, bins=0))


def roc_auc_binned(scored: DataFrame, score: str = "margin", label: str = "label",
                   bins: int = TUNING_BINS) -> DataFrame:
    """ROC area from a curve reduced to at most ``bins`` thresholds, as tuning uses."""
    return _one_value(scored, "auc", roc_auc_value(scored, score, label, bins=bins))
