"""Linear SVMs on hashed word counts, many fitted in the same passes over the training rows.

Each pass gives the losses and slopes of all models at the points that their
searches ask for, so 24 settings cost about as many passes as one.  Slopes are
whole numbers until the last step, so a fit does not depend on how the rows
are split or ordered.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.documents import summed
from gamelens.operators.features import hashing_tf, sparse_parts
from gamelens.session import materialized

# Class weights are counted in hundredths.
WEIGHT_UNITS = 100
# Rows whose words are weighed together; their numbers fit the 16 bits of ``rows``.
BLOCK_ROWS = 8192
# What is stored of a block: sign (1 or -1), weight, fold and number of words of each row,
# the bucket of each word in row order, and the row of each word in the order of buckets.
BLOCK = {"sign": np.int8, "weight": np.int32, "fold": np.int32, "words": np.int32, "buckets": np.int32, "rows": np.uint16}
# Bins of the margins, between -1 and 1 after squeezing, that a model's ROC area is computed from.
AREA_BINS = 4096
PARTS = 16
MEMORY = 10
LINE_STEPS = 20


def word_table(rows: DataFrame, bucket_counts: Sequence[int]) -> tuple[DataFrame, int]:
    """The training rows as blocks of bucket numbers, stored once, and the number of buckets.

    ``rows`` has ``words``, ``label``, ``class_weight`` and ``fold``.  Words are hashed into a common
    multiple of all ``bucket_counts``; a remainder gives the bucket for each of them.
    """
    width = math.lcm(*bucket_counts)
    indices, counts = sparse_parts()
    hashed = hashing_tf(width).transform(rows).select(
        F.col("label").cast("int").alias("label"), F.round(F.col("class_weight") * WEIGHT_UNITS).cast("int").alias("weight"),
        F.col("fold").cast("int").alias("fold"), indices.alias("indices"), counts.alias("counts"))
    return materialized(hashed.mapInArrow(_stored, ", ".join(f"{name} binary" for name in BLOCK)), "training-words"), width


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, each with the columns of ``BLOCK``: its words by row, and the rows of its words by bucket."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            label, weight, fold, indices, counts = batch.slice(at, BLOCK_ROWS).columns
            times = counts.flatten().to_numpy().astype(int)
            row = np.repeat(np.repeat(np.arange(len(label)), np.diff(indices.offsets.to_numpy())), times)
            bucket = np.repeat(indices.flatten().to_numpy(), times)
            columns = (2 * label.to_numpy() - 1, weight, fold, np.bincount(row, minlength=len(label)), bucket, row[np.argsort(bucket, kind="stable")])
            yield pa.RecordBatch.from_pydict({name: pa.array([np.asarray(values).astype(kind).tobytes()], pa.binary())
                                              for (name, kind), values in zip(BLOCK.items(), columns, strict=True)})


def _blocks(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The columns of ``BLOCK`` for each stored block."""
    for block in zip(*batch.columns, strict=True):
        yield [np.frombuffer(values.as_buffer(), kind) for values, kind in zip(block, BLOCK.values(), strict=True)]


def _run_sums(values: np.ndarray, picked: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of the ``picked`` rows of ``values`` over successive runs of these ``lengths``.

    Two columns are added up at once, as the parts of a complex number.
    """
    out = np.zeros((len(lengths), values.shape[1]))
    filled = np.flatnonzero(lengths)
    if len(filled):
        starts, picked = (np.cumsum(lengths) - lengths)[filled], picked.astype(np.intp)
        pairs = np.pad(values, ((0, 0), (0, values.shape[1] % 2))).view(complex)
        sums = np.stack([np.add.reduceat(np.ascontiguousarray(pair).take(picked), starts) for pair in pairs.T], 1)
        out[filled] = sums.view(float)[:, :values.shape[1]]
    return out


def _total(table: DataFrame, count, size: int) -> np.ndarray:
    """The sum over all batches of a vector with ``size`` entries."""
    pad = -size % PARTS
    found = summed(table, lambda batch: np.pad(count(batch), (0, pad)), PARTS, np.float64)
    return found[:size] if len(found) else np.zeros(size)


def _moments(table: DataFrame, buckets: int, left_out: int | None) -> tuple[float, np.ndarray, np.ndarray]:
    """Weight of all rows outside the fold ``left_out``, and weighted mean and deviation of each bucket's count."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(2 * buckets + 2)
        for _, weight, fold, words, bucket, _ in _blocks(batch):
            row = np.repeat(np.arange(len(words)), words)
            weight = np.where(fold == left_out, 0, weight) if left_out is not None else weight
            cells, times = np.unique(row * buckets + bucket % buckets, return_counts=True)
            for k in (1, 2):
                total[(k - 1) * buckets:k * buckets] += np.bincount(cells % buckets, weight[cells // buckets] * times ** k, buckets)
            total[-2:] += weight.sum(), (weight.astype(float) ** 2).sum()
        return total

    total = _total(table, count, 2 * buckets + 2)
    once, twice, (weight, squares) = total[:buckets], total[buckets:-2], total[-2:]
    if not weight:
        return 0.0, np.zeros(buckets), np.zeros(buckets)
    mean, free = once / weight, weight / WEIGHT_UNITS - squares / weight / WEIGHT_UNITS
    spread = np.maximum(twice - mean * once, 0) / WEIGHT_UNITS / free if free > 0 else np.zeros(buckets)
    return weight, mean, np.sqrt(spread)


def _direction(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill by the curvature seen in the last ``steps`` (limited-memory BFGS)."""
    way, shares = -slope, []
    for move, change in reversed(steps):
        shares.append(move @ way / (move @ change))
        way = way - shares[-1] * change
    if steps:
        move, change = steps[-1]
        way = way * (move @ change) / (change @ change)
    for (move, change), share in zip(steps, reversed(shares), strict=True):
        way = way + (share - change @ way / (move @ change)) * move
    return way


def _search(size: int, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], list[np.ndarray]]:
    """Minimize a function whose value and slope are sent for each point asked for; returns the point after each step.

    The steps are those of Spark's ``LinearSVC``: one stays in the orthant of its start, is first tried at half its length
    (the very first at a twentieth of a unit) and must meet the strong Wolfe conditions.
    """
    at = np.zeros(size)
    value, slope = yield at
    path, steps = [at], []
    while len(path) <= max_iter and np.linalg.norm(slope) > max(tol * value, 1e-8):
        way = _direction(slope, steps)
        way = np.where(way * slope < 0, way, 0.0)
        side, fall = np.sign(np.where(at != 0, at, -slope)), way @ slope
        length, shrink = (0.5, 0.5) if len(path) > 1 else (0.05 / np.linalg.norm(slope), 0.1)
        for _ in range(LINE_STEPS):
            to = at + length * way
            to = np.where(np.sign(to) == side, to, 0.0)
            new_value, new_slope = yield to
            if new_value > value + 1e-4 * length * fall or (new_slope @ way > -0.9 * fall):
                length *= shrink
            elif new_slope @ way < 0.9 * fall:
                length *= 2.1
            else:
                break
        step = (to - at, new_slope - slope)
        steps = [*steps, step][-MEMORY:] if step[0] @ step[1] > 0 else []
        at, value, slope = to, new_value, new_slope
        path.append(at)
    return path


def _slopes(table: DataFrame, weights: np.ndarray, intercepts: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """For each model the summed slopes by bucket, that of the intercept, and the weight of the rows with a loss."""
    buckets, models = weights.shape

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((buckets + 2, models))
        for sign, weight, fold, words, bucket, rows in _blocks(batch):
            lost = sign[:, None] * (_run_sums(weights, bucket, words) + intercepts) < 1
            lost = lost * weight[:, None] * (fold[:, None] != left_out)
            pull = (-sign[:, None] * lost).astype(float)
            total[:buckets] += _run_sums(pull, rows, np.bincount(bucket, minlength=buckets))
            total[buckets:] += pull.sum(0), lost.sum(0)
        return total.ravel()

    return _total(table, count, (buckets + 2) * models).reshape(buckets + 2, models)


def fit(table: DataFrame, width: int, settings: Sequence, left_out: Sequence[int | None]) -> list[LinearSVCModel]:
    """A model for each setting, fitted on the rows of ``word_table`` outside its fold ``left_out``.

    Settings that differ in their number of steps alone share one search.
    """
    key = lambda s, fold: (s.num_features, s.fit_intercept, s.reg_param, s.tol, fold)
    steps: dict[tuple, int] = {}
    for s, fold in zip(settings, left_out, strict=True):
        steps[key(s, fold)] = max(s.max_iter, steps.get(key(s, fold), 0))
    moments = {(k[0], k[4]): None for k in steps}
    moments = {k: _moments(table, *k) for k in moments}
    scales = {k: np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0) for k, (_, _, deviation) in moments.items()}

    def plain(k: tuple, point: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights and intercept for raw counts; the search sees counts scaled, and centred where there is an intercept."""
        weights = point[:k[0]] * scales[k[0], k[4]]
        return weights, point[-1] - weights @ moments[k[0], k[4]][1] if k[1] else 0.0

    searches = {k: _search(k[0] + k[1], n, k[3]) for k, n in steps.items()}
    asked, paths = {k: next(search) for k, search in searches.items()}, {}
    while asked:
        models = {k: plain(k, point) for k, point in asked.items()}
        found = _slopes(table, np.stack([np.tile(w, width // len(w)) for w, _ in models.values()], 1), np.array([b for _, b in models.values()]),
                        np.array([-1 if k[4] is None else k[4] for k in models]))
        for (k, (weights, intercept)), sums in zip(models.items(), found.T, strict=True):
            total, mean, _ = moments[k[0], k[4]]
            slope, shift, lost = sums[:width].reshape(-1, k[0]).sum(0) / (total or 1), sums[-2] / (total or 1), sums[-1] / (total or 1)
            point = asked.pop(k)
            value = lost + slope @ weights + shift * intercept + k[2] / 2 * (point[:k[0]] @ point[:k[0]])
            slope = (slope - (shift * mean if k[1] else 0)) * scales[k[0], k[4]] + k[2] * point[:k[0]]
            try:
                asked[k] = searches[k].send((value, np.append(slope, shift) if k[1] else slope))
            except StopIteration as end:
                paths[k] = end.value
    return [_model(s, *plain(key(s, fold), paths[key(s, fold)][:s.max_iter + 1][-1])) for s, fold in zip(settings, left_out, strict=True)]


def _model(setting, weights: np.ndarray, intercept: float) -> LinearSVCModel:
    """Spark's model of these weights, with the setting's parameters."""
    estimator = LinearSVC(featuresCol="features", labelCol="label", weightCol="class_weight", fitIntercept=setting.fit_intercept,
                          regParam=setting.reg_param, maxIter=setting.max_iter, threshold=setting.threshold, tol=setting.tol, standardization=True)
    made = LinearSVCModel._new_java_obj("org.apache.spark.ml.classification.LinearSVCModel", estimator.uid, Vectors.dense(weights), float(intercept))
    return estimator._copyValues(LinearSVCModel(made))


def roc_areas(table: DataFrame, width: int, models: Sequence[LinearSVCModel], fold: int) -> list[float]:
    """The area under each model's ROC curve over the rows of ``fold``, from ``AREA_BINS`` bins of its margins."""
    weights = np.stack([np.tile(m.coefficients.toArray(), width // m.numFeatures) for m in models], 1)
    intercepts = np.array([m.intercept for m in models])
    shape = (len(models), 2, AREA_BINS)

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(math.prod(shape))
        for sign, _, folds, words, bucket, _ in _blocks(batch):
            margins = (_run_sums(weights, bucket, words) + intercepts)[folds == fold]
            bins = ((margins / (1 + np.abs(margins)) + 1) / 2 * AREA_BINS).astype(int).clip(0, AREA_BINS - 1)
            cells = (2 * np.arange(len(intercepts)) + (sign[folds == fold] > 0)[:, None]) * AREA_BINS + bins
            total += np.bincount(cells.ravel(), minlength=len(total))
        return total

    areas = []
    for counts in _total(table, count, math.prod(shape)).reshape(shape):
        false, true = ([0, *np.cumsum(c[::-1]) / max(1, c.sum()), 1] for c in counts)
        areas.append(float(np.trapezoid(true, false)))
    return areas
