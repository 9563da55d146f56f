"""Recommendation labels, their numeric encoding and class weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECOMMENDED = "Recommended"
NOT_RECOMMENDED = "Not Recommended"
KNOWN_LABELS = (RECOMMENDED, NOT_RECOMMENDED)

# Training weights: the majority class (recommended) weighs less.
RECOMMENDED_WEIGHT = 0.15
OTHER_WEIGHT = 0.85


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def encode_label(col: Column | str) -> Column:
    """0.0 for exactly ``Recommended``; 1.0 for anything else, NULL included."""
    return F.when(_as_col(col) == RECOMMENDED, F.lit(0.0)).otherwise(F.lit(1.0))


def class_weight(col: Column | str, recommended: float = RECOMMENDED_WEIGHT,
                 other: float = OTHER_WEIGHT) -> Column:
    """Training weight of the class: ``recommended`` for ``Recommended``, else ``other``."""
    return F.when(_as_col(col) == RECOMMENDED, F.lit(recommended)).otherwise(F.lit(other))


def decode_prediction(col: Column | str) -> Column:
    """``Recommended`` for a 0.0 prediction, ``Not Recommended`` otherwise."""
    return F.when(_as_col(col) == 0.0, F.lit(RECOMMENDED)).otherwise(F.lit(NOT_RECOMMENDED))


def is_known_label(col: Column | str) -> Column:
    return _as_col(col).isin(*KNOWN_LABELS)
