"""Per-game highlights on small tables. All reviews are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from gamelens.operators.highlights import (complaint_words, most_helpful_reviews, percentiles_by_group,
                                           review_helpfulness)
from gamelens.sources.tables import REVIEWS_SCHEMA

DAY = dt.datetime(2023, 5, 1)


def table(spark, rows):
    """Reviews from (id, game, text, label, hours, helpful, days after the first fetch)."""
    return spark.createDataFrame([(i, g, t, label, None, "someone", h, n, DAY + dt.timedelta(days=d))
                                  for i, g, t, label, h, n, d in rows], REVIEWS_SCHEMA)


def test_latest_version_decides_who_is_most_helpful(spark):
    rows = [(1, "Kite", "first", "Recommended", 1.0, 50, 0), (1, "Kite", "edited", "Recommended", 2.0, 3, 9),
            (2, "Kite", "", "Not Recommended", None, 7, 0), (2, "Kite", "", "Not Recommended", None, 7, 0),
            (3, "Kite", "no votes", None, 0.0, None, 0), (4, "Kite", "tie", "Recommended", 5.0, 7, 0),
            (5, "Kite", "gone", "Recommended", 5.0, 99, 0), (5, "Kite", None, "Recommended", 5.0, 99, 1), (6, "Moth", "x", "", 1.0, 0, 0)]
    found = most_helpful_reviews(table(spark, rows), top=3).collect()
    assert sorted((r.game_name, r["rank"], r.review_id, r.review, r.helpful, r.hours_played) for r in found) == [
        ("Kite", 1, 2, "", 7, None), ("Kite", 2, 4, "tie", 7, 5.0), ("Kite", 3, 1, "edited", 3, 2.0), ("Moth", 1, 6, "x", 0, 1.0)]


def test_percentiles_interpolate(spark):
    rows = [(k, "Kite", "t", "", h, n, 0) for k, (h, n) in enumerate([(0.5, 0), (math.nan, 1), (None, 5)])]
    rows += [(0, "Kite", "t", "", 0.5, 0, 0), (8, "Moth", None, None, None, None, 0)]
    found = {r.game_name: tuple(r)[1:] for r in review_helpfulness(table(spark, rows)).collect()}
    assert found["Kite"] == pytest.approx((3, 1.0, 4.2, 0.5, 0.5))
    assert found["Moth"] == (1, None, None, None, None)
    assert review_helpfulness(table(spark, [])).collect() == []


def test_percentiles_of_many_values(spark):
    rng = random.Random(4)
    groups = {g: [rng.choice([0.0, -3.5, 1e9, rng.gauss(0, 50), float(rng.randint(0, 4))]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 1500))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, value double")
    shares = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    for r in percentiles_by_group(rows, ["g"], shares).collect():
        assert tuple(r)[1:] == pytest.approx([float(np.quantile(groups[r.g], s)) for s in shares.values()])


def test_complaint_words_are_those_of_one_game(spark):
    rows = [(1, "Kite", "Lag, lag and more lag! Controls?", "Not Recommended", 1.0, 0, 0), (2, "Kite", "The lag...", "Not Recommended", 1.0, 0, 0),
            (3, "Moth", "controls crash", "Not Recommended", 1.0, 0, 0), (4, "Moth", "lovely", "Recommended", 1.0, 0, 0),
            (5, "Moth", None, "Not Recommended", 1.0, 0, 0), (6, "Fern", "?!", "Not Recommended", 1.0, 0, 0)]
    found = complaint_words(table(spark, rows)).collect()
    score = lambda n, games: round(n * math.log(3 / games), 6)
    assert sorted((r.game_name, r["rank"], r.word, r.reviews, r.score) for r in found) == [
        ("Kite", 1, "lag", 2, score(2, 1)), ("Kite", 2, "controls", 1, score(1, 2)),
        ("Moth", 1, "crash", 1, score(1, 1)), ("Moth", 2, "controls", 1, score(1, 2))]
