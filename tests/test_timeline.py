"""Worst weeks and release reception on small tables. All games and reviews are made up."""

from __future__ import annotations

import datetime as dt

from gamelens.operators.timeline import release_reception, worst_weeks
from gamelens.sources.tables import REVIEWS_SCHEMA

YES, NO = "Recommended", "Not Recommended"


def table(spark, rows):
    return spark.createDataFrame([(i, game, "text", label, date, None, None, None, dt.datetime(2024, 1, 1 + version))
                                  for i, game, label, date, version in rows], REVIEWS_SCHEMA)


def test_worst_week_crosses_years_and_prefers_the_earliest(spark):
    rows = [(1, "Kite", NO, "2022-12-30", 0), (2, "Kite", NO, "2023-01-05", 0), (3, "Kite", YES, "2023-01-03", 0), (4, "Kite", NO, "2023-01-06", 0),
            (5, "Kite", NO, "unknown", 0), (6, "Kite", NO, "2023-01-01", 0), (6, "Kite", YES, "2023-01-01", 1), (2, "Kite", NO, "2023-01-05", 0),
            (7, "Moth", YES, "2023-01-01", 0)]
    found = worst_weeks(table(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("Kite", dt.date(2022, 12, 30), 2, 4, 3)]


def test_reviews_belong_to_the_latest_release(spark):
    games = spark.createDataFrame([("Kite", "Mar 1, 2020"), ("Kite", "Mar 1, 2020"), ("Kite", "1 Mar, 2022"), ("Moth", "May 5, 2021"), ("Fern", "Coming soon")],
                                  "name string, release_date string")
    rows = [(1, "Kite", NO, "2020-02-28", 0), (2, "Kite", NO, "2020-03-01", 0), (3, "Kite", YES, "2020-03-30", 0), (4, "Kite", YES, "2020-03-31", 0),
            (5, "Kite", YES, "2022-03-05", 0), (6, "Kite", "", "2022-05-05", 0), (7, "Fern", YES, "2022-05-05", 0)]
    found = release_reception(games, table(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("Kite", dt.date(2020, 3, 1), 2, 0.5, 1, 1.0), ("Kite", dt.date(2022, 3, 1), 1, 1.0, 1, None), ("Moth", dt.date(2021, 5, 5), 0, None, 0, None)]
