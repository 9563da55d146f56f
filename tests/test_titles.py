"""Typed catalog columns, matched titles and rebuilt charts on small tables. All games are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from gamelens.operators.titles import genre_list, grouped_number, match_titles, release_date, typed_catalog
from gamelens.plans.catalog import build_review_charts_job, top_ranked
from gamelens.sources.tables import CATALOG_SCHEMA

COUNTS = {"1,234": 1234, "(1,234)": 1234, "12": 12, "(7)": 7, "1234": 1234, "1,23": None, "12,345,678": 12345678, "(5": None, "5)": None,
          "1,234 ": None, "": None, "9" * 30: None, "1 user reviews": None, "5\n": None, "((5))": None, "0": 0}
DATES = {"Mar 5, 2021": (2021, 3, 5), "5 Mar, 2021": (2021, 3, 5), "March 5, 2021": (2021, 3, 5), "mar 05, 2021": (2021, 3, 5), "May 1, 2020": (2020, 5, 1),
         "Feb 30, 2021": None, "5 March, 2021": None, "Coming soon": None, "Q3 2025": None, " Mar 5, 2021": None, "Mar 5, 21": None, "": None, "Foo 5, 2021": None}


def read(spark, function, texts):
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    return {r.t: r.v for r in rows.select("t", function("t").alias("v")).collect()}


def test_display_text_becomes_typed(spark):
    assert read(spark, grouped_number, COUNTS) == {**COUNTS, None: None}
    assert read(spark, release_date, DATES) == {**{t: d and dt.date(*d) for t, d in DATES.items()}, None: None}
    assert read(spark, genre_list, ["Action, Indie", " ,A,, B ,", ""]) == {"Action, Indie": ["Action", "Indie"], " ,A,, B ,": ["A", "B"], "": [], None: None}


def test_repeated_catalog_rows_count_once(spark):
    row = lambda name, link: (name, None, None, "Action", None, None, None, None, "(1,000)", None, link)
    rows = [row("Kite", "https://x.test/app/12/kite/")] * 2 + [row("Kite", "https://x.test/app/12")]
    found = typed_catalog(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()
    assert sorted((r.name, r.app_id or 0, r.number_of_reviews_from_purchased_people) for r in found) == [("Kite", 0, 1000), ("Kite", 12, 1000)]


def test_titles_match_by_letters_and_digits(spark):
    names = lambda column, values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    reviews = names("game_name", ["Kite™", "Kite™", "kite ", "Kite", "Twin!", "???", "Élan", "elan", None])
    found = match_titles(reviews, names("game_name", ["Kite™", "'Moth'"]), names("name", ["Kite", "Kite", "TWIN", "Twin", "!!", "Moth", "élan"]))
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("Kite™", "Kite", 1, 2, 1), ("kite ", "Kite", 1, 1, 0), ("Twin!", None, 2, 1, 0), ("???", None, 0, 1, 0),
        ("Élan", "élan", 1, 1, 0), ("elan", None, 0, 1, 0), ("'Moth'", "Moth", 1, 0, 1)])


def test_rebuilt_charts_answer_chart_lookups(spark, tmp_dir):
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    write("game_reviews", [("b",), ("b",), ("a",), ("c",), ("c",), ("lost",)], "game_name string")
    write("game_catalog", [("a", "Action, Indie"), ("b", "Action"), ("b", "Action"), ("b", "Puzzle"), ("c", " Action "), ("d", "Action"), ("lost", None)], "name string, genres string")
    write("game_rankings", [("a", "Action", "Sales", 1), ("b", "Puzzle", "Sales", 1), ("b", "Card", "Sales", 1)], "game_name string, genre string, rank_type string, rank int")
    charts = build_review_charts_job(spark, tmp_dir, f"{tmp_dir}/new")
    assert sorted(tuple(r) for r in charts.collect()) == [
        ("a", "Action", "Review", 3), ("b", "Action", "Review", 1), ("b", "Puzzle", "Review", 1), ("c", "Action", "Review", 2)]
    assert [r.game_name for r in top_ranked(spark, f"{tmp_dir}/new", "Action", "Review").collect()] == ["b", "c", "a"]
    with pytest.raises(Exception, match="already exists"):
        build_review_charts_job(spark, tmp_dir, f"{tmp_dir}/new")
