"""Popularity rankings against direct computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from gamelens.functions.dates import parse_review_date
from gamelens.operators import popularity
from gamelens.sources.tables import read_table


def dated_rows(spark, folder):
    reviews = read_table(spark, folder, "game_reviews", ["game_name", "date"])
    return [(r.game_name, r.d) for r in reviews.select("game_name", parse_review_date("date").alias("d")).collect()]


def test_popular_games_order_and_sum(spark, sf001):
    reviews = read_table(spark, sf001, "game_reviews")
    rows = popularity.popular_games(reviews, "2023-10-01", "2024-03-31").collect()
    keys = [(-r["count"], r.game_name) for r in rows]
    assert keys == sorted(keys)
    kept = [g for g, d in dated_rows(spark, sf001) if d and dt.date(2023, 10, 1) <= d <= dt.date(2024, 3, 31)]
    assert sum(r["count"] for r in rows) == len(kept)
    assert Counter(kept) == {r.game_name: r["count"] for r in rows}
    with pytest.raises(ValueError):
        popularity.popular_games(reviews, "2024-03-31", "2023-10-01")


def test_approx_popular_games_error_bound(spark, sf001):
    reviews = read_table(spark, sf001, "game_reviews").repartition(16)
    s, e = dt.date(2023, 10, 1), dt.date(2024, 3, 31)
    exact = Counter(g for g, d in dated_rows(spark, sf001) if d and s <= d <= e)
    n = sum(exact.values())
    for max_error in (0.001, 0.05):
        got = popularity.approx_popular_games(reviews, s, e, k=20, max_error=max_error).collect()
        kth = sorted(exact.values(), reverse=True)[19]
        assert len(got) <= 20
        for r in got:
            assert abs(exact[r.game_name] - r.approx_count) <= max_error * n
            assert exact[r.game_name] >= kth - 2 * max_error * n
        listed = {r.game_name for r in got}
        assert all(g in listed for g, c in exact.items() if c > kth + 2 * max_error * n)


def brute_top(rows, requests, top):
    out = {}
    for rid, s, e in requests:
        c = Counter(g for g, d in rows if d and s <= d <= e)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
        out[rid] = [(i + 1, g, n) for i, (g, n) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("depth", [1, 3, 50])
def test_popular_for_requests_exact_for_any_depth(spark, sf0001, depth):
    reqs = [(1, dt.date(2023, 10, 1), dt.date(2024, 3, 31)), (2, dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
            (3, dt.date(2014, 1, 1), dt.date(2024, 12, 31)), (4, dt.date(1990, 1, 1), dt.date(1990, 2, 1)),
            (5, dt.date(2019, 2, 28), dt.date(2021, 3, 1))]
    req_df = spark.createDataFrame(reqs, "request_id long, start date, end date")
    reviews = read_table(spark, sf0001, "game_reviews")
    got = {}
    for r in popularity.popular_for_requests(req_df, reviews, top=5, depth=depth).collect():
        got.setdefault(r.request_id, []).append((r.position, r.game_name, r["count"]))
    want = brute_top(dated_rows(spark, sf0001), reqs, 5)
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in want.items() if v}


def test_day_blocks_are_added_up_where_the_days_are(spark):
    daily = spark.createDataFrame([("a", 0, 2), ("a", 1, 3), ("b", 1, 1)], "game_name string, day int, n long")
    counts = popularity._block_counts(daily, levels=1, parts=3)
    assert {tuple(r) for r in counts.collect()} == {("a", 0, 0, 2), ("a", 0, 1, 3), ("b", 0, 1, 1), ("a", 1, 0, 5), ("b", 1, 0, 1)}
    assert counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_only_titles_with_a_chance_are_candidates(spark):
    blocks = spark.createDataFrame([(1, 0, 0), (1, 1, 1)], "request_id long, level int, block long")
    lists = spark.createDataFrame(
        [(0, 0, "a", 9, 2), (0, 0, "b", 6, 2), (0, 0, "c", 2, 2), (1, 1, "a", 9, 3), (1, 1, "d", 4, 3), (1, 1, "e", 3, 3)],
        "level int, block long, game_name string, n long, bound long")
    unlisted = spark.createDataFrame([(1, 5)], "request_id long, tau long")
    # The second listed count is 6: b has 6 to 9 reviews and d 4 to 6, but c and e have 5 at most.
    found = popularity._candidates(blocks, lists, unlisted, top=2)
    assert sorted(r.game_name for r in found.collect()) == ["a", "b", "d"]


def test_popular_for_requests_with_odd_rows(spark):
    day = dt.date(2024, 1, 5)
    reqs = spark.createDataFrame([(1, day, day), (2, day, dt.date(2024, 1, 9)), (2, day, day), (3, dt.date(2030, 1, 1), dt.date(2030, 1, 2))],
                                 "request_id long, start date, end date")
    rows = [(None, "2024-01-05")] * 4 + [("a", "2024-01-05")] * 2 + [("", "2024-01-05"), ("b", "2024-01-08"), ("a", None), ("a", "soon")]
    reviews = spark.createDataFrame(rows, "game_name string, date string")
    # Rows without a title are not ranked; a repeated request adds up its ranges.
    assert sorted(map(tuple, popularity.popular_for_requests(reqs, reviews).collect())) == [
        (1, 1, "a", 2), (1, 2, "", 1), (2, 1, "a", 4), (2, 2, "", 2), (2, 3, "b", 1)]
    assert popularity.popular_for_requests(reqs, reviews.limit(0)).count() == 0
