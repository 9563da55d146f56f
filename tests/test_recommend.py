"""Recommended games: who gets them, which ones, and how many later reviews they foresee."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from gamelens.operators import recommend
from gamelens.operators.recommend import numbered, recommend_games
from gamelens.plans.reviews import RECOMMEND_UNTIL, recommend_games_job
from gamelens.sources.tables import read_table


def test_every_reviewer_gets_unreviewed_games(spark):
    # Made-up reviewers: one knows all games, one all but two.
    games = [f"game {k}" for k in range(14)]
    rows = [("all", g) for g in games] + [("most", g) for g in games[:12]] + [("one", "game 0")] * 3 + [("two", "game 1"), ("two", "game 2"), (None, "game 3")]
    found = defaultdict(list)
    for r in recommend_games(spark.createDataFrame(rows, "username string, game_name string")).orderBy("rank").collect():
        found[r.username].append((r["rank"], r.game_name, r.score))
    assert {u: len(x) for u, x in found.items()} == {"most": 2, "one": 10, "two": 10}
    for user, suggestions in found.items():
        assert [rank for rank, _, _ in suggestions] == list(range(1, len(suggestions) + 1))
        assert not {g for _, g, _ in suggestions} & {g for u, g in rows if u == user}
        scores = [s for _, _, s in suggestions]
        assert scores == sorted(scores, reverse=True)
    assert recommend_games(spark.createDataFrame([], "username string, game_name string")).collect() == []


def test_numbers_are_distinct_and_do_not_depend_on_partitions(spark):
    names = spark.createDataFrame([(f"name {k % 700}",) for k in range(2000)], "n string")
    first, second = ({r.n: r.i for r in numbered(names.repartition(k), "n", "i").collect()} for k in (2, 7))
    assert first == second and len(set(first.values())) == 700


def test_suggestions_foresee_later_reviews(spark, sf001):
    found = recommend_games_job(spark, sf001).cache()
    pairs = (read_table(spark, sf001, "game_reviews").where("username is not null").groupBy("username", "game_name")
             .agg(F.min("scraped_at").alias("first")).cache())
    known = pairs.where(F.col("first") < RECOMMEND_UNTIL)
    later = pairs.where(F.col("first") >= RECOMMEND_UNTIL).join(found.select("username").distinct(), "username")
    assert found.select("username").distinct().count() == known.select("username").distinct().count()
    assert found.join(known, ["username", "game_name"]).isEmpty()
    assert later.join(found, ["username", "game_name"]).count() >= 0.03 * later.count()


def test_search_finds_the_best_of_all_games(spark, monkeypatch):
    monkeypatch.setattr(recommend, "GAMES_AT_ONCE", 16)
    monkeypatch.setattr(recommend, "REVIEWERS_AT_ONCE", 7)
    # Made-up factors: games of very different weight, and one reviewer who has reviewed all but three.
    rng = np.random.default_rng(5)
    users, games = rng.normal(size=(30, 4)).astype(np.float32), (rng.normal(size=(200, 4)) * rng.exponential(size=(200, 1))).astype(np.float32)
    pairs = {(u, int(g)) for u in range(1, 30) for g in rng.integers(0, 200, 3 * u)} | {(0, g) for g in range(197)}
    table = lambda rows: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "id int, features array<float>")
    found = defaultdict(list)
    model = SimpleNamespace(userFactors=table(users), itemFactors=table(games))
    for r in recommend._best(model, spark.createDataFrame(sorted(pairs), "reviewer int, game int"), 10).orderBy("reviewer", "rank").collect():
        found[r.reviewer].append(r.game)
    scores = users @ games.T
    for u in range(30):
        assert found[u] == [g for g in np.argsort(-scores[u]).tolist() if (u, g) not in pairs][:10]
