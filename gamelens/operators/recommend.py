"""Game recommendations learnt from who reviewed which games.

Reviewers and games get factors from implicit matrix factorization.  Each
reviewer's best games are searched in an order that lets most pairs be left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.session import materialized, shared_dir

SUGGESTIONS = 10
RANK, ITERATIONS, REGULARIZATION, CONFIDENCE = 8, 10, 0.1, 1.0
#: Names whose numbers are dealt out by one task, on average.
NAMES_PER_BUCKET = 10_000
#: Reviewers whose lists are found by one task, and the sides of the score tables that it works on.
REVIEWERS_PER_TASK, REVIEWERS_AT_ONCE, GAMES_AT_ONCE = 10_000, 512, 1024


def numbered(names: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` with a small integer each, the same on any partitioning.

    Names are dealt to buckets by a hash and numbered inside each, so no task orders all of them.
    """
    distinct = materialized(names.select(column).distinct(), f"{column}-names")
    buckets = distinct.count() // NAMES_PER_BUCKET + 1
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return materialized(distinct.withColumn("_bucket", F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int"))
                        .select(column, (inside * buckets + F.col("_bucket")).cast("int").alias(number)), f"{column}-numbers")


def _best(model: ALSModel, pairs: DataFrame, suggestions: int) -> DataFrame:
    """``reviewer``, ``rank``, ``game`` and ``score``: the best games that each reviewer has not reviewed.

    Games are tried in order of falling factor length.  A score is at most the product of both lengths,
    so a reviewer's search ends where no later game can enter the list.  The factors of all games, some
    40 bytes each, go to every task.
    """
    items = model.itemFactors.toArrow().combine_chunks()
    games, factors = items["id"].to_numpy(), items["features"].combine_chunks().flatten().to_numpy().reshape(len(items), -1)
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    games, factors, lengths = games[order], factors[order], lengths[order]
    position = np.zeros(games.max() + 1, np.int64)
    position[games] = np.arange(len(games))

    def search(users: pa.RecordBatch) -> pa.RecordBatch:
        own = users["features"].flatten().to_numpy().reshape(len(users), -1)
        length = np.linalg.norm(own, axis=1) * 1.0001  # above any rounding of the scores
        user = np.repeat(np.arange(len(users)), users["reviewed"].value_lengths().to_numpy())
        reviewed = position[users["reviewed"].flatten().to_numpy()]
        user, reviewed = user[np.argsort(reviewed)], np.sort(reviewed)
        best = np.full((len(users), suggestions), -np.inf, np.float32)
        found = np.zeros(best.shape, np.int64)
        for start in range(0, len(games), GAMES_AT_ONCE):
            end = min(start + GAMES_AT_ONCE, len(games))
            searching = length * lengths[start] >= best.min(axis=1)
            if not searching.any():
                break
            known = slice(*np.searchsorted(reviewed, [start, end]))
            scores = np.full((len(users), end - start), -np.inf, np.float32)
            scores[searching] = own[searching] @ factors[start:end].T
            scores[user[known], reviewed[known] - start] = -np.inf
            better = scores.max(axis=1) > best.min(axis=1)
            both = np.concatenate([best[better], scores[better]], axis=1)
            places = np.concatenate([found[better], np.broadcast_to(np.arange(start, end), scores[better].shape)], axis=1)
            top = np.argpartition(-both, suggestions - 1, axis=1)[:, :suggestions]
            best[better], found[better] = np.take_along_axis(both, top, 1), np.take_along_axis(places, top, 1)
        order = np.lexsort((games[found], -best))
        best, found = np.take_along_axis(best, order, 1), np.take_along_axis(found, order, 1)
        row, rank = np.nonzero(best > -np.inf)
        return pa.RecordBatch.from_pydict({
            "reviewer": users["reviewer"].take(pa.array(row)), "rank": pa.array(rank + 1, pa.int32()),
            "game": pa.array(games[found[row, rank]], pa.int32()), "score": pa.array(best[row, rank], pa.float64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), REVIEWERS_AT_ONCE):
                yield search(batch.slice(at, REVIEWERS_AT_ONCE))

    known = pairs.groupBy("reviewer").agg(F.collect_list("game").alias("reviewed"))
    users = model.userFactors.withColumnRenamed("id", "reviewer").join(known, "reviewer")
    return (users.repartition(model.userFactors.count() // REVIEWERS_PER_TASK + 1).select("reviewer", "features", "reviewed")
            .mapInArrow(run, "reviewer int, rank int, game int, score double"))


def recommend_games(reviews: DataFrame, suggestions: int = SUGGESTIONS) -> DataFrame:
    """``username``, ``rank``, ``game_name`` and ``score``: the best games that a reviewer has not reviewed.

    ``reviews`` has ``username`` and ``game_name``; rows without either are left
    out, and repeated rows add nothing.  A reviewer gets fewer games only where fewer are left,
    and none after reviewing all of them.
    """
    spark = reviews.sparkSession
    shared_dir(spark)  # where the factorization cuts its lineage
    seen = materialized(reviews.where("username is not null and game_name is not null").select("username", "game_name").distinct(), "reviewed")
    reviewers, games = numbered(seen, "username", "reviewer"), numbered(seen, "game_name", "game")
    pairs = materialized(seen.join(reviewers, "username").join(games, "game_name").select("reviewer", "game"), "reviewed-numbers")
    if pairs.isEmpty():
        return spark.createDataFrame([], "username string, rank int, game_name string, score double")
    model = ALS(userCol="reviewer", itemCol="game", ratingCol="reviewed", implicitPrefs=True, rank=RANK, maxIter=ITERATIONS,
                regParam=REGULARIZATION, alpha=CONFIDENCE, seed=1).fit(pairs.withColumn("reviewed", F.lit(1.0)))
    return (_best(model, pairs, suggestions)
            .join(reviewers, "reviewer").join(games, "game").select("username", "rank", "game_name", "score"))
