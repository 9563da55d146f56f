"""Games with similar descriptions, also for games that nobody has reviewed.

Two games are as similar as the words that they share are rare.  Games are put
in order by each of their rarest shared words and the words next to it in rarity, and are
compared with those near them in these orders, so the work grows with the catalog and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.session import materialized

SIMILAR = 10
TEXTS = ("short_description", "long_description", "genres")
#: Orders that a game takes part in, one for each of its rarest shared words, and games compared at once in each.
ORDERS, BLOCK = 16, 256
#: Cells of the matrix of a block's games and words; games with very long texts are compared in smaller blocks.
CELLS = 1 << 22
PAIRS = "name string, similar_name string, score double"


def word_weights(catalog: DataFrame) -> DataFrame:
    """Per distinct name: ``total``, the summed squared weights of its words, and ``ids`` and ``weights`` of
    those that other games have too, the rarest first.

    A word is a run of letters and digits in any text of any row of the name, without regard to case.  It weighs the
    logarithm of all games over the games with the word.  Games without words are missing.
    """
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", *TEXTS)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    held = materialized(catalog.select("name", F.explode(F.array_distinct(words)).alias("word")).distinct(), "game-words")
    games = catalog.select("name").distinct().count()
    weight = held.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.xxhash64("word").alias("id"), F.log(F.lit(float(games)) / F.col("n")).alias("weight"), (F.col("n") > 1).alias("shared"))
    known = F.sort_array(F.collect_list(F.when(F.col("shared") & (F.col("weight") > 0), F.struct("weight", "id"))), asc=False)
    return (held.join(weight, "word").groupBy("name").agg(F.sum(F.col("weight") * F.col("weight")).alias("total"), known.alias("known"))
            .select("name", "total", F.col("known.id").alias("ids"), F.col("known.weight").alias("weights")))


def _near_games(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most similar games of each game among those next to it in the order of one word."""
    for batch in batches:
        names, word, total = batch["name"], batch["word"].to_numpy(), batch["total"].to_numpy()
        first = batch["ids"].offsets.to_numpy()
        ids, weights = batch["ids"].values.to_numpy(), batch["weights"].values.to_numpy()
        a = 0
        while a < len(batch):
            b = min(int(np.searchsorted(word[a:], word[a], "right")) + a, a + BLOCK)
            while b - a > 2 and (b - a) * (first[b] - first[a]) > CELLS:
                b = a + (b - a) // 2
            shared, column = np.unique(ids[first[a]:first[b]], return_inverse=True)
            held = np.zeros((b - a, len(shared)))
            held[np.repeat(np.arange(b - a), np.diff(first[a:b + 1])), column] = weights[first[a]:first[b]]
            score = held @ held.T / np.sqrt(np.outer(total[a:b], total[a:b]))
            np.fill_diagonal(score, 0)
            best = np.argsort(-score, axis=1, kind="stable")[:, :SIMILAR]
            game = np.repeat(np.arange(b - a), best.shape[1])
            best, value = best.ravel(), score[game, best.ravel()]
            kept = value > 0
            yield pa.RecordBatch.from_arrays([names.take(pa.array(game[kept] + a)), names.take(pa.array(best[kept] + a)),
                                              pa.array(value[kept])], ["name", "similar_name", "score"])
            a = b


def similar_games(catalog: DataFrame) -> DataFrame:
    """``name``, ``rank``, ``similar_name`` and ``score``: up to ten games with the most similar descriptions.

    Rows with one name are one game.  Scores are exact and lie between 0 and 1; a more similar game can be missed
    where it is far away in every order.  Games that share no word with another are missing.
    """
    games = materialized(word_weights(catalog), "word-weights")
    following = [F.coalesce(F.get(F.filter("ids", lambda x: x != F.col("word")), F.lit(k)), F.lit(0)).alias(f"next{k}") for k in range(3)]
    order = ["word", "next0", "next1", "next2"]
    placed = (games.select("*", F.explode(F.slice("ids", 1, ORDERS)).alias("word")).select("*", *following)
              .repartitionByRange(*order).sortWithinPartitions(*order, "name"))
    pairs = placed.select("name", "total", "ids", "weights", "word").mapInArrow(_near_games, PAIRS)
    best = Window.partitionBy("name").orderBy(F.desc("score"), "similar_name")
    return (pairs.groupBy("name", "similar_name").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= SIMILAR).select("name", "rank", "similar_name", "score"))
