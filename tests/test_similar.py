"""Similar games: exact scores and nearly the best games, compared with all pairs."""

import math
import random
import re

from gamelens.operators.similar import similar_games

SCHEMA = "name string, short_description string, long_description string, genres string"


def all_pairs(rows):
    """Score of every two games, from the definition."""
    words = {}
    for name, *texts in rows:
        words.setdefault(name, set()).update(re.findall(r"[^\W_]+", " ".join(t or "" for t in texts).lower()))
    weight = {w: math.log(len(words) / sum(w in held for held in words.values())) for held in words.values() for w in held}
    total = {name: sum(weight[w] ** 2 for w in held) for name, held in words.items()}
    return {(a, b): sum(weight[w] ** 2 for w in words[a] & words[b]) / math.sqrt(total[a] * total[b]) if total[a] * total[b] else 0
            for a in words for b in words if a != b}


def test_scores_are_exact_and_few_better_games_are_missed(spark):
    rng = random.Random(8)
    themes = [[f"theme{t}word{k}" for k in range(30)] for t in range(12)]
    rows = [(f"game {i}", " ".join(rng.sample(themes[i % 12], 8)), " ".join(rng.sample(themes[rng.randrange(12)], 4)) + " this game", "Action")
            for i in range(700)]
    true, found = all_pairs(rows), similar_games(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(abs(true[r.name, r.similar_name] - r.score) < 1e-9 for r in found)
    assert len({(r.name, r.similar_name) for r in found}) == len({(r.name, r["rank"]) for r in found}) == len(found)
    best = {}
    for (name, _), score in true.items():
        best.setdefault(name, []).append(score)
    assert sum(r.score for r in found) >= 0.95 * sum(sum(sorted(scores)[-10:]) for scores in best.values())


def test_odd_rows(spark):
    rows = [("A", "Space pirates!", None, "Action"), ("A", None, "ÉPÉE duel", "Action"), ("B", "space épée", None, "Action"), ("B", "space épée", None, "Action"),
            ("C", None, None, None), ("D", "", "", ""), ("E", "alone", None, "Action"), ("F", "pirates", None, None)]
    found = {(r.name, r["rank"]): (r.similar_name, r.score) for r in similar_games(spark.createDataFrame(rows, SCHEMA)).collect()}
    true = all_pairs(rows)
    assert {name for name, _ in found} == {a for (a, _), score in true.items() if score > 0}
    assert all(abs(true[name, other] - score) < 1e-9 for (name, _), (other, score) in found.items())
    assert found["A", 1][0] == "B" and found["F", 1][0] == "A"
    assert similar_games(spark.createDataFrame([], SCHEMA)).collect() == []
