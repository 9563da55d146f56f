"""Mislabelled reviews: planted wrong labels are found, and a label has no say in its own judgement."""

import random
from datetime import datetime

from gamelens.operators import mislabelled
from gamelens.operators.model import Setting

SCHEMA = "review_id long, review string, recommendation string, scraped_at timestamp"
YES, NO = "Recommended", "Not Recommended"
THEN, LATER = datetime(2023, 1, 1), datetime(2023, 5, 1)


def made_up_reviews(n=240):
    """Invented reviews of clear praise or complaint; every 40th has the wrong label."""
    rng, rows = random.Random(3), []
    for i in range(n):
        good = i % 2 == 0
        words = rng.choices(["great", "lovely", "fun"] if good else ["broken", "boring", "refund"], k=4) + rng.choices(["map", "music", "boss", "menu"], k=3)
        rng.shuffle(words)
        rows.append((i, " ".join(words), YES if good != (i % 40 == 0) else NO, THEN))
    return rows


def judged(spark, rows):
    found = mislabelled.judged_reviews(mislabelled.dealt_reviews(spark.createDataFrame(rows, SCHEMA).coalesce(1)).coalesce(1).cache(), Setting(max_iter=5))
    return {r.review_id: r for r in found.collect()}


def test_planted_labels_are_suspect_and_do_not_judge_themselves(spark):
    rows = made_up_reviews()
    found = judged(spark, rows)
    assert {i for i, r in found.items() if r.suspect} == set(range(0, 240, 40))
    assert {r.fold for r in found.values()} == set(range(5))
    turned = [(i, t, NO if i == 2 else y, at) for i, t, y, at in rows]
    assert judged(spark, turned)[2].margin == found[2].margin


def test_rows_that_count(spark):
    rows = [(1, "old text", YES, THEN), (1, "Don't buy!", NO, LATER), (1, "Don't buy!", NO, LATER), (2, "do not buy", NO, THEN),
            (3, None, YES, THEN), (4, "fine", "recommended", THEN), (5, "Do not, buy", None, THEN), (6, "do not buy?", YES, THEN)]
    dealt = {r.review_id: r for r in mislabelled.dealt_reviews(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(dealt) == [1, 2, 6]
    assert dealt[1].review == "Don't buy!" and dealt[2].fold == dealt[6].fold


def test_nothing_to_learn_from(spark):
    alone = judged(spark, [(1, "one text", YES, THEN)])
    assert alone[1].margin is None and not alone[1].suspect
    assert judged(spark, []) == {}
