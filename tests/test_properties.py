"""Generated texts: the Spark cleaning equals a direct Python regex version."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gamelens.functions.text import CONTRACTIONS, clean_review, expand_contractions

WORD = "[A-Za-z0-9_]"


def python_expand(text: str) -> str:
    for word, full in CONTRACTIONS:
        text = re.sub(f"(?<!{WORD}){re.escape(word)}(?!{WORD})", full, text)
    return text


def python_clean(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_ \t\n\x0b\f\r]", "", python_expand(text))


PIECES = [w for w, _ in CONTRACTIONS] + ["Don't", "don’t", "isn't", "x", "_", "é", "日本", "\U0001F600",
                                         " ", "\n", "\r\n", "\t", "'", ".", "1", "a", "I", "m", "t"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=200, max_size=200))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(expand_contractions("v").alias("e"), clean_review("v").alias("c")).collect()
    assert [r.e for r in rows] == [python_expand(v) for v in values]
    assert [r.c for r in rows] == [python_clean(v) for v in values]
    again = spark.createDataFrame([(r.c,) for r in rows], "v string").select(clean_review("v")).collect()
    assert [r[0] for r in again] == [r.c for r in rows]
