"""Edge cases of the column functions."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from gamelens.functions.dates import date_range, matched_pattern, parse_review_date
from gamelens.functions.labels import class_weight, decode_prediction, encode_label
from gamelens.functions.sql import register_sql_functions
from gamelens.functions.text import clean_review, expand_contractions, strip_punctuation

T = "https://img.example.net/apps/{id}/header.jpg"
P = "https://img.example.net/none.png"


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


CLEANING = [
    ("I'm sure it's fun", "I am sure it is fun"),
    ("I can't stop", "I can not stop"),
    ("Don't buy", "Dont buy"),
    ("don’t buy", "dont buy"),
    ("not good", "not good"),
    ("good.Bad co_op 10/10", "goodBad co_op 1010"),
    ("café", "caf"),
    ("?!...", ""),
    ("xdon't and don'ts", "xdont and donts"),
    ("line\r\nbreak\tand\x0bvt", "line\r\nbreak\tand\x0bvt"),
    (None, None),
]


def test_cleaning_edge_cases(spark):
    got = one_col(spark, [v for v, _ in CLEANING], clean_review)
    assert got == [w for _, w in CLEANING]


def test_expansion_is_exact_case_and_whole_word(spark):
    values = ["don't", "Don't", "isn't", "xdon't", "don'ts", "we're here, you're there", "I'm", None]
    assert one_col(spark, values, expand_contractions) == [
        "do not", "Don't", "isn't", "xdon't", "don'ts", "we are here, you are there", "I am", None]


def test_cleaning_twice_equals_once(spark):
    values = [v for v, _ in CLEANING]
    once = one_col(spark, values, clean_review)
    assert one_col(spark, once, clean_review) == once


def test_stripping_never_lengthens(spark):
    values = ["emoji \U0001F600 text", "日本語", "a-b_c", ""]
    got = one_col(spark, values, strip_punctuation)
    assert got == ["emoji  text", "", "ab_c", ""]
    assert all(len(g) <= len(v) for g, v in zip(got, values))


def test_sql_function_matches_column_function(spark):
    register_sql_functions(spark)
    values = ["I'm sure it's fun", "Don't", "xdon't", None, "can't won't didn't"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    via_sql = [r[0] for r in df.selectExpr("expandContractions(v)").collect()]
    assert via_sql == one_col(spark, values, expand_contractions)


DATES = [
    ("5 September", dt.date(2024, 9, 5)),
    ("September 5", dt.date(2024, 9, 5)),
    ("5 September, 2023", dt.date(2023, 9, 5)),
    ("September 5, 2023", dt.date(2023, 9, 5)),
    ("september 5 2023", dt.date(2023, 9, 5)),
    ("2023 09 05", dt.date(2023, 9, 5)),
    ("5 09 2023", dt.date(2023, 9, 5)),
    ("2023-09-05", dt.date(2023, 9, 5)),
    ("February 29", dt.date(2024, 2, 29)),
    ("February 30, 2024", None),
    ("Sep 5, 2023", None),
    (" September 5, 2023", None),
    ("September 5, 2023 ", None),
    ("Posted: March 3", None),
    ("unknown", None),
    (None, None),
]


def test_date_formats(spark):
    assert one_col(spark, [v for v, _ in DATES], parse_review_date) == [w for _, w in DATES]


def test_matched_pattern_labels(spark):
    got = one_col(spark, ["5 September", "2023-09-05", "unknown", None], matched_pattern)
    assert got == ["d MMMM", "yyyy-MM-dd", "unparsed", "null"]


def test_date_range_bounds():
    assert date_range("2024-01-02", "2024-01-10") == (dt.date(2024, 1, 2), dt.date(2024, 1, 10))
    with pytest.raises(ValueError):
        date_range("2024-01-10", "2024-01-02")
    with pytest.raises(ValueError):
        date_range("2024-02-30", "2024-03-01")
    with pytest.raises(ValueError):
        date_range("2024-1-02", "2024-03-01")


def test_labels(spark):
    values = ["Recommended", "Not Recommended", "recommended", "Recommended ", "", None]
    assert one_col(spark, values, class_weight) == [0.15, 0.85, 0.85, 0.85, 0.85, 0.85]
    assert one_col(spark, values, encode_label) == [0.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    assert one_col(spark, [0.0, 1.0, None], decode_prediction, "double") == [
        "Recommended", "Not Recommended", "Not Recommended"]


def test_stripping_is_faster_than_with_listed_characters(spark):
    listed = "[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]+"
    every = spark.createDataFrame([("".join(map(chr, range(1, 0x3000))) + "\U0001f600",)], "t string")
    assert every.where(strip_punctuation("t") == F.regexp_replace("t", listed, "")).count() == 1
    # Made-up reviews.
    text = F.concat(F.lit("It runs well, and the story is worth its price! " * 3), F.col("id").cast("string"))
    rows = spark.range(20000).select(text.alias("t"))

    def seconds(column):
        start = time.perf_counter()
        rows.agg(F.sum(F.length(column))).collect()
        return time.perf_counter() - start

    ours, plain = (min(seconds(c) for _ in range(3)) for c in (strip_punctuation("t"), F.regexp_replace("t", listed, "")))
    assert ours < 0.8 * plain
