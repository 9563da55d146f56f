"""CSV and Parquet round trips."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gamelens.plans.text import prepare_reviews_job
from gamelens.sources.csv import read_csv, write_csv
from gamelens.sources.parquet import read_stored_reviews, write_table
from gamelens.sources.tables import RANKINGS_SCHEMA, REVIEWS_SCHEMA, read_table


def test_multiline_csv_keeps_records_whole(spark, tmp_dir):
    # Made-up review text with a comma, doubled quotes, CRLF and edge spaces.
    text = ' Great, "really" great\r\nsecond line  '
    df = spark.createDataFrame([(1, text, "Recommended"), (2, None, "")],
                               "id long, review string, recommendation string")
    write_csv(df.coalesce(1), f"{tmp_dir}/csv")
    for keep_empty, empty in ((False, None), (True, "")):
        back = read_csv(spark, f"{tmp_dir}/csv", multiline=True, keep_empty=keep_empty).orderBy("id").collect()
        assert [tuple(r) for r in back] == [("1", text, "Recommended"), ("2", None, empty)]


def test_exports_with_every_text_quoted(spark, tmp_dir):
    # Made-up records: a doubled quote, a line break, an empty text and a missing one.
    with open(f"{tmp_dir}/all.csv", "w", newline="") as file:
        file.write('id,review\n"1","a ""b""\r\nc, "\n"2",""\n"3",\n')
    read = lambda **kw: [tuple(r) for r in read_csv(spark, f"{tmp_dir}/all.csv", **kw).orderBy("id").collect()]
    assert read() == [("1", 'a "b"\r\nc, '), ("2", None), ("3", None)]
    assert read(keep_empty=True) == [("1", 'a "b"\r\nc, '), ("2", ""), ("3", None)]


def test_cleaning_an_export_keeps_empty_reviews(spark, tmp_dir):
    rows = [(1, "", "Recommended"), (2, None, "Recommended"), (3, "Fun!", "")]  # made-up reviews
    raw = spark.createDataFrame(rows, "review_id long, review string, recommendation string")
    write_csv(raw.select("*", *[F.lit(None).cast("string").alias(c) for c in REVIEWS_SCHEMA.fieldNames() if c not in raw.columns]), f"{tmp_dir}/csv")
    found = prepare_reviews_job(spark, f"{tmp_dir}/csv", f"{tmp_dir}/cleaned").collect()
    assert sorted(tuple(r) for r in found) == [("", "Recommended"), ("Fun", "")]


def test_review_table_round_trip_with_column_order_changed(spark, sf0001, tmp_dir):
    reviews = read_table(spark, sf0001, "game_reviews")
    shuffled = reviews.select(*reversed(reviews.columns))
    write_csv(shuffled.repartition(4), f"{tmp_dir}/csv")
    back = read_csv(spark, f"{tmp_dir}/csv", multiline=True, schema=REVIEWS_SCHEMA, keep_empty=True)
    assert back.count() == reviews.count()
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0


def test_plain_csv_round_trip(spark, odd, tmp_dir):
    ranks = read_table(spark, odd, "game_rankings")
    write_csv(ranks.coalesce(1), f"{tmp_dir}/csv", multiline=False)
    back = read_csv(spark, f"{tmp_dir}/csv", multiline=False, schema=RANKINGS_SCHEMA)
    assert back.exceptAll(ranks).count() == 0 and ranks.exceptAll(back).count() == 0


def test_parquet_sink_modes(spark, tmp_dir):
    df = spark.createDataFrame([("a", "Recommended"), ("a", "Recommended")], "review string, recommendation string")
    path = f"{tmp_dir}/t"
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path)
    assert read_stored_reviews(spark, path).count() == 2
    write_table(df, path, mode="append")
    assert read_stored_reviews(spark, path).count() == 4
    write_table(df.limit(1), path, mode="ignore")
    assert read_stored_reviews(spark, path).count() == 4
    write_table(df.limit(1), path, mode="overwrite")
    assert read_stored_reviews(spark, path).count() == 1
    with pytest.raises(ValueError):
        write_table(df, path, mode="merge")
