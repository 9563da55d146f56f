"""Date-partitioned ingest and the latest-version merge."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from gamelens.plans import ingest
from gamelens.sources.tables import read_table


def test_ingest_splits_every_row_once(spark, odd, tmp_dir):
    reviews = read_table(spark, odd, "game_reviews")
    target, quarantine = f"{tmp_dir}/dated", f"{tmp_dir}/quarantine"
    ingest.ingest_review_frame(reviews, target, quarantine)
    dated = ingest.read_dated_reviews(spark, target)
    bad = spark.read.parquet(quarantine)
    assert dated.count() + bad.count() == reviews.count()
    assert dated.where(F.col("review_date").isNull()).count() == 0
    assert dated.drop("review_date").exceptAll(reviews).count() == 0
    assert sorted(bad.columns) == sorted(reviews.columns)
    ingest.ingest_review_frame(reviews, f"{tmp_dir}/dated2", f"{tmp_dir}/quarantine2")
    again = ingest.read_dated_reviews(spark, f"{tmp_dir}/dated2")
    assert again.exceptAll(dated).count() == 0 and dated.exceptAll(again).count() == 0


def test_ingest_deals_rows_by_day_and_splits_a_busy_day(spark, tmp_dir, monkeypatch):
    plans, write = [], ingest.write_table

    def noted(df, path, *args, **kwargs):
        with contextlib.redirect_stdout(io.StringIO()) as out:
            df.explain()
        plans.append(out.getvalue())
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(ingest, "write_table", noted)
    busy = F.when(F.col("id") % 10 == 0, F.lit("soon")).when(F.col("id") % 10 < 8, F.lit("2024-01-05")).otherwise(F.lit("2024-01-06"))
    rows = spark.range(0, 8000, 1, 8).select(F.col("id").alias("review_id"), F.sha2(F.col("id").cast("string"), 512).alias("review"), busy.alias("date"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        ingest.ingest_review_frame(rows, f"{tmp_dir}/dated", f"{tmp_dir}/quarantine")
    finally:
        spark.conf.set(size, before)
    # Dealing by ranges would read all rows once more to find the ranges.
    assert "hashpartitioning(review_date" in plans[0] and "rangepartitioning" not in plans[0]
    dated = (spark.read.parquet(f"{tmp_dir}/dated").select(F.col("review_date").cast("string"), F.input_file_name().alias("file"))
             .groupBy("review_date").agg(F.count("*").alias("n"), F.countDistinct("file").alias("files")))
    found = {r[0]: (r.n, r.files) for r in dated.collect()}
    assert found["2024-01-05"][0] == 5600 and found["2024-01-05"][1] > 1 and found["2024-01-06"][0] == 1600
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == 800


def _merge_in(spark, table, reviews, cuts):
    ts = F.col("scraped_at").cast("double")
    bounds = reviews.agg(F.min(ts), F.max(ts)).first()
    step = (bounds[1] - bounds[0]) / cuts
    for i in range(cuts):
        lo = bounds[0] + i * step
        part = reviews.where(ts >= lo) if i else reviews
        if i < cuts - 1:
            part = part.where(ts < lo + step)
        ingest.merge_batch(spark, table, part, f"cut-{i}")
    return ingest.read_latest(spark, table)


def test_latest_versions_do_not_depend_on_batching(spark, odd, tmp_dir):
    reviews = read_table(spark, odd, "game_reviews")
    one = _merge_in(spark, f"{tmp_dir}/one", reviews, 1)
    five = _merge_in(spark, f"{tmp_dir}/five", reviews, 5)
    assert one.count() == reviews.select("review_id").distinct().count()
    assert one.exceptAll(five).count() == 0 and five.exceptAll(one).count() == 0
    newest = reviews.groupBy("review_id").agg(F.max("scraped_at").alias("scraped_at"))
    assert one.select("review_id", "scraped_at").exceptAll(newest).count() == 0


def test_rerun_and_restart_leave_the_same_table(spark, odd, tmp_dir):
    reviews = read_table(spark, odd, "game_reviews")
    table = f"{tmp_dir}/t"
    first = reviews.where(F.year("scraped_at") <= 2021)
    rest = reviews.where(F.year("scraped_at") > 2021)
    ingest.merge_batch(spark, table, first, "a")
    before = ingest.read_latest(spark, table).collect()
    ingest.merge_batch(spark, table, first, "a")
    assert ingest.commits(spark, table).count() == 1
    assert sorted(map(tuple, ingest.read_latest(spark, table).collect())) == sorted(map(tuple, before))
    # Rows written without their commit, as after a stop, don't count and are written again.
    rest.withColumn("id_range", F.lit(0)).write.partitionBy("id_range").parquet(f"{table}/rows/000002")
    assert ingest.read_latest(spark, table).count() == len(before)
    ingest.merge_batch(spark, table, rest, "b")
    final = ingest.read_latest(spark, table)
    assert final.count() == reviews.select("review_id").distinct().count()


def test_a_merge_rewrites_only_the_ranges_it_touches(spark, odd, tmp_dir):
    reviews = read_table(spark, odd, "game_reviews").dropDuplicates(["review_id"])
    ids = sorted(r.review_id for r in reviews.select("review_id").collect())
    table, recent = f"{tmp_dir}/t", reviews.where(F.col("review_id") > ids[-3])
    ingest.merge_batch(spark, table, reviews, "all", rows_per_range=50)
    newer = recent.withColumn("scraped_at", F.col("scraped_at") + F.expr("interval 9 years"))
    ingest.merge_batch(spark, table, newer, "recent")
    ranges = lambda seq: spark.read.parquet(f"{table}/rows/{seq:06d}").select("id_range").distinct().count()
    assert ranges(1) > 10 and ranges(2) <= 2
    found = ingest.read_latest(spark, table)
    assert found.count() == len(ids) and found.exceptAll(reviews).count() == newer.count() == 2
    ingest.merge_batch(spark, table, reviews.limit(0), "nothing")
    assert ingest.read_latest(spark, table).count() == len(ids)


def test_a_merge_shuffles_its_rows_once(spark, odd, tmp_dir, monkeypatch):
    reviews, plans, write = read_table(spark, odd, "game_reviews"), [], ingest.write_table

    def noted(df, path, *args, **kwargs):
        if "/rows/" in path:
            with contextlib.redirect_stdout(io.StringIO()) as out:
                df.explain()
            plans.append(out.getvalue())
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(ingest, "write_table", noted)
    for batch in ("a", "b"):
        ingest.merge_batch(spark, f"{tmp_dir}/t", reviews, batch)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
