"""Streaming jobs survive a stop and a restart without losing or repeating rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from gamelens.operators.reviews import review_counts
from gamelens.sources.tables import read_table
from gamelens.streaming import reviews as streams


def _arrive(df, source, parts):
    ts = F.col("scraped_at").cast("double")
    b = df.agg(F.min(ts), F.max(ts)).first()
    step = (b[1] - b[0]) / parts
    for i in range(parts):
        part = df.where(ts >= b[0] + i * step) if i else df
        if i < parts - 1:
            part = part.where(ts < b[0] + (i + 1) * step)
        part.coalesce(1).write.mode("append").parquet(source)


def test_counts_and_cleaning_across_restart(spark, sf0001, tmp_dir):
    reviews = read_table(spark, sf0001, "game_reviews")
    early = reviews.where(F.year("scraped_at") <= 2021)
    late = reviews.where(F.year("scraped_at") > 2021)
    src = f"{tmp_dir}/src"
    _arrive(early, src, 3)
    counts, cleaned = f"{tmp_dir}/counts", f"{tmp_dir}/clean"
    streams.review_counts_stream(spark, src, counts, f"{tmp_dir}/cp1").awaitTermination()
    streams.prepare_reviews_stream(spark, src, cleaned, f"{tmp_dir}/cp2").awaitTermination()
    _arrive(late, src, 2)
    streams.review_counts_stream(spark, src, counts, f"{tmp_dir}/cp1").awaitTermination()
    streams.prepare_reviews_stream(spark, src, cleaned, f"{tmp_dir}/cp2").awaitTermination()
    streams.prepare_reviews_stream(spark, src, cleaned, f"{tmp_dir}/cp2").awaitTermination()
    got = {r.game_name: r["count"] for r in streams.read_running_counts(spark, counts).collect()}
    assert got == {r.game_name: r["count"] for r in review_counts(reviews).collect()}
    out = spark.read.parquet(cleaned)
    assert out.count() == reviews.where(F.col("review").isNotNull()).count()
    assert Counter(r.review_id for r in out.collect()) == Counter(
        r.review_id for r in reviews.where(F.col("review").isNotNull()).collect())


def test_late_rows_and_on_time_counts_add_up(spark, sf0001, tmp_dir):
    reviews = read_table(spark, sf0001, "game_reviews")
    src = f"{tmp_dir}/src"
    _arrive(reviews, src, 4)
    counts, late = f"{tmp_dir}/counts", f"{tmp_dir}/late"
    streams.late_quarantine_stream(spark, src, counts, late, f"{tmp_dir}/cp").awaitTermination()
    on_time = streams.read_daily_counts(spark, counts).agg(F.sum("count")).first()[0] or 0
    assert on_time + spark.read.parquet(late).count() == reviews.count()


def test_streamed_scores_equal_batch_scores(spark, sf0001, tmp_dir):
    from gamelens.operators import model as model_ops
    # Made-up training reviews for a small model.
    rows = [("great fun", "Recommended"), ("awful bugs", "Not Recommended")] * 10
    model = model_ops.train_classifier(spark.createDataFrame(rows, "review string, recommendation string"),
                                       model_ops.Setting(max_iter=5))
    subs = read_table(spark, sf0001, "review_submissions")
    src = f"{tmp_dir}/subs"
    subs.coalesce(1).write.parquet(src)
    streams.score_submissions_stream(spark, model, src, f"{tmp_dir}/out", f"{tmp_dir}/cp").awaitTermination()
    streamed = Counter((r.submission_id, r.margin) for r in spark.read.parquet(f"{tmp_dir}/out").collect())
    batch = Counter((r.submission_id, r.margin)
                    for r in model_ops.score_reviews(model, subs, keep=("submission_id",)).collect())
    assert streamed == batch


def test_watermark_only_drops_rows(spark, sf0001, tmp_dir):
    from gamelens.operators.reviews import with_review_date
    reviews = read_table(spark, sf0001, "game_reviews")
    src = f"{tmp_dir}/src"
    _arrive(reviews, src, 4)
    streams.watermarked_daily_counts_stream(spark, src, f"{tmp_dir}/out", f"{tmp_dir}/cp").awaitTermination()
    got = {(r.game_name, r.review_date): r["count"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    exact = {(r.game_name, r.review_date): r["count"] for r in with_review_date(reviews)
             .where(F.col("review_date").isNotNull()).groupBy("game_name", "review_date").count().collect()}
    assert all(0 < n <= exact[k] for k, n in got.items())
    assert sum(got.values()) > 0.9 * sum(exact.values())
