"""Physical plans: native expressions, no needless shuffles, filters and columns pushed to the scan."""

from __future__ import annotations


from gamelens.operators import model as model_ops
from gamelens.plans import catalog, reviews, text
from gamelens.sources.tables import READ_PARTITIONS_KEY, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_cleaning_and_scoring_run_without_python_or_shuffle(spark, sf001):
    plans = [plan_of(catalog.catalog_search_job(spark, sf001)), plan_of(text.prepare_reviews(spark, sf001)),
             plan_of(text.sql_expand_contractions(spark, sf001))]
    rows = spark.createDataFrame([("good fun", "Recommended"), ("bad", "Not Recommended")] * 5,
                                 "review string, recommendation string")
    model = model_ops.train_classifier(rows, model_ops.Setting(max_iter=5))
    plans.append(plan_of(model_ops.score_reviews(model, read_table(spark, sf001, "game_reviews"),
                                                 keep=("review_id",))))
    for p in plans:
        assert not any(n in p for n in PYTHON_NODES), p
        assert "hashpartitioning" not in p and "rangepartitioning" not in p, p


def test_filters_and_columns_reach_the_scan(spark, sf001, tmp_dir):
    p = plan_of(catalog.keyword_search(spark, sf001, "co-op"))
    assert "PushedFilters: [Or(" in p or "StringContains" in p
    counts = plan_of(reviews.review_counts(spark, sf001))
    assert "ReadSchema: struct<game_name:string>" in counts
    popular = plan_of(reviews.popular_games(spark, sf001))
    assert "ReadSchema: struct<game_name:string,date:string>" in popular
    assert "RoundRobinPartitioning" not in popular
    dist = plan_of(reviews.class_distribution(spark, sf001))
    assert "IsNotNull(review)" in dist


def test_rows_are_dealt_out_only_when_asked(spark, sf001):
    spark.conf.set(READ_PARTITIONS_KEY, "6")
    p = plan_of(reviews.popular_games(spark, sf001))
    assert read_table(spark, sf001, "game_reviews").rdd.getNumPartitions() == 6
    spark.conf.unset(READ_PARTITIONS_KEY)
    spread_at = p.index("RoundRobinPartitioning")
    assert "gettimestamp" in p[:spread_at]


def test_popularity_aggregates_map_side(spark, sf001):
    p = plan_of(reviews.popular_games(spark, sf001))
    assert p.count("HashAggregate") >= 2 or "partial_count" in p
