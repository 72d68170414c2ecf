"""Distinct-reviewer estimates stay within their error bound; the joined view
answers analyst SQL; the preview is the same under any partitioning."""

from pyspark.sql import functions as F

from revspark.plans import analytics as A
from revspark.plans import features as FE


def test_distinct_reviewer_estimates(spark, odd):
    table = A.analytics_table(spark, odd)
    exact = {
        r.main_category: r.n
        for r in table.where(F.col("user_id").isNotNull())
        .groupBy("main_category")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    est = {r.main_category: r for r in A.approx_distinct_reviewers_by_category(spark, odd).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k].reviewers - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact)
    for k, n in exact.items():
        if n < 100:
            assert abs(est[k].reviewers - n) <= max(1, 0.02 * n)


def test_joined_view_answers_sql(spark, sf001):
    out = A.joined_view_sql(
        spark, sf001, "SELECT store, COUNT(*) AS n FROM reviews_joined GROUP BY store ORDER BY n DESC, store LIMIT 3"
    ).collect()
    expected = A.store_ratings(spark, sf001).limit(3).collect()
    assert [(r.store, r.n) for r in out] == [(r.store, r.review_count) for r in expected]
    assert A.joined_view_sql(spark, sf001).count() > 0


def test_feature_preview_is_stable(spark, odd):
    first = FE.feature_preview(spark, odd).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = FE.feature_preview(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == again and len(first) == 10
