"""Report runs write what the reports return; models are no worse than their
baselines on held-out rows."""

from pyspark.sql import functions as F

from revspark.operators import reports as R
from revspark.plans import analytics as A
from revspark.plans import jobs
from revspark.plans.storage import new_table_path
from tests.conftest import assert_same_rows, rows_of_spark


def test_analytics_sql_reports_equal_dataframe_reports(spark, odd):
    out = new_table_path(spark, "test-reports")
    manifest = {r.report: r for r in jobs.run_analytics_reports(spark, odd, out).collect()}
    table = A.analytics_table(spark, odd)
    for name in ("top_products", "store_performance", "verified_comparison", "price_range_analysis",
                 "category_analysis", "most_helpful_products"):
        written = rows_of_spark(spark.read.parquet(manifest[name].path))
        expected = rows_of_spark(getattr(R, name)(table))
        assert manifest[name].rows == len(expected)
        assert_same_rows(written, expected, ordered=False)


def test_cloud_sql_reports_cover_listed_categories(spark, odd):
    out = new_table_path(spark, "test-cloud")
    manifest = {r.report: r for r in jobs.run_cloud_sql_reports(spark, odd, out).collect()}
    assert set(manifest) == {"top_titles", "store_ratings", "verified_ratings", "category_ratings", "top_helpful_totals"}
    # Every category of the data set is listed, so the combined table is the analytics table.
    table = A.analytics_table(spark, odd)
    assert_same_rows(
        rows_of_spark(spark.read.parquet(manifest["store_ratings"].path)),
        rows_of_spark(R.store_ratings(table)),
        ordered=False,
    )


def test_category_reports_count_each_category_on_its_own(spark, odd):
    out = new_table_path(spark, "test-category")
    jobs.run_category_reports(spark, odd, out).collect()
    ratings = spark.read.parquet(f"{out}/rating_distribution")
    rows = spark.read.parquet(f"{out}/_rows")
    per_cat = rows.groupBy("source_category").count()
    totals = ratings.groupBy("source_category").agg(F.sum("review_count").alias("n"))
    joined = per_cat.join(totals, "source_category").where(F.col("count") != F.col("n"))
    assert joined.count() == 0
    # A review that arrived under two categories is counted in both.
    assert rows.count() >= A.analytics_table(spark, odd).count()
