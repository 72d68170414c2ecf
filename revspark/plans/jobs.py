"""Report runs: answer a set of reports and write each one to a folder.

Each run returns a manifest DataFrame (report, path, rows) read back from the
written files, so the caller can check what was stored without the reports
passing through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspark.functions.columns import rounded_mean
from revspark.functions.time import review_time
from revspark.operators import cleaning, reports
from revspark.plans import inputs
from revspark.plans.analytics import analytics_rows, analytics_table_build
from revspark.plans.storage import new_table_path
from revspark.schemas import ANALYTICS_COLUMNS, REVIEW_KEY
from revspark.sources.readers import combine_category_reviews
from revspark.sources.writers import write_report, write_table

ANALYTICS_REPORTS = (
    reports.top_products,
    reports.store_performance,
    reports.verified_comparison,
    reports.price_range_analysis,
    reports.category_analysis,
    reports.most_helpful_products,
)
STANDALONE_REPORTS = (
    reports.top_titles,
    reports.store_ratings,
    reports.verified_ratings,
    reports.category_ratings,
    reports.top_helpful_totals,
)


def _write_reports(rows: DataFrame, chosen: tuple, out_dir: str) -> list[tuple[str, str]]:
    written = []
    for report in chosen:
        path = f"{out_dir.rstrip('/')}/{report.__name__}"
        write_report(report(rows), path)
        written.append((report.__name__, path))
    return written


def _manifest(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written
    ]
    return reduce(DataFrame.unionByName, parts)


def run_analytics_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Answer the six analytics reports over the joined table and write each to
    ``out_dir/<report>`` as Parquet."""
    return _manifest(spark, _write_reports(analytics_table_build(spark, data_dir), ANALYTICS_REPORTS, out_dir))


def analytics_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_analytics_reports(spark, data_dir, new_table_path(spark, "analytics-reports"))


def run_cloud_sql_reports(spark: SparkSession, data_dir: str, result_dir: str) -> DataFrame:
    """Combine every listed category's reviews, clean and join them to the
    products, store the joined table, and answer the five standalone reports
    over it; each result is stored under ``result_dir/<report>``."""
    combined = combine_category_reviews(inputs.reviews(spark, data_dir), inputs.category_files(spark, data_dir))
    table_path = f"{result_dir.rstrip('/')}/_joined"
    write_table(analytics_rows(combined, inputs.product_lines(spark, data_dir)), table_path)
    return _manifest(spark, _write_reports(spark.read.parquet(table_path), STANDALONE_REPORTS, result_dir))


def cloud_sql_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cloud_sql_reports(spark, data_dir, new_table_path(spark, "cloud-sql-results"))


def category_analytics_rows(reviews: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Analytics rows cleaned separately within each source category: a review
    that arrived in two category files counts once in each."""
    valid = cleaning.valid_reviews(reviews).select(
        "source_category", *REVIEW_KEY, "rating", "helpful_vote", "verified_purchase"
    )
    best = cleaning.keep_best_per_key(valid, ["source_category", *REVIEW_KEY], cleaning.review_survivor_order())
    clean = best.select(
        "source_category",
        "parent_asin",
        "user_id",
        "rating",
        F.coalesce(F.col("helpful_vote"), F.lit(0).cast("bigint")).alias("helpful_vote"),
        "verified_purchase",
        review_time(F.col("timestamp")).alias("review_timestamp"),
    )
    products = cleaning.product_dimension(product_lines)
    return clean.join(products, "parent_asin", "inner").select("source_category", *ANALYTICS_COLUMNS)


def _top_per_category(grouped: DataFrame, order, n: int) -> DataFrame:
    w = Window.partitionBy("source_category").orderBy(*order)
    return grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def per_category_reports(rows: DataFrame, n: int = 20) -> dict[str, DataFrame]:
    """The product, store and rating reports of every source category at once:
    one grouped job per report, ranked within each category."""
    products = rows.groupBy("source_category", "parent_asin", "product_title", "store").agg(
        F.count(F.lit(1)).alias("review_count"), rounded_mean(F.col("rating"), 2).alias("average_review_rating")
    )
    top_products = _top_per_category(
        products.where(F.col("review_count") >= 50),
        [F.col("review_count").desc(), F.col("parent_asin").asc()],
        n,
    )
    stores = rows.groupBy("source_category", "store").agg(
        F.count(F.lit(1)).alias("review_count"),
        rounded_mean(F.col("rating"), 2).alias("average_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
    )
    store_performance = _top_per_category(
        stores.where(F.col("review_count") >= 100), [F.col("review_count").desc(), F.col("store").asc()], n
    )
    ratings = rows.groupBy("source_category", "rating").agg(F.count(F.lit(1)).alias("review_count"))
    return {
        "top_products": top_products,
        "store_performance": store_performance,
        "rating_distribution": ratings,
    }


def run_category_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each per-category report side by side: one folder per report,
    partitioned by source category. Returns rows per (report, category)."""
    combined = combine_category_reviews(inputs.reviews(spark, data_dir), inputs.category_files(spark, data_dir))
    rows_path = f"{out_dir.rstrip('/')}/_rows"
    write_table(category_analytics_rows(combined, inputs.product_lines(spark, data_dir)), rows_path)
    rows = spark.read.parquet(rows_path)
    parts = []
    for name, report in per_category_reports(rows).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(report, path, partition_by=["source_category"])
        # Read back with the report's schema: a report with no rows leaves no files.
        parts.append(
            spark.read.schema(report.schema)
            .parquet(path)
            .groupBy("source_category")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), "source_category", F.lit(path).alias("path"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def category_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_category_reports(spark, data_dir, new_table_path(spark, "category-reports"))


