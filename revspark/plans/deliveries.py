"""Later deliveries of reviews and metadata, taken into stored tables.

The clean reviews and products live in keyed tables that only ever add files, so a
delivery costs its own size, and taking one in again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators import joins, reports
from revspark.plans import inputs
from revspark.plans.storage import new_table_path
from revspark.sources.writers import write_report
from revspark.streaming import ingest


def create_tables(spark: SparkSession, tables_dir: str) -> None:
    """Empty review and product tables in a new folder."""
    ingest.create_review_table(spark, f"{tables_dir}/reviews")
    ingest.create_product_table(spark, f"{tables_dir}/products")


def take_in(spark: SparkSession, reviews: DataFrame, product_lines: DataFrame, tables_dir: str) -> None:
    """Add a delivery of raw reviews and metadata lines to the tables of ``tables_dir``."""
    ingest.merge_reviews(spark, reviews, f"{tables_dir}/reviews")
    ingest.merge_products(spark, product_lines, f"{tables_dir}/products")


def store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and average rating of every store, from the tables as they are now."""
    reviews = ingest.clean_review_table(spark, f"{tables_dir}/reviews")
    products = ingest.product_table(spark, f"{tables_dir}/products")
    hot = joins.hot_keys(reviews, "parent_asin")
    return reports.store_ratings(joins.join_splitting_hot_keys(reviews, products, "parent_asin", hot))


def store_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two store reports side by side; a store that one of them lacks has no reviews and no rating there."""

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select("store", F.col("review_count").alias(f"reviews_{name}"), F.col("average_rating").alias(f"rating_{name}"))

    both = side(before, "before").join(side(after, "after"), "store", "full")
    counts = [F.coalesce(f"reviews_{name}", F.lit(0)).alias(f"reviews_{name}") for name in ("before", "after")]
    return both.select("store", *counts, "rating_before", "rating_after")


def new_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the folder's second delivery into the tables of the first, and show how each store changed."""
    tables = new_table_path(spark, "deliveries")
    create_tables(spark, tables)
    take_in(spark, inputs.reviews(spark, data_dir), inputs.product_lines(spark, data_dir), tables)
    write_report(store_report(spark, tables), f"{tables}/reports/before")
    take_in(spark, *inputs.second_delivery(spark, data_dir), tables)
    write_report(store_report(spark, tables), f"{tables}/reports/after")
    return store_changes(spark.read.parquet(f"{tables}/reports/before"), spark.read.parquet(f"{tables}/reports/after"))
