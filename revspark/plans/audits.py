"""Data-quality audits and landing jobs, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.operators import audits as Q
from revspark.operators import cleaning
from revspark.plans import inputs
from revspark.plans.storage import new_table_path
from revspark.sources.readers import combine_category_reviews as combine
from revspark.sources.writers import write_table


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw review rows that fail validation, with reasons, to their own table."""
    path = new_table_path(spark, "review-quarantine")
    write_table(Q.review_quarantine(inputs.reviews(spark, data_dir)), path)
    return spark.read.parquet(path)


def product_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metadata lines that cannot yield a product to their own table."""
    path = new_table_path(spark, "product-line-quarantine")
    write_table(Q.product_line_quarantine(inputs.product_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def product_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed product record per metadata line, flagging broken lines."""
    path = new_table_path(spark, "product-records")
    write_table(cleaning.parse_product_lines(inputs.product_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def combine_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every listed category's reviews as one table partitioned by category."""
    path = new_table_path(spark, "combined-reviews")
    combined = combine(inputs.reviews(spark, data_dir), inputs.category_files(spark, data_dir))
    write_table(combined, path, partition_by=["source_category"])
    # Read back with the written schema, so partition values stay strings.
    stored = spark.read.schema(combined.schema).parquet(path)
    return stored.select(*combined.columns)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_reviews(
        cleaning.clean_reviews(inputs.reviews(spark, data_dir)),
        cleaning.product_dimension(inputs.product_lines(spark, data_dir)),
    )


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unreviewed_products(
        cleaning.product_dimension(inputs.product_lines(spark, data_dir)),
        cleaning.clean_reviews(inputs.reviews(spark, data_dir)),
    )


def duplicate_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_review_keys(inputs.reviews(spark, data_dir))


def conflicting_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_product_records(inputs.product_lines(spark, data_dir))


def cross_category_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cross_category_duplicates(inputs.reviews(spark, data_dir))


def late_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_review_audit(inputs.reviews(spark, data_dir))


def category_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_file_summary(
        inputs.category_files(spark, data_dir),
        inputs.reviews(spark, data_dir),
        inputs.product_lines(spark, data_dir),
        cleaning.product_dimension(inputs.product_lines(spark, data_dir)),
    )
