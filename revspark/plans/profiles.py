"""Profiles of the raw inputs and the headline figures, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.operators import profiling as P
from revspark.plans import inputs


def raw_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.raw_input_profile(inputs.reviews(spark, data_dir), inputs.product_lines(spark, data_dir))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.raw_row_counts(inputs.reviews(spark, data_dir), inputs.product_lines(spark, data_dir))


def review_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.review_missing_counts(inputs.reviews(spark, data_dir))


def product_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_missing_counts(inputs.product_lines(spark, data_dir))


def review_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.review_ranges(inputs.reviews(spark, data_dir))


def product_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_ranges(inputs.product_lines(spark, data_dir))


def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.total_reviews(inputs.reviews(spark, data_dir))


def total_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.total_products(inputs.product_lines(spark, data_dir))


def overall_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.overall_rating(inputs.reviews(spark, data_dir), inputs.product_lines(spark, data_dir))
