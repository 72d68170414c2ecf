"""Profiles of the raw inputs and validation figures of the cleaned outputs.

Each profile is one global aggregate: every figure of one input comes from a
single scan, partial aggregates per partition, and one tiny merge. Missing
counts use ``count_if``, which is 0 (never NULL) on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.functions.columns import is_missing, rounded_mean
from revspark.operators.cleaning import parse_product_lines


def review_missing_measures():
    return [
        F.count_if(is_missing(F.col("text"))).alias("missing_review_text"),
        F.count_if(F.col("helpful_vote").isNull()).alias("missing_helpful_vote"),
        F.count_if(F.col("verified_purchase").isNull()).alias("missing_verified_purchase"),
        F.count_if(F.col("parent_asin").isNull()).alias("missing_parent_asin"),
    ]


def product_missing_measures():
    return [
        F.count_if(F.col("price").isNull()).alias("missing_price"),
        F.count_if(is_missing(F.col("store"))).alias("missing_store"),
        F.count_if(is_missing(F.col("main_category"))).alias("missing_category"),
        F.count_if(F.col("average_rating").isNull()).alias("missing_average_rating"),
    ]


def review_range_measures():
    return [
        F.min("helpful_vote").alias("min_helpful_vote"),
        F.max("helpful_vote").alias("max_helpful_vote"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ]


def product_range_measures():
    return [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("rating_number").alias("min_rating_number"),
        F.max("rating_number").alias("max_rating_number"),
    ]


def raw_row_counts(reviews: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Raw rows of each input, repeats, invalid rows and broken lines included."""
    r = reviews.agg(F.count(F.lit(1)).alias("reviews"))
    p = product_lines.agg(F.count(F.lit(1)).alias("products"))
    return r.crossJoin(p)


def review_missing_counts(reviews: DataFrame) -> DataFrame:
    return reviews.agg(*review_missing_measures())


def product_missing_counts(product_lines: DataFrame) -> DataFrame:
    return parse_product_lines(product_lines).agg(*product_missing_measures())


def review_ranges(reviews: DataFrame) -> DataFrame:
    """Extremes over non-NULL values; NaN ratings sort above every number."""
    return reviews.agg(*review_range_measures())


def product_ranges(product_lines: DataFrame) -> DataFrame:
    return parse_product_lines(product_lines).agg(*product_range_measures())


def raw_input_profile(reviews: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Row counts, missing counts and ranges of both raw inputs in one row;
    each input is scanned once."""
    r = reviews.agg(F.count(F.lit(1)).alias("review_rows"), *review_missing_measures(), *review_range_measures())
    p = parse_product_lines(product_lines).agg(
        F.count(F.lit(1)).alias("product_rows"), *product_missing_measures(), *product_range_measures()
    )
    return r.crossJoin(p).select(
        "review_rows",
        "product_rows",
        "missing_review_text",
        "missing_helpful_vote",
        "missing_verified_purchase",
        "missing_parent_asin",
        "missing_price",
        "missing_store",
        "missing_category",
        "missing_average_rating",
        "min_helpful_vote",
        "max_helpful_vote",
        "min_rating",
        "max_rating",
        "min_price",
        "max_price",
        "min_rating_number",
        "max_rating_number",
    )


def total_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count(F.lit(1)).alias("total_reviews"))


def total_products(product_lines: DataFrame) -> DataFrame:
    """Metadata records and distinct non-NULL product keys ('' counts)."""
    parsed = parse_product_lines(product_lines).select("parent_asin")
    return parsed.agg(
        F.count(F.lit(1)).alias("product_records"), F.count_distinct("parent_asin").alias("distinct_products")
    )


def overall_rating(reviews: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Mean raw review rating and mean parsed product rating, 2 places."""
    r = reviews.agg(rounded_mean(F.col("rating"), 2).alias("average_review_rating"))
    p = parse_product_lines(product_lines).agg(rounded_mean(F.col("average_rating"), 2).alias("average_product_rating"))
    return r.crossJoin(p)


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def feature_ranges(features: DataFrame) -> DataFrame:
    return features.agg(
        F.min("helpful_vote_capped").alias("min_helpful_vote"),
        F.max("helpful_vote_capped").alias("max_helpful_vote"),
        F.min("price_capped").alias("min_price"),
        F.max("price_capped").alias("max_price"),
        F.min("price_normalized").alias("min_normalized_price"),
        F.max("price_normalized").alias("max_normalized_price"),
    )
