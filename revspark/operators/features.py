"""The feature profile: imputation, caps, encoding, bands and min-max scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.functions.columns import (
    UNKNOWN_CATEGORY,
    UNKNOWN_PRODUCT,
    UNKNOWN_STORE,
    price_band,
    rating_band,
    with_placeholder,
)
from revspark.functions.time import review_time
from revspark.operators import cleaning
from revspark.operators.limits import capped_price, price_bounds
from revspark.operators.joins import copy_to_pieces, deal_by_key
from revspark.schemas import FEATURE_COLUMNS, PRODUCT_FEATURE_COLUMNS, REVIEW_FEATURE_COLUMNS


def review_features(reviews: DataFrame, vote_limit: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """Clean reviews (survivor ties broken by asin, title, text) with imputed,
    capped, encoded and banded columns. ``vote_limit`` is a one-row frame with
    ``helpful_vote_limit``; NULL there means no cap.

    With ``pieces`` (see ``operators.joins``) the rows are partitioned by product and
    ``_piece``, ready for ``feature_rows``: texts then cross the network only once."""
    valid = cleaning.valid_reviews(reviews).select(
        "parent_asin", "asin", "user_id", "timestamp", "rating", "title", "text", "helpful_vote", "verified_purchase"
    )
    dealt = []
    if pieces is not None:
        valid = deal_by_key(valid, "parent_asin", ("user_id", "timestamp"), pieces)
        dealt = ["_piece"]
    best = cleaning.dedup_reviews(valid, with_text_tiebreak=True, dealt_by=dealt)
    votes = F.coalesce(F.col("helpful_vote"), F.lit(0).cast("bigint"))
    verified = F.coalesce(F.col("verified_purchase"), F.lit(False))
    out = best.crossJoin(F.broadcast(vote_limit)).select(
        "parent_asin",
        "asin",
        "user_id",
        "rating",
        rating_band(F.col("rating")).alias("rating_bin"),
        F.col("title").alias("review_title"),
        cleaning.impute_review_text(F.col("text")).alias("review_text"),
        votes.alias("helpful_vote_clean"),
        F.least(votes.cast("double"), F.col("helpful_vote_limit")).alias("helpful_vote_capped"),
        verified.alias("verified_purchase_clean"),
        verified.cast("int").alias("verified_purchase_encoded"),
        review_time(F.col("timestamp")).alias("review_timestamp"),
        *dealt,
    )
    return out.select(*REVIEW_FEATURE_COLUMNS, *dealt)


def product_features(product_lines: DataFrame, limit: DataFrame) -> DataFrame:
    """Clean products with placeholders, imputed ratings, capped price, price
    band and min-max scaled price. ``limit`` is a one-row frame with
    ``price_limit``. The scaling bounds are fitted on all clean products,
    reviewed or not."""
    parsed = cleaning.parse_product_lines(product_lines).drop("source_category", "parse_ok")
    best = cleaning.dedup_products(parsed)
    capped = capped_price(best, limit)
    bounds = price_bounds(capped)
    span = F.col("max_price") - F.col("min_price")
    normalized = F.when(span == 0, F.lit(0.0)).otherwise(
        F.round((F.col("price_capped") - F.col("min_price")) / span, 4)
    )
    out = capped.crossJoin(F.broadcast(bounds)).select(
        "parent_asin",
        with_placeholder(F.col("title"), UNKNOWN_PRODUCT).alias("product_title"),
        with_placeholder(F.col("main_category"), UNKNOWN_CATEGORY).alias("main_category"),
        F.coalesce(F.col("average_rating"), F.lit(0.0)).alias("average_rating_clean"),
        F.coalesce(F.col("rating_number"), F.lit(0).cast("bigint")).alias("rating_number_clean"),
        "price_imputed",
        "price_capped",
        price_band(F.col("price_capped")).alias("price_bin"),
        with_placeholder(F.col("store"), UNKNOWN_STORE).alias("store_clean"),
        normalized.alias("price_normalized"),
    )
    return out.select(*PRODUCT_FEATURE_COLUMNS)


def feature_rows(review_side: DataFrame, product_side: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """The 21-column feature table: inner join on parent_asin. ``pieces`` are those
    that the review side was dealt into, if any."""
    if pieces is None:
        return review_side.join(product_side, "parent_asin", "inner").select(*FEATURE_COLUMNS)
    products = copy_to_pieces(product_side, "parent_asin", pieces)
    return review_side.join(products, ["parent_asin", "_piece"], "inner").select(*FEATURE_COLUMNS)
