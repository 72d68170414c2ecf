"""Validation, keyed deduplication and imputation.

Deduplication keeps one *chosen* row per key, never an arbitrary one, so every
run and every partitioning gives the same survivor. It is a window
``row_number() == 1`` per key: one hash exchange on the key columns, and Spark
adds a map-side group limit so duplicates are thinned before the shuffle. NULL
key parts fall into the same group, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspark.functions.columns import (
    NO_REVIEW_TEXT,
    UNKNOWN_CATEGORY,
    UNKNOWN_PRODUCT,
    UNKNOWN_STORE,
    is_missing,
    with_placeholder,
)
from revspark.functions.product_json import is_complete_json_object, parse_product_fields
from revspark.functions.time import review_time
from revspark.schemas import REVIEW_KEY


def review_survivor_order() -> tuple[Column, ...]:
    """Survivor order among copies of one review: best rating, then most
    helpful votes, then verified before unverified; NULLs last each time."""
    return (
        F.col("rating").desc_nulls_last(),
        F.col("helpful_vote").desc_nulls_last(),
        F.col("verified_purchase").desc_nulls_last(),
    )


def review_text_tiebreak() -> tuple[Column, ...]:
    """Remaining ties in the feature profile, which carries the review text."""
    return (
        F.col("asin").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
    )


def product_survivor_order() -> tuple[Column, ...]:
    """Survivor order among metadata lines of one product: most ratings, best
    average, highest price (NULLs last), then title, category, store ascending."""
    return (
        F.col("rating_number").desc_nulls_last(),
        F.col("average_rating").desc_nulls_last(),
        F.col("price").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("main_category").asc_nulls_last(),
        F.col("store").asc_nulls_last(),
    )


def keep_best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``; NULL key parts match."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def has_product_key(parent_asin: Column) -> Column:
    """Rows need a product key; an empty string is a key like any other."""
    return parent_asin.isNotNull()


def has_valid_rating(rating: Column) -> Column:
    """1 <= rating <= 5; NULL fails and NaN (larger than every number) fails."""
    return rating.between(1, 5).eqNullSafe(F.lit(True))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with a product key and a valid rating. Validation runs before
    deduplication, so an invalid copy can never displace a valid one."""
    return reviews.where(has_product_key(F.col("parent_asin")) & has_valid_rating(F.col("rating")))


def dedup_reviews(reviews: DataFrame, with_text_tiebreak: bool = False, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per review key (user_id, parent_asin, timestamp).

    ``dealt_by`` names columns that follow from the key and by which, after the product,
    the rows are partitioned already."""
    order = review_survivor_order() + (review_text_tiebreak() if with_text_tiebreak else ())
    # The product first: rows sorted in this order need no other sort to join the products.
    keys = ["parent_asin", *dealt_by, *(c for c in REVIEW_KEY if c != "parent_asin")] if dealt_by else REVIEW_KEY
    return keep_best_per_key(reviews, keys, order)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The review side of the analytics table: valid, one row per review key.

    Only the six needed columns (plus the key's raw timestamp) are projected
    before the shuffle, so review text and titles never cross the network.
    """
    slim = valid_reviews(reviews).select(
        "parent_asin", "user_id", "timestamp", "rating", "helpful_vote", "verified_purchase"
    )
    return dedup_reviews(slim).select(
        "parent_asin",
        "user_id",
        "rating",
        F.coalesce(F.col("helpful_vote"), F.lit(0).cast("bigint")).alias("helpful_vote"),
        "verified_purchase",
        review_time(F.col("timestamp")).alias("review_timestamp"),
    )


def parse_product_lines(product_lines: DataFrame) -> DataFrame:
    """One typed record per metadata line: ``source_category``, ``parse_ok`` and
    the seven fields. Nothing is dropped, deduplicated or imputed."""
    ok = is_complete_json_object(F.col("value"))
    with_ok = product_lines.select("source_category", "value", ok.alias("parse_ok"))
    return with_ok.select(
        "source_category", "parse_ok", *parse_product_fields(F.col("value"), F.col("parse_ok"))
    )


def dedup_products(products: DataFrame) -> DataFrame:
    """One parsed product per non-NULL parent_asin, by the product survivor order."""
    keyed = products.where(has_product_key(F.col("parent_asin")))
    return keep_best_per_key(keyed, ["parent_asin"], product_survivor_order())


def impute_price(price: Column) -> Column:
    """A NULL or negative price becomes 0.0."""
    return F.when(price >= 0, price).otherwise(F.lit(0.0))


def product_dimension(product_lines: DataFrame) -> DataFrame:
    """The product side of the analytics table, one row per parent_asin."""
    parsed = parse_product_lines(product_lines).drop("source_category", "parse_ok")
    best = dedup_products(parsed)
    return best.select(
        "parent_asin",
        with_placeholder(F.col("title"), UNKNOWN_PRODUCT).alias("product_title"),
        with_placeholder(F.col("main_category"), UNKNOWN_CATEGORY).alias("main_category"),
        F.col("average_rating").alias("product_average_rating"),
        "rating_number",
        impute_price(F.col("price")).alias("price"),
        with_placeholder(F.col("store"), UNKNOWN_STORE).alias("store"),
    )


def impute_review_text(text: Column) -> Column:
    """Missing (NULL or '') review text becomes a fixed marker; blank text is kept."""
    return F.when(is_missing(text), F.lit(NO_REVIEW_TEXT)).otherwise(text)
