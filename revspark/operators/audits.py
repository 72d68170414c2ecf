"""Data-quality audits: quarantines, orphans, repeated keys, conflicts, lateness.

Audits that look at review text first narrow the rows with a slim keyed count,
so only the rows of repeated keys carry their text through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspark.functions.product_json import is_complete_json_object
from revspark.operators.cleaning import has_product_key, has_valid_rating, parse_product_lines
from revspark.schemas import REVIEW_KEY

MICROS_PER_DAY = 86_400_000_000


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the first reason that applies."""
    reason = F.when(~has_product_key(F.col("parent_asin")), F.lit("missing_product_key")).when(
        ~has_valid_rating(F.col("rating")), F.lit("invalid_rating")
    )
    flagged = reviews.select(
        reason.alias("reason"), "parent_asin", "user_id", "timestamp", "rating", "source_category", "landed_at"
    )
    return flagged.where(F.col("reason").isNotNull())


def product_line_quarantine(product_lines: DataFrame) -> DataFrame:
    """Lines that cannot yield a product, with the first reason that applies:
    blank (empty or white space only), broken (not one complete JSON object),
    or a JSON object whose top-level parent_asin is absent or null."""
    value = F.col("value")
    reason = (
        F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("blank"))
        .when(~is_complete_json_object(value), F.lit("broken"))
        .when(F.get_json_object(value, "$.parent_asin").isNull(), F.lit("missing_product_key"))
    )
    out = product_lines.select(reason.alias("reason"), "source_category", "value")
    return out.where(F.col("reason").isNotNull())


def orphan_reviews(clean_reviews: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Product keys of clean reviews with no clean product, with review counts.

    Reviews are counted per key first (partial aggregation), so the anti join
    sees one row per product key instead of one per review."""
    per_key = clean_reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("review_count"))
    keys = clean_products.select("parent_asin")
    orphans = per_key.join(keys, "parent_asin", "left_anti")
    return orphans.orderBy(F.col("review_count").desc(), F.col("parent_asin").asc())


def unreviewed_products(clean_products: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Clean products that no clean review refers to."""
    reviewed = clean_reviews.select("parent_asin").distinct()
    return clean_products.join(reviewed, "parent_asin", "left_anti").select(
        "parent_asin", "product_title", "main_category", "store"
    )


def _review_key_struct():
    return F.struct(*[F.col(k) for k in REVIEW_KEY])


def duplicate_review_keys(reviews: DataFrame) -> DataFrame:
    """Review keys with more than one valid raw row: copies, distinct versions
    of (rating, helpful_vote, verified_purchase, text) and categories."""
    valid = reviews.where(has_product_key(F.col("parent_asin")) & has_valid_rating(F.col("rating")))
    repeated = (
        valid.groupBy(*REVIEW_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    # Null-safe semi join: NULL key parts match each other, as in the grouping.
    cond = [valid[k].eqNullSafe(repeated[k]) for k in REVIEW_KEY]
    rows = valid.join(repeated.select(*REVIEW_KEY), cond, "left_semi")
    version = F.struct("rating", "helpful_vote", "verified_purchase", "text")
    return rows.groupBy(*REVIEW_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("distinct_versions"),
        F.count_distinct("source_category").alias("categories"),
    )


def conflicting_product_records(product_lines: DataFrame) -> DataFrame:
    """Product keys with at least two metadata lines and how many versions of
    the parsed report fields they carry."""
    parsed = parse_product_lines(product_lines).where(F.col("parent_asin").isNotNull())
    version = F.struct("title", "main_category", "average_rating", "rating_number", "price", "store")
    out = parsed.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(version).alias("versions")
    )
    return out.where(F.col("lines") >= 2).withColumn("conflicting", F.col("versions") > 1)


def cross_category_duplicates(reviews: DataFrame) -> DataFrame:
    """Review keys seen under at least two source categories."""
    out = reviews.groupBy(*REVIEW_KEY).agg(
        F.count_distinct("source_category").alias("categories"), F.count(F.lit(1)).alias("rows")
    )
    return out.where(F.col("categories") >= 2)


def lag_days(landed_at: Column, epoch_millis: Column) -> Column:
    """Whole days from review time to landing, rounded down (negative kept);
    exact integer floor division on microseconds."""
    micros = F.unix_micros(landed_at) - epoch_millis * F.lit(1000)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return (whole / F.lit(MICROS_PER_DAY)).cast("bigint")


def late_review_audit(reviews: DataFrame) -> DataFrame:
    """Rows and largest lag per (source category, lateness bucket)."""
    lag = lag_days(F.col("landed_at"), F.col("timestamp"))
    bucket = (
        F.when(F.col("lag_days") < 1, "<1d")
        .when(F.col("lag_days") < 7, "1-6d")
        .when(F.col("lag_days") < 30, "7-29d")
        .when(F.col("lag_days") < 365, "30-364d")
        .otherwise(">=365d")
    )
    timed = reviews.where(F.col("timestamp").isNotNull()).select("source_category", lag.alias("lag_days"))
    return timed.groupBy("source_category", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_days").alias("max_lag_days")
    )


def category_file_summary(
    category_files: DataFrame, reviews: DataFrame, product_lines: DataFrame, clean_products: DataFrame
) -> DataFrame:
    """What each category file contributes: raw rows, metadata lines, distinct
    valid review keys and those that join a clean product."""
    raw = reviews.groupBy("source_category").agg(F.count(F.lit(1)).alias("raw_reviews"))
    lines = product_lines.groupBy("source_category").agg(F.count(F.lit(1)).alias("product_lines"))
    valid = reviews.where(has_product_key(F.col("parent_asin")) & has_valid_rating(F.col("rating")))
    keys = valid.select("source_category", *REVIEW_KEY).distinct()
    product_keys = clean_products.select("parent_asin", F.lit(True).alias("_joined"))
    marked = keys.join(product_keys, "parent_asin", "left")
    per_cat = marked.groupBy("source_category").agg(
        F.count(F.lit(1)).alias("valid_keys"), F.count_if(F.col("_joined").isNotNull()).alias("joined_keys")
    )
    out = (
        category_files.select("source_category", "display_name")
        .join(raw, "source_category", "left")
        .join(lines, "source_category", "left")
        .join(per_cat, "source_category", "left")
    )
    return out.select(
        "source_category",
        "display_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("raw_reviews", "product_lines", "valid_keys", "joined_keys")],
    )
