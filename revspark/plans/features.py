"""The preprocessing job: the 21-column feature table and its reports.

Both outlier caps are fitted on the raw inputs before cleaning; the scaling
bounds on all clean products before the join. The product half (one row per
product) is written first, so its cap, deduplication and bounds are computed
once; the feature table is then written once and every report reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators import cleaning
from revspark.operators import features as FT
from revspark.operators import joins
from revspark.operators import limits
from revspark.operators import profiling
from revspark.operators import reports as R
from revspark.plans import inputs
from revspark.plans.analytics import inputs_key
from revspark.plans.storage import built_table
from revspark.schemas import REVIEW_KEY
from revspark.sources.writers import write_table

# Reviews of one product, texts included, that a task of the feature table build sorts at a time.
REVIEWS_PER_PIECE = 250_000


def helpful_vote_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.helpful_vote_limit(inputs.reviews(spark, data_dir))


def helpful_vote_limit_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.helpful_vote_limit(inputs.reviews(spark, data_dir), exact=True)


def price_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.price_limit(inputs.product_lines(spark, data_dir))


def price_limit_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.price_limit(inputs.product_lines(spark, data_dir), exact=True)


def helpful_vote_limit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.helpful_vote_limit_by_category(inputs.reviews(spark, data_dir))


def fitted_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both caps in one stored row, fitted once per application."""

    def build(path: str) -> None:
        vote = limits.helpful_vote_limit(inputs.reviews(spark, data_dir))
        price = limits.price_limit(inputs.product_lines(spark, data_dir))
        write_table(vote.crossJoin(price), path)

    return built_table(spark, "limits", inputs_key(data_dir), build)


def product_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    def build(path: str) -> None:
        limit = fitted_limits(spark, data_dir).select("price_limit")
        write_table(FT.product_features(inputs.product_lines(spark, data_dir), limit), path)

    return built_table(spark, "product-features", inputs_key(data_dir), build)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of ``data_dir``, built on first use."""

    def build(path: str) -> None:
        vote_limit = fitted_limits(spark, data_dir).select("helpful_vote_limit")
        reviews = inputs.reviews(spark, data_dir)
        pieces = joins.key_pieces(reviews, "parent_asin", REVIEWS_PER_PIECE)
        review_side = FT.review_features(reviews, vote_limit, pieces)
        write_table(FT.feature_rows(review_side, product_feature_table(spark, data_dir), pieces), path)

    return built_table(spark, "features", inputs_key(data_dir), build)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir)


def review_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    vote_limit = fitted_limits(spark, data_dir).select("helpful_vote_limit")
    return FT.review_features(inputs.reviews(spark, data_dir), vote_limit)


def product_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_feature_table(spark, data_dir)


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes of the capped price over all clean products."""
    return product_feature_table(spark, data_dir).agg(
        F.min("price_capped").alias("min_price"), F.max("price_capped").alias("max_price")
    )


def clean_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews, clean products and joined feature rows."""
    clean = profiling.count_rows(cleaning.clean_reviews(inputs.reviews(spark, data_dir)), "clean_reviews")
    products = profiling.count_rows(product_feature_table(spark, data_dir), "clean_products")
    joined = profiling.count_rows(feature_table(spark, data_dir), "joined_rows")
    return clean.crossJoin(products).crossJoin(joined)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_ranges(feature_table(spark, data_dir))


def rating_bin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_bin_distribution(feature_table(spark, data_dir))


def price_bin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_bin_distribution(feature_table(spark, data_dir))


def verified_encoding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.verified_encoding_counts(feature_table(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_preview(feature_table(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_stores(feature_table(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_categories(feature_table(spark, data_dir))


def verified_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.verified_summary(feature_table(spark, data_dir))


# Names of the validation checks, in report order.
VALIDATION_CHECKS = (
    "joined_within_clean",
    "review_key_unique",
    "product_key_unique",
    "imputed_not_null",
    "rating_in_range",
    "caps_respected",
    "normalized_in_unit",
    "bands_add_up",
)

# Columns of the feature table that imputation or placeholders must fill.
IMPUTED_COLUMNS = (
    "review_text",
    "helpful_vote_clean",
    "helpful_vote_capped",
    "verified_purchase_clean",
    "verified_purchase_encoded",
    "rating_bin",
    "product_title",
    "main_category",
    "average_rating_clean",
    "rating_number_clean",
    "price_imputed",
    "price_capped",
    "price_bin",
    "store_clean",
    "price_normalized",
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cleaned and joined outputs against their laws, one row per check.

    Every figure comes from one aggregate per table: the raw reviews, the clean
    reviews (keyed counts), the clean products and the feature table.
    """
    features = feature_table(spark, data_dir)
    products = product_feature_table(spark, data_dir)
    fitted = fitted_limits(spark, data_dir)
    raw = inputs.reviews(spark, data_dir).agg(F.count(F.lit(1)).alias("raw_reviews"))
    # Keys are checked on the raw millisecond time: two reviews in the same
    # second are different reviews.
    valid = cleaning.valid_reviews(inputs.reviews(spark, data_dir))
    clean = cleaning.dedup_reviews(
        valid.select(*REVIEW_KEY, "rating", "helpful_vote", "verified_purchase")
    )
    key_counts = clean.groupBy(*REVIEW_KEY).agg(F.count(F.lit(1)).alias("n"))
    review_stats = key_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("clean_reviews"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup_review_rows"),
    )
    product_stats = products.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup_product_rows")
    )
    any_null = None
    for c in IMPUTED_COLUMNS:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    f = features.crossJoin(F.broadcast(fitted))
    over_cap = (F.col("helpful_vote_capped") > F.col("helpful_vote_limit")) | (
        F.col("price_capped") > F.col("price_limit")
    )
    feature_stats = f.agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(any_null).alias("null_rows"),
        F.count_if(~F.col("rating").between(1, 5).eqNullSafe(F.lit(True))).alias("bad_rating_rows"),
        F.count_if(over_cap.eqNullSafe(F.lit(True))).alias("over_cap_rows"),
        F.count_if(~F.col("price_normalized").between(0, 1).eqNullSafe(F.lit(True))).alias("bad_scale_rows"),
        F.count_if(F.col("rating_bin").isin("Low", "Medium", "High")).alias("rating_banded"),
        F.count_if(
            F.col("price_bin").isin("Missing or Zero", "Under $10", "$10-$24.99", "$25-$49.99", "$50 and Above")
        ).alias("price_banded"),
    )
    s = raw.crossJoin(review_stats).crossJoin(product_stats).crossJoin(feature_stats)
    within = (F.col("joined_rows") <= F.col("clean_reviews")) & (F.col("clean_reviews") <= F.col("raw_reviews"))
    bands = (F.col("rating_banded") == F.col("joined_rows")) & (F.col("price_banded") == F.col("joined_rows"))

    def check(name, failing):
        return F.struct(F.lit(name).alias("check"), (failing == 0).alias("passed"), failing.cast("bigint").alias("failing_rows"))

    checks = F.array(
        check("joined_within_clean", F.when(within, 0).otherwise(1)),
        check("review_key_unique", F.col("dup_review_rows")),
        check("product_key_unique", F.col("dup_product_rows")),
        check("imputed_not_null", F.col("null_rows")),
        check("rating_in_range", F.col("bad_rating_rows")),
        check("caps_respected", F.col("over_cap_rows")),
        check("normalized_in_unit", F.col("bad_scale_rows")),
        check("bands_add_up", F.when(bands, 0).otherwise(1)),
    )
    return s.select(F.inline(checks))
