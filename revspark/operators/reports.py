"""Reports on the analytics table and on the feature table.

Analytics-table reports (``analytics`` is the joined table of clean reviews and
clean products) round averages half up to 2 places unless they are the
standalone reports, which keep them unrounded. Feature-table reports keep
averages unrounded. Every ordered report breaks ties on its group keys
ascending, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.functions.columns import PRICE_BANDS, price_band, rounded_mean
from revspark.functions.time import utc_month
from revspark.operators.summaries import review_count, summarize

# ---------------------------------------------------------------- analytics table


def top_products(analytics: DataFrame, min_reviews: int = 50, n: int = 20) -> DataFrame:
    """Products with at least ``min_reviews`` reviews, the ``n`` most reviewed."""
    return summarize(
        analytics,
        ["parent_asin", "product_title", "store"],
        [review_count(), rounded_mean(F.col("rating"), 2).alias("average_review_rating")],
        order=[F.col("review_count").desc(), F.col("parent_asin").asc_nulls_last()],
        where=F.col("review_count") >= min_reviews,
        limit=n,
    )


def store_performance(analytics: DataFrame, min_reviews: int = 100, n: int = 20) -> DataFrame:
    """Stores with at least ``min_reviews`` reviews: the ``n`` most reviewed, with
    rounded average rating and total helpful votes."""
    return summarize(
        analytics,
        ["store"],
        [
            review_count(),
            rounded_mean(F.col("rating"), 2).alias("average_rating"),
            F.sum("helpful_vote").alias("total_helpful_votes"),
        ],
        order=[F.col("review_count").desc(), F.col("store").asc_nulls_last()],
        where=F.col("review_count") >= min_reviews,
        limit=n,
    )


def verified_comparison(analytics: DataFrame) -> DataFrame:
    """Verified, unverified and unknown purchases (three groups), most reviews first."""
    return summarize(
        analytics,
        ["verified_purchase"],
        [
            review_count(),
            rounded_mean(F.col("rating"), 2).alias("average_rating"),
            rounded_mean(F.col("helpful_vote"), 2).alias("average_helpful_votes"),
        ],
        order=[F.col("review_count").desc(), F.col("verified_purchase").asc_nulls_last()],
    )


def price_range_analysis(analytics: DataFrame) -> DataFrame:
    """Reviews and rounded average rating per band of the uncapped price."""
    return summarize(
        analytics,
        [price_band(F.col("price")).alias("price_range")],
        [review_count(), rounded_mean(F.col("rating"), 2).alias("average_rating")],
        order=[F.col("review_count").desc(), F.col("price_range").asc()],
    )


def category_analysis(analytics: DataFrame) -> DataFrame:
    """Per main category: reviews, average review rating and the review-weighted
    average of the products' stated ratings (NULL ratings skipped)."""
    return summarize(
        analytics,
        ["main_category"],
        [
            review_count(),
            rounded_mean(F.col("rating"), 2).alias("average_review_rating"),
            rounded_mean(F.col("product_average_rating"), 2).alias("average_product_rating"),
        ],
        order=[F.col("review_count").desc(), F.col("main_category").asc_nulls_last()],
    )


def most_helpful_products(analytics: DataFrame, min_reviews: int = 20, n: int = 20) -> DataFrame:
    """Products with at least ``min_reviews`` reviews, the ``n`` with most helpful votes."""
    return summarize(
        analytics,
        ["parent_asin", "product_title", "store"],
        [
            review_count(),
            F.sum("helpful_vote").alias("total_helpful_votes"),
            rounded_mean(F.col("rating"), 2).alias("average_rating"),
        ],
        order=[F.col("total_helpful_votes").desc(), F.col("parent_asin").asc_nulls_last()],
        where=F.col("review_count") >= min_reviews,
        limit=n,
    )


def rating_distribution(analytics: DataFrame) -> DataFrame:
    """Reviews per star value, ascending; fractional ratings are their own rows."""
    return summarize(analytics, ["rating"], [review_count()], order=[F.col("rating").asc()])


# ---------------------------------------------------------- standalone SQL reports


def top_titles(analytics: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` (title, store) pairs by reviews; products sharing both merge."""
    return summarize(
        analytics,
        ["product_title", "store"],
        [review_count(), F.avg("rating").alias("average_rating")],
        order=[
            F.col("review_count").desc(),
            F.col("product_title").asc_nulls_last(),
            F.col("store").asc_nulls_last(),
        ],
        limit=n,
    )


def store_ratings(analytics: DataFrame) -> DataFrame:
    """Every store with its review count and unrounded average rating."""
    return summarize(
        analytics,
        ["store"],
        [review_count(), F.avg("rating").alias("average_rating")],
        order=[F.col("review_count").desc(), F.col("store").asc_nulls_last()],
    )


def verified_ratings(analytics: DataFrame) -> DataFrame:
    """Review count and unrounded average rating per verified flag, NULL included."""
    return summarize(analytics, ["verified_purchase"], [review_count(), F.avg("rating").alias("average_rating")])


def category_ratings(analytics: DataFrame) -> DataFrame:
    """Review count and unrounded average rating for every main category."""
    return summarize(analytics, ["main_category"], [review_count(), F.avg("rating").alias("average_rating")])


def top_helpful_totals(analytics: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by summed helpful votes; one review is enough."""
    return summarize(
        analytics,
        ["parent_asin", "product_title"],
        [F.sum("helpful_vote").alias("total_helpful_votes")],
        order=[F.col("total_helpful_votes").desc(), F.col("parent_asin").asc_nulls_last()],
        limit=n,
    )


# ----------------------------------------------------------- wider analytics views


def product_rating_consistency(analytics: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Stated product rating against the mean of its reviews, largest gap first."""
    out = summarize(
        analytics.where(F.col("product_average_rating").isNotNull()),
        ["parent_asin"],
        [
            review_count(),
            F.avg("rating").alias("review_mean"),
            F.max("product_average_rating").alias("stated_rating"),
        ],
        where=F.col("review_count") >= min_reviews,
    ).withColumn("gap", F.col("review_mean") - F.col("stated_rating"))
    return out.orderBy(F.abs("gap").desc(), F.col("parent_asin").asc_nulls_last())


def monthly_review_trend(analytics: DataFrame) -> DataFrame:
    """Per UTC calendar month: reviews, average rating and verified reviews."""
    return summarize(
        analytics.where(F.col("review_timestamp").isNotNull()),
        [utc_month(F.col("review_timestamp")).alias("month")],
        [
            review_count(),
            F.avg("rating").alias("average_rating"),
            F.count_if(F.col("verified_purchase")).alias("verified_reviews"),
        ],
        order=[F.col("month").asc()],
    )


def user_activity_summary(analytics: DataFrame) -> DataFrame:
    """Per reviewer (NULL is one group): reviews, distinct products, average
    rating, helpful votes received and first and last review time."""
    return summarize(
        analytics,
        ["user_id"],
        [
            review_count(),
            F.count_distinct("parent_asin").alias("products"),
            F.avg("rating").alias("average_rating"),
            F.sum("helpful_vote").alias("total_helpful_votes"),
            F.min("review_timestamp").alias("first_review"),
            F.max("review_timestamp").alias("last_review"),
        ],
    )


def top_products_per_category(analytics: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most reviewed products within each main category, ranked 1..n.

    The per-product aggregate is partial on the map side; the per-category
    ranking then runs over one row per product, and Spark pushes the
    ``rank <= n`` limit below the category shuffle.
    """
    per_product = analytics.groupBy("main_category", "parent_asin", "product_title").agg(
        review_count(), rounded_mean(F.col("rating"), 2).alias("average_rating")
    )
    w = Window.partitionBy("main_category").orderBy(
        F.col("review_count").desc(), F.col("parent_asin").asc_nulls_last(), F.col("product_title").asc_nulls_last()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "main_category", F.col("rank").cast("int").alias("rank"), "parent_asin", "product_title",
        "review_count", "average_rating",
    )


def store_category_rollup(analytics: DataFrame) -> DataFrame:
    """Reviews and average rating per (category, store), per category and overall."""
    rolled = analytics.rollup("main_category", "store").agg(
        review_count(),
        F.avg("rating").alias("average_rating"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "category").otherwise("all")
    return rolled.select(level.alias("level"), "main_category", "store", "review_count", "average_rating")


# Count column of each price band, in band order.
PRICE_BAND_COLUMNS = ("missing_or_zero", "under_10", "from_10_to_24_99", "from_25_to_49_99", "from_50")


def price_band_by_category(analytics: DataFrame) -> DataFrame:
    """Per main category, one review-count column per uncapped price band."""
    band = price_band(F.col("price"))
    counts = [F.count_if(band == F.lit(label)).alias(col) for label, col in zip(PRICE_BANDS, PRICE_BAND_COLUMNS)]
    return analytics.groupBy("main_category").agg(*counts, review_count()).withColumnRenamed(
        "review_count", "total"
    )


def rating_distribution_by_category(analytics: DataFrame) -> DataFrame:
    """Per main category, reviews per whole star (4.5 counts as 4)."""
    star = F.floor(F.col("rating"))
    counts = [F.count_if(star == s).alias(f"stars_{s}") for s in range(1, 6)]
    return analytics.groupBy("main_category").agg(*counts)


def verified_share_by_store(analytics: DataFrame, min_reviews: int = 100) -> DataFrame:
    """Stores with at least ``min_reviews`` reviews: verified share and the rating
    of verified against other reviews (NULL flags count as not verified)."""
    verified = F.col("verified_purchase").eqNullSafe(F.lit(True))
    return summarize(
        analytics,
        ["store"],
        [
            review_count(),
            (F.count_if(verified) / F.count(F.lit(1))).alias("verified_share"),
            F.avg(F.when(verified, F.col("rating"))).alias("verified_rating"),
            F.avg(F.when(~verified, F.col("rating"))).alias("other_rating"),
        ],
        where=F.col("review_count") >= min_reviews,
    )


def approx_distinct_reviewers_by_category(analytics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per main category: exact reviews and a HyperLogLog++ estimate of distinct
    reviewers (``rsd`` is the relative standard deviation; sparse mode makes
    small counts exact or nearly so). Memory per group is fixed, whatever the
    number of reviewers."""
    with_user = analytics.where(F.col("user_id").isNotNull())
    return with_user.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", rsd).alias("reviewers"),
    )


# ------------------------------------------------------------------ feature table


def rating_bin_distribution(features: DataFrame) -> DataFrame:
    """Joined reviews per rating band, ordered by band label: High, Low, Medium."""
    return summarize(features, ["rating_bin"], [F.count(F.lit(1)).alias("count")], order=[F.col("rating_bin").asc()])


def price_bin_distribution(features: DataFrame) -> DataFrame:
    """Joined reviews per band of the capped price, ordered by band label."""
    return summarize(features, ["price_bin"], [F.count(F.lit(1)).alias("count")], order=[F.col("price_bin").asc()])


def verified_encoding_counts(features: DataFrame) -> DataFrame:
    """Joined reviews per (imputed flag, code) pair."""
    return summarize(
        features, ["verified_purchase_clean", "verified_purchase_encoded"], [F.count(F.lit(1)).alias("count")]
    )


# Columns of the feature preview, which are also its sort keys in this order.
PREVIEW_COLUMNS = (
    "parent_asin",
    "product_title",
    "rating",
    "rating_bin",
    "helpful_vote_clean",
    "helpful_vote_capped",
    "verified_purchase_encoded",
    "price_imputed",
    "price_capped",
    "price_normalized",
    "price_bin",
    "main_category",
    "store_clean",
)


def feature_preview(features: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` feature rows ordered by all preview columns, NULLs last."""
    return features.select(*PREVIEW_COLUMNS).orderBy(*[F.col(c).asc_nulls_last() for c in PREVIEW_COLUMNS]).limit(n)


def top_stores(features: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` stores by joined reviews, with unrounded average rating."""
    return summarize(
        features,
        ["store_clean"],
        [review_count(), F.avg("rating").alias("average_review_rating")],
        order=[F.col("review_count").desc(), F.col("store_clean").asc_nulls_last()],
        limit=n,
    )


def top_categories(features: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` main categories by joined reviews (ranked by count, not rating)."""
    return summarize(
        features,
        ["main_category"],
        [review_count(), F.avg("rating").alias("average_rating")],
        order=[F.col("review_count").desc(), F.col("main_category").asc_nulls_last()],
        limit=n,
    )


def verified_summary(features: DataFrame) -> DataFrame:
    """Joined reviews and unrounded average rating per imputed verified flag."""
    return summarize(
        features,
        ["verified_purchase_clean"],
        [review_count(), F.avg("rating").alias("average_rating")],
        order=[F.col("review_count").desc(), F.col("verified_purchase_clean").asc()],
    )
