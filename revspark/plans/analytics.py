"""The analytics job: clean reviews and products, join them, store the joined
table once, expose it to SQL and answer the reports on it.

Every job function takes ``(spark, data_dir)`` and returns a DataFrame. Built
tables are written once per application under the session's checkpoint folder
and read back, so the reports share one stored join instead of each re-reading
and re-parsing the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.operators import cleaning, joins
from revspark.operators import reports as R
from revspark.plans import inputs
from revspark.plans.storage import built_table, new_table_path
from revspark.schemas import ANALYTICS_COLUMNS
from revspark.sources.writers import write_table

# Name under which SQL reports find the joined table.
ANALYTICS_VIEW = "reviews_joined"


def analytics_rows(
    reviews: DataFrame, product_lines: DataFrame, hot_threshold: int = joins.HOT_THRESHOLD
) -> DataFrame:
    """Clean reviews joined to clean products on exact parent_asin ('' included).

    Both sides are deduplicated first, so the many-to-one join cannot fan out.
    Products with at least ``hot_threshold`` raw reviews join through a
    broadcast of their (bounded) product rows; the rest through a shuffle join,
    which adaptive execution may still turn into a broadcast when the products
    measure small at run time.
    """
    clean = cleaning.clean_reviews(reviews)
    products = cleaning.product_dimension(product_lines)
    hot = joins.hot_keys(reviews, "parent_asin", hot_threshold)
    return joins.join_splitting_hot_keys(clean, products, "parent_asin", hot).select(*ANALYTICS_COLUMNS)


def inputs_key(data_dir: str) -> tuple:
    """Identity of the raw inputs a stored table was built from."""
    return (inputs.table_path(data_dir, "reviews"), inputs.table_path(data_dir, "product_lines"))


def analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored analytics table of ``data_dir``, built on first use."""

    def build(path: str) -> None:
        rows = analytics_rows(inputs.reviews(spark, data_dir), inputs.product_lines(spark, data_dir))
        write_table(rows, path)

    return built_table(spark, "analytics", inputs_key(data_dir), build)


def clean_reviews_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews (valid, one per review key) as a table."""
    path = new_table_path(spark, "clean-reviews")
    write_table(cleaning.clean_reviews(inputs.reviews(spark, data_dir)), path)
    return spark.read.parquet(path)


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean products (one per parent_asin) as a table."""
    path = new_table_path(spark, "products")
    write_table(cleaning.product_dimension(inputs.product_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def analytics_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the joined table and register it as ``reviews_joined``."""
    table = analytics_table(spark, data_dir)
    table.createOrReplaceTempView(ANALYTICS_VIEW)
    return table


def joined_view_sql(spark: SparkSession, data_dir: str, statement: str | None = None) -> DataFrame:
    """Answer an analyst's SQL statement over the ``reviews_joined`` view.

    Without a statement, answers a sample question: reviews and average rating
    per rating band and verified flag.
    """
    analytics_table_build(spark, data_dir)
    if statement is None:
        statement = f"""
            SELECT CASE WHEN rating <= 2 THEN 'Low' WHEN rating <= 4 THEN 'Medium' ELSE 'High' END AS rating_band,
                   verified_purchase,
                   COUNT(*) AS review_count,
                   AVG(rating) AS average_rating
            FROM {ANALYTICS_VIEW}
            GROUP BY 1, 2
            ORDER BY 1, 2
        """
    return spark.sql(statement)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(analytics_table(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.store_performance(analytics_table(spark, data_dir))


def verified_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.verified_comparison(analytics_table(spark, data_dir))


def price_range_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_range_analysis(analytics_table(spark, data_dir))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_analysis(analytics_table(spark, data_dir))


def most_helpful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_helpful_products(analytics_table(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_distribution(analytics_table(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_titles(analytics_table(spark, data_dir))


def store_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.store_ratings(analytics_table(spark, data_dir))


def verified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.verified_ratings(analytics_table(spark, data_dir))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_ratings(analytics_table(spark, data_dir))


def top_helpful_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_helpful_totals(analytics_table(spark, data_dir))


def product_rating_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_rating_consistency(analytics_table(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_review_trend(analytics_table(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_activity_summary(analytics_table(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products_per_category(analytics_table(spark, data_dir))


def store_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.store_category_rollup(analytics_table(spark, data_dir))


def price_band_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_band_by_category(analytics_table(spark, data_dir))


def rating_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_distribution_by_category(analytics_table(spark, data_dir))


def verified_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.verified_share_by_store(analytics_table(spark, data_dir))


def approx_distinct_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_reviewers_by_category(analytics_table(spark, data_dir))
