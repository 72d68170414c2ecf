"""Explicit schemas of the inputs and of the tables the jobs build.

Every reader applies one of these instead of inferring types, so a single odd
value (a quoted number, say) can never change the type of a whole column.
"""

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("source_category", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PRODUCT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_category", T.StringType()),
    ]
)

CATEGORY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source_category", T.StringType()),
        T.StructField("review_file", T.StringType()),
        T.StructField("meta_file", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)

# The review key: one review is one (user, product, review time) triple.
REVIEW_KEY = ("user_id", "parent_asin", "timestamp")

# Top-level metadata fields the jobs read, with the type each one is parsed to.
PRODUCT_FIELDS = (
    ("parent_asin", T.StringType()),
    ("title", T.StringType()),
    ("main_category", T.StringType()),
    ("average_rating", T.DoubleType()),
    ("rating_number", T.LongType()),
    ("price", T.DoubleType()),
    ("store", T.StringType()),
)

CLEAN_REVIEW_COLUMNS = (
    "parent_asin",
    "user_id",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "review_timestamp",
)

PRODUCT_DIMENSION_COLUMNS = (
    "parent_asin",
    "product_title",
    "main_category",
    "product_average_rating",
    "rating_number",
    "price",
    "store",
)

ANALYTICS_COLUMNS = CLEAN_REVIEW_COLUMNS + PRODUCT_DIMENSION_COLUMNS[1:]

REVIEW_FEATURE_COLUMNS = (
    "parent_asin",
    "asin",
    "user_id",
    "rating",
    "rating_bin",
    "review_title",
    "review_text",
    "helpful_vote_clean",
    "helpful_vote_capped",
    "verified_purchase_clean",
    "verified_purchase_encoded",
    "review_timestamp",
)

PRODUCT_FEATURE_COLUMNS = (
    "parent_asin",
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

FEATURE_COLUMNS = REVIEW_FEATURE_COLUMNS + PRODUCT_FEATURE_COLUMNS[1:]
