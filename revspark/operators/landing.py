"""Typed review records from the raw JSON lines of a category's review file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.functions.product_json import is_complete_json_object
from revspark.operators import cleaning
from revspark.schemas import REVIEW_SCHEMA

# What a review line itself states; the category and the landing time come from outside.
RECORD_SCHEMA = T.StructType([f for f in REVIEW_SCHEMA if f.name not in ("source_category", "landed_at")])

OUTCOMES = ("blank", "broken", "no_product_key", "invalid_rating", "repeated", "no_product", "joined")


def is_blank(value: Column) -> Column:
    """NULL, empty or nothing but white space."""
    return ~F.coalesce(value.rlike(r"\S"), F.lit(False))


def review_records(lines: DataFrame) -> DataFrame:
    """One review, in the form of the reviews table, per non-blank line of ``lines``
    (``value``, ``source_category``); nothing is validated or deduplicated.

    A value of the wrong type, such as a quoted number, makes its own field NULL. A line
    that is not exactly one JSON object has NULL in every field that it should state.
    """
    complete = F.when(is_complete_json_object(F.col("value")), F.col("value"))
    parsed = lines.where(~is_blank(F.col("value"))).select(
        F.from_json(complete, RECORD_SCHEMA).alias("record"), "source_category", F.current_timestamp().alias("landed_at")
    )
    rating = F.col("record.rating")
    finite = F.when(F.abs(rating) < float("inf"), rating)  # the text "NaN" would pass as a number
    fields = [finite.alias("rating"), *(f"record.{name}" for name in RECORD_SCHEMA.names[1:])]
    return parsed.select(*fields, "source_category", "landed_at")


def review_line_outcomes(lines: DataFrame, landed: DataFrame, product_lines: DataFrame) -> DataFrame:
    """How many review lines of each category end up where: ``source_category``, ``outcome``, ``lines``.

    A line counts under the first outcome that fits: blank, broken, without a product
    key, with an invalid rating, a repeat of a review whose better copy is kept, without
    a known product, or joined. ``landed`` holds the records of ``lines``. Only counts
    per category and product are joined, so a product with very many reviews moves as
    one row per category.
    """
    text = F.col("value")
    read = lines.groupBy("source_category").agg(
        F.count_if(is_blank(text)).alias("blank"),
        F.count_if(~is_blank(text) & ~is_complete_json_object(text)).alias("broken"),
    )
    keyed, rated = cleaning.has_product_key(F.col("parent_asin")), cleaning.has_valid_rating(F.col("rating"))
    checked = landed.groupBy("source_category").agg(
        F.count_if(~keyed).alias("keyless"), F.count_if(keyed & ~rated).alias("invalid_rating"), F.count_if(keyed & rated).alias("valid")
    )
    columns = ["user_id", "parent_asin", "timestamp", "rating", "helpful_vote", "verified_purchase", "source_category"]
    kept = cleaning.keep_best_per_key(
        cleaning.valid_reviews(landed).select(columns), columns[:3], (*cleaning.review_survivor_order(), F.col("source_category").asc())
    )
    products = cleaning.product_dimension(product_lines).select("parent_asin", F.lit(True).alias("known"))
    per_product = kept.groupBy("source_category", "parent_asin").agg(F.count(F.lit(1)).alias("kept"))
    joined = per_product.join(products, "parent_asin", "left").groupBy("source_category").agg(
        F.sum("kept").alias("kept"), F.sum(F.when(F.col("known"), F.col("kept")).otherwise(0)).alias("joined")
    )
    counts = read.join(checked, "source_category", "left").join(joined, "source_category", "left").na.fill(0)
    numbers = {
        "no_product_key": F.col("keyless") - F.col("broken"),
        "repeated": F.col("valid") - F.col("kept"),
        "no_product": F.col("kept") - F.col("joined"),
    }
    outcomes = [F.struct(F.lit(name).alias("outcome"), numbers.get(name, F.col(name)).alias("lines")) for name in OUTCOMES]
    return counts.select("source_category", F.inline(F.array(*outcomes))).where(F.col("lines") > 0)
