"""Merge landed days of reviews into a review table keyed by review key, the
newest landed version winning.

Each landed day (UTC date of ``landed_at``) is one batch and has a folder of its
own in the table, so a merge writes only the rows of its day and a rerun replaces
just that folder: no stored row of another day is ever touched. The table's
current rows are the best version per review key over all folders: the greatest
``landed_at``, then the best rating, helpful votes and verified flag, NULLs last,
then category, title and text, so that the winner is always one definite row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators import cleaning
from revspark.schemas import REVIEW_KEY

MICROS_PER_DAY = 86_400_000_000

UPSERT_COLUMNS = (
    "user_id",
    "parent_asin",
    "timestamp",
    "rating",
    "title",
    "text",
    "helpful_vote",
    "verified_purchase",
    "source_category",
    "landed_at",
)


def newest_first() -> tuple[Column, ...]:
    return (
        F.col("landed_at").desc_nulls_last(),
        *cleaning.review_survivor_order(),
        F.col("source_category").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
    )


def landed_day(landed_at: Column) -> Column:
    """Days since the epoch of the UTC date of ``landed_at``."""
    micros = F.unix_micros(landed_at)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def _write_days(reviews: DataFrame, table_path: str) -> None:
    valid = cleaning.valid_reviews(reviews).where(F.col("landed_at").isNotNull())
    rows = valid.select(*UPSERT_COLUMNS, landed_day(F.col("landed_at")).alias("landed_day"))
    # Rebalancing keeps a day in few files, yet splits a day with very many rows.
    writer = rows.hint("rebalance", "landed_day").write.partitionBy("landed_day")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_path)


def merge_landed_day(reviews: DataFrame, table_path: str, day: int) -> None:
    """Merge the reviews of one landed day (days since the epoch); a rerun is a no-op."""
    start, end = (F.timestamp_micros(F.lit(d * MICROS_PER_DAY)) for d in (day, day + 1))
    _write_days(reviews.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)), table_path)


def merge_all_landed(reviews: DataFrame, table_path: str) -> None:
    """Merge every landed day, each into its own folder, in one job."""
    _write_days(reviews, table_path)


def upserted_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of every review in the table."""
    stored = spark.read.parquet(table_path).select(*UPSERT_COLUMNS)
    return cleaning.keep_best_per_key(stored, list(REVIEW_KEY), newest_first())
