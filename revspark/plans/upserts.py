"""Keyed upsert jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.plans import inputs
from revspark.plans.storage import new_table_path
from revspark.streaming import upsert


def review_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed day of reviews into a new keyed review table, and return
    the table: one row per review key, the newest landed version winning."""
    table = new_table_path(spark, "review-upserts")
    upsert.merge_all_landed(inputs.reviews(spark, data_dir), table)
    return upsert.upserted_reviews(spark, table)
