"""The raw inputs of a data folder, read with explicit schemas.

A data folder holds ``reviews``, ``product_lines`` and ``category_files``, each
stored as Parquet (``<folder>/<name>.parquet``); ``plans.landing`` makes such a folder
from the original category files. It may also hold a second delivery, ``new_reviews`` and
``new_product_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revspark.sources.readers import read_category_files, read_product_lines, read_reviews


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, table_path(data_dir, "reviews"))


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_product_lines(spark, table_path(data_dir, "product_lines"))


def category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_category_files(spark, table_path(data_dir, "category_files"))


def second_delivery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reviews and metadata lines of the second delivery, in the form of the first ones."""
    lines = read_product_lines(spark, table_path(data_dir, "new_product_lines"))
    return read_reviews(spark, table_path(data_dir, "new_reviews")), lines
