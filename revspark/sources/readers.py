"""Readers for the three inputs.

Reviews land either as Parquet (the storage format the jobs prefer: columnar,
splittable, with filter and column pushdown) or as the original JSON Lines
files. Product metadata is read as raw text lines, never parsed on read, so a
line with repeated nested keys cannot break the scan. Each reader applies an
explicit schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.schemas import CATEGORY_FILE_SCHEMA, PRODUCT_LINE_SCHEMA, REVIEW_SCHEMA


def _paths(path: str | Iterable[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_reviews(spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Review records from one or many files or folders.

    ``fmt="json"`` reads JSON Lines (gzip or plain) in Spark's permissive mode:
    an unparseable line becomes a row of NULLs and a blank line is skipped.
    """
    reader = spark.read.schema(REVIEW_SCHEMA)
    if fmt == "json":
        return reader.json(_paths(path))
    return reader.format(fmt).load(_paths(path))


def read_product_lines(
    spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet", source_category: str | None = None
) -> DataFrame:
    """Raw metadata lines as ``(value, source_category)``.

    ``fmt="text"`` reads JSON Lines files as text, one row per line, blank and
    broken lines included; ``source_category`` then labels every line.
    """
    if fmt == "text":
        lines = spark.read.text(_paths(path))
        return lines.select("value", F.lit(source_category).cast("string").alias("source_category"))
    return spark.read.schema(PRODUCT_LINE_SCHEMA).format(fmt).load(_paths(path))


def read_category_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The manifest of per-category review and metadata files."""
    return spark.read.schema(CATEGORY_FILE_SCHEMA).format(fmt).load(path)


def combine_category_reviews(reviews: DataFrame, category_files: DataFrame) -> DataFrame:
    """Bag of every review row whose category is listed, plus its display name.

    Nothing is cleaned, deduplicated or cast: exact repeats and the same review
    under two categories are all kept. The manifest is a fixed, small list of
    categories (one row per category file), so it is broadcast and the review
    side is never shuffled.
    """
    names = category_files.select("source_category", "display_name").dropDuplicates(["source_category"])
    return reviews.join(F.broadcast(names), "source_category", "inner").select(
        *[c for c in reviews.columns], "display_name"
    )
