"""From the original per-category files to a data folder, and on to the reports.

Every category comes as two gzip JSON Lines files, one of reviews and one of product
metadata, and a manifest lists them. Landing turns them into the Parquet tables that all
other jobs read, so ``land_category_files`` is where a new data set starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.operators.landing import review_line_outcomes, review_records
from revspark.plans import inputs
from revspark.plans.jobs import run_analytics_reports
from revspark.schemas import CATEGORY_FILE_SCHEMA, PRODUCT_LINE_SCHEMA
from revspark.sources.readers import read_product_lines
from revspark.sources.writers import write_table


def listed_lines(spark: SparkSession, category_files: DataFrame, file_column: str, files_root: str) -> DataFrame:
    """The raw lines of every file that the manifest names in ``file_column``, with their category.

    The manifest has one row per category and is read by the driver. A gzip file cannot
    be split, so each file or part is one task that streams through it.
    """
    files = category_files.select("source_category", file_column).collect()
    parts = [
        read_product_lines(spark, f"{files_root.rstrip('/')}/{path}", fmt="text", source_category=category) for category, path in files
    ]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], PRODUCT_LINE_SCHEMA))


def land_category_files(spark: SparkSession, category_files: DataFrame, files_root: str, out_dir: str) -> DataFrame:
    """Land the files of every listed category as the tables of a new data folder.

    ``out_dir`` then holds ``reviews``, ``product_lines`` and ``category_files`` and can
    be given to every other job. Paths in the manifest are relative to ``files_root``.
    Returns the landed reviews.
    """
    reviews = review_records(listed_lines(spark, category_files, "review_file", files_root))
    write_table(reviews, inputs.table_path(out_dir, "reviews"))
    write_table(listed_lines(spark, category_files, "meta_file", files_root), inputs.table_path(out_dir, "product_lines"))
    typed = [F.col(field.name).cast(field.dataType) for field in CATEGORY_FILE_SCHEMA]  # a manifest may be plain text
    write_table(category_files.select(typed), inputs.table_path(out_dir, "category_files"))
    return inputs.reviews(spark, out_dir)


def analysis_from_files(spark: SparkSession, category_files: DataFrame, files_root: str, out_dir: str) -> DataFrame:
    """Land the listed files, join them, write the six analytics reports, and account for every review line.

    The landed tables go to ``out_dir/landed``, the reports to ``out_dir/reports``.
    Returns the number of lines per category and outcome.
    """
    landed = f"{out_dir.rstrip('/')}/landed"
    reviews = land_category_files(spark, category_files, files_root, landed)
    run_analytics_reports(spark, landed, f"{out_dir.rstrip('/')}/reports").collect()
    lines = listed_lines(spark, category_files, "review_file", files_root)
    return review_line_outcomes(lines, reviews, inputs.product_lines(spark, landed))
