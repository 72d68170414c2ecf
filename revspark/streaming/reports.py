"""Reports kept current while reviews land as a stream.

Every report stream runs the review ingestion of ``ingest`` and, after each
merged batch, refreshes its report from the keyed review table joined to a
fixed clean product table. Because the table holds one survivor per review
key, a re-crawl that changes votes replaces its earlier copy instead of adding
to it, and a late row counts whenever it arrives.

Whole reports (top products, stores, rating distribution) are kept as partial
sums per review period, refreshed only for the periods a batch touched, and
finished into a new folder per batch (``<report_root>/batch=<id>``); the
latest complete folder is the current report. The daily activity table is refreshed only for
the review periods the batch touched, since both tables are partitioned by
review period.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revspark.streaming import ingest

SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class StreamingReport:
    """A report kept from per-period partial sums.

    ``keys`` are the group columns of the analytics rows; the partial table
    holds, per review period and group, the review count and the sums of
    rating and helpful votes. ``finish`` turns the groups' totals
    (``review_count``, ``rating_sum``, ``helpful_votes``) into the report.

    Partial sums per product hold no product columns: with ``products_last`` the products
    join the totals, so that no title is stored or moved for every product and period.
    """

    keys: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]
    products_last: bool = False


def _partials(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy("review_period", *keys).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        F.sum("helpful_vote").alias("helpful_votes"),
    )


def _totals(partials: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum("review_count").alias("review_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("helpful_votes").alias("helpful_votes"),
    )


def with_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Join the products by a shuffle: a broadcast would collect them on the driver again for every batch."""
    return rows.join(products.hint("merge"), "parent_asin", "inner")


def _finish_top_products(totals: DataFrame, min_reviews: int = 50, n: int = 20) -> DataFrame:
    out = totals.where(F.col("review_count") >= min_reviews).select(
        "parent_asin",
        "product_title",
        "store",
        "review_count",
        F.round(F.col("rating_sum") / F.col("review_count"), 2).alias("average_review_rating"),
    )
    return out.orderBy(F.col("review_count").desc(), F.col("parent_asin").asc_nulls_last()).limit(n)


def _finish_store_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "store",
        "review_count",
        (F.col("rating_sum") / F.col("review_count")).alias("average_rating"),
        F.col("helpful_votes").alias("total_helpful_votes"),
    )


def _finish_rating_distribution(totals: DataFrame) -> DataFrame:
    return totals.select("rating", "review_count").orderBy("rating")


# The reports kept current by a stream, by name.
TOP_PRODUCTS = StreamingReport(("parent_asin",), _finish_top_products, products_last=True)
STORE_TOTALS = StreamingReport(("store",), _finish_store_totals)
RATING_DISTRIBUTION = StreamingReport(("rating",), _finish_rating_distribution)


def start_report_stream(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    table_path: str,
    report_root: str,
    checkpoint_path: str,
    report: StreamingReport,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream reviews into the review table and keep ``report`` current.

    After each merged batch, the partial sums of the review periods the batch
    touched are recomputed from those partitions of the review table (joined
    to the products) and swapped into ``<report_root>/partials``; the report
    is then finished from all partials into ``<report_root>/batch=<id>``. The
    work per batch follows the partitions the batch touched, not the whole
    table, and replaying a batch recomputes the same partials.
    """
    partials_path = f"{report_root}/partials"
    if not ingest.exists(spark, table_path):
        ingest.create_review_table(spark, table_path)

    def partials_of(table: DataFrame) -> DataFrame:
        rows = ingest.clean_reviews_of(table, with_period=True)
        return _partials(rows if report.products_last else with_products(rows, products), report.keys)

    schema = partials_of(ingest.review_table(spark, table_path, [])).schema
    if not ingest.exists(spark, partials_path):
        spark.createDataFrame([], schema).write.partitionBy("review_period").parquet(partials_path)

    def refresh(spark: SparkSession, path: str, batch_id: int, touched: list) -> None:
        if touched:
            changed = partials_of(ingest.review_table(spark, path, touched))
            changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "review_period"
            ).parquet(partials_path)
        partials = spark.read.schema(schema).parquet(partials_path)
        totals = _totals(partials, report.keys)
        out = report.finish(with_products(totals, products) if report.products_last else totals)
        out.write.mode("overwrite").parquet(f"{report_root}/batch={batch_id}")

    return ingest.start_review_stream(
        spark, landing_dir, table_path, checkpoint_path, refresh, max_files_per_trigger=max_files_per_trigger
    )


def latest_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The report of the latest batch that finished writing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(report_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        raise ValueError(f"no finished report under {report_root}")
    return spark.read.parquet(f"{report_root}/batch={max(done)}")


# ------------------------------------------------------------- daily windows


def daily_activity(table: DataFrame) -> DataFrame:
    """Per review partition and day (UTC): reviews, rating sum and votes. A
    day lies in one partition, or in several buckets of one period."""
    timed = table.where(F.col("timestamp").isNotNull())
    day = F.floor(F.col("timestamp") / F.lit(ingest.MILLIS_PER_DAY))
    return timed.groupBy("review_period", day.alias("review_day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("rating").alias("rating_sum"),
        F.sum(F.coalesce(F.col("helpful_vote"), F.lit(0))).alias("helpful_votes"),
    )


def start_daily_window_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    days_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream reviews into the review table and keep one row per review day in
    ``days_path``, rewriting a day's row whenever rows for it arrive, however
    late. Only the review periods the batch touched are recomputed, from their
    partitions of the review table."""

    def refresh(spark: SparkSession, path: str, batch_id: int, touched: list) -> None:
        if not touched:
            return
        daily_activity(ingest.review_table(spark, path, touched)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "review_period"
        ).parquet(days_path)

    return ingest.start_review_stream(
        spark, landing_dir, table_path, checkpoint_path, refresh, max_files_per_trigger=max_files_per_trigger
    )


def daily_windows(spark: SparkSession, days_path: str) -> DataFrame:
    """The daily activity table: day (UTC midnight), reviews, rating, votes."""
    days = spark.read.parquet(days_path).groupBy("review_day").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("helpful_votes").alias("helpful_votes"),
    )
    return days.select(
        F.timestamp_seconds(F.col("review_day") * F.lit(SECONDS_PER_DAY)).alias("day"),
        F.col("reviews").cast("bigint").alias("reviews"),
        (F.col("rating_sum") / F.col("reviews")).alias("average_rating"),
        F.col("helpful_votes").cast("bigint").alias("helpful_votes"),
    )
