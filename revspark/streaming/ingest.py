"""Streaming ingestion of landed review files and metadata lines into keyed
clean tables.

Reviews: each micro-batch is validated (product key, rating in [1, 5]) and
merged into the review table keyed by (user_id, parent_asin, timestamp),
partitioned by periods of review time (see ``ReviewLayout``). The survivor of a key is the
one ``clean_reviews_build`` keeps (best rating, then raw helpful votes, then
verified first, NULLs last), so a later, better copy replaces an earlier one
and a late row, however late, still counts.

Products: metadata lines are parsed in each micro-batch and merged into the
product table keyed by parent_asin, partitioned by a hash bucket of the key,
with the product survivor order; the arrival order of lines does not matter.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revspark.functions.columns import UNKNOWN_CATEGORY, UNKNOWN_PRODUCT, UNKNOWN_STORE, with_placeholder
from revspark.functions.time import review_time
from revspark.operators import cleaning
from revspark.schemas import REVIEW_KEY, REVIEW_SCHEMA
from revspark.streaming.merge import create_keyed_table, hash_bucket, merge_best, read_keyed_table, table_layout

MILLIS_PER_DAY = 86_400_000
PRODUCT_BUCKETS = 64
NO_PERIOD = -1_000_000


@dataclass(frozen=True)
class ReviewLayout:
    """How review rows are partitioned: periods of ``period_days`` days of
    review time, each split into ``buckets`` hash buckets of the review key.

    The partition is a function of the review key, so every copy of a key
    shares one partition. Coarse periods suit small tables; a large table wants
    partitions of a few gigabytes, e.g. one-day periods split into 64 buckets, so
    that a late row refreshes the reports of a small slice, not of a month.
    """

    period_days: int = 30
    buckets: int = 1

    def partition(self) -> Column:
        # Reviews without a time share a period of their own, so buckets split them too.
        period = F.coalesce(F.floor(F.col("timestamp") / F.lit(MILLIS_PER_DAY * self.period_days)), F.lit(NO_PERIOD))
        if self.buckets == 1:
            return period
        return period * F.lit(self.buckets) + hash_bucket(REVIEW_KEY, self.buckets)

    def describe(self) -> str:
        return json.dumps({"period_days": self.period_days, "buckets": self.buckets})

    @staticmethod
    def parse(text: str) -> "ReviewLayout":
        return ReviewLayout(**json.loads(text)) if text else ReviewLayout()

# Stored review columns: the key, the raw survivor fields and the review day.
REVIEW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("review_period", T.LongType()),
    ]
)

PRODUCT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("parent_asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_number", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("store", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def review_updates(batch: DataFrame, layout: ReviewLayout) -> DataFrame:
    """Valid rows of a batch, in the stored review layout."""
    valid = cleaning.valid_reviews(batch)
    return valid.select(
        *REVIEW_KEY,
        "rating",
        "helpful_vote",
        "verified_purchase",
        layout.partition().alias("review_period"),
    )


def create_review_table(spark: SparkSession, path: str, layout: ReviewLayout | None = None) -> None:
    layout = layout or ReviewLayout()
    create_keyed_table(spark, path, REVIEW_TABLE_SCHEMA, REVIEW_KEY, "review_period", layout.describe())


def merge_reviews(spark: SparkSession, batch: DataFrame, table_path: str) -> list:
    """Merge one batch of raw review rows into the review table, partitioned
    the way the table was created."""
    layout = ReviewLayout.parse(table_layout(spark, table_path))
    return merge_best(spark, review_updates(batch, layout), table_path, REVIEW_KEY)


def review_table(spark: SparkSession, table_path: str, periods: list | None = None) -> DataFrame:
    """The current reviews of the table, or of some of its partitions."""
    return read_keyed_table(spark, table_path, cleaning.review_survivor_order(), periods)


def clean_reviews_of(table: DataFrame, with_period: bool = False) -> DataFrame:
    """The clean-review columns of the stored review table (and its review
    period, when asked)."""
    return table.select(
        *(["review_period"] if with_period else []),
        "parent_asin",
        "user_id",
        "rating",
        F.coalesce(F.col("helpful_vote"), F.lit(0).cast("bigint")).alias("helpful_vote"),
        "verified_purchase",
        review_time(F.col("timestamp")).alias("review_timestamp"),
    )


def files_per_batch(spark: SparkSession, landing_dir: str, least: int = 2, batches: int = 6) -> int:
    """How many files a batch should take to bring a fair share of all that has landed.

    Each batch refreshes the review periods that it touches as a whole. If batches stayed
    small while files pile up, the same periods would be refreshed ever more often, and the
    work would grow with the square of the reviews."""
    landed = len(spark.read.schema(REVIEW_SCHEMA).parquet(landing_dir).inputFiles())
    return max(least, -(-landed // batches))


def start_review_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    after_merge: Callable[[SparkSession, str, int, list], None] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    layout: ReviewLayout | None = None,
) -> StreamingQuery:
    """Start a stream from the review files landing in ``landing_dir`` into the
    review table at ``table_path`` (created on first use, with ``layout``).

    Progress is kept in ``checkpoint_path``: after a stop, a restart resumes
    with the files not yet committed, and a batch that was cut short is
    replayed, which changes no current row. ``after_merge`` is
    called with (spark, table_path, batch_id, touched partitions) once the
    batch is merged, to refresh reports derived from the table.
    """
    if not exists(spark, table_path):
        create_review_table(spark, table_path, layout)
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = merge_reviews(spark, batch, table_path)
        if after_merge is not None:
            after_merge(spark, table_path, batch_id, touched)

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_review_table(spark: SparkSession, table_path: str) -> DataFrame:
    return clean_reviews_of(review_table(spark, table_path))


# ------------------------------------------------------------------- products


def product_updates(lines: DataFrame) -> DataFrame:
    """Parsed, keyed product records of a batch of metadata lines."""
    parsed = cleaning.parse_product_lines(lines).where(F.col("parent_asin").isNotNull())
    return parsed.select(
        "parent_asin", "title", "main_category", "average_rating", "rating_number", "price", "store",
        hash_bucket(["parent_asin"], PRODUCT_BUCKETS).alias("bucket"),
    )


def create_product_table(spark: SparkSession, path: str) -> None:
    create_keyed_table(spark, path, PRODUCT_TABLE_SCHEMA, ["parent_asin"], "bucket")


def merge_products(spark: SparkSession, lines: DataFrame, table_path: str) -> list:
    return merge_best(spark, product_updates(lines), table_path, ["parent_asin"])


def start_product_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw metadata text files (one JSON object per line) landing in
    ``landing_dir`` into the product table, upserting each product."""
    if not exists(spark, table_path):
        create_product_table(spark, table_path)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(landing_dir).select(
        "value", F.regexp_extract(F.col("_metadata.file_path"), r"category=([^/]+)", 1).alias("source_category")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_products(spark, batch, table_path)

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def product_dimension_of(table: DataFrame) -> DataFrame:
    """Clean product columns (placeholders, imputed price) of the product table."""
    return table.select(
        "parent_asin",
        with_placeholder(F.col("title"), UNKNOWN_PRODUCT).alias("product_title"),
        with_placeholder(F.col("main_category"), UNKNOWN_CATEGORY).alias("main_category"),
        F.col("average_rating").alias("product_average_rating"),
        "rating_number",
        cleaning.impute_price(F.col("price")).alias("price"),
        with_placeholder(F.col("store"), UNKNOWN_STORE).alias("store"),
    )


def product_table(spark: SparkSession, table_path: str) -> DataFrame:
    return product_dimension_of(read_keyed_table(spark, table_path, cleaning.product_survivor_order()))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)

