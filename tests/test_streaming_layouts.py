"""Streams and merges give the same tables under a bucketed layout (review
periods split into hash buckets) as batch jobs over the whole input."""

import uuid

from pyspark.sql import functions as F

from revspark.operators import cleaning
from revspark.operators.reports import top_products
from revspark.plans import inputs
from revspark.plans.analytics import analytics_rows
from revspark.plans.storage import checkpoint_root
from revspark.schemas import REVIEW_SCHEMA
from revspark.streaming import ingest
from revspark.streaming import reports as SR
from revspark.streaming.merge import rewrite_keyed_table
from tests.conftest import rows_of_spark

FINE = ingest.ReviewLayout(period_days=90, buckets=4)


def _work(spark):
    return f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"


def _land(reviews, landing, parts):
    # Split by a hash of the whole row into separately written slices.
    sliced = reviews.withColumn("_s", F.pmod(F.xxhash64(*reviews.columns[:8]), F.lit(parts)))
    for i in range(parts):
        sliced.where(F.col("_s") == i).drop("_s").write.parquet(f"{landing}/slice={i}")


def test_daily_windows_with_fine_layout(spark, odd):
    reviews = inputs.reviews(spark, odd)
    work = _work(spark)
    _land(reviews, f"{work}/landing", 3)
    ingest.create_review_table(spark, f"{work}/table", FINE)
    query = SR.start_daily_window_stream(
        spark, f"{work}/landing", f"{work}/table", f"{work}/days", f"{work}/ckpt", max_files_per_trigger=1
    )
    query.awaitTermination()
    got = {r.day: r for r in SR.daily_windows(spark, f"{work}/days").collect()}
    clean = cleaning.clean_reviews(reviews).where(F.col("review_timestamp").isNotNull())
    day = F.timestamp_seconds(F.floor(F.unix_seconds("review_timestamp") / 86400) * 86400)
    want = {
        r.day: r
        for r in clean.groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a"), F.sum("helpful_vote").alias("v"))
        .collect()
    }
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert (got[k].reviews, got[k].helpful_votes) == (w.n, w.v)
        assert abs(got[k].average_rating - w.a) < 1e-9


def test_review_stream_with_fine_layout_equals_batch(spark, odd):
    reviews = inputs.reviews(spark, odd)
    work = _work(spark)
    _land(reviews, f"{work}/landing", 3)
    ingest.create_review_table(spark, f"{work}/table", FINE)
    ingest.start_review_stream(spark, f"{work}/landing", f"{work}/table", f"{work}/ckpt").awaitTermination()
    got = sorted(rows_of_spark(ingest.clean_review_table(spark, f"{work}/table")), key=repr)
    want = sorted(rows_of_spark(cleaning.clean_reviews(reviews)), key=repr)
    assert got == want


def test_a_merge_stopped_half_way_and_replayed_loses_and_doubles_nothing(spark, odd):
    reviews = inputs.reviews(spark, odd)
    table = f"{_work(spark)}/table"
    ingest.create_review_table(spark, table, FINE)
    first = reviews.where(F.pmod(F.xxhash64("user_id", "timestamp"), F.lit(2)) == 0)
    ingest.merge_reviews(spark, first, table)
    # The second merge stops when only some of its files are stored, then runs again in full.
    ingest.merge_reviews(spark, reviews.where("rating >= 4"), table)
    ingest.merge_reviews(spark, reviews, table)
    want = sorted(rows_of_spark(cleaning.clean_reviews(reviews)), key=repr)
    assert sorted(rows_of_spark(ingest.clean_review_table(spark, table)), key=repr) == want
    rewrite_keyed_table(spark, table, f"{table}-new", cleaning.review_survivor_order())
    assert sorted(rows_of_spark(ingest.clean_review_table(spark, f"{table}-new")), key=repr) == want
    assert spark.read.parquet(f"{table}-new").count() == len(want) < spark.read.parquet(table).count()


def test_product_report_keeps_partial_sums_without_product_columns(spark, odd):
    reviews, products = inputs.reviews(spark, odd), cleaning.product_dimension(inputs.product_lines(spark, odd))
    work = _work(spark)
    _land(reviews, f"{work}/landing", 2)
    SR.start_report_stream(
        spark, f"{work}/landing", products, f"{work}/table", f"{work}/report", f"{work}/ckpt", SR.TOP_PRODUCTS
    ).awaitTermination()
    stored = spark.read.parquet(f"{work}/report/partials").columns
    assert sorted(stored) == ["helpful_votes", "parent_asin", "rating_sum", "review_count", "review_period"]
    want = top_products(analytics_rows(reviews, inputs.product_lines(spark, odd)))
    assert sorted(rows_of_spark(SR.latest_report(spark, f"{work}/report"))) == sorted(rows_of_spark(want))


def test_batches_join_products_without_collecting_them_on_the_driver(spark, odd):
    reviews = cleaning.clean_reviews(inputs.reviews(spark, odd))
    products = cleaning.product_dimension(inputs.product_lines(spark, odd))
    joined = SR.with_products(reviews, products)
    want = reviews.join(products, "parent_asin")
    assert sorted(rows_of_spark(joined), key=repr) == sorted(rows_of_spark(want), key=repr)
    assert "BroadcastExchange" in want._jdf.queryExecution().toString()  # small enough to be broadcast
    assert "BroadcastExchange" not in joined._jdf.queryExecution().toString()


def test_batches_grow_with_the_files_that_landed(spark, tmp_path):
    rows = spark.createDataFrame([], REVIEW_SCHEMA)
    for files, expected in ((3, 2), (17, 4)):
        for _ in range(files):
            rows.union(spark.createDataFrame([(None,) * len(REVIEW_SCHEMA)], REVIEW_SCHEMA)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        assert ingest.files_per_batch(spark, f"{tmp_path}/landing") == expected
