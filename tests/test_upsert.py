"""The landed-day merge: per-day merging equals one merge of everything, a
rerun of a day changes nothing, and the result equals a brute-force winner."""

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from revspark.plans import upserts
from revspark.plans.storage import checkpoint_root
from revspark.streaming import upsert
from tests.conftest import rows_of_spark


def _fresh(spark):
    return f"{checkpoint_root(spark)}/test-upsert-{uuid.uuid4().hex[:8]}"


def _brute_force(reviews):
    valid = reviews.where(F.col("parent_asin").isNotNull() & F.col("rating").between(1, 5))
    w = Window.partitionBy("user_id", "parent_asin", "timestamp").orderBy(*upsert.newest_first())
    return valid.withColumn("r", F.row_number().over(w)).where("r = 1").select(*upsert.UPSERT_COLUMNS)


def test_day_by_day_equals_all_at_once_and_brute_force(spark, odd):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet").where("landed_at >= '2021-01-01' AND landed_at < '2021-02-15'")
    days = [r[0] for r in reviews.select(upsert.landed_day(F.col("landed_at")).alias("d")).distinct().orderBy("d").collect()]
    assert len(days) > 3
    per_day, at_once = _fresh(spark), _fresh(spark)
    for day in days:
        upsert.merge_landed_day(reviews, per_day, day)
    upsert.merge_all_landed(reviews, at_once)
    a = sorted(rows_of_spark(upsert.upserted_reviews(spark, per_day)), key=repr)
    b = sorted(rows_of_spark(upsert.upserted_reviews(spark, at_once)), key=repr)
    c = sorted(rows_of_spark(_brute_force(reviews)), key=repr)
    assert a == b == c


def test_rerun_of_a_day_restores_it_and_changes_nothing_else(spark):
    rows = [
        ("u1", "p1", 1, 4.0, "t", "old", 0, True, "c", "2024-01-01 10:00:00"),
        ("u1", "p1", 1, 5.0, "t", "new", 3, True, "c", "2024-01-02 10:00:00"),
        ("u2", "p1", 2, 3.0, "t", "kept", 0, None, "c", "2024-01-01 11:00:00"),
        ("u3", "p1", 2, 9.0, "t", "invalid", 0, None, "c", "2024-01-02 11:00:00"),
    ]
    reviews = spark.createDataFrame(rows, "user_id string, parent_asin string, timestamp long, rating double, title string, text string, helpful_vote long, verified_purchase boolean, source_category string, landed_at string").withColumn("landed_at", F.to_timestamp("landed_at"))
    table = _fresh(spark)
    upsert.merge_all_landed(reviews, table)
    texts = lambda: sorted(r.text for r in upsert.upserted_reviews(spark, table).collect())
    assert texts() == ["kept", "new"]
    # A merge stopped half way: the second day's folder holds nothing yet.
    second = spark.read.parquet(table).agg(F.max("landed_day")).first()[0]
    upsert.merge_landed_day(reviews.withColumn("text", F.lit("half")), table, second)
    assert texts() == ["half", "kept"]
    for _ in range(2):
        upsert.merge_landed_day(reviews, table, second)
        assert texts() == ["kept", "new"]


def test_registered_job_keys_are_unique(spark, sf001):
    out = upserts.review_upsert_merge(spark, sf001)
    assert out.count() == out.select("user_id", "parent_asin", "timestamp").distinct().count()
