"""Readers and writers make real file round trips: gzip JSON Lines reviews,
raw metadata text with blank and broken lines, several category files, and
reports written as Parquet and CSV. All rows are made up for the test."""

import gzip
import json
import os

from pyspark.sql import functions as F

from revspark.operators import cleaning
from revspark.sources import read_product_lines, read_reviews, write_report
from revspark.sources.readers import combine_category_reviews
from revspark.schemas import CATEGORY_FILE_SCHEMA


def _write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_json_reviews_with_explicit_schema(spark, tmp_path):
    rows = [
        {"rating": 5.0, "parent_asin": "P1", "user_id": "u1", "timestamp": 1700000000000, "helpful_vote": 2},
        {"rating": "4.0", "parent_asin": "P1", "user_id": "u2", "timestamp": 1700000001000},
        {"rating": 3.0, "parent_asin": "P2", "user_id": "u3", "timestamp": 1700000002000, "verified_purchase": True},
    ]
    _write_gz(tmp_path / "reviews.jsonl.gz", [json.dumps(r) for r in rows] + ["", "{not json"])
    df = read_reviews(spark, str(tmp_path / "reviews.jsonl.gz"), fmt="json")
    got = df.select("user_id", "rating").collect()
    # The blank line is skipped; the broken line is a row of NULLs; the quoted
    # rating becomes NULL instead of turning the column into strings.
    assert len(got) == 4
    assert dict((r.user_id, r.rating) for r in got if r.user_id) == {"u1": 5.0, "u2": None, "u3": 3.0}
    assert dict(df.dtypes)["rating"] == "double"


def test_metadata_lines_read_as_raw_text(spark, tmp_path):
    lines = [
        '{"parent_asin":"P1","title":"A","details":{"Color":"red","color":"blue"},"price":"$12.99"}',
        "",
        '{"parent_asin":"P2","title":"B","price":7.5,"price":9.0}',
        '{"parent_asin":"P3","title":"trunc',
    ]
    _write_gz(tmp_path / "meta.jsonl.gz", lines)
    raw = read_product_lines(spark, str(tmp_path / "meta.jsonl.gz"), fmt="text", source_category="Toys")
    assert raw.count() == 4
    parsed = {r.parent_asin: r.price for r in cleaning.parse_product_lines(raw).collect()}
    assert parsed == {"P1": None, "P2": 7.5, None: None}
    assert {r.source_category for r in raw.collect()} == {"Toys"}


def test_combined_categories_keep_every_copy(spark, tmp_path):
    review = {"rating": 5.0, "parent_asin": "P1", "user_id": "u1", "timestamp": 1700000000000}
    other = {"rating": 2.0, "parent_asin": "P2", "user_id": "u2", "timestamp": 1700000000000}
    for cat, rows in (("A", [review, other]), ("B", [review])):
        os.makedirs(tmp_path / cat)
        _write_gz(tmp_path / cat / "part.jsonl.gz", [json.dumps(dict(r, source_category=cat)) for r in rows])
    reviews = read_reviews(spark, [str(tmp_path / "A"), str(tmp_path / "B")], fmt="json")
    manifest = spark.createDataFrame(
        [("A", "a.gz", "ma.gz", "Cat A", None), ("B", "b.gz", "mb.gz", "Cat B", None)], CATEGORY_FILE_SCHEMA
    )
    combined = combine_category_reviews(reviews, manifest)
    assert combined.count() == 3
    assert cleaning.clean_reviews(combined).count() == 2


def test_reports_round_trip(spark, tmp_path):
    report = spark.createDataFrame([("x", 2, 1.5), ("y", 1, 4.0)], "store string, review_count bigint, average double")
    write_report(report, str(tmp_path / "r_parquet"))
    write_report(report, str(tmp_path / "r_csv"), fmt="csv")
    back = spark.read.parquet(str(tmp_path / "r_parquet"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    csv = spark.read.option("header", "true").csv(str(tmp_path / "r_csv"))
    assert csv.columns == report.columns and csv.count() == 2
    assert csv.where(F.col("store") == "x").first().review_count == "2"
