"""A hand-worked case: eleven reviews and seven metadata lines covering
duplicates, invalid ratings, missing keys, orphans, junk prices, a repeated
top-level key and a broken line. Every expected figure was worked out by hand.
All rows are made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from revspark.operators import cleaning, features, limits, profiling
from revspark.operators import reports as R
from revspark.schemas import PRODUCT_LINE_SCHEMA, REVIEW_SCHEMA

T = 1_700_000_000_000
LANDED = datetime.datetime(2024, 1, 1)


def review(user, product, ts, rating, votes, verified, text):
    return (rating, "t", text, [], "a", product, user, ts, votes, verified, "edge", LANDED)


REVIEWS = [
    review("u1", "P1", T + 999, 5.0, 3, True, "good"),
    review("u1", "P1", T + 999, 5.0, 3, True, "good"),
    review("u1", "P1", T + 1, 4.0, None, None, ""),
    review("u2", "P2", T + 1000, 2.0, 0, False, None),
    review("u3", "P2", T + 2000, 1.0, -1, True, " "),
    review("u4", "P3", T + 3000, 4.5, 900, True, "ok"),
    review("u5", None, T + 4000, 3.0, 1, True, "ok"),
    review("u6", "P1", T + 5000, 0.0, 1, True, "ok"),
    review("u7", "P1", T + 6000, None, 1, True, "ok"),
    review("u8", "P9", T + 7000, 3.0, 1, True, "ok"),
    review("u2", "P2", T + 1000, 6.0, 1, True, "ok"),
]

LINES = [
    '{"parent_asin":"P1","title":"Comb","main_category":"Hair","average_rating":4.0,"rating_number":10,'
    '"price":10.0,"store":"Acme","details":{"Color":"red","color":"blue"}}',
    '{"parent_asin":"P1","title":"Comb","main_category":"Hair","average_rating":4.0,"rating_number":10,'
    '"price":10.0,"store":"Acme"}',
    '{"parent_asin":"P2","title":"","main_category":null,"price":"n/a","store":""}',
    '{"parent_asin":"P3","title":"Brush","main_category":"Hair","average_rating":1.0,"rating_number":2,'
    '"price":"25","store":"Acme"}',
    '{"parent_asin":"P4","title":"Dryer","price":50,"price":7}',
    '{"title":"No key","price":-3}',
    "{broken",
]


@pytest.fixture(scope="module")
def edge(spark):
    reviews = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    lines = spark.createDataFrame([(v, "edge") for v in LINES], PRODUCT_LINE_SCHEMA)
    return reviews, lines


def one(df):
    return df.collect()[0].asDict()


def test_raw_profiles(edge):
    reviews, lines = edge
    assert one(profiling.raw_row_counts(reviews, lines)) == {"reviews": 11, "products": 7}
    assert one(profiling.review_missing_counts(reviews)) == {
        "missing_review_text": 2, "missing_helpful_vote": 1, "missing_verified_purchase": 1, "missing_parent_asin": 1,
    }
    assert one(profiling.product_missing_counts(lines)) == {
        "missing_price": 2, "missing_store": 4, "missing_category": 4, "missing_average_rating": 4,
    }
    assert one(profiling.review_ranges(reviews)) == {
        "min_helpful_vote": -1, "max_helpful_vote": 900, "min_rating": 0.0, "max_rating": 6.0,
    }
    assert one(profiling.product_ranges(lines)) == {
        "min_price": -3.0, "max_price": 50.0, "min_rating_number": 2, "max_rating_number": 10,
    }


def test_limits_and_scaling(edge):
    reviews, lines = edge
    assert one(limits.helpful_vote_limit(reviews)) == {"helpful_vote_limit": 900.0}
    assert one(limits.helpful_vote_limit(reviews, exact=True)) == {"helpful_vote_limit": 900.0}
    assert one(limits.price_limit(lines)) == {"price_limit": 50.0}
    products = features.product_features(lines, limits.price_limit(lines))
    scaled = {r.parent_asin: r.price_normalized for r in products.collect()}
    assert scaled == {"P1": 0.2, "P2": 0.0, "P3": 0.5, "P4": 1.0}


def _feature_table(reviews, lines):
    review_side = features.review_features(reviews, limits.helpful_vote_limit(reviews))
    product_side = features.product_features(lines, limits.price_limit(lines))
    return features.feature_rows(review_side, product_side)


def test_feature_counts_and_reports(edge):
    reviews, lines = edge
    clean = cleaning.clean_reviews(reviews)
    products = cleaning.product_dimension(lines)
    ft = _feature_table(reviews, lines)
    assert (clean.count(), products.count(), ft.count()) == (6, 4, 5)
    assert one(profiling.feature_ranges(ft)) == {
        "min_helpful_vote": -1.0, "max_helpful_vote": 900.0, "min_price": 0.0, "max_price": 25.0,
        "min_normalized_price": 0.0, "max_normalized_price": 0.5,
    }
    assert [tuple(r) for r in R.rating_bin_distribution(ft).collect()] == [("High", 2), ("Low", 2), ("Medium", 1)]
    assert [tuple(r) for r in R.price_bin_distribution(ft).collect()] == [
        ("$10-$24.99", 2), ("$25-$49.99", 1), ("Missing or Zero", 2),
    ]
    assert [tuple(r) for r in R.verified_summary(ft).collect()] == [(True, 3, 3.5), (False, 2, 3.0)]


def test_analytics_reports(edge):
    reviews, lines = edge
    analytics = cleaning.clean_reviews(reviews).join(cleaning.product_dimension(lines), "parent_asin")
    assert [tuple(r) for r in R.verified_comparison(analytics).collect()] == [
        (True, 3, 3.5, 300.67), (False, 1, 2.0, 0.0), (None, 1, 4.0, 0.0),
    ]
    assert [tuple(r) for r in R.category_analysis(analytics).collect()] == [
        ("Hair", 3, 4.5, 3.0), ("Unknown Category", 2, 1.5, None),
    ]
    assert R.top_products(analytics).count() == 0
    assert R.store_performance(analytics).count() == 0
    assert R.most_helpful_products(analytics).count() == 0


def test_review_time_drops_milliseconds(edge, spark):
    reviews, _ = edge
    times = {
        r.user_id: r.review_timestamp
        for r in cleaning.clean_reviews(reviews).where(F.col("user_id") == "u1").collect()
    }
    assert len(times) == 1  # both u1 keys fall in the same second
    rows = cleaning.clean_reviews(reviews).where(F.col("user_id") == "u1").count()
    assert rows == 2  # ...yet they are distinct reviews


def test_invalid_copy_never_displaces_a_valid_one(edge):
    reviews, _ = edge
    u2 = cleaning.clean_reviews(reviews).where(F.col("user_id") == "u2").collect()
    assert [(r.rating, r.helpful_vote) for r in u2] == [(2.0, 0)]


def test_quarantine_and_parse(edge):
    from revspark.operators import audits

    reviews, lines = edge
    reasons = sorted(r.reason for r in audits.review_quarantine(reviews).collect())
    assert reasons == ["invalid_rating", "invalid_rating", "invalid_rating", "missing_product_key"]
    line_reasons = sorted(r.reason for r in audits.product_line_quarantine(lines).collect())
    assert line_reasons == ["broken", "missing_product_key"]
    parsed = {r.parent_asin: r.price for r in cleaning.parse_product_lines(lines).collect() if r.parent_asin}
    assert parsed == {"P1": 10.0, "P2": None, "P3": 25.0, "P4": 50.0}
