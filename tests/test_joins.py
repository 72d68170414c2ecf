"""The hot-key split join gives the same rows as a plain join, whichever keys
are hot."""

import pytest
from pyspark.sql import functions as F

from revspark.operators import cleaning, features, joins, limits
from revspark.plans import analytics as A
from revspark.plans import inputs
from tests.conftest import rows_of_spark


@pytest.mark.parametrize("threshold", [1, 25, 10**9])
def test_split_join_equals_plain_join(spark, odd, threshold):
    reviews = inputs.reviews(spark, odd)
    lines = inputs.product_lines(spark, odd)
    split = A.analytics_rows(reviews, lines, hot_threshold=threshold)
    plain = cleaning.clean_reviews(reviews).join(cleaning.product_dimension(lines), "parent_asin").select(*split.columns)
    assert sorted(rows_of_spark(split), key=repr) == sorted(rows_of_spark(plain), key=repr)


def test_hot_keys_are_the_busy_products(spark, odd):
    reviews = inputs.reviews(spark, odd)
    hot = {r.parent_asin for r in joins.hot_keys(reviews, "parent_asin", 100).collect()}
    counts = reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").count()
    assert hot == {r.parent_asin for r in counts.where("count >= 100").collect()}
    assert hot  # the data has a product holding a large share of the reviews


def _feature_rows(spark, folder, rows_per_piece):
    reviews, lines = inputs.reviews(spark, folder), inputs.product_lines(spark, folder)
    votes = limits.helpful_vote_limit(reviews, exact=True)
    products = features.product_features(lines, limits.price_limit(lines, exact=True))
    pieces = joins.key_pieces(reviews, "parent_asin", rows_per_piece) if rows_per_piece else None
    return features.feature_rows(features.review_features(reviews, votes, pieces), products, pieces)


def test_dealing_busy_products_into_pieces_changes_no_feature_row(spark, odd):
    plain = sorted(rows_of_spark(_feature_rows(spark, odd, None)), key=repr)
    for rows_per_piece in (1, 25, 10**9):
        assert sorted(rows_of_spark(_feature_rows(spark, odd, rows_per_piece)), key=repr) == plain


def test_review_texts_cross_the_network_once(spark, odd):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with products too large to broadcast
    try:
        query = _feature_rows(spark, odd, 25)._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moves = [part for part in plan.split("\n\n") if part.strip().startswith("(") and ") Exchange" in part.splitlines()[0]]
    assert len(moves) > 1 and sum(" text#" in part or "review_text#" in part for part in moves) == 1
