"""Each analytics report against its DuckDB statement over the same raw tables."""

import pytest

from revspark.plans import analytics as A
from revspark.plans import analytics_sql as S
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

# (job, reference statement, whether the row order is part of the result)
CASES = [
    (A.top_products, S.TOP_PRODUCTS_SQL, True),
    (A.store_performance, S.STORE_PERFORMANCE_SQL, True),
    (A.verified_comparison, S.VERIFIED_COMPARISON_SQL, True),
    (A.price_range_analysis, S.PRICE_RANGE_ANALYSIS_SQL, True),
    (A.category_analysis, S.CATEGORY_ANALYSIS_SQL, True),
    (A.most_helpful_products, S.MOST_HELPFUL_PRODUCTS_SQL, True),
    (A.rating_distribution, S.RATING_DISTRIBUTION_SQL, True),
    (A.top_titles, S.TOP_TITLES_SQL, True),
    (A.store_ratings, S.STORE_RATINGS_SQL, True),
    (A.verified_ratings, S.VERIFIED_RATINGS_SQL, False),
    (A.category_ratings, S.CATEGORY_RATINGS_SQL, False),
    (A.top_helpful_totals, S.TOP_HELPFUL_TOTALS_SQL, True),
    (A.product_rating_consistency, S.PRODUCT_RATING_CONSISTENCY_SQL, True),
    (A.monthly_review_trend, S.MONTHLY_REVIEW_TREND_SQL, True),
    (A.user_activity_summary, S.USER_ACTIVITY_SUMMARY_SQL, False),
    (A.top_products_per_category, S.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (A.store_category_rollup, S.STORE_CATEGORY_ROLLUP_SQL, False),
    (A.price_band_by_category, S.PRICE_BAND_BY_CATEGORY_SQL, False),
    (A.rating_distribution_by_category, S.RATING_DISTRIBUTION_BY_CATEGORY_SQL, False),
    (A.verified_share_by_store, S.VERIFIED_SHARE_BY_STORE_SQL, False),
    (A.clean_reviews_build, S.CLEAN_REVIEWS_SQL, False),
    (A.product_dimension_build, S.PRODUCT_DIMENSION_SQL, False),
    (A.analytics_table_build, S.ANALYTICS_TABLE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, job, sql, ordered):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    actual = rows_of_spark(job(spark, data_dir))
    expected = rows_of_duck(duck_for(data_dir), sql)
    assert expected, "reference result is empty"
    assert_same_rows(actual, expected, ordered)
