"""Reference SQL (DuckDB, over the raw tables) for the raw-input profiles.

DuckDB's ``max`` skips NaN, while the profiles rank NaN above every number, so
the maximum rating is written out.
"""

from revspark.plans.analytics_sql import ANALYTICS_CTE, mean2


def _mean2_nan(column: str) -> str:
    """Exact rounded mean of ``column``; NaN when any value is NaN."""
    finite = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"
    return f"CASE WHEN bool_or(isnan({column})) THEN 'NaN'::DOUBLE ELSE {mean2(finite)} END"


RAW_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM reviews) AS reviews, (SELECT count(*) FROM product_lines) AS products
"""

REVIEW_MISSING_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE text IS NULL OR text = '') AS missing_review_text,
       count(*) FILTER (WHERE helpful_vote IS NULL) AS missing_helpful_vote,
       count(*) FILTER (WHERE verified_purchase IS NULL) AS missing_verified_purchase,
       count(*) FILTER (WHERE parent_asin IS NULL) AS missing_parent_asin
FROM reviews
"""

PRODUCT_MISSING_COUNTS_SQL = ANALYTICS_CTE + """
SELECT count(*) FILTER (WHERE price IS NULL) AS missing_price,
       count(*) FILTER (WHERE store IS NULL OR store = '') AS missing_store,
       count(*) FILTER (WHERE main_category IS NULL OR main_category = '') AS missing_category,
       count(*) FILTER (WHERE average_rating IS NULL) AS missing_average_rating
FROM product_records
"""

REVIEW_RANGES_SQL = """
SELECT min(helpful_vote) AS min_helpful_vote, max(helpful_vote) AS max_helpful_vote,
       min(rating) AS min_rating,
       CASE WHEN bool_or(isnan(rating)) THEN 'NaN'::DOUBLE ELSE max(rating) END AS max_rating
FROM reviews
"""

PRODUCT_RANGES_SQL = ANALYTICS_CTE + """
SELECT min(price) AS min_price, max(price) AS max_price,
       min(rating_number) AS min_rating_number, max(rating_number) AS max_rating_number
FROM product_records
"""

RAW_INPUT_PROFILE_SQL = ANALYTICS_CTE + """
SELECT r.review_rows, p.product_rows, r.missing_review_text, r.missing_helpful_vote,
       r.missing_verified_purchase, r.missing_parent_asin, p.missing_price, p.missing_store,
       p.missing_category, p.missing_average_rating, r.min_helpful_vote, r.max_helpful_vote,
       r.min_rating, r.max_rating, p.min_price, p.max_price, p.min_rating_number, p.max_rating_number
FROM (SELECT count(*) AS review_rows,
             count(*) FILTER (WHERE text IS NULL OR text = '') AS missing_review_text,
             count(*) FILTER (WHERE helpful_vote IS NULL) AS missing_helpful_vote,
             count(*) FILTER (WHERE verified_purchase IS NULL) AS missing_verified_purchase,
             count(*) FILTER (WHERE parent_asin IS NULL) AS missing_parent_asin,
             min(helpful_vote) AS min_helpful_vote, max(helpful_vote) AS max_helpful_vote,
             min(rating) AS min_rating,
       CASE WHEN bool_or(isnan(rating)) THEN 'NaN'::DOUBLE ELSE max(rating) END AS max_rating
      FROM reviews) r,
     (SELECT count(*) AS product_rows,
             count(*) FILTER (WHERE price IS NULL) AS missing_price,
             count(*) FILTER (WHERE store IS NULL OR store = '') AS missing_store,
             count(*) FILTER (WHERE main_category IS NULL OR main_category = '') AS missing_category,
             count(*) FILTER (WHERE average_rating IS NULL) AS missing_average_rating,
             min(price) AS min_price, max(price) AS max_price,
             min(rating_number) AS min_rating_number, max(rating_number) AS max_rating_number
      FROM product_records) p
"""

TOTAL_REVIEWS_SQL = "SELECT count(*) AS total_reviews FROM reviews"

TOTAL_PRODUCTS_SQL = ANALYTICS_CTE + """
SELECT count(*) AS product_records, count(DISTINCT parent_asin) AS distinct_products FROM product_records
"""

OVERALL_RATING_SQL = ANALYTICS_CTE + f"""
SELECT (SELECT {_mean2_nan('rating')} FROM reviews) AS average_review_rating,
       (SELECT {_mean2_nan('average_rating')} FROM product_records) AS average_product_rating
"""
