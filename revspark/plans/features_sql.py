"""Reference SQL (DuckDB, over the raw tables) for the feature-table reports
that do not depend on an approximate cap, and for the exact limits.

Rating bands, the verified flag, stores and categories of the feature table
equal those of the analytics table's rows, so these statements start from the
same clean-and-join expressions. Price bands use the exact price cap; they
equal the approximate ones whenever either cap is at least 50.
"""

from revspark.plans.analytics_sql import ANALYTICS_CTE

# The lower 99th percentile: the smallest value v with at least 99% of values <= v.
_LOWER_P99 = """
SELECT min(v)::DOUBLE AS {name} FROM (
    SELECT v, count(*) OVER (ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER () AS n
    FROM ({values}))
WHERE le * 100 >= 99 * n
"""

HELPFUL_VOTE_LIMIT_EXACT_SQL = _LOWER_P99.format(
    name="helpful_vote_limit", values="SELECT helpful_vote AS v FROM reviews WHERE helpful_vote IS NOT NULL"
)

PRICE_LIMIT_EXACT_SQL = ANALYTICS_CTE + _LOWER_P99.format(
    name="price_limit", values="SELECT price AS v FROM product_records WHERE price >= 0"
)

RATING_BIN_DISTRIBUTION_SQL = ANALYTICS_CTE + """
SELECT CASE WHEN rating <= 2 THEN 'Low' WHEN rating <= 4 THEN 'Medium' ELSE 'High' END AS rating_bin,
       count(*) AS count
FROM analytics GROUP BY 1 ORDER BY 1
"""

PRICE_BIN_DISTRIBUTION_SQL = ANALYTICS_CTE + """
, cap AS (
    SELECT min(v) AS price_limit FROM (
        SELECT v, count(*) OVER (ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
               count(*) OVER () AS n
        FROM (SELECT price AS v FROM product_records WHERE price >= 0))
    WHERE le * 100 >= 99 * n
)
SELECT CASE WHEN p = 0 THEN 'Missing or Zero' WHEN p < 10 THEN 'Under $10' WHEN p < 25 THEN '$10-$24.99'
            WHEN p < 50 THEN '$25-$49.99' ELSE '$50 and Above' END AS price_bin,
       count(*) AS count
FROM (SELECT CASE WHEN price_limit IS NULL THEN price ELSE least(price, price_limit) END AS p
      FROM analytics, cap)
GROUP BY 1 ORDER BY 1
"""

VERIFIED_ENCODING_COUNTS_SQL = ANALYTICS_CTE + """
SELECT coalesce(verified_purchase, false) AS verified_purchase_clean,
       CAST(coalesce(verified_purchase, false) AS INTEGER) AS verified_purchase_encoded,
       count(*) AS count
FROM analytics GROUP BY 1, 2
"""

TOP_STORES_SQL = ANALYTICS_CTE + """
SELECT store AS store_clean, count(*) AS review_count, avg(rating) AS average_review_rating
FROM analytics GROUP BY store ORDER BY review_count DESC, store_clean ASC LIMIT 20
"""

TOP_CATEGORIES_SQL = ANALYTICS_CTE + """
SELECT main_category, count(*) AS review_count, avg(rating) AS average_rating
FROM analytics GROUP BY main_category ORDER BY review_count DESC, main_category ASC LIMIT 20
"""

VERIFIED_SUMMARY_SQL = ANALYTICS_CTE + """
SELECT coalesce(verified_purchase, false) AS verified_purchase_clean, count(*) AS review_count,
       avg(rating) AS average_rating
FROM analytics GROUP BY 1 ORDER BY review_count DESC, verified_purchase_clean ASC
"""

CLEAN_ROW_COUNTS_SQL = ANALYTICS_CTE + """
SELECT (SELECT count(*) FROM clean_reviews) AS clean_reviews,
       (SELECT count(*) FROM clean_products) AS clean_products,
       (SELECT count(*) FROM analytics) AS joined_rows
"""
