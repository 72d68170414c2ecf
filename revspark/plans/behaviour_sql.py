"""Reference SQL (DuckDB) for the customer-behaviour jobs, over the raw tables."""

from revspark.plans.analytics_sql import ANALYTICS_CTE

PRODUCTS_REVIEWED_TOGETHER_SQL = ANALYTICS_CTE + """
, reviewed AS (
    SELECT DISTINCT user_id, parent_asin FROM analytics WHERE user_id IS NOT NULL
), products AS (
    SELECT parent_asin, count(*) AS reviewers FROM reviewed GROUP BY parent_asin
)
SELECT a.parent_asin AS product_a, b.parent_asin AS product_b, count(*) AS shared_reviewers,
       any_value(p.reviewers) AS reviewers_a, any_value(q.reviewers) AS reviewers_b
FROM reviewed a
JOIN reviewed b ON a.user_id = b.user_id AND a.parent_asin < b.parent_asin
JOIN products p ON p.parent_asin = a.parent_asin
JOIN products q ON q.parent_asin = b.parent_asin
GROUP BY a.parent_asin, b.parent_asin
HAVING count(*) >= 3
"""

REVIEWER_RETENTION_SQL = ANALYTICS_CTE + """
, active AS (
    SELECT DISTINCT user_id, date_trunc('month', review_timestamp) AS month
    FROM analytics WHERE user_id IS NOT NULL AND review_timestamp IS NOT NULL
), started AS (
    SELECT *, min(month) OVER (PARTITION BY user_id) AS start_month FROM active
), starters AS (
    SELECT start_month, count(DISTINCT user_id) AS starters FROM started GROUP BY start_month
)
SELECT start_month, date_diff('month', start_month, month)::INTEGER AS months_later, any_value(starters) AS starters,
       count(*) AS active_reviewers, count(*) / any_value(starters) AS active_share
FROM started JOIN starters USING (start_month)
GROUP BY start_month, month
"""
