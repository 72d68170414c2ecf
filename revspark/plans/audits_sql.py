"""Reference SQL (DuckDB, over the raw tables) for the audits."""

from revspark.plans.analytics_sql import ANALYTICS_CTE

_VALID = "parent_asin IS NOT NULL AND rating >= 1 AND rating <= 5"

REVIEW_QUARANTINE_SQL = f"""
SELECT CASE WHEN parent_asin IS NULL THEN 'missing_product_key' ELSE 'invalid_rating' END AS reason,
       parent_asin, user_id, "timestamp", rating, source_category, landed_at
FROM reviews WHERE NOT coalesce({_VALID}, false)
"""

PRODUCT_LINE_QUARANTINE_SQL = ANALYTICS_CTE + """
SELECT CASE WHEN regexp_full_match(value, '\\s*') THEN 'blank'
            WHEN NOT parse_ok THEN 'broken' ELSE 'missing_product_key' END AS reason,
       source_category, value
FROM (SELECT p.*, json_extract_string(p.doc, '$.parent_asin') AS k FROM parsed p)
WHERE NOT parse_ok OR k IS NULL
"""

PRODUCT_LINES_PARSE_SQL = ANALYTICS_CTE + """
SELECT source_category, parse_ok, parent_asin, title, main_category, average_rating, rating_number, price, store
FROM product_records
"""

ORPHAN_REVIEWS_SQL = ANALYTICS_CTE + """
SELECT parent_asin, count(*) AS review_count FROM clean_reviews
WHERE parent_asin NOT IN (SELECT parent_asin FROM clean_products)
GROUP BY parent_asin ORDER BY review_count DESC, parent_asin ASC
"""

UNREVIEWED_PRODUCTS_SQL = ANALYTICS_CTE + """
SELECT parent_asin, product_title, main_category, store FROM clean_products
WHERE parent_asin NOT IN (SELECT parent_asin FROM clean_reviews)
"""

DUPLICATE_REVIEW_KEYS_SQL = f"""
SELECT user_id, parent_asin, "timestamp", count(*) AS copies,
       count(DISTINCT row(rating, helpful_vote, verified_purchase, text)) AS distinct_versions,
       count(DISTINCT source_category) AS categories
FROM reviews WHERE {_VALID}
GROUP BY user_id, parent_asin, "timestamp" HAVING count(*) > 1
"""

CONFLICTING_PRODUCT_RECORDS_SQL = ANALYTICS_CTE + """
SELECT parent_asin, count(*) AS lines,
       count(DISTINCT row(title, main_category, average_rating, rating_number, price, store)) AS versions,
       count(DISTINCT row(title, main_category, average_rating, rating_number, price, store)) > 1 AS conflicting
FROM product_records WHERE parent_asin IS NOT NULL
GROUP BY parent_asin HAVING count(*) >= 2
"""

CROSS_CATEGORY_DUPLICATES_SQL = """
SELECT user_id, parent_asin, "timestamp", count(DISTINCT source_category) AS categories, count(*) AS rows
FROM reviews GROUP BY user_id, parent_asin, "timestamp" HAVING count(DISTINCT source_category) >= 2
"""

LATE_REVIEW_AUDIT_SQL = """
SELECT source_category,
       CASE WHEN lag_days < 1 THEN '<1d' WHEN lag_days < 7 THEN '1-6d' WHEN lag_days < 30 THEN '7-29d'
            WHEN lag_days < 365 THEN '30-364d' ELSE '>=365d' END AS bucket,
       count(*) AS rows, max(lag_days) AS max_lag_days
FROM (SELECT source_category,
             CAST(floor((epoch_us(landed_at) - "timestamp" * 1000) / 86400000000.0) AS BIGINT) AS lag_days
      FROM reviews WHERE "timestamp" IS NOT NULL)
GROUP BY 1, 2
"""

CATEGORY_FILE_SUMMARY_SQL = ANALYTICS_CTE + f"""
, keys AS (
    SELECT DISTINCT source_category, user_id, parent_asin, "timestamp" FROM reviews WHERE {_VALID}
)
SELECT c.source_category, c.display_name,
       (SELECT count(*) FROM reviews r WHERE r.source_category = c.source_category) AS raw_reviews,
       (SELECT count(*) FROM product_lines l WHERE l.source_category = c.source_category) AS product_lines,
       (SELECT count(*) FROM keys k WHERE k.source_category = c.source_category) AS valid_keys,
       (SELECT count(*) FROM keys k WHERE k.source_category = c.source_category
            AND k.parent_asin IN (SELECT parent_asin FROM clean_products)) AS joined_keys
FROM category_files c
"""
