"""Reference SQL for the analytics reports, written for DuckDB over the raw
``reviews``, ``product_lines`` and ``category_files`` tables.

The tests run each statement in DuckDB and compare it with the Spark job of
the same name. Two details keep the engines comparable: rounded means are
computed exactly in integer arithmetic (the jobs take them over decimals), and
integer sums are cast back to BIGINT.
"""

# Clean reviews, clean products and their join, as common table expressions.
ANALYTICS_CTE = r"""
WITH parsed AS (
    SELECT source_category, value, ok AS parse_ok, CASE WHEN ok THEN value END AS doc
    FROM (SELECT *, coalesce(json_valid(value) AND starts_with(ltrim(value), '{'), false) AS ok FROM product_lines)
), fields AS (
    SELECT source_category, parse_ok,
           json_extract_string(doc, '$.parent_asin') AS parent_asin,
           json_extract_string(doc, '$.title') AS title,
           json_extract_string(doc, '$.main_category') AS main_category,
           json_extract_string(doc, '$.average_rating') AS average_rating_text,
           json_extract_string(doc, '$.rating_number') AS rating_number_text,
           json_extract_string(doc, '$.price') AS price_text,
           json_extract_string(doc, '$.store') AS store
    FROM parsed
), product_records AS (
    SELECT source_category, parse_ok, parent_asin, title, main_category,
           CASE WHEN regexp_full_match(average_rating_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN TRY_CAST(average_rating_text AS DOUBLE) END AS average_rating,
           CASE WHEN regexp_full_match(rating_number_text, '-?[0-9]+')
                THEN TRY_CAST(rating_number_text AS BIGINT) END AS rating_number,
           CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN TRY_CAST(price_text AS DOUBLE) END AS price,
           store
    FROM fields
), best_products AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY parent_asin
            ORDER BY rating_number DESC NULLS LAST, average_rating DESC NULLS LAST, price DESC NULLS LAST,
                     title ASC NULLS LAST, main_category ASC NULLS LAST, store ASC NULLS LAST) AS rn
        FROM product_records WHERE parent_asin IS NOT NULL)
    WHERE rn = 1
), clean_products AS (
    SELECT parent_asin,
           CASE WHEN title IS NULL OR title = '' THEN 'Unknown Product' ELSE title END AS product_title,
           CASE WHEN main_category IS NULL OR main_category = '' THEN 'Unknown Category' ELSE main_category END
               AS main_category,
           average_rating AS product_average_rating,
           rating_number,
           CASE WHEN price >= 0 THEN price ELSE 0.0 END AS price,
           CASE WHEN store IS NULL OR store = '' THEN 'Unknown Store' ELSE store END AS store
    FROM best_products
), clean_reviews AS (
    SELECT parent_asin, user_id, rating, coalesce(helpful_vote, 0)::BIGINT AS helpful_vote, verified_purchase,
           make_timestamp(CAST(floor("timestamp" / 1000) AS BIGINT) * 1000000) AS review_timestamp
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, parent_asin, "timestamp"
            ORDER BY rating DESC NULLS LAST, helpful_vote DESC NULLS LAST, verified_purchase DESC NULLS LAST) AS rn
        FROM reviews
        WHERE parent_asin IS NOT NULL AND rating >= 1 AND rating <= 5)
    WHERE rn = 1
), analytics AS (
    SELECT r.parent_asin, r.user_id, r.rating, r.helpful_vote, r.verified_purchase, r.review_timestamp,
           p.product_title, p.main_category, p.product_average_rating, p.rating_number, p.price, p.store
    FROM clean_reviews r JOIN clean_products p ON r.parent_asin = p.parent_asin
)
"""


def mean2(column: str) -> str:
    """Exact mean of ``column`` rounded half up (away from zero) to 2 places,
    in integer arithmetic on values with at most 4 decimals."""
    total = f"(sum(CAST({column} AS DECIMAL(18, 4))) * 10000)::HUGEINT"
    n = f"NULLIF(count({column}), 0)::HUGEINT"
    return f"(sign({total}) * ((2 * abs({total}) + 100 * {n}) // (200 * {n})) / 100.0)::DOUBLE"


CLEAN_REVIEWS_SQL = ANALYTICS_CTE + "SELECT * FROM clean_reviews"

PRODUCT_DIMENSION_SQL = ANALYTICS_CTE + "SELECT * FROM clean_products"

ANALYTICS_TABLE_SQL = ANALYTICS_CTE + "SELECT * FROM analytics"

TOP_PRODUCTS_SQL = ANALYTICS_CTE + f"""
SELECT parent_asin, product_title, store, count(*) AS review_count,
       {mean2('rating')} AS average_review_rating
FROM analytics GROUP BY parent_asin, product_title, store
HAVING count(*) >= 50
ORDER BY review_count DESC, parent_asin ASC LIMIT 20
"""

STORE_PERFORMANCE_SQL = ANALYTICS_CTE + f"""
SELECT store, count(*) AS review_count, {mean2('rating')} AS average_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes
FROM analytics GROUP BY store HAVING count(*) >= 100
ORDER BY review_count DESC, store ASC LIMIT 20
"""

VERIFIED_COMPARISON_SQL = ANALYTICS_CTE + f"""
SELECT verified_purchase, count(*) AS review_count, {mean2('rating')} AS average_rating,
       {mean2('helpful_vote')} AS average_helpful_votes
FROM analytics GROUP BY verified_purchase
ORDER BY review_count DESC, verified_purchase ASC NULLS LAST
"""

PRICE_RANGE_ANALYSIS_SQL = ANALYTICS_CTE + f"""
SELECT price_range, count(*) AS review_count, {mean2('rating')} AS average_rating
FROM (SELECT *, CASE WHEN price = 0 THEN 'Missing or Zero' WHEN price < 10 THEN 'Under $10'
                     WHEN price < 25 THEN '$10-$24.99' WHEN price < 50 THEN '$25-$49.99'
                     ELSE '$50 and Above' END AS price_range FROM analytics)
GROUP BY price_range ORDER BY review_count DESC, price_range ASC
"""

CATEGORY_ANALYSIS_SQL = ANALYTICS_CTE + f"""
SELECT main_category, count(*) AS review_count, {mean2('rating')} AS average_review_rating,
       {mean2('product_average_rating')} AS average_product_rating
FROM analytics GROUP BY main_category ORDER BY review_count DESC, main_category ASC
"""

MOST_HELPFUL_PRODUCTS_SQL = ANALYTICS_CTE + f"""
SELECT parent_asin, product_title, store, count(*) AS review_count,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, {mean2('rating')} AS average_rating
FROM analytics GROUP BY parent_asin, product_title, store HAVING count(*) >= 20
ORDER BY total_helpful_votes DESC, parent_asin ASC LIMIT 20
"""

RATING_DISTRIBUTION_SQL = ANALYTICS_CTE + """
SELECT rating, count(*) AS review_count FROM analytics GROUP BY rating ORDER BY rating
"""

TOP_TITLES_SQL = ANALYTICS_CTE + """
SELECT product_title, store, count(*) AS review_count, avg(rating) AS average_rating
FROM analytics GROUP BY product_title, store
ORDER BY review_count DESC, product_title ASC, store ASC LIMIT 20
"""

STORE_RATINGS_SQL = ANALYTICS_CTE + """
SELECT store, count(*) AS review_count, avg(rating) AS average_rating
FROM analytics GROUP BY store ORDER BY review_count DESC, store ASC
"""

VERIFIED_RATINGS_SQL = ANALYTICS_CTE + """
SELECT verified_purchase, count(*) AS review_count, avg(rating) AS average_rating
FROM analytics GROUP BY verified_purchase
"""

CATEGORY_RATINGS_SQL = ANALYTICS_CTE + """
SELECT main_category, count(*) AS review_count, avg(rating) AS average_rating
FROM analytics GROUP BY main_category
"""

TOP_HELPFUL_TOTALS_SQL = ANALYTICS_CTE + """
SELECT parent_asin, product_title, sum(helpful_vote)::BIGINT AS total_helpful_votes
FROM analytics GROUP BY parent_asin, product_title
ORDER BY total_helpful_votes DESC, parent_asin ASC LIMIT 20
"""

PRODUCT_RATING_CONSISTENCY_SQL = ANALYTICS_CTE + """
SELECT parent_asin, count(*) AS review_count, avg(rating) AS review_mean,
       max(product_average_rating) AS stated_rating,
       avg(rating) - max(product_average_rating) AS gap
FROM analytics WHERE product_average_rating IS NOT NULL
GROUP BY parent_asin HAVING count(*) >= 20
ORDER BY abs(gap) DESC, parent_asin ASC
"""

MONTHLY_REVIEW_TREND_SQL = ANALYTICS_CTE + """
SELECT date_trunc('month', review_timestamp) AS month, count(*) AS review_count,
       avg(rating) AS average_rating, count(*) FILTER (WHERE verified_purchase) AS verified_reviews
FROM analytics WHERE review_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = ANALYTICS_CTE + """
SELECT user_id, count(*) AS review_count, count(DISTINCT parent_asin) AS products,
       avg(rating) AS average_rating, sum(helpful_vote)::BIGINT AS total_helpful_votes,
       min(review_timestamp) AS first_review, max(review_timestamp) AS last_review
FROM analytics GROUP BY user_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = ANALYTICS_CTE + f"""
SELECT main_category, rank::INTEGER AS rank, parent_asin, product_title, review_count, average_rating
FROM (
    SELECT *, row_number() OVER (PARTITION BY main_category
                                 ORDER BY review_count DESC, parent_asin ASC, product_title ASC) AS rank
    FROM (SELECT main_category, parent_asin, product_title, count(*) AS review_count,
                 {mean2('rating')} AS average_rating
          FROM analytics GROUP BY main_category, parent_asin, product_title))
WHERE rank <= 5
"""

STORE_CATEGORY_ROLLUP_SQL = ANALYTICS_CTE + """
SELECT CASE grouping(main_category, store) WHEN 0 THEN 'store' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       main_category, store, count(*) AS review_count, avg(rating) AS average_rating
FROM analytics GROUP BY ROLLUP (main_category, store)
"""

PRICE_BAND_BY_CATEGORY_SQL = ANALYTICS_CTE + """
SELECT main_category,
       count(*) FILTER (WHERE price = 0) AS missing_or_zero,
       count(*) FILTER (WHERE price <> 0 AND price < 10) AS under_10,
       count(*) FILTER (WHERE price >= 10 AND price < 25) AS from_10_to_24_99,
       count(*) FILTER (WHERE price >= 25 AND price < 50) AS from_25_to_49_99,
       count(*) FILTER (WHERE price >= 50) AS from_50,
       count(*) AS total
FROM analytics GROUP BY main_category
"""

RATING_DISTRIBUTION_BY_CATEGORY_SQL = ANALYTICS_CTE + """
SELECT main_category,
       count(*) FILTER (WHERE floor(rating) = 1) AS stars_1,
       count(*) FILTER (WHERE floor(rating) = 2) AS stars_2,
       count(*) FILTER (WHERE floor(rating) = 3) AS stars_3,
       count(*) FILTER (WHERE floor(rating) = 4) AS stars_4,
       count(*) FILTER (WHERE floor(rating) = 5) AS stars_5
FROM analytics GROUP BY main_category
"""

VERIFIED_SHARE_BY_STORE_SQL = ANALYTICS_CTE + """
SELECT store, count(*) AS review_count,
       count(*) FILTER (WHERE verified_purchase IS TRUE) / count(*) AS verified_share,
       avg(rating) FILTER (WHERE verified_purchase IS TRUE) AS verified_rating,
       avg(rating) FILTER (WHERE verified_purchase IS NOT TRUE) AS other_rating
FROM analytics GROUP BY store HAVING count(*) >= 100
"""
