"""Feature-table reports, raw profiles and audits against their DuckDB
statements, and the approximate caps against the rank bound they promise."""

import pytest

from revspark.plans import audits as AU
from revspark.plans import audits_sql as AS
from revspark.plans import features as FE
from revspark.plans import features_sql as FS
from revspark.plans import profiles as PR
from revspark.plans import profiles_sql as PS
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (FE.helpful_vote_limit_exact, FS.HELPFUL_VOTE_LIMIT_EXACT_SQL, False),
    (FE.price_limit_exact, FS.PRICE_LIMIT_EXACT_SQL, False),
    (FE.rating_bin_distribution, FS.RATING_BIN_DISTRIBUTION_SQL, True),
    (FE.price_bin_distribution, FS.PRICE_BIN_DISTRIBUTION_SQL, True),
    (FE.verified_encoding_counts, FS.VERIFIED_ENCODING_COUNTS_SQL, False),
    (FE.top_stores, FS.TOP_STORES_SQL, True),
    (FE.top_categories, FS.TOP_CATEGORIES_SQL, True),
    (FE.verified_summary, FS.VERIFIED_SUMMARY_SQL, True),
    (FE.clean_row_counts, FS.CLEAN_ROW_COUNTS_SQL, False),
    (PR.raw_row_counts, PS.RAW_ROW_COUNTS_SQL, False),
    (PR.review_missing_counts, PS.REVIEW_MISSING_COUNTS_SQL, False),
    (PR.product_missing_counts, PS.PRODUCT_MISSING_COUNTS_SQL, False),
    (PR.review_ranges, PS.REVIEW_RANGES_SQL, False),
    (PR.product_ranges, PS.PRODUCT_RANGES_SQL, False),
    (PR.raw_input_profile, PS.RAW_INPUT_PROFILE_SQL, False),
    (PR.total_reviews, PS.TOTAL_REVIEWS_SQL, False),
    (PR.total_products, PS.TOTAL_PRODUCTS_SQL, False),
    (PR.overall_rating, PS.OVERALL_RATING_SQL, False),
    (AU.review_quarantine, AS.REVIEW_QUARANTINE_SQL, False),
    (AU.product_line_quarantine, AS.PRODUCT_LINE_QUARANTINE_SQL, False),
    (AU.product_lines_parse, AS.PRODUCT_LINES_PARSE_SQL, False),
    (AU.orphan_reviews, AS.ORPHAN_REVIEWS_SQL, True),
    (AU.unreviewed_products, AS.UNREVIEWED_PRODUCTS_SQL, False),
    (AU.duplicate_review_keys, AS.DUPLICATE_REVIEW_KEYS_SQL, False),
    (AU.conflicting_product_records, AS.CONFLICTING_PRODUCT_RECORDS_SQL, False),
    (AU.cross_category_duplicates, AS.CROSS_CATEGORY_DUPLICATES_SQL, False),
    (AU.late_review_audit, AS.LATE_REVIEW_AUDIT_SQL, False),
    (AU.category_file_summary, AS.CATEGORY_FILE_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    data_dir = f"{data_root()}/{folder}"
    actual = rows_of_spark(job(spark, data_dir))
    expected = rows_of_duck(duck_for(data_dir), sql)
    if job is not AU.unreviewed_products:
        assert expected, "reference result is empty"
    assert_same_rows(actual, expected, ordered)


def _rank_ok(values, limit, q=0.99, eps=0.001):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == limit]
    return any(abs(r - q * n) <= eps * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_caps_within_rank_bound(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    con = duck_for(data_dir)
    votes = [r[0] for r in con.execute("SELECT helpful_vote FROM reviews WHERE helpful_vote IS NOT NULL").fetchall()]
    vote_limit = FE.helpful_vote_limit(spark, data_dir).collect()[0][0]
    assert _rank_ok(votes, vote_limit)
    prices = [r[0] for r in rows_of_spark(AU.product_lines_parse(spark, data_dir).select("price")) if r[0] is not None and r[0] >= 0]
    price_limit = FE.price_limit(spark, data_dir).collect()[0][0]
    assert _rank_ok(prices, price_limit)
    per_cat = FE.helpful_vote_limit_by_category(spark, data_dir).collect()
    for row in per_cat:
        cat_votes = [
            r[0]
            for r in con.execute(
                "SELECT helpful_vote FROM reviews WHERE helpful_vote IS NOT NULL AND source_category = ?",
                [row.source_category],
            ).fetchall()
        ]
        assert row.votes == len(cat_votes)
        assert _rank_ok(cat_votes, row.helpful_vote_limit)


def test_validation_report_passes(spark, sf001):
    rows = FE.validation_report(spark, sf001).collect()
    assert [r.check for r in rows] == list(FE.VALIDATION_CHECKS)
    assert all(r.passed and r.failing_rows == 0 for r in rows)


def test_feature_table_laws(spark, odd):
    from pyspark.sql import functions as F

    features = FE.feature_table(spark, odd)
    limits = FE.fitted_limits(spark, odd).collect()[0]
    stats = features.agg(
        F.max("helpful_vote_capped").alias("vmax"),
        F.max("price_capped").alias("pmax"),
        F.min("price_normalized").alias("nmin"),
        F.max("price_normalized").alias("nmax"),
        F.count_if(F.col("review_text").isNull()).alias("null_text"),
    ).collect()[0]
    assert stats.vmax <= limits.helpful_vote_limit
    assert stats.pmax <= limits.price_limit
    assert 0.0 <= stats.nmin <= stats.nmax <= 1.0
    assert stats.null_text == 0
    assert features.columns == list(__import__("revspark.schemas", fromlist=["x"]).FEATURE_COLUMNS)
