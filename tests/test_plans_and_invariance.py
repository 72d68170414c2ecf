"""Plan shape and invariance: no Python evaluation in any batch plan, the
deduplication thins duplicates before its shuffle, review text stays out of
the analytics shuffles, and results do not depend on partition counts or the
session time zone."""

import pytest

from revspark.operators import cleaning
from revspark.plans import analytics as A
from revspark.plans import audits as AU
from revspark.plans import features as FE
from revspark.plans import inputs
from revspark.plans import profiles as PR

BATCH_JOBS = [
    A.top_products, A.store_performance, A.category_analysis, A.user_activity_summary,
    A.top_products_per_category, A.store_category_rollup, FE.feature_preview, FE.validation_report,
    PR.raw_input_profile, AU.duplicate_review_keys, AU.category_file_summary, AU.late_review_audit,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_limits_groups_before_the_shuffle(spark, sf0001):
    df = cleaning.clean_reviews(inputs.reviews(spark, sf0001))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_analytics_scan_never_reads_review_text(spark, sf0001):
    df = A.analytics_rows(inputs.reviews(spark, sf0001), inputs.product_lines(spark, sf0001))
    scans = [line for line in _plan(df).splitlines() if "reviews.parquet" in line or "ReadSchema" in line]
    assert scans and all("text:" not in line and "title:" not in line for line in scans)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, odd):
    jobs = [A.top_products, A.monthly_review_trend, A.store_ratings, AU.late_review_audit]
    base = {j.__name__: sorted(map(tuple, j(spark, odd).collect()), key=repr) for j in jobs}
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        from revspark.operators import audits
        from revspark.operators import reports as R

        fresh = A.analytics_rows(inputs.reviews(spark, odd), inputs.product_lines(spark, odd))
        again = {
            "top_products": R.top_products(fresh),
            "monthly_review_trend": R.monthly_review_trend(fresh),
            "store_ratings": R.store_ratings(fresh),
            "late_review_audit": audits.late_review_audit(inputs.reviews(spark, odd)),
        }
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        for name, df in again.items():
            assert sorted(map(tuple, df.collect()), key=repr) == base[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
