"""A second delivery changes the store report once, and the words of a review suggest its rating."""

from pyspark.sql import functions as F

from revspark.operators import reports
from revspark.plans import analytics, deliveries, inputs, text_ratings


def test_second_delivery(spark, sf0001, tmp_path):
    changes = {row.store: row for row in deliveries.new_delivery_report(spark, sf0001).collect()}
    reviews, lines = inputs.reviews(spark, sf0001), inputs.product_lines(spark, sf0001)
    more_reviews, more_lines = inputs.second_delivery(spark, sf0001)
    for name, rows in (
        ("before", analytics.analytics_rows(reviews, lines)),
        ("after", analytics.analytics_rows(reviews.unionByName(more_reviews), lines.unionByName(more_lines))),
    ):
        expected = {row.store: (row.review_count, round(row.average_rating, 9)) for row in reports.store_ratings(rows).collect()}
        got = {s: (r[f"reviews_{name}"], r[f"rating_{name}"]) for s, r in changes.items() if r[f"reviews_{name}"]}
        assert {store: (count, round(rating, 9)) for store, (count, rating) in got.items()} == expected
    assert any(row.reviews_after > row.reviews_before for row in changes.values())


def test_a_delivery_taken_in_twice_changes_nothing(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    deliveries.create_tables(spark, tables)
    delivery = inputs.second_delivery(spark, sf0001)
    deliveries.take_in(spark, *delivery, tables)
    once = sorted(map(tuple, deliveries.store_report(spark, tables).collect()))
    deliveries.take_in(spark, *delivery, tables)
    assert sorted(map(tuple, deliveries.store_report(spark, tables).collect())) == once


def test_ratings_suggested_by_the_text(spark, sf001):
    scored = text_ratings.star_text_mismatch(spark, sf001).cache()
    wanted = spark.read.parquet(f"{sf001}/new_reviews.parquet").where(r"rating between 1 and 5 and text rlike '\\S'")
    assert scored.count() == wanted.count() == scored.select("review_id").distinct().count()
    law = scored.agg(F.avg(F.col("gap") ** 2) / F.var_pop("rating"), F.min("predicted_rating") >= 1, F.max("predicted_rating") <= 5).first()
    assert law[0] <= 0.8 and law[1] and law[2]
    scored.unpersist()


def test_copies_of_a_text_are_judged_alike(spark, tmp_path):
    # Made-up texts: with copies of one text only, nothing is left to learn from.
    rows = [(i, float(1 + i % 5), None, text) for i, text in enumerate(["Straße", "STRASSE", "strasse", "  ", None])]
    texts = text_ratings.rated_texts(spark.createDataFrame(rows, "review_id long, rating double, title string, text string"))
    got = text_ratings.suggested_ratings(texts, str(tmp_path / "features")).collect()
    assert sorted(map(tuple, got)) == [(0, 1.0, 3.0), (1, 2.0, 3.0), (2, 3.0, 3.0)]
