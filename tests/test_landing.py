"""Category files land as typed tables, and every review line is accounted for.
All lines are made up for the test, the broken ones on purpose."""

import gzip
import json

import pytest

from revspark.operators.landing import RECORD_SCHEMA
from revspark.plans import audits, inputs, landing
from revspark.schemas import CATEGORY_FILE_SCHEMA

GOOD = {
    "rating": 4, "title": "Café", "text": "two\nlines", "images": ["a.jpg"], "asin": "P1", "parent_asin": "P1",
    "user_id": "u1", "timestamp": 1_700_000_000_000, "helpful_vote": 3, "verified_purchase": True,
}


def line(**changes):
    return json.dumps(GOOD | changes)


FILES = {
    "A": [
        line(),
        line() + "\t\r",
        line(),
        "",
        " \t",
        line()[:-9],
        line() + " " + line(),
        line() + ',"b":2}',
        line(rating="4.0", user_id="u2"),
        line(parent_asin=None),
        line(rating=6),
        line(user_id="u3", helpful_vote="3", timestamp=1.5, verified_purchase="true"),
        line(rating="NaN", user_id="u4"),
    ],
    "B": [line(), line(user_id="u5", parent_asin="unknown"), line(rating=5.0, user_id="u1", timestamp=1)],
    "C": [line(user_id="not listed")],
}
META = {"A": ['{"parent_asin":"P1","title":"Comb","store":"Acme"}', "", "{broken"], "B": [], "C": ['{"parent_asin":"unknown"}']}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    for kind, content in (("reviews", FILES), ("meta", META)):
        for category, lines in content.items():
            with gzip.open(root / f"{kind}_{category}.jsonl.gz", "wt", encoding="utf-8", newline="") as file:
                file.writelines(text + "\n" for text in lines)
    rows = [f"{c},reviews_{c}.jsonl.gz,meta_{c}.jsonl.gz,Category {c},2023-09-04 01:41:42" for c in "AB"]
    (root / "files.csv").write_text("\n".join([",".join(CATEGORY_FILE_SCHEMA.names), *rows]))
    return spark.read.csv(str(root / "files.csv"), header=True), str(root)


def test_files_land_as_the_tables_that_other_jobs_read(spark, files, tmp_path):
    rows = landing.land_category_files(spark, *files, str(tmp_path / "data")).collect()
    assert all(row.landed_at is not None for row in rows)
    a = [row.asDict() for row in rows if row.source_category == "A"]
    assert len(a) == 11 and len(rows) == 14
    nothing = [row for row in a if all(row[name] is None for name in RECORD_SCHEMA.names)]
    assert len(nothing) == 3
    exact = [row for row in a if {name: row[name] for name in GOOD} == GOOD]
    assert len(exact) == 3 and isinstance(exact[0]["rating"], float)
    by_user = {row["user_id"]: row for row in a}
    assert by_user["u2"]["rating"] is None and by_user["u2"]["timestamp"] == GOOD["timestamp"]
    assert by_user["u4"]["rating"] is None
    wrong = by_user["u3"]
    assert (wrong["helpful_vote"], wrong["timestamp"], wrong["verified_purchase"], wrong["rating"]) == (None, None, None, 4.0)
    assert inputs.product_lines(spark, str(tmp_path / "data")).count() == 3
    assert inputs.category_files(spark, str(tmp_path / "data")).first().released_at.year == 2023
    # The records themselves name no category; the manifest does.
    assert audits.combine_category_reviews(spark, str(tmp_path / "data")).count() == 14


def test_every_review_line_has_one_outcome(spark, files, tmp_path):
    outcomes = landing.analysis_from_files(spark, *files, str(tmp_path / "out")).collect()
    assert {tuple(row) for row in outcomes} == {
        ("A", "blank", 2), ("A", "broken", 3), ("A", "no_product_key", 1), ("A", "invalid_rating", 3), ("A", "repeated", 2), ("A", "joined", 2),
        ("B", "repeated", 1), ("B", "no_product", 1), ("B", "joined", 1),
    }
    ratings = spark.read.parquet(str(tmp_path / "out/reports/verified_comparison"))
    assert sum(row.review_count for row in ratings.collect()) == 3
