"""Reviewer, product and store signals on small cases worked out by hand."""

import math
import random
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from revspark.functions.columns import rounded_mean
from revspark.functions.product_json import is_complete_json_object
from revspark.operators import limits, together
from revspark.plans import analytics


def test_huge_values_count_in_rounded_means(spark):
    rows = [("a", 4.0), ("a", 1e30), ("b", 3.92), ("b", 3.93), ("c", None)] + [("d", 5e18)] * 100
    frame = spark.createDataFrame(rows, "k string, x double")
    got = dict(map(tuple, frame.groupBy("k").agg(rounded_mean(F.col("x"), 2)).collect()))
    assert got == {"a": 5e29, "b": 3.93, "c": None, "d": 5e18}


def test_one_complete_json_object(spark):
    complete = ['{"a":1}', ' {"b":{"a":[1]}}\t', '{"a":1}\r', "{}"]
    broken = ['{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1}] [{', '{"a":1', "", "[1]", "1", None, '{"a":1},"c":{"d":1}', '{"a":1}}{']
    frame = spark.createDataFrame([(v,) for v in complete + broken], "value string")
    assert [r[0] for r in frame.select(is_complete_json_object(F.col("value"))).collect()] == [True] * 4 + [False] * 10


def test_reports_follow_replaced_inputs(spark, sf001, sf0001, tmp_path):
    folder = str(tmp_path)

    def land(source: str) -> int:
        for name in ("reviews", "product_lines"):
            spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return analytics.analytics_table_build(spark, source).count()

    for source in (sf0001, sf001):
        expected = land(source)
        assert analytics.analytics_table_build(spark, folder).count() == expected


def test_products_with_the_same_reviewers(spark):
    # A few very busy reviewers, groups smaller than their products, and products joined by broadcast.
    rng = random.Random(3)
    rows = [(f"u{i}", f"p{j:02}") for i in range(4) for j in range(60) if rng.random() < 0.8]
    rows += [(f"v{i}", f"p{int(60 * rng.random() ** 3):02}") for i in range(80) for _ in range(4)]
    rows += [(None, "p01"), (None, "p02"), ("u0", "rare"), ("u1", "rare")] + rows[:50]
    frame = spark.createDataFrame(rows, "user_id string, parent_asin string")
    people = defaultdict(set)
    for user, product in rows:
        if user:
            people[product].add(user)
    for needed in (1, 3, 6):
        pairs = [(a, b, len(people[a] & people[b]), len(people[a]), len(people[b])) for a, b in combinations(sorted(people), 2)]
        expected = [pair for pair in pairs if pair[2] >= needed]
        for cell, hot in ((500, 1_000_000), (7, 20)):
            got = together.products_reviewed_together(frame, needed, products_per_cell=cell, hot_threshold=hot)
            assert sorted(map(tuple, got.collect())) == expected
    # The busiest reviewers' pairs are not formed: far fewer rows than all pairs of every reviewer.
    reviewed, _ = together.reviewed_products(frame, 3, 1_000_000)
    formed = together.pairs_by_reviewer(reviewed.where("not holds_back"), 500).count()
    assert formed < 0.6 * together.pairs_by_reviewer(reviewed, 500).count()


@pytest.mark.parametrize("values", [range(5000), [0] * 900 + [7] * 80 + list(range(100, 120)), [3], [], [1.5, -2.0, 1.5, 8.25] * 50])
def test_exact_quantiles_are_selected_in_parallel(spark, values):
    values = list(values)
    random.Random(2).shuffle(values)
    frame = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    for share in (0.01, 0.5, 0.99, 1.0):
        expected = sorted(values)[max(1, math.ceil(Fraction(str(share)) * len(values))) - 1] if values else None
        assert limits.quantile_limit(frame, "x", "limit", exact=True, q=share, accuracy=50).first().limit == expected
