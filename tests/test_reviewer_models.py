"""Rings of reviewers, fair product ratings and recommendations against plain versions of themselves."""

import random
from collections import Counter, defaultdict

import numpy as np

from revspark.operators.fair_ratings import fair_product_ratings
from revspark.operators.recommendations import recommend_products
from revspark.operators.rings import reviewer_rings


def test_rings_of_shared_texts(spark):
    # Texts made up for the test. b links a and c; d only repeats itself; e's text is short.
    one, two = "one two three four é", "five six seven eight nine"
    rows = [("b", one), ("a", "One, TWO <br/>three<b>four É!!"), ("b", two), ("c", two + " "), ("c", two), ("d", "ten eleven twelve a b")]
    rows += [("d", "ten eleven twelve a b"), ("e", "ten eleven"), ("f", "ten eleven"), (None, one), ("g", None), ("h", "five six seven nine eight")]
    rows += [("y", "y " * 5), ("x", "Y " * 5), ("x", "z z z z z"), ("y", "z z z z z")]
    frame = spark.createDataFrame(rows, "user_id string, text string")
    for hot in (1, 1_000_000):
        got = reviewer_rings(frame, min_words=5, hot_threshold=hot)
        assert sorted(map(tuple, got.collect())) == [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("x", "x", 2, 2), ("y", "x", 2, 2)]
    assert reviewer_rings(frame.limit(0)).count() == 0


def test_long_chains_are_one_ring(spark):
    texts = [f"{'w' * (i + 1)} a b c d" for i in range(40)]
    people = [f"u{i:02}" for i in range(41)]
    random.Random(1).shuffle(people)
    rows = [(people[i + k], texts[i]) for i in range(40) for k in (0, 1)]
    got = reviewer_rings(spark.createDataFrame(rows, "user_id string, text string"), min_words=5)
    assert sorted(map(tuple, got.collect())) == [(f"u{i:02}", "u00", 41, 40) for i in range(41)]


def solved(rows) -> dict:
    """Fair ratings by solving the whole system at once."""
    products, people = (sorted({row[i] for row in rows}) for i in (0, 1))
    mean = sum(row[2] for row in rows) / len(rows)
    system, right = 5 * np.eye(len(products) + len(people)), np.zeros(len(products) + len(people))
    for product, person, rating in rows:
        at = [products.index(product), len(products) + people.index(person)]
        system[np.ix_(at, at)] += 1
        right[at] += rating - mean
    return dict(zip(products, mean + np.linalg.solve(system, right), strict=False))


def test_fair_ratings_equal_the_solved_system(spark):
    rng = random.Random(5)
    harsh = {f"u{i}": rng.choice([-2, 0, 0, 1]) for i in range(40)}
    rows = []
    for _ in range(900):
        product, person = f"p{int(30 * rng.random() ** 2)}", rng.choice(list(harsh))
        rows.append((product, person, float(min(5, max(1, 3 + harsh[person] + rng.choice([-1, 0, 1]))))))
    rows += [("busy", "fan", 5.0)] * 400 + [("p1", "fan", 1.0), ("lone", "once", 2.0)]
    frame = spark.createDataFrame(rows + [("p1", None, 1.0)], "parent_asin string, user_id string, rating double")
    expected, stars = solved(rows), defaultdict(list)
    for product, _, rating in rows:
        stars[product].append(rating)
    for hot in (10, 1_000_000):
        got = {r.parent_asin: r for r in fair_product_ratings(frame, hot_threshold=hot).collect()}
        assert set(got) == set(expected)
        for product, row in got.items():
            assert row.review_count == len(stars[product]) and abs(row.average_rating - np.mean(stars[product])) < 1e-9
            assert abs(row.fair_rating - expected[product]) <= 3e-4
    assert fair_product_ratings(frame.limit(0)).count() == 0


def test_recommendations_equal_a_plain_version(spark):
    rng = random.Random(8)
    rows = [(f"u{i:02}", f"p{(i % 3) * 10 + int(10 * rng.random() ** 2):02}") for i in range(60) for _ in range(6)]
    rows += [(f"u{i:02}", "p00") for i in range(0, 60, 2)] + [("all", f"p{j:02}") for j in range(30)] + [(None, "p01")]
    had, owners = defaultdict(set), defaultdict(set)
    for person, product in rows:
        if person:
            had[person].add(product)
            owners[product].add(person)
    expected = []
    for person, own in had.items():
        scores = Counter()
        for product in set(owners) - own:
            shared = {i: len(owners[i] & owners[product]) for i in own}
            chance = sum(s / len(owners[i]) for i, s in shared.items() if s >= 3) / len(own)
            scores[product] = round(chance + len(owners[product]) / len(had), 12)
        best = sorted(scores, key=lambda p: (-scores[p], p))[:4]
        expected += [(person, rank, product) for rank, product in enumerate(best, 1)]
    frame = spark.createDataFrame(rows, "user_id string, parent_asin string")
    for hot in (20, 1_000_000):
        assert sorted(map(tuple, recommend_products(frame, 4, hot_threshold=hot).collect())) == sorted(expected)
    assert recommend_products(frame.limit(0)).count() == 0


def test_more_candidates_are_dealt_to_more_tasks(spark):
    rows = [(f"u{i:02}", f"p{(i + k) % 7}") for i in range(40) for k in range(3)]
    frame = spark.createDataFrame(rows, "user_id string, parent_asin string")
    few = recommend_products(frame, 2, per_product=8, candidates_per_task=100)
    # 120 reviews with 8 suggestions, the review itself and a popular product each, and 2 more for each of 40 people.
    assert "hashpartitioning(user_id#" in (plan := few._jdf.queryExecution().executedPlan().toString()) and ", 13), REPARTITION_BY_NUM" in plan
    assert sorted(few.collect()) == sorted(recommend_products(frame, 2, per_product=8).collect())
