import numpy as np
import pytest
from pyspark.sql import functions as F

from revspark.llm.nearest import nearest_rows
from revspark.llm.topk import SortedLists, best_products, highest_products
from revspark.llm.vectors import usable


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with many copies of one of them."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + 0.6 * rng.normal(size=(900, 16))
    vectors[200:320] = vectors[200]
    return [(int(i) * 3, v.tolist()) for i, v in enumerate(np.round(vectors, 3))]


def results(found) -> dict:
    by_query: dict = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(by_query[r.query_id])
    return by_query


def test_highest_products_equal_brute_force_with_ties(spark, rows):
    whole = [(i, np.floor(np.array(v) * 8).tolist()) for i, v in rows]
    table = spark.createDataFrame(whole, "id long, vector array<double>")
    got = results(highest_products(table, table.where("id % 15 = 0"), k=5, shard_rows=250))
    vectors = {i: np.array(v) for i, v in whole}
    assert set(got) == {i for i in vectors if i % 15 == 0}
    for query, found in got.items():
        scored = sorted((-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query)
        assert found == [(i, -s) for s, i in scored[:5]]


def test_skewed_scores_need_little_reading():
    """Where two components decide the scores, a small part of the lists settles the best rows."""
    rng = np.random.default_rng(6)
    rows = np.floor(rng.pareto(1.5, (6000, 8)) * [400, 300, 1, 1, 1, 1, 1, 0] * rng.choice([-1, 1], (6000, 8)))
    rows[:40] = rows[40:80]  # ties
    ids = rng.permutation(6000)
    lists = SortedLists(rows)
    for at in range(0, 600, 7):
        left, depth = lists.contenders(rows[at], np.array([at]), 5)
        assert depth <= 6000 / 16 and at not in left
        expected = sorted((-float(row @ rows[at]), i) for row, i in zip(rows, ids, strict=True) if i != ids[at])[:5]
        _, found, scores = best_products(ids, rows, ids[[at]], rows[[at]], 5)
        assert list(zip(-scores, found, strict=True)) == expected
    sizes = [len(lists.contenders(row, np.zeros(0, int), 5)[0]) for row in rows[:600]]
    assert np.median(sizes) < 600


def test_nearest_rows_reach_the_promised_recall(spark, rows):
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = results(nearest_rows(table, table.where("id % 15 = 0"), k=10, shard_rows=500))
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(axis=1))
        assert len(found) == 10 and query not in dict(found)
        assert found == sorted(found, key=lambda x: (x[1], x[0]))
        assert all(abs(score - distance[ids == i][0]) < 1e-12 for i, score in found)
        hits += sum(score <= np.sort(distance[ids != query])[9] + 1e-12 for _, score in found)
    assert hits >= 0.95 * 10 * len(got)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0])], "id long, vector array<double>")
    for search in (highest_products, nearest_rows):
        assert {q: [i for i, _ in found] for q, found in results(search(table, table)).items()} == {1: [2], 2: [1]}
        assert search(table.limit(0), table.limit(0)).count() == 0


def test_usable_vectors(spark):
    values = [[1.0, 2.0], None, [], [1.0, None], [float("nan")], [float("inf")], [0.0]]
    table = spark.createDataFrame([(v,) for v in values], "v array<float>")
    assert [r[0] for r in table.select(usable(F.col("v"))).collect()] == [True, False, False, False, False, False, True]
