import random

import pytest

from revspark.llm.components import components
from revspark.llm.jaccard import main_components, similar_texts
from tests.llm.corpus import SCHEMA, made_up_rows, words


def near_copies(seed: int) -> list[tuple]:
    """Groups of edited copies, chains of edits and texts that share most but not enough words."""
    rng = random.Random(seed)
    rows, number = [], 2000
    for _ in range(6):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([8, 40, 120]))]
        for _ in range(12):
            copy = list(base if rng.random() < 0.6 else rows[-1][1].split() if rows else base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 400)}"
            rows.append((number, " ".join(copy), "", 0))
            number += 1
    rng.shuffle(rows)
    return rows


def expected_components(rows: list[tuple], percent: int) -> list[tuple]:
    sets = []
    for row in rows:
        w = ["".join(c.lower() if c.isascii() else c for c in x) for x in words(row[1])]
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(repr((r[0], len(s), smallest[g])) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("percent, chunk_bytes", [(90, 2000), (80, 1 << 20)])
def test_components_equal_brute_force(spark, percent, chunk_bytes):
    rows = made_up_rows() + near_copies(percent)
    got = similar_texts(spark.createDataFrame(rows, SCHEMA), percent=percent, chunk_bytes=chunk_bytes).collect()
    assert sorted(map(repr, map(tuple, got))) == expected_components(rows, percent)


def test_no_texts_give_no_rows(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    ring = [(200 + i, 200 + (i + 7) % 20) for i in range(20)]
    got = dict(map(tuple, components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 220), 200)}


def test_main_component_does_not_depend_on_the_order_of_rows(spark):
    rows = [(token, component, 1) for token in range(5) for component in (3, 9, 4)] + [(7, 1, 5)]
    for order in (rows, rows[::-1], sorted(rows, key=lambda row: row[1])):
        sizes = spark.createDataFrame(order, "token long, component long, size long").coalesce(1)
        assert {(r.token, r.main) for r in main_components(sizes).collect()} == {(token, 9) for token in range(5)}
