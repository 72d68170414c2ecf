"""The trie of shared beginnings equals one built with plain dictionaries. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from revspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def brute_force(rows, turnless=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(found)) for conv, found in turns.items()} | {conv: () for conv in turnless if conv not in turns}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *sums[node],
            hashlib.sha256(",".join(map(str, sorted(c for c in convs if paths[c] == node))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def result(frame):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return sorted(map(tuple, frame.select(columns).collect()))


def made_up_turns():
    rng = random.Random(5)
    said = [("user", "hi"), ("assistant", "héllo"), ("user", ""), (None, "hi"), ("user", None), ("u", "serhi")]
    rows = []
    for conv in range(300):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv * 7 - 50, turn, *rng.choice(said[: 2 + turn]), "extra", 1))
    rows += [(9000 + i, turn, "user", f"step {turn}", None, 1) for i in range(3) for turn in range(150 + i)]  # long, and alike
    rows += [(9500 + i, 0, "user", "copy", None, 1) for i in range(400)]
    rows += [(None, 0, "user", "nobody's", None, 1), (9990, None, "user", "first", None, 1), (9990, -5, "user", "second", None, 1)]
    rows += [(9991, 1, "user", "twice", None, 1)] * 2
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowded", [1 << 18, 40, 1])
def test_trie_equals_brute_force(spark, monkeypatch, crowded):
    rows = made_up_turns()
    ids = spark.createDataFrame([(9991,), (9992,), (9993,), (9993,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, crowded=crowded)
    assert result(got) == brute_force(rows, (9991, 9992, 9993))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_turnless_conversations(spark):
    ids = spark.createDataFrame([(2,), (1,)], "conv_id long")
    assert result(prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), ids)) == brute_force([], (1, 2))


def test_sums_over_a_forest():
    rng = np.random.default_rng(1)
    for size, reach in ((1, 1), (300, 300), (300, 2), (2000, 10)):  # from bushy trees to long chains
        parent = np.array([-1 if i == 0 or rng.random() < 0.01 else rng.integers(max(0, i - reach), i) for i in range(size)])
        values = rng.integers(-5, 1 << 40, (size, 2))
        expected, weight = values.copy(), np.ones(size, np.int64)
        for node in range(size - 1, -1, -1):
            if parent[node] >= 0:
                expected[parent[node]] += expected[node]
                weight[parent[node]] += weight[node]
        assert np.array_equal(prefix_trie.roll_up(parent, weight, values), expected)


def test_trees_are_never_parted(monkeypatch, spark):
    monkeypatch.setattr(prefix_trie, "NODES_AT_ONCE", 4)
    columns = ["a", "b", "parent_a", "parent_b", "weight", "conv_id", "depth", "n_convs", "bytes", "tree"] + [f"hanging_{n}" for n in ("children", "leaves", "saved")]
    rows = [(10 * t + d, 0, 10 * t + d - 1 if d > 1 else -1, 0, 4 - d, t, d, 1, 0, t, 0, 0, 0) for t in range(5) for d in (1, 2, 3)]
    frame = prefix_trie.pd.DataFrame(rows, columns=columns)
    pieces = [frame.iloc[i : i + 2] for i in range(0, len(frame), 2)]
    found = prefix_trie.pd.concat(list(prefix_trie._roll_up_trees(["tree"])(iter(pieces))))
    assert found["n_leaves"].tolist() == [1] * 15 and found["parent_conv_id"].isna().sum() == 5
