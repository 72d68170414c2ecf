"""Near words and their forms equal those found by comparing all pairs. All words are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from revspark.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words():
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): rng.randint(1, 60) for _ in range(500)}
    return words | {"aaaaaaaaaa": 9, "aaaaaaaaaaa": 3, "aaaaaaaaaab": 4, "xaaaaaaaaaa": 100, "x" * 300: 5, "x" * 301: 50, "日本語です": 4, "日本語でし": 8}


def brute_force(words, ratio):
    near = {a: [b for b in words if b != a and one_edit(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        forms[word] = best if best and words[best] >= ratio * words[word] else None
    rows = []
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, words[word], len(near[word]), forms[word], words.get(forms[word]), root))
    return sorted(rows)


@pytest.mark.parametrize("tile_words", [256, 3])
def test_groups_equal_brute_force(spark, tile_words):
    words = made_up_words()
    frame = spark.createDataFrame([(w, n, "extra") for w, n in words.items()] + [(None, 5, "")], "word string, n long, form string")
    got = spellings.group_spellings(frame, tile_words=tile_words)
    assert sorted(map(tuple, got.collect())) == brute_force(words, 2)


def test_edits_of_padded_words():
    words = [w for w in made_up_words() if len(w) < 12][:150]
    one, other = (index.ravel() for index in np.meshgrid(range(len(words)), range(len(words))))
    near, _ = spellings.single_edits(*spellings.code_points(pa.array(words)), one, other)
    assert near.tolist() == [one_edit(words[i], words[j]) for i, j in zip(one, other, strict=True)]


def test_words_of_texts(spark):
    texts = ["Straße STRAßE straße", "ÉTUDE Étude étude5étude", "four Seven×seven÷seven", None, "", "日本語です", "seven " * 4000]
    found = spellings.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"))
    assert dict(map(tuple, found.collect())) == {"straße": 3, "seven": 4000}
    rows = spellings.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_count=1, min_length=2)
    # Only A-Z are lower-cased, and the two signs between the letters of that range count as letters.
    expected = {"straße": 3, "Étude": 2, "étude": 2, "four": 1, "seven×seven÷seven": 1, "seven": 4000}
    assert dict(map(tuple, rows.collect())) == expected


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
