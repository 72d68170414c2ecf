import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revspark.llm.language_model import score_texts
from revspark.llm.substrings import remove_repeats
from tests.llm.corpus import SCHEMA, made_up_rows, words


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 20])
def test_repeated_passages_go_as_brute_force_says(spark, chunk_bytes):
    rows = made_up_rows()
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), window=5, chunk_bytes=chunk_bytes)
    assert got.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]

    smallest: dict = {}
    for row in rows:
        w, key = words(row[1]), -math.inf if row[0] is None else row[0]
        for i in range(len(w) - 4):
            at = tuple(w[i : i + 5])
            smallest[at] = min(smallest.get(at, math.inf), key)
    expected = []
    for row in rows:
        w, key = words(row[1]), -math.inf if row[0] is None else row[0]
        gone = {j for i in range(len(w) - 4) if smallest[tuple(w[i : i + 5])] < key for j in range(i, i + 5)}
        expected.append((row[0], " ".join(x for i, x in enumerate(w) if i not in gone), row[3], len(w), len(gone)))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(nothing).count() == 0
    assert score_texts(nothing, F.lit(True)).count() == 0


def tokens(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in words(text)] + [None]


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 20])
def test_token_frequencies_equal_brute_force(spark, chunk_bytes):
    rows = made_up_rows()
    train = F.col("doc_id") % 2 == 0
    got = score_texts(spark.createDataFrame(rows, SCHEMA), train, chunk_bytes=chunk_bytes).collect()
    counts = Counter(t for row in rows if row[0] is not None and row[0] % 2 == 0 for t in tokens(row[1]))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (
            repr(row[0]),
            row[0] is not None and row[0] % 2 == 0,
            len(tokens(row[1])),
            sum(counts[t] > 0 for t in tokens(row[1])),
            total,
            round(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(row[1])), 6),
        )
        for row in rows
    )
    assert sorted((repr(r.id), r.train, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)


def test_word_order_is_learned_and_held_out_texts_score_better_than_by_frequency(spark):
    # Made-up texts in which each word is followed by one of two others.
    follow = {w: ((w * 7 + 1) % 50, (w * 7 + 2) % 50) for w in range(50)}
    rows = []
    for i in range(300):
        w, text = i % 50, []
        for k in range(40):
            text.append(f"w{w}")
            w = follow[w][(i * 31 + k * k) % 2]
        rows.append((i, " ".join(text), "", 0))
    got = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 0).where("NOT train").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.4 * got[1]


def test_no_training_rows_give_every_token_an_equal_share(spark):
    got = score_texts(spark.createDataFrame(made_up_rows(), SCHEMA), F.lit(False)).collect()
    assert all(r.score == 0 and r.n_known == 0 and r.train_tokens == 0 for r in got)
