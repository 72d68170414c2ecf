import random
import re

from pyspark.sql import functions as F

from revspark.llm import pii
from revspark.llm.quality import learn_quality, with_quality
from tests.llm.corpus import SCHEMA, made_up_rows


def test_held_out_texts_are_told_apart(spark):
    # Made-up texts: good ones are plain words, bad ones are shouted or repeat a word.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
        good = i % 4 != 0
        text = " ".join(words) if good else " ".join(words).upper() + "!!" if i % 8 else " ".join([words[0]] * 30)
        rows.append((i, text, "", int(good)))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", F.col("chunk").alias("quality")).where("doc_id % 5 != 0")
    labels = labels.union(spark.createDataFrame([(7000, 1), (None, 0), (3, None)], labels.schema))
    scored = with_quality(docs, learn_quality(docs, labels)).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.chunk) for r in scored) >= 0.95 * len(scored)


def test_quality_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    scored = with_quality(docs, learn_quality(docs, nothing), score_col="n_words")
    assert scored.count() == docs.count()
    assert {r.n_words for r in scored.collect()} == {0.5}


#: Made-up personal data; the card numbers pass the check-digit test, the one ending in 2 does not.
TEXTS = [
    "write to a.b+c@ex-1.example.com, or x@y.z_w@q.r now",
    "@a.b a@b a@b.c@d.e",
    "hosts 10.0.0.1 and 1.2.3.4.5.6.7.8 and 256.1.1.1, 007.1.1.255",
    "card 4111 1111 1111 1111 and 4111111111111112 and 5500-0000-0000-0004.",
    "call +1 (555) 010-0000 or +12 or +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "日本 é 4111111111111111 4111111111111111 end",
    "1" * 3000 + " " + "a" * 3000 + "." * 2000 + "@",
    None,
    "",
]


def expected_spans(text: str) -> list[tuple]:
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([ -]?[0-9])+",
        r"\+[0-9][ ().0-9-]+[0-9]",
    ]

    def valid(kind: int, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == 1:
            return all(int(part) <= 255 for part in value.split("."))
        if kind == 2:
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0]))


def test_spans_equal_plain_matching_and_joined_cards_are_added(spark):
    # Cards that stand alone teach what those that run together look like.
    texts = TEXTS + ["paid with 4111111111111111 today"] * 30
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    found = pii.with_spans(docs, pii.learn_proposals(docs))
    rows = found.withColumn("masked", pii.masked(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = [tuple(s) for s in row.base]
        assert base == expected_spans(row.text or "")
        assert set(base) <= {tuple(s) for s in row.spans}
    masked = {r.text: r.masked for r in rows}
    assert masked[TEXTS[5]] == "日本 é [CARD] [CARD] end"
    assert masked[TEXTS[3]] == "card [CARD] and 4111111111111112 and [CARD]."


def test_cards_are_found_where_most_run_together(spark):
    # Made-up card numbers: 3 stand alone, 200 are in lists, and half of the lists have a line number.
    card = "4111111111111111"
    texts = [f"paid with {card} today"] * 3 + [" ".join([card] * 10)] * 10 + [" ".join(["17", *[card] * 10])] * 10
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    found = pii.with_spans(docs, pii.learn_proposals(docs))
    masked = {r.text: r.masked for r in found.withColumn("masked", pii.masked(F.col("text"), F.col("spans"))).collect()}
    assert masked == {t: t.replace(card, "[CARD]") for t in texts}


def test_cards_are_found_after_and_before_other_groups_of_digits(spark):
    # Made-up numbers in the forms of cards; the first 16 digits of the second text pass the check-digit test too.
    cards = ["4111 1111 1111 1111", "3782 822463 10005"]
    expected = {
        "2024 4111 1111 1111 1111": "2024 [CARD]",
        "日 2010-4111-1111-1111-1111-2024": "日 2010-[CARD]-2024",
        "2025 3782 822463 10005 17 1234": "2025 [CARD] 17 1234",
        "2024 4111 1111 1111 1111 5500 0000 0000 0004 4111 1111 1111 1111": "2024 [CARD] [CARD] [CARD]",
    } | {f"paid with {card} today": "paid with [CARD] today" for card in cards}
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate([*expected] * 5)], SCHEMA)
    found = pii.with_spans(docs, pii.learn_proposals(docs))
    assert {r.text: r.masked for r in found.withColumn("masked", pii.masked(F.col("text"), F.col("spans"))).collect()} == expected


def test_no_texts_have_no_personal_data(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert pii.with_spans(nothing, pii.learn_proposals(nothing)).count() == 0
