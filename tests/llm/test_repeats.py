import random
from collections import Counter

import pytest

from revspark.llm.repeats import remove_repeated_bytes
from tests.llm.corpus import SCHEMA, made_up_rows


def copied_rows() -> list[tuple]:
    """Random texts that share passages of many lengths, partly edited, and texts that repeat themselves."""
    rng = random.Random(11)
    letters = "abcdé fgh日"
    passage = "".join(rng.choice(letters) for _ in range(900))
    rows = []
    for i in range(60):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 400)))
        for _ in range(rng.randint(0, 2)):
            a = rng.randint(0, 700)
            part = list(passage[a : a + rng.randint(50, 500)])
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "X"
            text += "".join(part)
        rows.append((5000 + i, text, "", 0))
    rows += [(6000, "ab" * 400, "", 0), (6001, " " * 700, "", 0), (6002, passage[:129], "", 0)]
    return rows


@pytest.mark.parametrize("chunk_bytes", [3000, 1 << 22])
def test_repeated_strings_go_as_brute_force_says(spark, chunk_bytes):
    rows, length = made_up_rows() + copied_rows(), 150
    texts = [(row[1] or "").encode() for row in rows]
    times = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    expected = []
    for row, text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(text)))
        expected.append(repr((row[0], bytes(b for b, g in zip(text, gone, strict=True) if not g), len(text), sum(gone), spans)))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=length, chunk_bytes=chunk_bytes).collect()
    assert sorted(repr((r.id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)) for r in got) == sorted(expected)


def test_no_texts_give_no_rows(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
