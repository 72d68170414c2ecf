"""Small made-up corpora with odd rows, and brute-force helpers."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, chunk int"


def made_up_rows(seed: int = 7, number: int = 60) -> list[tuple]:
    """Texts of a few invented words with shared passages, copies, odd white space and odd rows."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "Lo", "mi", "tü", "re") for b in ("n", "st", "!", "日", "x.")]
    passage = " ".join(rng.choice(words) for _ in range(40))
    rows = []
    for i in range(number):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(rng.randint(1, 60)))
        if i % 3 == 0:
            text += passage + " end"
        if i % 7 == 0 and rows:
            text = rng.choice(rows)[1]
        rows.append((i * 3, text, "extra", i))
    rows += [(1000, None, None, None), (1001, "", "", 1), (1002, " \n ", "x", 2), (1003, "one", "x", 2), (None, passage, "x", 3)]
    rows += [(1004, passage * 50, "x", 4), (1005, "a" * 5000, "x", 4), (1006, "b c\x1cd  e", "x", 4), (12, passage, "again", 5)]
    rng.shuffle(rows)
    return rows


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
