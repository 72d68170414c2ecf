from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revspark.llm import chunks
from revspark.llm.language_model import score_texts
from revspark.llm.repeats import remove_repeated_bytes
from revspark.llm.substrings import remove_repeats
from tests.llm.corpus import SCHEMA, made_up_rows


def _items(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, times = np.unique(documents["item"].to_numpy(), return_counts=True)
    return values.astype(np.uint64) << np.uint64(58), times


def _asked(spark, number: int):
    """Two rows to a chunk; the items are 0 to 59, spread over the range of hashes."""
    docs = spark.range(2 * number).select("id", (F.col("id") * 7 % 60).alias("item"), F.lit("12345").alias("text"))
    gathered = chunks.gather_chunks(docs, "id", "text", 10)
    assert gathered.count == number
    return docs, gathered, chunks.ask(gathered, _items, chunks.corpus_counts)


def test_rows_exchanged_grow_far_less_than_with_the_square_of_the_chunks(spark, monkeypatch):
    monkeypatch.setattr(chunks, "DIRECT", 4)
    few, many = (_asked(spark, n)[2].count() for n in (6, 60))
    assert many <= 40 * few


@pytest.mark.parametrize("direct", [4, 1024])
def test_counts_are_those_of_the_whole_table(spark, monkeypatch, direct):
    monkeypatch.setattr(chunks, "DIRECT", direct)
    docs, gathered, answers = _asked(spark, 23)

    def read(documents: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = _items(documents)
        return pa.table({"item": (keys >> np.uint64(58)).astype(np.int64), "n": chunks.answers_of(answers, keys)})

    got = {(r.item, r.n) for r in chunks.with_answers(gathered, answers, read, "item long, n long").collect()}
    # Items are told apart by the top six bits of their hashes.
    assert got == set(Counter(r.item for r in docs.collect()).items())


def test_operators_give_the_same_by_way_of_hubs(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)

    def results() -> list:
        found = [
            remove_repeats(docs, window=5, chunk_bytes=2000),
            remove_repeated_bytes(docs, length=150, chunk_bytes=2000),
            score_texts(docs, F.col("doc_id") % 2 == 0, chunk_bytes=2000).withColumns({c: F.round(c, 6) for c in ("score", "base_score")}),
        ]
        return [sorted(map(repr, frame.collect())) for frame in found]

    direct = results()
    monkeypatch.setattr(chunks, "DIRECT", 4)
    assert results() == direct
