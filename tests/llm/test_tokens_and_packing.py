import math
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revspark.llm.packing import best_fit_decreasing, pack_documents
from revspark.llm.tokens import decode_column, encode_column, rank_file_encoder, round_trip
from tests.llm.corpus import SCHEMA, made_up_rows


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        library: tiktoken.Encoding = rank_file_encoder(file.read()).encoding
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = docs.select("chunk", "text", encode_column(docs, F.col("text"), path).alias("ids"))
    got = encoded.select("text", "ids", decode_column(encoded, F.col("ids"), path).alias("back")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_round_trip_in_one_pass(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        library: tiktoken.Encoding = rank_file_encoder(file.read()).encoding
    rows = made_up_rows() + [(5000, "long text " * 300_000, None, 0), (5001, "after it", None, 0)]  # longer than a slice
    got = round_trip(spark.createDataFrame(rows, SCHEMA).coalesce(1), path).collect()
    assert [row.doc_id for row in got] == [row[0] for row in rows]
    for row, (_, text, *_) in zip(got, rows, strict=True):
        assert row.ids == library.encode_ordinary(text or "") and bytes(row.decoded) == (text or "").encode()
    assert round_trip(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_random_white_space_is_split_like_the_library(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = rank_file_encoder(file.read())
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", "　", "a", "Bc", "'s", "1", "!", "é", "日", " a", " b"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    texts += [" " * 3000 + "b", "\n " * 2000 + "x", "a" + "\n" * 3000 + "b  c", " " * 5000]
    import pyarrow as pa

    for text, ids in zip(texts, encoder.encode_batch(pa.array(texts)), strict=True):
        assert ids.tolist() == encoder.encoding.encode_ordinary(text), repr(text[:40])


def test_white_space_too_long_for_the_library_is_encoded(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = rank_file_encoder(file.read())
    text = "a" + " " * 400_000 + "b"
    assert encoder.encoding.decode(encoder.encode(text).tolist()) == text


@pytest.mark.parametrize("capacity", [64, 1024])
def test_every_token_lies_in_one_piece_and_sequences_are_gapless(spark, folder, capacity):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pieces = pack_documents(docs, path, capacity=capacity).collect()

    expected = sorted((row[0] or -1, library.encode(row[1] or "", add_special_tokens=False).ids + [0]) for row in rows)
    by_document: dict = {}
    for piece in pieces:
        assert piece.length == len(piece.ids) // 4
        by_document.setdefault((piece.doc_id or -1, piece.doc_tokens), []).append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
    got = sorted((key[0], [i for _, part in sorted(parts, key=lambda x: x[0]) for i in part]) for key, parts in by_document.items())
    assert got == expected

    sequences: dict = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length, piece.sequence_length))
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length, total in sorted(parts):
            assert offset == at
            at += length
        assert at == total <= capacity
        padding += 0 if math.log2(at).is_integer() else capacity - at
    assert padding <= 64 * len(sequences)


def test_documents_of_more_than_half_a_window_fill_whole_windows(spark, folder):
    docs = spark.createDataFrame([(i, "the " * 600, "", 0) for i in range(40)], SCHEMA).coalesce(1)
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), pieces_at_once=15).collect()
    assert all(550 < p.doc_tokens < 700 for p in pieces)
    total = sum(p.length for p in pieces)
    assert total == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    lengths = {p.sequence_id: p.sequence_length for p in pieces}
    assert sum(length == 1024 for length in lengths.values()) == total // 1024


def test_no_documents_give_no_sequences(spark, folder):
    assert pack_documents(spark.createDataFrame([], SCHEMA), os.path.join(folder, "byte_bpe_50k.json")).count() == 0


def test_best_fit_decreasing_takes_the_tightest_window():
    rng = random.Random(5)
    lengths = [rng.randint(1, 99) for _ in range(500)]
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(100 - length)
    windows = best_fit_decreasing(lengths, 100)
    assert sorted(i for window in windows for i in window) == list(range(500))
    assert sorted(100 - sum(lengths[i] for i in window) for window in windows) == sorted(rooms)


def test_checksums_of_ids_are_those_of_little_endian_bytes(spark, folder):
    docs = spark.createDataFrame([(1, "one two", "", 0)], SCHEMA)
    row = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json")).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(np.frombuffer(row.ids, "<u4").astype("<u4").tobytes())
