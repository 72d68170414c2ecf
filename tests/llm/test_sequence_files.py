"""Sequence files give back what the tokenizers library makes of every whole text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revspark.llm import sequence_files, word_tokens
from tests.llm.corpus import SCHEMA, made_up_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


# Odd texts made up for the test: marks, signs and letters that the tokenizer treats in their own way.
ODD = [
    "It's the dogs' we'll I'M x'd", "a.b.c...d ?! end.)", "İstanbul İİ ΟΔΟΣ Σ", "étude .́ é.", "ab　cd\xa0ef gh", "\x1c a\x1db",
    "12,5 3.1415 a1b2", "한국어 日本語 ½ ǅ", "<|endoftext|> <|startoftext|>", "", None, " \n\t", "🙂🙂 ok🙂", "word " * 5000, "x" * 3000, "ﬁne ẞ ß",
]


def test_words_encoded_once_equal_whole_texts(library, monkeypatch):
    texts = ODD + [row[1] for row in made_up_rows()]
    monkeypatch.setattr(word_tokens, "SLICE_BYTES", 5000)
    with open(FILE, "rb") as file:
        encoder = word_tokens.word_encoder(file.read())
    found = list(encoder.encode_batch(pa.array(texts)))
    ids, lengths = (np.concatenate(parts) for parts in zip(*found, strict=True))
    assert len(found) > 3
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [library(text) for text in texts]


@pytest.mark.parametrize("length", [1024, 16])
def test_round_trip_in_order_of_ids(spark, tmp_path, library, length):
    rows = made_up_rows() + [(2000 + i, text, None, 0) for i, text in enumerate(ODD)]
    files = sequence_files.write_sequences(spark.createDataFrame(rows, SCHEMA), FILE, str(tmp_path / "out"), length=length)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in sequence_files.read_documents(files).collect()]
    assert sorted((i or 0, ids) for i, _, ids in got) == sorted((row[0] or 0, library(row[1]) + [2]) for row in rows)
    got.sort(key=lambda row: row[1])
    assert [row[0] for row in got] == sorted((row[0] for row in rows), key=lambda i: -1 if i is None else i)
    assert [row[1] for row in got] == np.cumsum([0, *(len(row[2]) for row in got[:-1])]).tolist()
    assert not [name for name in os.listdir(tmp_path / "out") if name.endswith("unfinished")]


def test_sequences_are_views_of_the_file(tmp_path, monkeypatch):
    monkeypatch.setattr(sequence_files, "SEQUENCES_PER_BATCH", 3)
    path = str(tmp_path / "one.arrow")
    lengths = np.array([1, 50, 7, 8, 1, 1, 200, 3])
    ids = np.arange(lengths.sum()) % 500
    with pa.OSFile(path, "wb") as sink:
        writer = sequence_files.SequenceWriter(sink, 8, 500)
        for part in np.split(np.arange(len(lengths)), [3, 6]):
            begin = lengths[: part[0]].sum()
            writer.add(pa.array(part), ids[begin : begin + lengths[part].sum()], lengths[part])
        writer.close()
    file = sequence_files.SequenceFile(path)
    assert len(file) == -(-lengths.sum() // 8)
    allocated = pa.total_allocated_bytes()
    sequences = [file[i] for i in range(len(file))]
    assert pa.total_allocated_bytes() == allocated and not sequences[0][0].flags.owndata
    assert np.concatenate([s[m.to_numpy(zero_copy_only=False)] for s, m in sequences]).tolist() == ids.tolist()
    assert sequences[-1][1].true_count == lengths.sum() % 8
    assert [(i, start, len(part)) for i, start, part in file.documents()] == list(
        zip(range(8), (np.cumsum(lengths) - lengths).tolist(), lengths.tolist(), strict=True)
    )
    with pytest.raises(IndexError):
        file[len(file)]


def test_no_documents(spark, tmp_path):
    files = sequence_files.write_sequences(spark.createDataFrame([], SCHEMA), FILE, str(tmp_path / "none"))
    assert files.count() == 0 and sequence_files.read_documents(files).count() == 0
