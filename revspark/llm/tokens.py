"""Byte-level BPE encoding and decoding with the tiktoken library.

The library splits a text by a regular expression and merges bytes within each
match. Its look-ahead overflows the stack on very long runs of white space, and
the same word is merged again at every occurrence. ``TextEncoder`` cuts texts at
places no match can cross, encodes each distinct piece of a batch once and puts
the ids together again; the result equals encoding every whole text.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match holds a non-space followed by white space, so a text may be cut there.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")
# A long run of white space is one match, up to the character before a word.
_LONG_SPACE = re.compile(r"((?<!\s)[ \t\n\r]{1000,}(?=[ \t\n\r][^\s]|$))")
# White space before a space, or much of it together: not to be cut at every space.
_SPACES = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_IRREGULAR = f"[{_SPACES}] |[{_SPACES}]{{100}}"

SEGMENT_CHARS = 1 << 20
SLICE_BYTES = 16 << 20
ROUND_TRIP_BYTES = 2 << 20


def segments(text: str) -> Iterator[str]:
    """Cut a long text at safe places: about every million characters and around long white space."""
    for part in _LONG_SPACE.split(text) if len(text) > 1000 else [text]:
        start = 0
        while len(part) - start > SEGMENT_CHARS and not part.isspace():
            cut = _SAFE_CUT.search(part, start + SEGMENT_CHARS)
            if cut is None:
                break
            yield part[start : cut.start()]
            start = cut.start()
        yield part[start:]


class TextEncoder:
    """Encodes batches of texts with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._width[list(ranks.values())] = [len(token) for token in ranks]
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array([by_id.get(i) for i in range(len(self._width))], pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text of any length."""
        found = [
            np.array(self.encoding._encode_single_piece(part.encode()), dtype=np.uint32)
            if len(part) >= 1000 and part.isspace()
            else self.encoding.encode_to_numpy(part, disallowed_special=())
            for part in segments(text)
            if part
        ]
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)

    def decode_batch(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of ids, without a detour through text; a null list has none."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
        tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(lists.flatten()))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(pa.binary())

    def encode_batch(self, texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none. Larger slices are faster and take more memory."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // slice_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, stop in zip(edges, edges[1:], strict=False):
            yield from self._encode_slice(texts.slice(start, stop - start))

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        irregular = pc.match_substring_regex(texts, _IRREGULAR)
        regular = texts.filter(pc.invert(irregular))
        found = self._encode_regular(regular) if len(regular) else iter(())
        for text, alone in zip(texts, irregular.to_pylist(), strict=True):
            yield self.encode(text.as_py()) if alone else next(found)

    def _encode_regular(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode texts that may be cut at every space: each piece is a space and what follows it."""
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy()
        pieces = split.values.dictionary_encode()
        index = pieces.indices.to_numpy().astype(np.int64)
        words = pieces.dictionary
        nothing, space_text = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(nothing, words.filter(pc.not_equal(words, "")), space_text)
        joined = spaced.buffers()[2].to_pybytes()[: pc.sum(pc.binary_length(spaced)).as_py() or 0]
        ids = self.encoding.encode_to_numpy(joined.decode(), disallowed_special=())
        width = pc.binary_length(words).to_numpy().astype(np.int64)
        ends = np.searchsorted(np.cumsum(self._width[ids]), np.cumsum(np.where(width > 0, width + 1, 0)), side="right")
        begins = np.concatenate([[0], ends[:-1]])
        # The first piece of a text has no space before it; an empty last one is a space alone.
        space = self.encoding.encode_to_numpy(" ")
        first = split.values.take(pa.array(starts[:-1])).to_pylist()
        count = (ends - begins)[index]
        count[starts[:-1]] = 0
        before = np.concatenate([[0], np.cumsum(count)])
        flat = ids[np.repeat(begins[index] - before[:-1], count) + np.arange(before[-1])]
        last_empty = (width == 0)[index[starts[1:] - 1]] & (np.diff(starts) > 1)
        for i, word in enumerate(first):
            body = flat[before[starts[i]] : before[starts[i + 1]]]
            head = self.encoding.encode_to_numpy(word, disallowed_special=()) if word else body[:0]
            yield np.concatenate([head, body, space] if last_empty[i] else [head, body])


@lru_cache(maxsize=4)
def rank_file_encoder(content: bytes) -> TextEncoder:
    """An encoder from the content of a rank file."""
    pairs = (line.split() for line in content.splitlines() if line)
    return TextEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=4)
def tokenizer_file_encoder(content: bytes) -> TextEncoder:
    """An encoder from the content of a ``tokenizers`` JSON file that holds a byte-level BPE model.

    Its ids rise in the order of its merges, so they serve as ranks. In the file a
    printable byte stands for itself and the others, in order, for characters from 256.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    definition = json.loads(content)
    special = {token["content"] for token in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"]
    return TextEncoder({bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special})


def shared_file(frame: DataFrame, path: str):
    """Broadcast a vocabulary file of the driver (a megabyte or two, whatever the data)."""
    with open(path, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_column(frame: DataFrame, text: Column, rank_file: str) -> Column:
    """Token ids of ``text`` (array<int>), as the tiktoken library gives them with ``rank_file``.

    A null text counts as empty and has no ids.
    """
    ranks = shared_file(frame, rank_file)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_file_encoder(ranks.value)
        for texts in batches:
            found = list(encoder.encode_batch(texts))
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            values = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return encode(text)


def decode_column(frame: DataFrame, ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; a cut sequence need not be valid UTF-8. Null has none."""
    ranks = shared_file(frame, rank_file)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_file_encoder(ranks.value)
        for lists in batches:
            yield encoder.decode_batch(lists)

    return decode(ids)


def round_trip(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the bytes they decode to: the id column, ``ids`` (array<int>) and ``decoded``.

    Both come from one pass that hands on a few texts at a time, so a task's memory depends
    on its longest text and not on its number of rows. A null text counts as empty; null
    and repeated ids are kept row by row, no rows give none, and other columns are not read.
    """
    ranks = shared_file(docs, rank_file)
    schema = pa.schema([(id_col, pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_file_encoder(ranks.value)

        def encoded(doc_ids: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).astype(np.int32)))
            return pa.record_batch([doc_ids, lists, encoder.decode_batch(lists)], schema=schema)

        for batch in batches:
            start, found, size = 0, [], 0
            for ids in encoder.encode_batch(batch.column(1), ROUND_TRIP_BYTES):
                found.append(ids)
                size += 4 * len(ids)
                if size >= ROUND_TRIP_BYTES:
                    yield encoded(batch.column(0).slice(start, len(found)), found)
                    start, found, size = start + len(found), [], 0
            if found:
                yield encoded(batch.column(0).slice(start), found)

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col))
    return rows.mapInArrow(apply, f"`{id_col}` long, ids array<int>, decoded binary")
