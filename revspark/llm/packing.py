"""Packing documents into fixed-length training sequences by best-fit decreasing.

Each task tokenizes its documents, cuts overlong ones into full windows and packs
the remainders: longest first, each into the open window with the least room that
still holds it. What lies in poorly filled windows is cut to fill whole ones. No document crosses the network, and a task holds a bounded
number of remainders at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.llm.tokens import shared_file, tokenizer_file_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_length long, ids binary"
)
_ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length")] + [("ids", pa.binary())])


class OpenWindows:
    """Open windows by their remaining room, in a segment tree over the room.

    A node counts the windows below it, so the window with the least sufficient
    room is found in a climb and a descent.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of indexes into ``lengths``; every length is at most ``capacity``."""
    windows: list[list[int]] = []
    open_windows = OpenWindows(capacity)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[index]
        found = open_windows.take_tightest(need)
        if found is None:
            room, window = capacity, len(windows)
            windows.append([])
        else:
            room, window = found
        windows[window].append(index)
        if room > need:
            open_windows.add(room - need, window)
    return windows


class _Packer:
    """Collects output rows of one task and numbers its sequences."""

    def __init__(self, capacity: int, max_padding: int, partition: int):
        self.capacity, self.max_padding = capacity, max_padding
        self.next_sequence = partition << 36
        self.rows: list[tuple] = []
        self.left: list[tuple[int, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        self.size = 0

    def add_document(self, doc_id: int | None, ids: bytes) -> None:
        total, width = len(ids) // 4, 4 * self.capacity
        for at in range(0, len(ids), width):
            part = ids[at : at + width]
            if len(part) == width:
                self._emit([(doc_id, at // 4, total, part)], self.capacity)
            else:
                self.left.append((doc_id, at // 4, total, part))

    def pack_left(self, last: bool = False) -> None:
        """Pack the remainders; those that fill no window stay for the next call, unless it is the last."""
        poor: list[tuple[int, int, int, bytes]] = []
        for window in best_fit_decreasing([len(piece[3]) // 4 for piece in self.left], self.capacity):
            pieces = [self.left[i] for i in window]
            filled = sum(len(piece[3]) // 4 for piece in pieces)
            if self.capacity - filled <= self.max_padding:
                self._emit(pieces, filled)
            else:
                poor += pieces
        poor.reverse()
        size = sum(len(piece[3]) // 4 for piece in poor)
        while size >= self.capacity:
            self._emit(self._cut(poor, self.capacity), self.capacity)
            size -= self.capacity
        self.left = [] if last else poor[::-1]
        if last and self.capacity - size <= self.max_padding:
            self._emit(poor[::-1], size)
        elif last:
            # The last window becomes sequences whose lengths are powers of two.
            for bit in reversed(range(size.bit_length())):
                if size & (1 << bit):
                    self._emit(self._cut(poor, 1 << bit), 1 << bit)

    @staticmethod
    def _cut(pieces: list[tuple], room: int) -> list[tuple]:
        """Remove pieces of ``room`` tokens from the end of the list, cutting the last one taken."""
        part = []
        while room:
            doc_id, start, total, ids = pieces.pop()
            if len(ids) > 4 * room:
                pieces.append((doc_id, start + room, total, ids[4 * room :]))
                ids = ids[: 4 * room]
            part.append((doc_id, start, total, ids))
            room -= len(ids) // 4
        return part

    def _emit(self, pieces: list[tuple], filled: int) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, total, self.next_sequence, offset, filled, ids))
            self.size += len(ids)
            offset += length
        self.next_sequence += 1

    def batches(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.rows), 4096):
            columns = zip(*self.rows[at : at + 4096], strict=True)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)
        self.rows, self.size = [], 0


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: int = 64,
    pieces_at_once: int = 32_768,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``capacity`` tokens.

    A document is its ids by the ``tokenizers`` file, then ``end_id``. Returns one
    row per piece: its document and place there, its ``ids`` (little-endian unsigned
    32-bit), its sequence, its offset there and the tokens in that sequence. A loader
    pads sequences to ``capacity``, except those whose length is a power of two.
    Documents in windows that would need more than ``max_padding`` are cut to fill whole
    ones; only what a task has left in the end is written in power-of-two lengths.

    A null or empty text is a document of ``end_id`` alone. Null and repeated ids
    are packed like any other, row by row; no rows give no sequences. Columns other
    than the two named are not read.
    """
    definition = shared_file(docs, tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_file_encoder(definition.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = _Packer(capacity, max_padding, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_batch(batch.column(1)), strict=True):
                packer.add_document(doc_id, ids.astype("<u4").tobytes() + end)
                if len(packer.left) >= pieces_at_once:
                    packer.pack_left()
                if packer.size > 1 << 24:
                    yield from packer.batches()
        packer.pack_left(last=True)
        yield from packer.batches()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECE_SCHEMA)
