"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: the run of 64 bytes within it whose hash
is smallest. Equal strings have equal anchors at the same place, so strings need
comparing only where their anchors meet. All strings that share one anchor form a
context of a few hundred bytes. A context that occurs twice settles its strings at
once; only where an anchor occurs in different contexts, at the edges of copies, are
strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.llm.chunks import CHUNK_BYTES, answers_of, ask, gather_chunks, with_answers
from revspark.llm.words import combine, window_fingerprints

ANCHOR = 64
SLICE = 1 << 18
NEW, SETTLED, OPEN, SHOWN = 0, 1, 2, 3  # what is known of a context; SHOWN: settled, and shows its strings to others

_BYTES = combine(np.arange(256, dtype=np.uint64), np.full(256, 0x51, np.uint64))
_RESULT = "id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _contexts(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Contexts of one text, slice by slice: first and last string, hash of the anchor, hash of the context.

    Cutting a context at the end of a slice only makes it two, compared string by string.
    """
    for at in range(0, len(text) - length + 1, SLICE):
        data = text[at : at + SLICE + length - 1]
        runs = window_fingerprints(_BYTES[data], ANCHOR)
        ranked = (runs & ~np.uint64(0xFFFFFFFF)) | np.arange(len(runs), dtype=np.uint64)
        anchor = (_smallest(ranked, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        # A context is known by its first and last string, and those by where the anchor lies.
        place = anchor[first]
        ends = [_string_hashes(runs, starts, length) for starts in (first, last)]
        shape = ((place - first) << 32 | (last - first)).astype(np.uint64)
        middle = combine(runs[place], shape)
        # Anchors are small hashes; hashed again, they spread evenly over the ranges.
        yield first + at, last + at, combine(runs[place], runs[place]), combine(combine(ends[0], ends[1]), middle)


def _string_hashes(runs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings at ``starts``, from those of the 64-byte runs that cover them."""
    found = runs[starts]
    for step in [*range(ANCHOR, length - ANCHOR, ANCHOR), length - ANCHOR]:
        found = combine(found, runs[starts + step])
    return found


def _compare_contexts(anchors: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """What is known of each context; the lowest bit of its hash tells that its own chunk has it twice."""
    twice, contexts = (contexts & np.uint64(1)).astype(bool), contexts >> np.uint64(1)
    order = np.lexsort((contexts, anchors))
    new_anchor = np.concatenate([[True], np.diff(anchors[order]) != 0])[: len(order)]
    new_context = new_anchor | np.concatenate([[True], np.diff(contexts[order]) != 0])[: len(order)]
    context, anchor = np.cumsum(new_context) - 1, np.cumsum(new_anchor) - 1
    copies = np.bincount(context, 1 + twice[order])[context] if len(order) else np.zeros(0)
    kinds = np.bincount(anchor[new_context])[anchor] if len(order) else np.zeros(0)
    known = np.where(copies > 1, np.where((kinds > 1) & new_context, SHOWN, SETTLED), np.where(kinds > 1, OPEN, NEW))
    answer = np.empty(len(order), np.int64)
    answer[order] = known
    return answer, 0, 0


def _seen_elsewhere(strings: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Whether each string also occurs in another chunk."""
    order = np.argsort(strings, kind="stable")
    same = np.concatenate([[False], np.diff(strings[order]) == 0, [False]])
    answer = np.zeros(len(strings), np.uint8)
    answer[order] = same[:-1][: len(order)] | same[1:][: len(order)]
    return answer, 0, 0


class _Chunk:
    """The contexts of a chunk's documents, and what is known of them."""

    def __init__(self, documents: pa.Table, length: int):
        self.length = length
        self.texts = [np.frombuffer((text or "").encode(), np.uint8) for text in documents["text"].to_pylist()]
        parts = [(np.full(len(found[0]), i), *found) for i, text in enumerate(self.texts) for found in _contexts(text, length)]
        empty = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
        self.text, self.first, self.last, anchor, context = map(np.concatenate, zip(*parts, strict=True)) if parts else empty
        self.order = np.lexsort((context >> np.uint64(1), anchor))
        anchor, context = anchor[self.order], context[self.order] >> np.uint64(1)
        new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(context) != 0)])[: len(anchor)]
        self.group = np.cumsum(new) - 1
        self.anchors = anchor[new]
        self.contexts = context[new] << np.uint64(1) | (np.bincount(self.group) > 1).astype(np.uint64) if len(new) else context

    def known(self, answers: pa.Table) -> np.ndarray:
        known = np.empty(len(self.order), np.int64)
        known[self.order] = answers_of(answers, self.anchors)[self.group]
        return known

    def strings(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, texts and places of all strings in contexts that are open or show theirs."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        chosen = np.flatnonzero(known >= OPEN)
        for part in np.split(chosen, np.flatnonzero(np.diff(self.text[chosen])) + 1):
            if len(part):
                text = self.texts[self.text[part[0]]]
                runs = window_fingerprints(_BYTES[text], ANCHOR)
                starts = np.concatenate([np.arange(self.first[i], self.last[i] + 1) for i in part])
                found.append((_string_hashes(runs, starts, self.length), np.full(len(starts), self.text[part[0]]), starts))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def remove_repeated_bytes(
    docs: DataFrame, *, length: int = 400, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8; strings do not cross documents, may overlap and may repeat within one
    document. They are judged on the input, not on what is left. ``length`` is at least 128.
    Returns ``id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    unbroken removed runs. A null text is empty. Null and repeated ids are kept row by row.
    """
    inner = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    chunks = gather_chunks(inner, "id", "text", chunk_bytes)

    def contexts(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        chunk = _Chunk(documents, length)
        return chunk.anchors, chunk.contexts

    def open_strings(documents: pa.Table, answers: pa.Table) -> tuple[np.ndarray, None]:
        chunk = _Chunk(documents, length)
        return np.unique(chunk.strings(chunk.known(answers))[0]), None

    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(documents, length)
        of_contexts = np.array(answers["of_contexts"])
        known = chunk.known(answers.filter(pa.array(of_contexts)))
        hashes, text, start = chunk.strings(known)
        distinct, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = (answers_of(answers.filter(pa.array(~of_contexts)), distinct).astype(bool) | (times > 1))[place]
        settled = (known == SETTLED) | (known == SHOWN)
        owner = np.concatenate([chunk.text[settled], text[repeated]])
        begin = np.concatenate([chunk.first[settled], start[repeated]])
        end = np.concatenate([chunk.last[settled], start[repeated]]) + length
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(len(chunk.texts) + 1))
        rows = []
        for i, data in enumerate(chunk.texts):
            own = order[edges[i] : edges[i + 1]]
            if len(own):
                change = np.bincount(begin[own], minlength=len(data) + 1) - np.bincount(end[own], minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            else:
                rows.append((data.tobytes(), len(data), 0, 0))
        kept, *numbers = zip(*rows, strict=True)
        return pa.table([documents["id"], pa.array(kept, pa.binary()), *map(pa.array, numbers)], names=[c.split()[0] for c in _RESULT.split(", ")])

    about_contexts = ask(chunks, contexts, _compare_contexts, value_type="<u8")
    about_strings = ask(chunks, open_strings, _seen_elsewhere, known=about_contexts)
    answers = about_contexts.withColumn("of_contexts", F.lit(True)).union(about_strings.withColumn("of_contexts", F.lit(False)))
    return with_answers(chunks, answers, cut, _RESULT)
