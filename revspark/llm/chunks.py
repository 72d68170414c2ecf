"""Corpus-wide facts about hashed items, without a row for every item.

An operator that must know how often each word window of a corpus occurs would
shuffle a row per window. Here documents are gathered into chunks that fit in
memory. Each chunk sends its distinct items, as sorted 64-bit hashes, to ranges
of the hash space; each range merges what it receives and answers every chunk in
the order of its question. Where there are many chunks, questions and answers travel
by way of hubs, each of which serves a group of chunks and a group of ranges: n chunks
then exchange about n * sqrt(n) rows, not n * n. An item counts once per chunk however often it
occurs, so frequent items never gather in one task, and an answer needs a bit or
a count instead of a key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

CHUNK_BYTES = 8 << 20

DIRECT = 1024  # with more chunks than this, parcels travel by way of hubs

# What sources send to targets: one row may hold the cells of several sources or several targets.
_PARCELS = pa.schema(
    [("to", pa.int32())]
    + [(name, pa.list_(kind)) for name, kind in (("source", pa.int32()), ("target", pa.int32()), ("body", pa.binary()), ("extra", pa.binary()))]
    + [("items", pa.int64()), ("total", pa.int64())]
)
_PARCELS_DDL = "to int, source array<int>, target array<int>, body array<binary>, extra array<binary>, items long, total long"
_CELLS = ["source", "target", "body", "extra"]


@dataclass
class Chunks:
    """Documents with their ``chunk``; chunks follow the order of the ids."""

    frame: DataFrame
    count: int


def gather_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> Chunks:
    """Gather documents into chunks of about ``chunk_bytes`` of text, by ranges of their ids.

    Rows with equal ids share a chunk; those with a null id go to the first. Only the
    chunks' bounds (8 bytes a chunk) reach the driver.
    """
    size = docs.agg(F.sum(F.octet_length(text_col)).alias("bytes")).first().bytes or 0
    count = max(1, -(-size // chunk_bytes))
    bounds = np.zeros(0, np.int64)
    if count > 1:
        shares = [i / count for i in range(1, count)]
        accuracy = min(100 * count, 1_000_000)  # what the sketch holds in memory
        bounds = np.array(docs.agg(F.percentile_approx(F.col(id_col).cast("long"), shares, accuracy)).first()[0] or [], np.int64)

    @arrow_udf("int")
    def chunk_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), side="left")
        return pa.array(found.astype(np.int32))

    chunk = chunk_of(F.col(id_col).cast("long")) if count > 1 else F.lit(0)
    return Chunks(docs.withColumn("chunk", chunk).repartitionById(count, "chunk"), count)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _edges(keys: np.ndarray, ranges: int) -> list[int]:
    """Where each range of the hash space begins among sorted keys, and the end."""
    bounds = np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64)
    return [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]


def seen_earlier(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Whether each item also occurs in a chunk before its own. Questions come in the chunks' order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    answer = np.zeros(len(keys), np.uint8)
    answer[order[1:]] = ordered[1:] == ordered[:-1]
    return answer, 0, 0


def corpus_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Each item's count in the corpus; also the number and sum of counted items with an odd key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
    sums = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    answer = np.empty(len(keys), np.int64)
    answer[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
    odd = (ordered[first] & np.uint64(1)).astype(bool) & (sums > 0)
    return answer, int(odd.sum()), int(sums[odd].sum())


def _parcels(cells: pa.Table, to: np.ndarray, items: int = 0, total: int = 0) -> pa.Table:
    """One row for each run of cells with an equal ``to``."""
    first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
    edges = pa.array(np.append(first, len(to)), pa.int32())
    lists = [pa.ListArray.from_arrays(edges, cells[name].combine_chunks()) for name in _CELLS]
    n = len(first)
    return pa.table([pa.array(to[first], pa.int32()), *lists, pa.array([items] * n, pa.int64()), pa.array([total] * n, pa.int64())], schema=_PARCELS)


def _cells(parcels: pa.Table, order: str) -> pa.Table:
    return pa.table([pc.list_flatten(parcels[name]) for name in _CELLS], names=_CELLS).sort_by(order)


def _next_stop(source: np.ndarray, target: np.ndarray, count: int) -> np.ndarray:
    """Where cells go first: to their target, or to the hub of both their groups."""
    if count <= DIRECT:
        return target
    width = math.isqrt(count - 1) + 1
    return source // width * width + target // width


def _deliver(parcels: DataFrame, count: int) -> DataFrame:
    """Bring parcels to their targets, whose number is the partition's. Hubs add up the totals they pass on."""
    if count > DIRECT:

        def forward(arrived: pa.Table) -> pa.Table:
            cells = _cells(arrived, "target")
            return _parcels(cells, cells["target"].to_numpy(), pc.sum(arrived["items"]).as_py(), pc.sum(arrived["total"]).as_py())

        hubs = (math.isqrt(count - 1) + 1) ** 2
        parcels = parcels.repartitionById(hubs, "to").groupBy("to").applyInArrow(forward, _PARCELS_DDL)
    return parcels.repartitionById(count, "to")


def ask(chunks: Chunks, items: Callable, merge: Callable, *, value_type: str = "<u4", known: DataFrame | None = None) -> DataFrame:
    """Answers to every chunk's question, to be read with ``answers_of``.

    ``items`` gives a chunk's distinct hashes in rising order, with a count for each or
    None; ``value_type`` is the type of these. With ``known`` answers to an earlier question,
    ``items`` gets them too. Every chunk asks every range, if only for its totals, which are
    the sums of ``items`` and ``total`` over a chunk's answers. ``merge`` is ``seen_earlier`` or
    ``corpus_counts``.
    """
    count = chunks.count

    def parcels(source: np.ndarray, target: np.ndarray, body: list[bytes], extra: list[bytes], *totals: int) -> pa.Table:
        columns = [pa.array(source, pa.int32()), pa.array(target, pa.int32()), pa.array(body, pa.binary()), pa.array(extra, pa.binary())]
        return _parcels(pa.table(columns, names=_CELLS), _next_stop(source, target, count), *totals)

    def question(documents: pa.Table, *answers: pa.Table) -> pa.Table:
        keys, counts = items(documents, *answers)
        edges = _edges(keys, count)
        spans = list(zip(edges, edges[1:], strict=False))
        values = [b"" if counts is None else counts[a:b].astype(value_type).tobytes() for a, b in spans]
        return parcels(np.full(count, documents["chunk"][0].as_py()), np.arange(count), [pack_keys(keys[a:b]) for a, b in spans], values)

    def reply(questions: pa.Table) -> pa.Table:
        cells = _cells(questions, "source")
        keys = [unpack_keys(packed) for packed in cells["body"].to_pylist()]
        counts = np.concatenate([np.frombuffer(packed, value_type) for packed in cells["extra"].to_pylist()])
        answer, *totals = merge(np.concatenate(keys), counts)
        edges = np.cumsum([0, *map(len, keys)]).tolist()
        parts = [answer[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        packed = [(np.packbits(part) if part.dtype == np.uint8 else part.view(np.uint8).reshape(-1, 8).T).tobytes() for part in parts]
        return parcels(cells["target"].to_numpy(), cells["source"].to_numpy(), packed, [b""] * len(packed), *totals)

    # One argument or two: Spark passes what the function's signature asks for.
    alone, both = lambda documents: question(documents), lambda documents, answers: question(documents, answers)
    if known is None:
        questions = chunks.frame.groupBy("chunk").applyInArrow(alone, _PARCELS_DDL)
    else:
        questions = with_answers(chunks, known, both, _PARCELS_DDL)
    return _deliver(_deliver(questions, count).groupBy("to").applyInArrow(reply, _PARCELS_DDL), count)


def answers_of(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """The answers to a chunk's question, in the order of its ``keys``."""
    parts = _cells(answers, "source")["body"].to_pylist()
    sizes = np.diff(_edges(keys, len(parts)))
    if sum(map(len, parts)) == 8 * len(keys):
        planes = [np.frombuffer(part, np.uint8).reshape(8, -1).T for part in parts]
        return np.ascontiguousarray(np.concatenate(planes)).view(np.int64).ravel()
    bits = [np.unpackbits(np.frombuffer(part, np.uint8), count=size) for part, size in zip(parts, sizes, strict=True)]
    return np.concatenate(bits).astype(np.int64)


def with_answers(chunks: Chunks, answers: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Run ``apply(documents, answers)`` on each chunk."""
    return chunks.frame.groupBy("chunk").cogroup(answers.groupBy("to")).applyInArrow(apply, schema)
