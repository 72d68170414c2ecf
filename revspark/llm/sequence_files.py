"""Tokenized corpora as Arrow files of equal-length sequences.

Documents follow each other, each with an end token, and the stream of ids is cut into
sequences of a fixed length. A file is in the Arrow IPC file format and holds record
batches of

- ``ids``: fixed-size list of unsigned integers, two bytes each where the vocabulary allows;
- ``mask``: fixed-size list of booleans, false only for what pads a file's last sequence;
- ``starts``: the documents that begin in the sequence, with their places.

Nothing is compressed, so a reader maps a file into memory and any sequence and mask is
a view of it (``SequenceFile``), whatever the size of the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspark.llm.components import stored
from revspark.llm.tokens import shared_file
from revspark.llm.word_tokens import word_encoder

SEQUENCES_PER_BATCH = 1024
_STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))
_FILES = pa.schema([("file", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them, a batch at a time."""

    def __init__(self, sink: pa.NativeFile, length: int, vocabulary: int):
        self.length, self.type = length, pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
        self.schema = pa.schema([("ids", pa.list_(self.type, length)), ("mask", pa.list_(pa.bool_(), length)), ("starts", _STARTS)])
        self.file = ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.doc_ids: list[pa.Array] = []
        self.places: list[np.ndarray] = []
        self.waiting = self.written = self.documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Documents with at least one id each: their ids one after another, and their lengths."""
        self.ids.append(ids.astype(self.type.to_pandas_dtype()))
        self.doc_ids.append(doc_ids)
        self.places.append(self.written + self.waiting + np.cumsum(lengths) - lengths)
        self.waiting += len(ids)
        self.documents += len(doc_ids)
        if self.waiting >= SEQUENCES_PER_BATCH * self.length:
            self._write(self.waiting // self.length // SEQUENCES_PER_BATCH * SEQUENCES_PER_BATCH)

    def _write(self, sequences: int) -> None:
        """Write so many sequences of what waits, the last of them padded if need be."""
        ids, size = np.concatenate(self.ids), sequences * self.length
        taken, self.ids = ids[:size], [ids[size:]]
        doc_ids, places = pa.chunked_array(self.doc_ids, pa.int64()).combine_chunks(), np.concatenate(self.places)
        here = int(np.searchsorted(places, self.written + size))
        firsts = np.searchsorted(places[:here], self.written + np.arange(sequences + 1) * self.length)
        starts = pa.StructArray.from_arrays(
            [doc_ids.slice(0, here), pa.array(((places[:here] - self.written) % self.length).astype(np.int32))], fields=list(_STARTS.value_type)
        )
        self.doc_ids, self.places = [doc_ids.slice(here)], [places[here:]]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(taken, (0, size - len(taken)))), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(taken)), self.length),
            pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), starts),
        ]
        rows = pa.record_batch([column.cast(field.type) for column, field in zip(columns, self.schema, strict=True)], schema=self.schema)
        for at in range(0, sequences, SEQUENCES_PER_BATCH):
            self.file.write_batch(rows.slice(at, SEQUENCES_PER_BATCH))
        self.written, self.waiting = self.written + len(taken), self.waiting - len(taken)

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()


class SequenceFile:
    """Random access to the sequences of a file; on a local disk, without copying them."""

    def __init__(self, path: str):
        system, inner = _file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))
        batches = self.reader.num_record_batches
        last = self.reader.get_batch(batches - 1).num_rows if batches else 0
        self.sequences = max(batches - 1, 0) * SEQUENCES_PER_BATCH + last

    def __len__(self) -> int:
        return self.sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of one sequence."""
        if not 0 <= index < self.sequences:
            raise IndexError(index)
        batch = self.reader.get_batch(index // SEQUENCES_PER_BATCH)
        row = index % SEQUENCES_PER_BATCH
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document of the file: its id, its place in the file's stream of ids, and its ids."""
        open_id, open_start, parts, passed = None, -1, [], 0
        for number in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(number)
            ids = batch["ids"].flatten().to_numpy()
            real = batch["mask"].flatten().true_count
            starts = batch["starts"]
            rows = np.repeat(np.arange(len(batch)), np.diff(starts.offsets.to_numpy()))
            begun = starts.flatten()
            places = rows * (len(ids) // len(batch)) + begun.field("at").to_numpy()
            edges = [*places.tolist(), real]
            parts.append(ids[: edges[0]])
            for doc_id, place, end in zip(begun.field("doc_id").to_pylist(), edges, edges[1:], strict=False):
                if open_start >= 0:
                    yield open_id, open_start, np.concatenate(parts)
                open_id, open_start, parts = doc_id, passed + place, [ids[place:end]]
            passed += real
        if open_start >= 0:
            yield open_id, open_start, np.concatenate(parts)


def write_sequences(
    docs: DataFrame, tokenizer_file: str, out_dir: str, *, length: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all documents and write them to ``out_dir`` in ascending order of their ids.

    Every task writes one file of a range of ids, first under another name, so that a
    task that runs twice leaves one whole file. Returns the files in order: ``file``,
    ``path``, ``documents``, ``tokens`` and ``first_token``, the number of ids in all
    files before it. ``out_dir`` must be reachable by all executors.

    A null or empty text is a document of ``end_id`` alone. Null ids come first; rows with
    equal ids are all kept, in an order that depends on their texts only. No documents give
    no files. Columns other than the two named are not read.
    """
    definition = shared_file(docs, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        number = TaskContext.get().partitionId()
        name, writer, sink = f"{out_dir.rstrip('/')}/part-{number:06}.arrow", None, None
        system, path = _file_system(name)
        unfinished = f"{path}.{TaskContext.get().taskAttemptId()}.unfinished"
        for batch in batches:
            at = 0
            for ids, lengths in encoder.encode_batch(batch.column(1)) if len(batch) else ():
                if writer is None:
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(unfinished)
                    writer = SequenceWriter(sink, length, encoder.size)
                ended = np.insert(ids, np.cumsum(lengths), end_id)
                writer.add(batch.column(0).slice(at, len(lengths)), ended, lengths + 1)
                at += len(lengths)
        if writer is not None:
            writer.close()
            sink.close()
            system.move(unfinished, path)
            yield pa.record_batch([[number], [name], [writer.documents], [writer.written]], schema=_FILES)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Many rows with one id (null, say) are still spread over files by their texts.
    order = [F.col("id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ordered.mapInArrow(write, "file int, path string, documents long, tokens long"), "sequence-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file, not per document
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of the files that ``write_sequences`` returned, read back from these.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the ``ids``
    themselves, as little-endian unsigned 32-bit integers. Each file is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first_token in (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)):
            rows, size = [], 0
            for doc_id, start, ids in SequenceFile(path).documents():
                rows.append((doc_id, first_token + start, len(ids), ids.astype("<u4").tobytes()))
                size += 4 * len(ids)
                if size > 1 << 23:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    spread = files.select("path", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _DOCUMENTS, strict=True)], schema=_DOCUMENTS)
