"""Removing passages that an earlier document already holds.

The suffixes of all documents, cut at the depth of ``window`` words, are sorted in
groups that share a range of fingerprints and fit in memory. Suffixes that meet
there are the leaves of one node of the suffix tree at that depth, a repeated
window; runs of repeated windows in a document are the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from revspark.llm.chunks import CHUNK_BYTES, answers_of, ask, gather_chunks, seen_earlier, with_answers
from revspark.llm.words import fingerprints, split_words, window_fingerprints, window_starts


def _suffixes(documents: pa.Table, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    words, begins = split_words(documents["text"].combine_chunks())
    starts = window_starts(begins, window)
    return words, begins, starts, window_fingerprints(fingerprints(words), window)[starts]


def remove_repeats(
    docs: DataFrame,
    *,
    window: int = 13,
    keep_untouched: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document with a smaller id.

    Returns the columns of ``docs`` with the words that stay, joined by one space, as
    the text, and with ``n_words`` and ``n_removed``; columns of these names are
    replaced. With ``keep_untouched``, a text that loses no word stays exactly as it is.
    Words are cut at ASCII white space. Repeats are judged on the input, not
    on what is left. A null text has no words and becomes empty. Rows with equal ids do
    not count against each other; null ids count as the smallest.
    """
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    names = [f"c{i}" for i in range(len(fields))]  # any column names, without clashes
    at_id, at_text = ([f.name for f in fields].index(c) for c in (id_col, text_col))
    inner = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{text_col}`").alias("text"),
        *[F.col(f"`{f.name}`").alias(n) for i, (f, n) in enumerate(zip(fields, names, strict=True)) if i not in (at_id, at_text)],
    )
    rest = inner.columns[2:]
    schema = StructType(
        [StructField("id", LongType()), StructField("text", StringType())]
        + [inner.schema[n] for n in rest]
        + [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    )

    def keys_of(documents: pa.Table) -> tuple[np.ndarray, None]:
        return np.unique(_suffixes(documents, window)[3]), None

    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        documents = documents.take(pc.array_sort_indices(documents["id"].combine_chunks(), null_placement="at_start"))
        ids = documents["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        words, begins, starts, suffixes = _suffixes(documents, window)
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)]
        node = np.cumsum(first) - 1
        owner = np.repeat(ids, np.diff(begins))[starts][order]
        smallest = owner[first]
        before = answers_of(answers, ordered[first]).astype(bool)
        repeated = starts[order[(owner > smallest[node]) | before[node]]] if len(order) else starts
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
        stays = np.cumsum(change)[:-1] == 0
        kept = np.concatenate([[0], np.cumsum(stays)])[begins]
        lists = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), words.filter(pa.array(stays)))
        text = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
        n_words, n_kept = np.diff(begins), np.diff(kept)
        if keep_untouched:
            text = pc.if_else(pa.array(n_words == n_kept), documents["text"].combine_chunks().cast(pa.string()), text)
        columns = [documents["id"], text, *[documents[n] for n in rest], pa.array(n_words), pa.array(n_words - n_kept)]
        return pa.table(columns, names=schema.names)

    chunks = gather_chunks(inner, "id", "text", chunk_bytes)
    found = with_answers(chunks, ask(chunks, keys_of, seen_earlier), cut, schema)
    back = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    others = iter(rest)
    columns = [back[f.name].alias(f.name) if f.name in back else F.col(next(others)).alias(f.name) for f in fields]
    return found.select(*columns, "n_words", "n_removed")
