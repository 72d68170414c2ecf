"""Finding all texts whose word shingles overlap, by their Jaccard similarity.

Two sets of a given similarity share a token among the first few of each, whatever
order all tokens are put in. Every order here begins with the rarest tokens, so
that a shared passage or a common phrase brings no texts together; the orders
break ties among equally rare tokens differently. Candidates share a token at the
head of one order, and are compared in full only if they do in the others too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspark.llm.chunks import CHUNK_BYTES, answers_of, ask, corpus_counts, gather_chunks, pack_keys, unpack_keys, with_answers
from revspark.llm.components import components, kept, stored
from revspark.llm.words import combine, fingerprints, split_words, window_fingerprints, window_starts

_SHORT = np.uint64(0xA0761D6478BD642F)
# How common a shingle is, is asked by the upper 48 bits of its hash, which makes the question a
# third smaller. Shingles that agree in them count as equally common everywhere; any such order will do.
_COARSE = np.uint64(0xFFFFFFFFFFFF0000)
ORDERS = 3
_SETS = (
    "id long, n_shingles long, digest1 long, digest2 long, shared long, common double, "
    "heads array<binary>, shingles binary"
)


def _shingles(documents: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (shingle, document) pairs, by shingle and then by document."""
    words, begins = split_words(documents["text"].combine_chunks(), lower=True)
    hashes = fingerprints(words)
    lengths = np.diff(begins)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    starts = window_starts(begins, size)
    keys, owners = window_fingerprints(hashes, size)[starts], owner[starts]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):  # a text of fewer words is one shingle
        whole = np.full(len(short), _SHORT)
        for i in range(size - 1):
            there = lengths[short] > i
            whole[there] = combine(whole[there], hashes[begins[short[there]] + i])
        keys, owners = np.concatenate([keys, whole]), np.concatenate([owners, short])
    order = np.lexsort((owners, keys)) if len(short) else np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])])[: len(keys)]
    return keys[new], owners[new]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and how often each occurs."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def shingle_sets(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str, chunk_bytes: int) -> DataFrame:
    """Each text's number of shingles and a digest of its set; for texts that may have a partner, also
    the set and its heads: the tokens within reach of the similarity under each order."""
    inner = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def asked(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _distinct(_shingles(documents, size)[0] & _COARSE)

    def described(documents: pa.Table, answers: pa.Table) -> pa.Table:
        keys, owners = _shingles(documents, size)
        distinct, times = _distinct(keys & _COARSE)
        spread = np.repeat(answers_of(answers, distinct), times)  # texts with this shingle
        order = np.argsort(owners, kind="stable")
        keys, owners, spread = keys[order], owners[order], spread[order]
        number = np.bincount(owners, minlength=len(documents))
        begins = np.concatenate([[0], np.cumsum(number)])
        filled = np.flatnonzero(number)
        digests = np.zeros((2, len(documents)), np.uint64)
        for digest, salt in zip(digests, (1, 2), strict=True):
            digest[filled] = np.add.reduceat(combine(keys, np.full_like(keys, salt)), begins[filled]) if len(filled) else 0
        common = np.bincount(owners, np.log2(np.maximum(spread, 1)), len(documents)) / np.maximum(number, 1)
        reach = number - -(-number * percent // 100) + 1
        alone = np.bincount(owners, spread == 1, len(documents))
        heads: list[list[bytes] | None] = [None] * len(documents)
        sets: list[bytes | None] = [None] * len(documents)
        for i in np.flatnonzero((number > 0) & (alone < reach)):
            own, rare = keys[begins[i] : begins[i + 1]], spread[begins[i] : begins[i + 1]]
            heads[i] = []
            for k in range(ORDERS):
                first = np.lexsort((combine(own, np.full_like(own, k)), rare))[: reach[i]]
                heads[i].append(own[first[rare[first] > 1]].tobytes())
            sets[i] = pack_keys(own)
        columns = [documents["id"], number, digests[0].view(np.int64), digests[1].view(np.int64), number - alone.astype(np.int64), common]
        return pa.table([*columns, pa.array(heads, pa.list_(pa.binary())), pa.array(sets, pa.binary())], names=[c.split()[0] for c in _SETS.split(", ")])

    chunks = gather_chunks(inner, "id", "text", chunk_bytes)
    return with_answers(chunks, ask(chunks, asked, corpus_counts), described, _SETS)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, heads_a, heads_b, sets_a, sets_b = (column.to_pylist() for column in batch.columns)
            found = []
            for i in range(len(a)):
                if all(
                    len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                    for x, y in zip(heads_a[i], heads_b[i], strict=True)
                ):
                    x, y = unpack_keys(sets_a[i]), unpack_keys(sets_b[i])
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * shared >= percent * (len(x) + len(y) - shared):
                        found.append(i)
            yield batch.select([0, 1]).take(pa.array(found, pa.int64()))

    # Only sets of a pair move, and none move to find them while the pairs are few.
    pairs = stored(pairs, "similar-pairs")
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    side = sets.select("id", "heads", "shingles").join(ends, "id", "left_semi")
    both = pairs.join(side.toDF("a", "heads_a", "set_a"), "a").join(side.toDF("b", "heads_b", "set_b"), "b")
    return both.select("a", "b", "heads_a", "heads_b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def main_components(sizes: DataFrame) -> DataFrame:
    """The largest component under each token that several share.

    Of equally large ones it is the one with the greatest id, whatever order the rows come in: the
    choice may be computed more than once, and a pair is lost if the results differ.
    """
    largest = F.max(F.struct("size", "component"))["component"]
    return sizes.groupBy("token").agg(largest.alias("main"), F.count("*").alias("parts")).where("parts > 1")


def similar_texts(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    percent: int = 90,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Group texts that links of at least ``percent`` Jaccard similarity connect.

    A text's set holds its distinct runs of ``shingle_words`` words, A-Z in lower case; a
    text of fewer words is one run, and an empty or null text has none and no links.
    Returns ``id``, ``n_shingles`` and ``component``, the smallest id reachable by links.
    Rows with equal ids are separate texts. A row with a null id takes part like any
    other but names no component; its component is null if it reaches no id.

    Texts with equal sets are represented by one of them. Under each shared token all
    texts are first compared with the one whose shingles are most common, the likely
    origin of the others; what this connects needs no further comparison. The rest is
    compared with every text of another component under the same token.
    """
    described = stored(shingle_sets(docs, shingle_words, percent, id_col, text_col, chunk_bytes), "shingle-sets")
    digest = ["digest1", "digest2", "n_shingles"]
    classes = described.where("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("smallest"))
    described_heads = described.where("heads IS NOT NULL").withColumn("id", F.col("digest1"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each token at the head of the first order; ``room`` counts the tokens from there on."""
        for batch in batches:
            heads = [np.frombuffer(head, np.int64) for head in batch["head"].to_pylist()]
            sizes = np.array([len(head) for head in heads], np.int64)
            row = np.repeat(np.arange(len(heads)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            room = batch["shared"].to_numpy()[row] - place
            others = [batch[name].take(pa.array(row)) for name in ("id", "n_shingles", "common")]
            tokens = np.concatenate(heads) if heads else np.zeros(0, np.int64)
            yield pa.record_batch([pa.array(tokens), pa.array(room), *others], names=["token", "room", "id", "n", "common"])

    heads = described_heads.select(F.col("heads")[0].alias("head"), "shared", "id", "n_shingles", "common")
    tokens = heads.mapInArrow(split, "token long, room long, id long, n long, common double").distinct()
    met = tokens.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1").select("token")
    tokens = kept(tokens.join(met, "token"))
    busy = tokens.select("id").distinct()
    sets = described_heads.select("id", "heads", "shingles").join(busy, "id", "left_semi")
    sets = stored(sets.groupBy("id").agg(F.any_value(F.struct("heads", "shingles")).alias("one")).select("id", "one.*"), "busy-sets")

    # At the first token that two sets share, neither has more in common with the other
    # than what it holds from there on.
    near = F.expr(f"100 * least(room, other_room) >= {percent} * (n + other_n - least(room, other_room))")
    origins = tokens.groupBy("token").agg(F.max(F.struct("common", "id", "n", "room")).alias("o"))
    origins = origins.select("token", F.col("o.id").alias("other"), F.col("o.n").alias("other_n"), F.col("o.room").alias("other_room"))
    pairs = tokens.join(origins, "token").where((F.col("id") != F.col("other")) & near)
    pairs = pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
    first = kept(_similar(pairs, sets, percent))

    joined = components(first)
    placed = tokens.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("token", "component").agg(F.count("*").alias("size"))
    placed = placed.join(main_components(sizes), "token")
    outside = placed.where("component != main")
    others = placed.select("token", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("room").alias("other_room"), F.col("component").alias("other_component"), "main")
    rest = outside.drop("main").join(others, "token").where(
        (F.col("component") != F.col("other_component")) & near & ((F.col("other_component") == F.col("main")) | (F.col("id") < F.col("other")))
    )
    rest = rest.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
    second = _similar(rest, sets, percent)
    linked = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second))
    # From classes of equal sets back to texts, and to the smallest id of each component.
    named = classes.join(linked.withColumnRenamed("node", "digest1"), "digest1", "left").withColumn("component", F.coalesce("component", "digest1"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("reached"))
    named = named.join(smallest, "component").select(*digest, "reached")
    return described.join(named, digest, "left").select("id", "n_shingles", F.coalesce("reached", "id").alias("component"))
