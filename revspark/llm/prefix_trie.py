"""The trie of all beginnings that conversations share.

A node is a distinct sequence of first turns. Figures of single nodes come from ordinary
groupings; totals over everything below a node come from ``roll_up``, which splits the
forest of parent edges at centroids, so its steps grow with the logarithm of the number
of nodes and not with the length of the longest conversation.

Nodes under which very much lies ("crowded" ones) are few. Cut at these, the trie falls
into subtrees that each fit in a task; the crowded nodes, with the totals of the subtrees
hanging from them, form a small tree that is rolled up last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspark.llm.components import kept, stored

CROWDED = 1 << 18
NODES_AT_ONCE = 1 << 16

_SUMS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_NODE = "a long, b long, parent_a long, parent_b long, weight long"
_ENDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _tops(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The top of each node's component (an entry per node of the forest), by doubling jumps."""
    top = np.where(parent < 0, np.arange(len(parent)), parent)
    while True:
        further = top[top[nodes]]
        if np.array_equal(further, top[nodes]):
            return top
        top[nodes] = further


def roll_up(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (a row per node) over every node's subtree, itself included.

    ``parent`` holds each node's parent, -1 at a top. ``weight`` is any measure of what
    lies at or below a node: above 0, and greater than that of its children together.

    Each component is split at its centroid, the lightest node with more than half of the
    component's weight, which leaves components of at most half that weight. What lies at
    or below the centroid is totalled from the parts and added along the path from the
    centroid to the component's top; these are the nodes with more than half of the weight.
    """
    parent, weight, sums, size = parent.copy(), weight.copy(), np.zeros_like(values), len(parent)
    nodes = np.arange(size)
    top = _tops(parent, nodes)
    while len(nodes):
        path = nodes[2 * weight[nodes] > weight[top[nodes]]]
        lightest = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(lightest, top[path], weight[path])
        centre = weight[path] == lightest[top[path]]
        centroids, above = path[centre], path[~centre]
        centroid_of, is_centroid = np.zeros(size, np.int64), np.zeros(size, bool)
        centroid_of[top[centroids]], is_centroid[centroids] = centroids, True

        hanging = nodes[(parent[nodes] >= 0) & is_centroid[parent[nodes]]]
        hung_from = parent[hanging]
        parent[hanging] = -1
        nodes = nodes[~is_centroid[nodes]]
        new_top = _tops(parent, nodes)
        part, below = np.zeros_like(values), np.zeros_like(values)
        np.add.at(part, new_top[nodes], values[nodes])
        below[centroids] = values[centroids]
        np.add.at(below, hung_from, part[hanging])

        sums[centroids] += below[centroids]
        split_at = centroid_of[top[above]]
        sums[above] += below[split_at]
        weight[above] -= weight[split_at]
        top = new_top
    return sums


def _summed(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and savings of nodes whose subtrees are complete, apart from what ``hanging_*`` adds."""
    index = pd.MultiIndex.from_frame(nodes[["a", "b"]])
    parent = index.get_indexer(pd.MultiIndex.from_frame(nodes[["parent_a", "parent_b"]])).astype(np.int64)
    parent[nodes["depth"].to_numpy() == 0] = -1
    children = np.bincount(parent[parent >= 0], minlength=len(nodes)) + nodes["hanging_children"].to_numpy()
    saved = (nodes["n_convs"].to_numpy() - 1) * nodes["bytes"].to_numpy()
    values = np.stack([(children == 0) + nodes["hanging_leaves"].to_numpy(), saved + nodes["hanging_saved"].to_numpy()], axis=1)
    sums = roll_up(parent, nodes["weight"].to_numpy(), values)
    parent_conv = pd.array(nodes["conv_id"].to_numpy()[parent], "Int64")
    parent_conv[parent < 0] = pd.NA
    return nodes.assign(n_children=children, n_leaves=sums[:, 0], saved_bytes=sums[:, 1], parent_conv_id=parent_conv)


def _roll_up_trees(tree: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums for rows sorted by the columns ``tree``: many whole trees at a time, never a part of one."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= NODES_AT_ONCE:
                rows = pd.concat(waiting, ignore_index=True)
                last = (rows[tree] == rows[tree].iloc[-1]).all(axis=1).to_numpy()
                waiting = [rows[last]]
                if not last.all():
                    yield _summed(rows[~last].reset_index(drop=True))[_columns()]
        if waiting and sum(map(len, waiting)):
            yield _summed(pd.concat(waiting, ignore_index=True))[_columns()]

    return apply


def _columns() -> list[str]:
    return [field.split()[0] for field in f"{_NODE}, {_SUMS}".split(", ")]


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A checksum of the sorted conversation ids of each node, however many they are."""
    node, digest, found = None, None, []
    for batch in batches:
        for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (a, b) == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
        if found:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _ENDS, strict=True)], schema=_ENDS)
            found = []
    if node:
        yield pa.record_batch([[node[0]], [node[1]], [digest.hexdigest()]], schema=_ENDS)


def _visits(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every node that a conversation passes, the root included.

    A node is named by two 64-bit hashes over the numbered turns that lead to it.
    """
    rows = turns.where(F.col("conv_id").isNotNull())
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "own_a"), (2, "own_b"))]
    slim = rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *hashes, F.octet_length(text).cast("long").alias("bytes"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "own_a", "own_b")
    numbered = slim.select("conv_id", "own_a", "own_b", "bytes", F.row_number().over(in_order).cast("long").alias("depth"))
    path, whole = Window.partitionBy("conv_id").orderBy("depth"), Window.partitionBy("conv_id")
    steps = {name: F.xxhash64("depth", f"own_{name}") for name in "ab"}
    nodes = {name: F.bit_xor(step).over(path.rowsBetween(Window.unboundedPreceding, 0)) for name, step in steps.items()}
    left = F.count(F.lit(1)).over(whole) - F.col("depth") + 1
    visits = numbered.select(
        "conv_id", "depth", "bytes", *(nodes[n].alias(n) for n in "ab"), *(nodes[n].bitwiseXOR(steps[n]).alias(f"parent_{n}") for n in "ab"), left.alias("weight")
    )
    every = slim.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    # The root's weight only has to exceed what lies below; whether a conversation ends there is settled later.
    root = every.distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "bytes", "a", "b", "parent_a", "parent_b")), F.lit(0).cast("long").alias("weight"))
    return visits.union(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, crowded: int = CROWDED) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``: the smallest conversation that begins so; ``depth``: its number of turns;
    ``parent_conv_id``; ``n_convs``: how many begin so; ``n_children``; ``n_leaves``: nodes
    without children in its subtree; ``saved_bytes``: over its subtree, the text that
    storing each node's last turn once saves; ``ends_sha256``: over the ids of the
    conversations that are no longer than this. ``a``, ``b`` and ``parent_a``,
    ``parent_b`` name the node and its parent. The root has depth 0.

    Turns come in the order of ``turn``, null first, equal ones in an order that depends
    on what they say. A null role or text counts as empty, repeated rows as turns of their
    own, and rows without a ``conv_id`` belong to no conversation. ``conversations``
    (``conv_id``) adds conversations that may have no turns. No conversations give no
    rows. Other columns are not read.

    A node is crowded if more than ``crowded`` turns lie at or below it, counting each
    conversation's own. So there are at most turns / ``crowded`` of them side by side, on
    each level; they are broadcast and rolled up in one task, all others in many.
    """
    visits = kept(_visits(turns, conversations))
    weights = visits.groupBy("a", "b", "depth").agg(F.sum("weight").alias("weight"))
    crowd = stored(weights.where((F.col("weight") > crowded) | (F.col("depth") == 0)).select("a", "b", F.lit(True).alias("crowded")), "crowded-nodes")
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    marked = visits.join(F.broadcast(crowd), ["a", "b"], "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    first = {name: F.first(F.when(~F.col("crowded"), F.col(name)), ignorenulls=True).over(path).alias(f"top_{name}") for name in "ab"}
    places = ["a", "b", "parent_a", "parent_b", "top_a", "top_b", "crowded", "depth", "bytes"]
    figures = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("weight").alias("weight")]
    nodes = kept(marked.select("*", *first.values()).groupBy(*places).agg(*figures))

    hanging = ["hanging_children", "hanging_leaves", "hanging_saved"]
    trees = nodes.where(~F.col("crowded")).select("*", *(F.lit(0).cast("long").alias(name) for name in hanging))
    schema = f"{_NODE}, {_SUMS}"
    small = kept(
        trees.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b").mapInPandas(_roll_up_trees(["top_a", "top_b"]), schema)
    )
    tops = small.where(F.col("parent_conv_id").isNull())
    under = tops.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias(hanging[0]), F.sum("n_leaves").alias(hanging[1]), F.sum("saved_bytes").alias(hanging[2])
    )
    upper = nodes.where("crowded").join(under, ["a", "b"], "left").na.fill(0, hanging)
    whole = F.when(F.col("depth") == 0, F.lit(1 << 60)).otherwise(F.col("weight")).alias("weight")
    upper = upper.select(whole, *(c for c in upper.columns if c != "weight"), F.lit(0).alias("tree"))
    upper = stored(upper.repartition(1).mapInPandas(_roll_up_trees(["tree"]), schema), "crowded-sums")

    def ids(frame: DataFrame) -> DataFrame:
        return frame.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above"))

    linked = small.join(F.broadcast(ids(upper)), ["parent_a", "parent_b"], "left")
    linked = linked.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above").select(*upper.columns)
    return _with_ends(linked.union(upper), visits)


def _with_ends(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    turnless = visits.groupBy("conv_id").agg(F.max("depth").alias("length")).where("length = 0")
    ends = visits.where((F.col("weight") == 1) & (F.col("depth") > 0)).select("a", "b", "conv_id")
    ends = ends.union(turnless.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    hashed = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_hash_ends, "a long, b long, ends_sha256 string")
    none: Column = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(hashed, ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
