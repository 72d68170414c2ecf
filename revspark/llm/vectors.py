"""Searching vectors in shards: shared steps of the exact and the approximate search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    *,
    k: int,
    smallest: bool,
    shard_rows: int,
    block_queries: int,
) -> DataFrame:
    """Best ``k`` rows of each query over all shards: query_id, rank, vec_id, score.

    Both tables hold ``id`` and ``vector`` (array<double>). Shards are drawn by a hash of
    the id. Each is searched with blocks of queries by ``search(ids, vectors, query_ids,
    query_vectors)``, which returns query ids, row ids and scores, the query's own row
    left out. Vectors of different lengths are not compared. Ties go to the smaller id.
    """
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_queries))

    def spread(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own)
        return frame.select("id", "vector", F.size("vector").alias("width"), mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def one(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(left) and len(right):
            found = search(left["id"].to_numpy(), matrix(left["vector"]), right["id"].to_numpy(), matrix(right["vector"]))
        return pa.table(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    key = ["width", "shard", "block"]
    sides = spread(rows, "shard", shards, "block", blocks), spread(queries, "block", blocks, "shard", shards)
    found = sides[0].groupBy(*key).cogroup(sides[1].groupBy(*key)).applyInArrow(one, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").asc() if smallest else F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
