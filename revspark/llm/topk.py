"""Exact search for the highest inner products, reading sorted lists from their better ends.

Each shard keeps a sorted list for every component. A query reads all lists in parallel,
from the end that adds most to its score. What it has read of a row bounds the row's
score from both sides: a component not yet read adds at most what its list has reached,
and at least the list's far end. Reading stops once no row that is still unread everywhere
can be among the best; the scores of the rows that still can are then worked out in full.

Where a few components decide the scores, that takes a small part of the lists. Where all
weigh alike, no reading rules out much, and beyond some depth it costs more than it can
save: then all rows are still possible and have their scores worked out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from revspark.llm.vectors import search_shards

SHARD_ROWS, BLOCK_QUERIES = 8192, 8192
FIRST_READ = 32  # entries of each list that are read at first; each later read doubles the depth
DEEPEST_READ = 1 / 16  # share of the lists beyond which scoring all rows is cheaper; any share gives the same result


class SortedLists:
    """One list for each component of ``rows``, in rising order."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.places = np.ascontiguousarray(np.argsort(rows, axis=0, kind="stable").T)
        self.values = np.ascontiguousarray(np.take_along_axis(rows.T, self.places, axis=1))

    def contenders(self, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Rows besides ``own`` that include the ``k`` highest products, and how deep the lists were read."""
        number = len(self.rows)
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)

        def read(start: int, end: int, instead: np.ndarray) -> np.ndarray:
            """What the entries from ``start`` to ``end`` add to each row's score, in place of ``instead`` for their lists."""
            added = np.zeros(number)
            for lists, part in ((rising, slice(start, end)), (falling, slice(number - end, number - start))):
                more = self.values[lists, part] * query[lists, None] - instead[lists, None]
                added += np.bincount(self.places[lists, part].ravel(), more.ravel(), number)
                met[self.places[lists, part]] = True
            return added

        least = np.minimum(self.values[:, 0] * query, self.values[:, -1] * query)
        slack = 1e-12 * float(np.abs(query) @ np.maximum(np.abs(self.values[:, 0]), np.abs(self.values[:, -1])))
        met, lower = np.zeros(number, bool), np.full(number, least.sum())
        depth, end = 0, min(FIRST_READ, number)
        while depth == 0 or end <= DEEPEST_READ * number:
            lower += read(depth, end, least)
            depth, end = end, 2 * end
            reached = np.where(query < 0, self.values[:, depth - 1], self.values[:, number - depth]) * query
            met[own] = False
            if met.sum() >= k:
                known = lower[met]
                bar = np.partition(known, len(known) - k)[len(known) - k] - slack
                if reached.sum() < bar:
                    upper = reached.sum() + read(0, depth, reached)
                    met[own] = False
                    return np.flatnonzero(met & (upper >= bar)), depth
        return np.delete(np.arange(number), own), depth


def best_products(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores of each query's ``k`` highest inner products, besides its own row."""
    lists = SortedLists(rows)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_id, query in zip(query_ids, queries, strict=True):
        left, _ = lists.contenders(query, np.flatnonzero(ids == query_id), k)
        scores = rows[left] @ query if 4 * len(left) < len(rows) else (rows @ query)[left]
        if len(left) > k:
            best = scores >= np.partition(scores, len(left) - k)[len(left) - k]
            left, scores = left[best], scores[best]
        best = np.lexsort((ids[left], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[left[best]], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def highest_products(rows: DataFrame, queries: DataFrame, *, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` highest inner products over all rows but its own, ties to the smaller id.

    Both tables hold ``id`` and ``vector`` (array<double>), usable vectors only. Products of
    whole numbers are exact below 2**53. Fewer rows than ``k`` give all; none give no rows.
    Rows that repeat an id count one by one, and none of them for a query with that id.
    """

    def search(*shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return best_products(*shard, k)

    return search_shards(rows, queries, search, k=k, smallest=False, shard_rows=shard_rows, block_queries=BLOCK_QUERIES)
