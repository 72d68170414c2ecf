"""Approximate nearest neighbours by a pruned directed graph in every shard.

Vectors join the graph in growing batches. A greedy search for each proposes
neighbours; pruning keeps the nearest and drops those that a kept one is closer to, by
a margin, so that edges point in different directions. A query walks the graph with
a beam of its best finds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from revspark.llm.vectors import search_shards

# A graph is built again for each block of queries, which costs little beside searching for so many.
SHARD_ROWS, BLOCK_QUERIES = 8192, 65_536
DEGREE, MARGIN = 32, 1.2
SPARE = 16  # further edges of a node, to points that pruning has cut off
BUILD_BEAM, QUERY_BEAM = 40, 140
BATCH = 512


class Graph:
    """A directed neighbour graph over distinct vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.edges = np.full((len(points), DEGREE + SPARE), -1, np.int64)
        centre = self.points.mean(axis=0)
        self.start = int(np.argmin(self.squares - 2 * self.points @ centre))
        order = np.random.default_rng(0).permutation(len(points))
        order = order[order != self.start]
        at, size = 0, 1
        while at < len(order):
            self._insert(order[at : at + size])
            at, size = at + size, min(2 * size, BATCH)
        self._reconnect()

    def _reconnect(self) -> None:
        """Give every point that no walk can reach an edge from a near one that it can."""
        while True:
            reached = np.zeros(len(self.points), bool)
            border = np.array([self.start])
            while len(border):
                reached[border] = True
                border = np.unique(self.edges[border])
                border = border[(border >= 0) & ~reached[border]]
            lost = np.flatnonzero(~reached)
            if not len(lost):
                return
            before = len(lost)
            for at in range(0, len(lost), BATCH):
                part = lost[at : at + BATCH]
                near, far = self.search(self.points[part], BUILD_BEAM)
                for point, hits in zip(part, np.take_along_axis(near, far.argsort(axis=1), axis=1), strict=True):
                    hits = hits[hits >= 0]
                    free = hits[self.edges[hits, -1] < 0]
                    if len(free):
                        row = self.edges[free[0]]
                        row[DEGREE + np.argmax(row[DEGREE:] < 0)] = point
                        before -= 1
            if before == len(lost):
                return

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best finds of a greedy walk: indexes (-1 where there are fewer) and squared distances."""
        queries = queries.astype(np.float32)
        own = np.einsum("ij,ij->i", queries, queries)
        ids = np.full((len(queries), beam), -1, np.int64)
        far = np.full((len(queries), beam), np.inf, np.float32)
        visited = np.zeros((len(queries), beam), bool)
        ids[:, 0] = self.start
        far[:, 0] = self.squares[self.start] - 2 * queries @ self.points[self.start] + own
        walking = np.arange(len(queries))
        while len(walking):
            open_far = np.where(visited[walking], np.inf, far[walking])
            best = open_far.argmin(axis=1)
            goes_on = open_far[np.arange(len(walking)), best] < np.inf
            walking, best = walking[goes_on], best[goes_on]
            visited[walking, best] = True
            near = self.edges[ids[walking, best]]
            reach = self.squares[near] - 2 * np.einsum("ijk,ik->ij", self.points[near], queries[walking]) + own[walking, None]
            reach[(near < 0) | (near[:, :, None] == ids[walking][:, None, :]).any(axis=2)] = np.inf
            all_far = np.concatenate([far[walking], reach], axis=1)
            keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            far[walking] = np.take_along_axis(all_far, keep, axis=1)
            ids[walking] = np.take_along_axis(np.concatenate([ids[walking], near], axis=1), keep, axis=1)
            seen = np.concatenate([visited[walking], np.zeros(near.shape, bool)], axis=1)
            visited[walking] = np.take_along_axis(seen, keep, axis=1)
            ids[walking] = np.where(far[walking] < np.inf, ids[walking], -1)
        return ids, far

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> None:
        """Give each node its nearest candidates (-1 for none) that no kept neighbour stands in front of."""
        vectors = self.points[near]
        to_node = self.squares[near] - 2 * np.einsum("ijk,ik->ij", vectors, self.points[nodes]) + self.squares[nodes, None]
        to_node[(near < 0) | (near == nodes[:, None])] = np.inf
        between = self.squares[near][:, :, None] + self.squares[near][:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        row, kept = np.arange(len(nodes)), np.full((len(nodes), DEGREE), -1, np.int64)
        for i in range(DEGREE):
            best = to_node.argmin(axis=1)
            there = to_node[row, best] < np.inf
            if not there.any():
                break
            kept[there, i] = near[row, best][there]
            to_node[MARGIN**2 * between[row, best] <= to_node] = np.inf
            to_node[row, best] = np.inf
        self.edges[nodes, :DEGREE] = kept

    def _insert(self, new: np.ndarray) -> None:
        self._prune(new, self.search(self.points[new], BUILD_BEAM)[0])
        sources, targets = np.repeat(new, DEGREE), self.edges[new, :DEGREE].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        nodes, begins, count = np.unique(targets[order], return_index=True, return_counts=True)
        for width in (DEGREE // 2, BATCH):  # most nodes get few new neighbours
            chosen = (count <= width) & (count > (0 if width == DEGREE // 2 else DEGREE // 2))
            for at in range(0, int(chosen.sum()), 256 if width < BATCH else 16):
                part = np.flatnonzero(chosen)[at : at + (256 if width < BATCH else 16)]
                place = begins[part, None] + np.arange(count[part].max())
                back = np.where(np.arange(count[part].max()) < count[part, None], sources[order][np.minimum(place, len(order) - 1)], -1)
                self._prune(nodes[part], np.concatenate([self.edges[nodes[part], :DEGREE], back], axis=1))


def search_graph(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and distances of each query's ``k`` nearest found rows, besides its own.

    Equal vectors are one point of the graph; each of their rows can be found.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    points, point = np.unique(rows, axis=0, return_inverse=True)
    members = np.argsort(point.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(point.ravel()))
    begins = ends - np.bincount(point.ravel())
    graph = Graph(points)
    found = []
    for at in range(0, len(queries), BATCH):
        near = graph.search(queries[at : at + BATCH], max(QUERY_BEAM, 2 * k))[0]
        for query_id, query, hits in zip(query_ids[at:], queries[at:], near, strict=False):
            hits = hits[hits >= 0]
            far = np.sqrt(((points[hits] - query) ** 2).sum(axis=1))
            # The first k + 1 rows of a vector are enough: they have the smallest ids.
            own = np.concatenate([members[begins[h] : min(ends[h], begins[h] + k + 1)] for h in hits])
            distance = np.repeat(far, np.minimum(ends[hits] - begins[hits], k + 1))
            other = ids[own] != query_id
            own, distance = own[other], distance[other]
            best = np.lexsort((ids[own], distance))[:k]
            found.append((np.full(len(best), query_id), ids[own[best]], distance[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def nearest_rows(rows: DataFrame, queries: DataFrame, *, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` nearest found rows by Euclidean distance, besides its own, ties to the smaller id.

    Both tables hold ``id`` and ``vector`` (array<double>), usable vectors only. Every row is
    indexed; every shard is searched. Distances are exact. A tenth of the nearest rows or
    fewer may be missed. Fewer rows than ``k`` give all that are found.
    """

    def search(*shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_graph(*shard, k)

    return search_shards(rows, queries, search, k=k, smallest=True, shard_rows=shard_rows, block_queries=BLOCK_QUERIES)
