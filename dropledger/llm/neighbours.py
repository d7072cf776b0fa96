"""Nearest neighbours of vectors by walks through robust-pruned graphs, one graph for each shard.

A shard's vectors are linked to some near ones. A search walks from the middle to ever nearer
nodes and keeps the best it has met, its beam. Vectors enter the graph in batches that double in
size: a search proposes neighbours, of which those stay that no kept one is clearly nearer to, so
that links lead into different directions; each link is also given a way back. Every query walks
through the graphs of all shards, and the nearest of all their answers count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropledger.llm.vectors import finite_vectors, matrix

#: Links that pruning leaves a node, and links it may gather before it is pruned again.
DEGREE, ROOM = 32, 48
#: A link goes if a kept neighbour is nearer to its end by this factor.
RELAXED = 1.2
#: Nodes that a search holds while the graph grows, and while it answers.
BUILD_BEAM, BEAM = 64, 128
#: Nodes of a beam whose links are followed at once.
STRIDE = 4
#: Vectors of a shard: fewer aren't worth a graph of their own, more don't fit a task. Up to TASKS shards work side by side.
LEAST, MOST, TASKS = 8192, 250_000, 64


def ordinal(sorted_keys: np.ndarray) -> np.ndarray:
    """The number of each entry within its run of equal keys."""
    first = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return np.arange(len(sorted_keys)) - np.repeat(first, np.diff(first, append=len(sorted_keys)))


class Graph:
    """Different vectors and the links between them; -1 is no link."""

    def __init__(self, vectors: np.ndarray):
        self.scale = max(float(np.abs(vectors).max(initial=0)), np.finfo(np.float32).tiny)
        self.x = (vectors / self.scale).astype(np.float32)
        self.square = (self.x ** 2).sum(axis=1)
        self.links = np.full((len(vectors), ROOM), -1, np.int32)
        self.degree = np.zeros(len(vectors), np.int64)
        self.entry = int(((self.x - self.x.mean(axis=0)) ** 2).sum(axis=1).argmin())
        order = np.random.default_rng(0).permutation(len(vectors))
        order = np.concatenate([[self.entry], order[order != self.entry]])
        at = 1
        while at < len(order):
            batch = order[at:at + min(at, max(64, len(order) // 50))]
            self.link(batch, *self.walk(self.x[batch], BUILD_BEAM))
            at += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The nodes near each query that a walk has found, -1 where there are fewer."""
        return self.walk((queries / self.scale).astype(np.float32), beam)[0]

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        size = max(1, (32 << 20) // len(self.x))
        found = [self._walk(queries[i:i + size], beam) for i in range(0, len(queries), size)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, square = len(queries), (queries ** 2).sum(axis=1)
        met = np.full((n, len(self.x)), -1, np.int32)
        met[:, self.entry] = 0
        nodes, far, open_ = np.full((n, beam), -1, np.int32), np.full((n, beam), np.inf, np.float32), np.zeros((n, beam), bool)
        nodes[:, 0], far[:, 0], open_[:, 0] = self.entry, square + self.square[self.entry] - 2 * queries @ self.x[self.entry], True
        going = np.arange(n)
        while len(going := going[open_[going].any(axis=1)]):
            turn = np.cumsum(open_[going], axis=1)
            row, place = np.nonzero(open_[going] & (turn <= STRIDE))
            slot = ((turn[row, place] - 1) * ROOM)[:, None] + np.arange(ROOM)
            open_[going[row], place] = False
            near = self.links[nodes[going[row], place]]
            row, slot, near = np.repeat(row, ROOM), slot.ravel(), near.ravel()
            new = np.flatnonzero((near >= 0) & (met[going[row], near] < 0))
            met[going[row[new]], near[new]] = new
            new = new[met[going[row[new]], near[new]] == new]  # two nodes may lead to the same one
            row, slot, near = row[new], slot[new], near[new]
            more, length = np.full((len(going), STRIDE * ROOM), -1, np.int32), np.full((len(going), STRIDE * ROOM), np.inf, np.float32)
            more[row, slot] = near
            length[row, slot] = square[going[row]] + self.square[near] - 2 * np.einsum("ij,ij->i", self.x[near], queries[going[row]])
            length = np.concatenate([far[going], length], axis=1)
            best = np.argpartition(length, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.take_along_axis(length, best, 1).argsort(axis=1), 1)
            far[going] = np.take_along_axis(length, best, 1)
            nodes[going] = np.take_along_axis(np.concatenate([nodes[going], more], axis=1), best, 1)
            open_[going] = np.take_along_axis(np.concatenate([open_[going], more >= 0], axis=1), best, 1)
        return nodes, far

    def pruned(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Up to DEGREE of each row's nodes, which come nearest first: those that no kept one is clearly nearer to."""
        among = self.square[near][:, :, None] + self.square[near][:, None] - 2 * self.x[near] @ self.x[near].transpose(0, 2, 1)
        left, rows, kept = near >= 0, np.arange(len(near)), np.full((len(near), DEGREE), -1, np.int32)
        for i in range(DEGREE):
            next_ = left.argmax(axis=1)
            some = left[rows, next_]
            if not some.any():
                break
            kept[some, i] = near[some, next_[some]]
            left &= RELAXED ** 2 * among[rows, next_] > far
            left[rows, next_] = False
        return kept

    def link(self, nodes: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        """Links new nodes to some of the near ones, and those back to them."""
        size = max(1, (8 << 20) // near.shape[1] ** 2)
        kept = np.concatenate([self.pruned(near[i:i + size], far[i:i + size]) for i in range(0, len(near), size)])
        self.links[nodes, :DEGREE], self.degree[nodes] = kept, (kept >= 0).sum(axis=1)
        row, place = np.nonzero(kept >= 0)
        ends, sources = kept[row, place], nodes[row]
        order = np.argsort(ends, kind="stable")
        ends, sources = ends[order], sources[order]
        number = ordinal(ends)
        fits = self.degree[ends] + np.bincount(ends)[ends] <= ROOM
        self.links[ends[fits], self.degree[ends[fits]] + number[fits]] = sources[fits]
        self.degree += np.bincount(ends[fits], minlength=len(self.x))

        full, count = np.unique(ends[~fits], return_counts=True)
        by_count = np.argsort(count, kind="stable")
        rank = np.empty(len(self.x), np.int64)
        rank[full[by_count]] = np.arange(len(full))
        row, number, sources = rank[ends[~fits]], number[~fits], sources[~fits]
        full, count, at = full[by_count], count[by_count], 0
        while at < len(full):
            to = at + 1 + int(np.searchsorted((np.arange(len(full) - at - 1) + 2) * (count[at + 1:] + ROOM) ** 2, 8 << 20))
            near = np.full((to - at, ROOM + count[to - 1]), -1, np.int32)
            near[:, :ROOM] = self.links[full[at:to]]
            mine = (row >= at) & (row < to)
            near[row[mine] - at, ROOM + number[mine]] = sources[mine]
            far = ((self.x[near] - self.x[full[at:to], None]) ** 2).sum(axis=2)
            far[near < 0] = np.inf
            order = far.argsort(axis=1)
            kept = self.pruned(np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1))
            self.links[full[at:to]] = -1
            self.links[full[at:to], :DEGREE], self.degree[full[at:to]] = kept, (kept >= 0).sum(axis=1)
            at = to


class Shard:
    """Vectors with their ids. Equal vectors are one node of the graph, which needs only their ``count`` + 1 smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.count = count
        once = np.diff(ids, prepend=ids[:1] - 1) != 0
        ids, vectors = ids[once], vectors[once] + 0  # -0 becomes 0
        first, node = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.dtype.itemsize * vectors.shape[1]}"), return_index=True, return_inverse=True)[1:]
        self.vectors = vectors[first]
        order = np.lexsort((ids, node.ravel()))
        node = node.ravel()[order]
        few = ordinal(node) <= count
        self.ids, self.starts = ids[order][few], np.searchsorted(node[few], np.arange(len(first) + 1))
        self.graph = Graph(self.vectors)

    def nearest(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, distance): the nearest found for each query, without itself."""
        nodes = self.graph.search(queries, max(BEAM, 2 * self.count))
        row, place = np.nonzero(nodes >= 0)
        node = nodes[row, place]
        distance = np.sqrt(((self.vectors[node].astype(float) - queries[row].astype(float)) ** 2).sum(axis=1))
        size = self.starts[node + 1] - self.starts[node]
        at = np.arange(size.sum()) + np.repeat(self.starts[node] - np.cumsum(size) + size, size)
        row, other, distance = np.repeat(row, size), self.ids[at], np.repeat(distance, size)
        order = np.lexsort((other, distance, row))
        order = order[other[order] != ids[row[order]]]
        order = order[ordinal(row[order]) < self.count]
        return ids[row[order]], other[order], distance[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       least: int = LEAST, most: int = MOST) -> DataFrame:
    """(query_id, rank, id under its own name, score): for each row of ``queries`` the ``count`` nearest
    ``vectors`` with another id that the search finds, by Euclidean distance, ties by the smaller id.

    The search is approximate, distances are exact. Rows without an id take no part, nor do vectors that
    are null or zero, have a null, NaN or infinite entry or another length than most. Of several vectors
    with one id the smallest counts. If there are fewer candidates, all are returned.
    """
    usable = lambda rows: finite_vectors(rows, id_col, vector_col).where(F.col("id").isNotNull() & F.exists("vector", lambda c: c != 0)).withColumn("id", F.col("id").cast("long"))
    points, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    n = points.count()
    shards = max(1, min(math.ceil(n / least), TASKS), math.ceil(n / most))
    points = points.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, shard = [], [], None
        for batch in batches:  # a shard's vectors come first, in order of their ids
            here = np.asarray(batch["asks"])
            split = len(here) - int(here.sum())
            own = batch.slice(0, split)
            if split:
                ids.append(own["id"].to_numpy())
                parts.append(matrix(own["vector"], split))
            if split < len(here) and ids:
                if shard is None:
                    shard, parts = Shard(np.concatenate(ids), np.concatenate(parts), count), []
                own = batch.slice(split)
                found = shard.nearest(own["id"].to_numpy(), matrix(own["vector"], len(own)))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "id", "score"])

    both = points.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("asks", "id", "vector")
    found = both.select("asks", "id", "vector").mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_col), "score")


def neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to each whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
