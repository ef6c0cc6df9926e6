"""Exact nearest neighbours by inner product, with one KD-tree for each shard of the vectors.

Every tree splits its vectors at medians and keeps the tight bounding box of each node. For a
query, the largest inner product that a box allows is known, so nodes are visited best first until
no box can hold a better neighbour. A query first searches the shard it lives in; the k-th score
found there goes with it to all other shards and lets them skip most of their boxes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch

#: Vectors of a shard, of a tree's leaf, and queries that visit a shard together.
SHARD_ROWS = 16_384
LEAF_ROWS = 64
QUERY_ROWS = 4_096

#: Components are compared as whole numbers of this fraction.
SCALE = 1024

HITS = "query long, query_id long, vec_id long, score long"


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number matrices, in floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[-1])
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class Tree:
    """Vectors in the order of a KD-tree; node ``i`` holds rows ``begin[i]`` to ``end[i]``."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        order, nodes = np.argsort(ids, kind="stable"), []
        stack = [(0, len(ids), -1)]
        while stack:
            a, b, parent = stack.pop()
            rows = data[order[a:b]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            nodes.append((a, b, parent, low, high))
            widest = int(np.argmax(high - low)) if rows.shape[1] else 0
            if b - a > LEAF_ROWS and rows.shape[1] and high[widest] > low[widest]:
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(rows[:, widest], middle)]
                stack += [(a, a + middle, len(nodes) - 1), (a + middle, b, len(nodes) - 1)]
        self.ids, self.data = ids[order], data[order]
        self.begin, self.end = [n[0] for n in nodes], [n[1] for n in nodes]
        self.low, self.high = np.array([n[3] for n in nodes]), np.array([n[4] for n in nodes])
        self.least_id = [int(self.ids[a:b].min()) for a, b in zip(self.begin, self.end)]
        self.children: list[list[int]] = [[] for _ in nodes]
        for i, n in enumerate(nodes[1:], 1):
            self.children[n[2]].append(i)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floors: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
        """For each query its k best as ``(score, -id)``; ``floors`` are the k-th found elsewhere."""
        bounds = inner(np.maximum(queries, 0), self.high.T) + inner(np.minimum(queries, 0), self.low.T)
        for query, mine, floor, bound in zip(queries, own, floors, bounds):
            best: list[tuple[int, int]] = []
            nodes = [(-int(bound[0]), 0)]
            while nodes:
                most, node = heapq.heappop(nodes)
                if len(best) == k and best[0] > floor:
                    floor = best[0]
                if -most < floor[0]:
                    break
                if (-most, -self.least_id[node]) < floor:
                    continue
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(nodes, (-int(bound[child]), child))
                    continue
                rows = slice(self.begin[node], self.end[node])
                scores, ids = inner(self.data[rows], query), self.ids[rows]
                at = np.flatnonzero((scores >= floor[0]) & (ids != mine))
                if len(at) > k:  # the best k of a leaf are enough
                    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                for score, vec in zip(scores[at].tolist(), ids[at].tolist()):
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -vec))
            yield best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    rows = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in column]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


_HITS = pa.schema([(c, pa.int64()) for c in ("query", "query_id", "vec_id", "score")])


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if vectors.num_rows and queries.num_rows:
            data, wanted = _matrix(vectors.column("vector")), _matrix(queries.column("vector"))
            width = max(data.shape[1], wanted.shape[1])
            data, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (data, wanted))
            tree = Tree(vectors.column("vec_id").to_numpy(), data)
            none = -(2**63)
            floors = [(none if s is None else s, none if i is None else -i) for s, i in zip(queries.column("floor").to_pylist(), queries.column("floor_id").to_pylist())]
            names = zip(queries.column("query").to_pylist(), queries.column("query_id").to_pylist())
            for (query, query_id), best in zip(names, tree.search(wanted, queries.column("query_id").to_numpy(), k, floors)):
                rows += [(query, query_id, -vec, score) for score, vec in best]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)], schema=_HITS)

    return run


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as packed whole numbers; those with missing or infinite components are left out."""
    for batch in batches:
        ids, out = [], []
        for vec, x in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
            if vec is None or not x.is_valid or x.values.null_count:
                continue
            values = x.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(values).all():
                ids.append(vec)
                out.append(np.floor(SCALE * values).astype(np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], names=["vec_id", "vector"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    ``vectors`` needs ``vec_id`` and the vector column; ``is_query`` picks the queries by
    ``vec_id``. Components count as ``floor(1024 * x)``. All other vectors are candidates, those
    with the query's own ``vec_id`` are not. Equal scores go to the smaller ``vec_id``. Vectors
    that are null or hold a null or non-finite component, and rows without ``vec_id``, take no
    part; missing components at the end of shorter vectors count as 0. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    scratch = Scratch(vectors.sparkSession)
    picked = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    data = scratch.save(picked.mapInArrow(_whole_numbers, "vec_id long, vector binary"), "vectors")
    shards = 1 + data.count() // SHARD_ROWS
    data = data.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))

    queries = data.where(is_query).withColumnRenamed("vec_id", "query_id").withColumn("query", F.xxhash64("query_id", "vector")).dropDuplicates(["query"])
    queries = scratch.save(queries, "queries")
    nothing = F.lit(None).cast("long")
    home = queries.select("query", "query_id", "vector", "shard", nothing.alias("floor"), nothing.alias("floor_id"))
    near = scratch.save(data.groupBy("shard").cogroup(home.groupBy("shard")).applyInArrow(_search(k), HITS), "home")
    if shards > 1:
        worst = F.min(F.struct("score", (-F.col("vec_id")).alias("id")))
        floors = near.groupBy("query").agg(F.when(F.count("*") == k, worst).alias("worst"))
        blocks = 1 + queries.count() // QUERY_ROWS
        away = queries.join(floors, "query", "left").withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))
        away = away.withColumnRenamed("shard", "home").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where("shard <> home")
        away = away.select("query", "query_id", "vector", "shard", "block", F.col("worst.score").alias("floor"), (-F.col("worst.id")).alias("floor_id"))
        visited = data.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        found = visited.groupBy("shard", "block").cogroup(away.groupBy("shard", "block")).applyInArrow(_search(k), HITS)
        near = near.unionByName(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
