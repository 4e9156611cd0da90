"""Exact search for the vectors with the highest inner products.

The vectors are cut into shards, each with a KD-tree: the widest dimension is
split at its median until leaves are small, and every node keeps the tight
bounding box of its vectors.  A query visits nodes best first.  The highest inner
product that a box allows bounds its vectors; a node below the query's k-th best
score so far is not opened.  A first search of one shard gives every query such a
score to start with, and it is carried on from shard to shard.  Queries are
searched in blocks against every shard.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from math import floor

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrec.llm.stored import stored

SHARD = 8192
LEAF = 512
BLOCK = 1024
#: Groups of shards that are searched apart; each gets a copy of all queries.
LANES = 256
#: Scores beyond these ends count as the end.
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; Python integers if some are too large for 64 bits."""
    vectors = vectors.astype(np.float64)
    if np.abs(vectors).max(initial=0) * scale < 2**62:
        return np.floor(vectors * scale).astype(np.int64)
    return np.array([floor(Fraction(x) * scale) for x in vectors.ravel().tolist()], object).reshape(vectors.shape)


def _kind(largest: int) -> type:
    """How to add up products whose sum is at most ``largest``: doubles are fastest and exact up to 2**53."""
    return np.float64 if largest < 2**53 else np.int64 if largest < 2**63 else object


def _held(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, LOWEST, HIGHEST).astype(np.int64) if scores.dtype == object else scores.astype(np.int64)


class Tree:
    """A KD-tree over integer vectors, its nodes in arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order, ranges, children = np.arange(len(ids)), [(0, len(ids))], [(0, 0)]
        low, high, node = [], [], 0
        while node < len(ranges):
            a, b = ranges[node]
            own = vectors[order[a:b]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            if b - a > LEAF:
                by, half = own[:, int((high[-1] - low[-1]).argmax())], (b - a) // 2
                order[a:b] = order[a:b][np.argsort(by) if by.dtype == object else np.argpartition(by, half)]
                children[node] = (len(ranges), len(ranges) + 1)
                ranges += [(a, a + half), (a + half, b)]
                children += [(0, 0), (0, 0)]
            node += 1
        self.ids, self.vectors, self.ranges, self.children = ids[order], vectors[order], ranges, children
        self.low, self.high = np.array(low), np.array(high)
        self.norm = int(np.abs(vectors).astype(object).sum(axis=1).max(initial=0))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, best: list[tuple[np.ndarray, np.ndarray]], bars: np.ndarray) -> None:
        """Better ``best``, the (scores, ids) of each query, by this tree's vectors; ties go to the smaller id.

        Scores below a query's bar are not looked for.
        """
        kind = _kind(self.norm * int(np.abs(queries).max(initial=0)))
        points, q = self.vectors.astype(kind), queries.astype(kind)
        bounds = _held(np.maximum(q, 0) @ self.high.T.astype(kind) + np.minimum(q, 0) @ self.low.T.astype(kind))
        for i in range(len(q)):
            scores, ids = best[i]
            heap, bound, bar = [(-int(bounds[i, 0]), 0)], bounds[i].tolist(), int(bars[i])
            while heap:
                top, node = heappop(heap)
                if -top < bar:
                    break
                if self.children[node][0]:
                    for child in self.children[node]:
                        heappush(heap, (-bound[child], child))
                    continue
                a, b = self.ranges[node]
                found = _held(points[a:b] @ q[i])
                keep = (self.ids[a:b] != own[i]) & (found >= bar)
                if keep.any():
                    scores, ids = np.concatenate([scores, found[keep]]), np.concatenate([ids, self.ids[a:b][keep]])
                    first = np.lexsort((ids, ~scores))[:k]
                    scores, ids = scores[first], ids[first]
                    if len(scores) == k:
                        bar = max(bar, int(scores[-1]))
            best[i], bars[i] = (scores, ids), bar


def _grouped(size: int, build):
    """Packs rows ``(id, vector)`` of one dimension, at most ``size`` at a time, into numbered binary rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for dim in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dim))
                for at in range(0, rows.num_rows, size):
                    part = rows.slice(at, size)
                    flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                    data = pickle.dumps(build(part.column(0).to_numpy(), flat.reshape(-1, dim)))
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([int(dim)]), pa.array([data], pa.binary())], ["number", "dim", "data"])
                    number += 1

    return pack


def _nothing(queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.empty(0, np.int64),) * 2 for _ in queries]


def _with_bars(k: int):
    """Adds to each block of queries the k-th best scores that one shard gives them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = object.__new__(Tree)
        for batch in batches:
            for number, dim, queries, shard in zip(*batch.columns):
                ids, vectors = pickle.loads(queries.as_py())
                bars = np.full(len(ids), LOWEST)
                if shard.is_valid:
                    vars(tree).update(pickle.loads(shard.as_py()))
                    tree.search(ids, vectors, k, _nothing(ids), bars)
                yield pa.RecordBatch.from_arrays([pa.array([number.as_py()]), pa.array([dim.as_py()]), pa.array([pickle.dumps((ids, vectors, bars))], pa.binary())], ["number", "dim", "data"])

    return search


def _searched(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, at, ids, best = object.__new__(Tree), None, np.empty(0, np.int64), []

        def found() -> pa.RecordBatch:
            scores, others = (np.concatenate([np.empty(0, np.int64), *(x[side] for x in best)]) for side in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(s) for s, _ in best])), pa.array(others), pa.array(scores)], ["query_id", "id", "score"])

        for batch in batches:
            for block, queries, shard in zip(*batch.columns):
                if block != at:  # a block mostly meets its shards one after another
                    yield found()
                    at, (ids, vectors, bars) = block, pickle.loads(queries.as_py())
                    best = _nothing(ids)
                vars(tree).update(pickle.loads(shard.as_py()))
                tree.search(ids, vectors, k, best, bars)
        yield found()

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    x = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, x)


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int, scale: int = 256) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the highest scores for each query.

    A component x counts as floor(scale * x), whatever its size; the score is the
    inner product, and one beyond the range of a long counts as the end of it.
    Ties go to the smaller id.  Rows with the query's own id are not its
    candidates, and a repeated query id counts once.  Vectors that are null,
    empty or hold null or non-finite components take no part; vectors meet only
    those of their own length.  Fewer than ``k`` candidates are all returned.
    Rows with a null id take no part; other columns are not read.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    schema = "number long, dim long, data binary"
    trees = stored(rows(vectors).mapInArrow(_grouped(SHARD, lambda ids, v: vars(Tree(ids, _scaled(v, scale)))), schema), "trees")
    blocks = (rows(queries).dropDuplicates(["id"]).coalesce(max(1, vectors.sparkSession.sparkContext.defaultParallelism)).mapInArrow(_grouped(BLOCK, lambda ids, v: (ids, _scaled(v, scale))), schema))
    first = trees.groupBy(F.col("dim").alias("of")).agg(F.min("number").alias("first"))
    one = trees.join(first, (F.col("dim") == F.col("of")) & (F.col("number") == F.col("first"))).select("of", F.col("data").alias("tree"))
    blocks = stored(blocks.join(one, F.col("dim") == F.col("of"), "left").select("number", "dim", "data", "tree").mapInArrow(_with_bars(k), schema), "query-blocks")
    # Every block meets every shard: shards are dealt to lanes, and each block is sent to all lanes.
    lanes = max(1, min(trees.count(), LANES))
    dealt = blocks.select(F.col("number").alias("block"), F.col("dim").alias("own_dim"), F.col("data").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("own_lane"))
    shards = trees.select("dim", F.col("data").alias("tree"), F.pmod(F.xxhash64("number"), F.lit(lanes)).cast("int").alias("lane"))
    # Spark takes the repeated blocks for as small as the stored ones; without the hint it would collect them all to broadcast them.
    met = dealt.hint("merge").join(shards, (F.col("own_lane") == F.col("lane")) & (F.col("own_dim") == F.col("dim"))).select("block", "queries", "tree")
    found = met.mapInArrow(_searched(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest stored embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", 5).withColumnRenamed("id", "vec_id")
