"""Exact search for the vectors with the greatest inner product, by KD-trees of shards."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Node:
    """Vectors of a subtree: their tight box, least id, and rows (of a leaf) or halves."""

    low: np.ndarray
    high: np.ndarray
    first: int
    rows: np.ndarray | None = None
    halves: tuple[Node, Node] | None = None

    def bound(self, query: np.ndarray) -> int:
        """No vector in the box scores more."""
        return int(np.maximum(query * self.low, query * self.high).sum())


def grow(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, leaf: int = 256) -> Node:
    """Halves rows at the median of their widest dimension; equal vectors may fall on both sides."""
    own = vectors[rows]
    node = Node(own.min(0), own.max(0), int(ids[rows].min()))
    if len(rows) <= leaf or not (node.high > node.low).any():
        node.rows = rows
        return node
    order = np.argpartition(own[:, np.argmax(node.high - node.low)], len(rows) // 2)
    middle = len(rows) // 2
    node.halves = (grow(vectors, ids, rows[order[:middle]], leaf), grow(vectors, ids, rows[order[middle:]], leaf))
    return node


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
           least: float = -math.inf) -> list[tuple[int, int]]:
    """The k best (score, -id) of a tree but the query's own id; scores under `least` may be left out.

    Boxes are visited by falling bound until none can hold a better one than the
    kth so far. A box that could only tie is skipped if all its ids are greater.
    """
    best: list[tuple[int, int]] = []
    heap = [(-tree.bound(query), tree.first, 0, tree)]
    count = 0
    while heap:
        bound, first, _, node = heapq.heappop(heap)
        if -bound < least or len(best) == k and (-bound, -first) < best[-1]:
            continue
        if node.halves:
            for half in node.halves:
                count += 1
                heapq.heappush(heap, (-half.bound(query), half.first, count, half))
            continue
        scores = vectors[node.rows] @ query
        keep = (scores >= (best[-1][0] if len(best) == k else least)) & (ids[node.rows] != own)
        found = sorted(zip(scores[keep].tolist(), (-ids[node.rows][keep]).tolist(), strict=True), reverse=True)[:k]
        best = sorted(best + found, reverse=True)[:k]
    return best


def _search_shard(k: int, home: bool):
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors, ids = np.array(shard["vector"].tolist(), np.int64), shard["vec_id"].to_numpy()
        tree, out = grow(vectors, ids, np.arange(len(ids))), []
        least = [-math.inf] * len(queries) if home else queries["least"].fillna(-math.inf)
        for own, vector, bound in zip(queries["query_id"], queries["query"], least, strict=True):
            out += [(own, -i, s) for s, i in search(tree, vectors, ids, np.array(vector, np.int64), own, k, bound)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")
    return run


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Vectors as floor(scale * x); rows with a null key, vector or component, or a non-finite one, are left out."""
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(usable & F.col(key).isNotNull()).select(
        F.col(key).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def top_k(rows: DataFrame, is_query: Column, k: int = 10, shard_rows: int = 16384, block_rows: int = 8192) -> DataFrame:
    """The k rows with the greatest inner product for each query row of (vec_id, vector), ties to the smaller id.

    Rows are dealt to shards and queries to blocks, each of bounded size. Every
    query is first searched in one shard; the kth score found there is the bound
    that it takes to all others. Repeated rows count once; fewer than k rows give
    fewer results.
    """
    rows = rows.dropDuplicates(["vec_id"]).checkpoint()
    total, asked = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, math.ceil(total / shard_rows)), max(1, math.ceil(asked / block_rows))
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    placed = rows.withColumn("shard", deal(shards, 1))
    queries = placed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                                           F.col("shard").alias("shard"), deal(blocks, 2).alias("block"))
    copied = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    near = queries.groupBy("block", "shard").cogroup(copied.groupBy("block", "shard")).applyInPandas(
        _search_shard(k, True), HITS).checkpoint()
    least = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = queries.join(least, "query_id", "left").withColumnRenamed("shard", "home").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    far = others.groupBy("block", "shard").cogroup(copied.groupBy("block", "shard")).applyInPandas(
        _search_shard(k, False), HITS)
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.union(far).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
