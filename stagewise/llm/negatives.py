"""Hard negatives: rows of other labels that score almost as much as an anchor's positives, by R-trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASKED = "query string, anchor_id bigint, label bigint, vector array<bigint>, same boolean, low bigint, high bigint"
ANY = (1 << 63) - 1


def exact(vectors: np.ndarray) -> np.ndarray:
    """Integers as floats where no inner product of two rows can lose a digit, which is much faster."""
    most = int(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64 if most * most * max(1, vectors.shape[1]) < 1 << 53 else np.int64)


@dataclass
class Boxes:
    """Bounds of the coordinates and labels of several sets of rows."""

    low: np.ndarray
    high: np.ndarray
    labels: np.ndarray  # least and greatest

    @classmethod
    def around(cls, low: np.ndarray, high: np.ndarray, labels: np.ndarray, starts: np.ndarray) -> Boxes:
        """One box for each run of rows."""
        return cls(np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.stack(
            [np.minimum.reduceat(labels[:, 0], starts), np.maximum.reduceat(labels[:, 1], starts)], 1))

    def scores(self, query: np.ndarray, rows: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that a row in each box can have: the sum of each coordinate's interval."""
        a, b = self.low[rows] * query, self.high[rows] * query
        return np.minimum(a, b).sum(1), np.maximum(a, b).sum(1)

    def hold(self, label: int, same: bool, rows: slice = slice(None)) -> np.ndarray:
        """Whether a box can have rows of the label, or of another one."""
        least, most = self.labels[rows].T
        return (least <= label) & (label <= most) if same else (least != label) | (most != label)


def tiled(vectors: np.ndarray, labels: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which each run of `leaf` rows is close together.

    Rows are sorted by label and cut into slabs, each slab by the next coordinate
    (widest first), and so on until a slab has one leaf.
    """
    spread = np.argsort(-vectors.var(0))
    out, slabs = [], [(np.arange(len(labels)), -1)]
    while slabs:
        rows, level = slabs.pop()
        leaves = math.ceil(len(rows) / leaf)
        if leaves <= 1 or level == len(spread):
            out.append(rows)
            continue
        value = labels[rows] if level < 0 else vectors[rows, spread[level]]
        cuts = min(leaves, len(np.unique(value))) if level < 0 else max(2, math.ceil(leaves ** (1 / (len(spread) - level))))
        size = math.ceil(leaves / cuts) * leaf
        rows = rows[np.argsort(value, kind="stable")]
        slabs += [(rows[at : at + size], level + 1) for at in range(0, len(rows), size)][::-1]
    return np.concatenate(out)


class Tree:
    """An R-tree over rows packed in tiles: level 0 holds the leaves, each further one the boxes of `fan` nodes below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 128, fan: int = 8):
        order = tiled(vectors, labels, leaf)
        self.ids, self.labels, self.vectors, self.leaf, self.fan = ids[order], labels[order], vectors[order], leaf, fan
        pairs = np.stack([self.labels, self.labels], 1)
        self.levels = [Boxes.around(self.vectors, self.vectors, pairs, np.arange(0, len(ids), leaf))]
        while len(self.levels[-1].low) > 1:
            last = self.levels[-1]
            self.levels.append(Boxes.around(last.low, last.high, last.labels, np.arange(0, len(last.low), fan)))

    def search(self, query: np.ndarray, own: int, label: int, same: bool, low: float, high: float, k: int
               ) -> list[tuple[int, int]]:
        """The k best (score, -id) with the same or another label and a score from `low` to `high`, but the query's own id.

        Nodes are visited by falling bound. One whose scores lie outside the
        window or strictly below the kth is left out; one that may tie is not,
        since ties go to the smaller id.
        """
        best: list[tuple[int, int]] = []
        heap = [(-math.inf, len(self.levels) - 1, 0)]
        while heap:
            bound, level, node = heapq.heappop(heap)
            if len(best) == k and -bound < best[-1][0]:
                break
            if level:
                rows = slice(node * self.fan, (node + 1) * self.fan)
                boxes = self.levels[level - 1]
                least, most = boxes.scores(query, rows)
                fits = boxes.hold(label, same, rows) & (most >= low) & (least <= high)
                for i in np.flatnonzero(fits):
                    heapq.heappush(heap, (-most[i], level - 1, rows.start + int(i)))
                continue
            rows = slice(node * self.leaf, (node + 1) * self.leaf)
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            keep = ((self.labels[rows] == label) == same) & (ids != own) & (scores >= low) & (scores <= high)
            if len(best) == k:
                keep &= scores >= best[-1][0]
            if keep.any():
                found = zip(scores[keep].tolist(), (-ids[keep]).tolist(), strict=True)
                best = sorted([*best, *found], reverse=True)[:k]
        return best


def _search_shard(k: int):
    def run(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            vectors = exact(np.array([*shard["vector"], *asked["vector"]], np.int64))
            tree, queries = Tree(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), vectors[: len(shard)]), vectors[len(shard) :]
            rest = asked[["query", "anchor_id", "label", "same", "low", "high"]].itertuples(index=False, name=None)
            for vector, (query, own, label, same, low, high) in zip(queries, rest, strict=True):
                out += [(query, -i, int(s)) for s, i in tree.search(vector, own, label, same, low, high, k)]
        return pd.DataFrame(out, columns=["query", "vec_id", "score"]).astype({"vec_id": "int64", "score": "int64"})
    return run


def _route(shards: np.ndarray, boxes: Boxes):
    """Sends each query to the shards that may have results; `bound` is the most that a row there can score."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                places, sent, bounds, first = [], [], [], []
                for i, (vector, label, same, low, high) in enumerate(zip(
                        np.array(part["vector"].tolist(), np.int64), part["label"], part["same"], part["low"], part["high"], strict=True)):
                    least, most = boxes.scores(vector)
                    fits = np.flatnonzero(boxes.hold(label, same) & (most >= low) & (least <= high))
                    places += [i] * len(fits)
                    sent += shards[fits].tolist()
                    bounds += most[fits].tolist()
                    first += (np.arange(len(fits)) == (np.argmax(most[fits]) if len(fits) else 0)).tolist()
                yield part.iloc[places].assign(shard=np.array(sent, np.int32), bound=np.array(bounds, np.int64),
                                               first=np.array(first, bool))
    return run


class Index:
    """Rows of (vec_id, label, vector) in shards of neighbouring rows, and the box around each shard.

    There are at most `most_shards` boxes, whatever the number of rows; they are
    the top of the tree and go to every task.
    """

    def __init__(self, rows: DataFrame, shard_rows: int = 16384, most_shards: int = 4096):
        rows = rows.checkpoint()
        total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        count = max(1, min(most_shards, math.ceil(total / shard_rows)))
        zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
        padded = rows.withColumn("vector", F.concat("vector", zeros))
        near = [F.try_element_at("vector", F.lit(i + 1)) for i in range(min(width, 2))]
        self.rows = padded.repartitionByRange(count, "label", *near, "vec_id").withColumn(
            "shard", F.spark_partition_id()).checkpoint()
        sides = [f(F.col("vector")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
        found = self.rows.groupBy("shard").agg(F.min("label"), F.max("label"), *sides).toPandas().to_numpy(np.int64)
        self.shards, self.boxes = found[:, 0], Boxes(found[:, 3 : 3 + width], found[:, 3 + width :], found[:, 1:3])

    def search(self, asked: DataFrame, k: int, block_rows: int = 8192) -> DataFrame:
        """(query, vec_id, score, rank) of the k best rows of each query (columns as in ASKED), ties to the smaller id.

        Each query is searched in its most promising shard first, and then only
        in those that can reach the kth score found there.
        """
        routed = asked.mapInPandas(_route(self.shards, self.boxes), f"{ASKED}, shard int, bound bigint, first boolean").checkpoint()
        near = self._searched(routed.where("first"), k, block_rows).checkpoint()
        least = near.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        others = routed.where("not first").join(least, "query", "left").where("least IS NULL OR bound >= least").withColumn(
            "low", F.greatest("low", "least"))
        far = self._searched(others, k, block_rows)
        rank = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return near.union(far).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)

    def _searched(self, routed: DataFrame, k: int, block_rows: int) -> DataFrame:
        """A shard is copied once for every `block_rows` queries that come to it."""
        blocks = F.broadcast(routed.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
        queries = routed.join(blocks, "shard").select(
            F.col("shard").alias("home"), F.pmod(F.xxhash64("query"), "blocks").cast("int").alias("part"), *routed.drop("shard").columns)
        rows = self.rows.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return queries.groupBy("home", "part").cogroup(rows.groupBy("shard", "block")).applyInPandas(
            _search_shard(k), "query string, vec_id bigint, score bigint")


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x).

    Rows with a null id, label, vector or component, or a non-finite component,
    are left out; of rows with one id, the greatest label, then vector counts.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = rows.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("bigint").alias("label"), F.transform(
            x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")).alias("row"))
    return whole.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   shard_rows: int = 16384) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as much.

    Takes `labelled_vectors`. Scores are inner products with the anchor; missing
    components of shorter vectors count as 0, and scores must fit 64 bits. An anchor's positives are its best
    rows of the same label. A negative scores at least `least_percent` of the
    positive and not more, so a positive below 0 has none. Pairs without
    negatives have no rows; an empty table gives an empty result.
    """
    index = Index(rows, shard_rows)
    anchors = index.rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector").checkpoint()
    asked = anchors.select(F.col("anchor_id").cast("string").alias("query"), "*", F.lit(True).alias("same"),
                           F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))
    found = index.search(asked, positives).select(F.col("query").cast("bigint").alias("anchor_id"),
                                                  F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = found.where("positive_score >= 0").withColumn("query", F.concat_ws(":", "anchor_id", "positive_id")).checkpoint()
    low = F.call_function("div", F.col("positive_score").cast("decimal(19,0)") * least_percent + 99, F.lit(100))
    windows = pairs.join(anchors, "anchor_id").select(
        "query", "anchor_id", "label", "vector", F.lit(False).alias("same"), low.alias("low"),
        F.col("positive_score").alias("high"))
    return index.search(windows, negatives).join(pairs, "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
