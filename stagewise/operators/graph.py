"""Connected components of links and of ids that share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least node (`component`) that each linked `node` can reach.

    Two steps alternate until nothing changes: every node hands its least
    neighbour to its greater neighbours, then to its smaller ones. A chain of n
    links takes about log n rounds. Minimums combine before the shuffle and joins
    with a hub are ones that Spark can split, so no node's neighbours meet in one
    task. Rows with a null end are ignored; a node linked only to itself is its
    own component.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    nodes = pairs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    edges = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        near = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = near.union(least).distinct().checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars).union(centres).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(edges: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """Label each id with the smallest id reachable through shared keys.

    Each id is linked to the least id of its key, so a key shared by many ids
    gives one link per id, not one per pair.
    """
    e = edges.select(F.col(id_col).alias("id"), F.col(key_col).alias("key"))
    least = e.groupBy("key").agg(F.min("id").alias("first"))
    found = link_components(e.join(least, "key"), "id", "first")
    return found.select(F.col("node").alias(id_col), F.col("component").alias("cluster_id"))
