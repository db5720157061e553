"""Shards drawn down a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.numbering import numbered

Tree = dict[str, dict[str, dict[int, float]]]


def layout(shards: int, per_rack: int = 4, racks: int = 2, settled: int = 40) -> Tree:
    """Shards of weight 1 in racks and regions, filled in order.

    `settled` is the number of shards that the tree was first laid out for; keep
    it when shards are added. Each later shard opens a region of its own, so that
    it takes rows from all others and moves none between them.
    """
    if shards < settled:
        raise ValueError(f"the tree was laid out for {settled} shards")
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region, name = (f"region{rack // racks}", f"rack{rack}") if shard < settled else (f"added{shard}", "rack")
        tree.setdefault(region, {}).setdefault(name, {})[shard] = 1.0
    return tree


def weight(node: dict | float) -> float:
    return sum(map(weight, node.values())) if isinstance(node, dict) else node


def draw(key: Column, tree: Tree) -> Column:
    """The shard of a key: at each level the child with the least exponential draw, its rate being its weight.

    A child's draw depends on the key and the child alone. When a shard gains
    weight, rows move only into the subtrees that hold it; children without
    weight get no rows. A null key is a key like any other.
    """
    def listed(node: dict, path: str) -> Column:
        return F.array(*[F.struct(
            F.lit(f"{path}/{name}").alias("path"), F.lit(float(weight(child))).alias("weight"),
            (listed(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)).alias("below"))
            for name, child in node.items() if weight(child) > 0])

    def least(children: Column) -> Column:
        def waited(child: Column) -> Column:
            part = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 1) / F.lit(float(1 << 53))
            return F.struct((-F.log(part) / child["weight"]).alias("wait"), child["path"], child["below"].alias("below"))
        return F.array_min(F.transform(children, waited))["below"]

    if weight(tree) <= 0:
        raise ValueError("the tree has no weight")
    return least(least(least(listed(tree, ""))))


def shard_rows(docs: DataFrame, shards: int = 40, settled: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's shard and its place there.

    Returns the key, size (UTF-8 bytes of the text and 16 more), text_crc32, law
    ('key': key and shard count decide), shard, slot (0 to n - 1 in the shard)
    and grown_shard, which a run with one more shard gives (see `layout` for `settled`). A null text has size 16 and the
    checksum of an empty one. Repeated rows share a shard and have slots of their own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key), (F.octet_length(whole) + F.lit(16)).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"),
        F.lit("key").alias("law"), draw(F.col(key), layout(shards, settled=settled)).alias("shard"),
        draw(F.col(key), layout(shards + 1, settled=settled)).alias("grown_shard")).checkpoint()
    return numbered(placed, ["shard"], "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
