"""Gapless numbers within groups of any size, and joins with few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds `name`, 0 to n - 1 within each combination of the keys, which hold no nulls.

    Rows are numbered within their partition of the input and each partition
    starts where the one before it ends, so a key with a third of all rows is
    never gathered in one task. `rows` must give the same partitions each time
    it is read: pass a checkpointed DataFrame.
    """
    placed = rows.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*keys, "_part").count().select(
        *keys, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(*keys, "_part").orderBy("_at")
    return (placed.withColumn("_own", F.row_number().over(own) - 1).join(starts, [*keys, "_part"])
            .withColumn(name, F.col("_start") + F.col("_own")).drop("_part", "_at", "_start", "_own"))


def few(rows: DataFrame, most: int) -> DataFrame:
    """Checkpointed narrow rows as a side to join: broadcast if they are counted to be at most `most`, else left to Spark."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
