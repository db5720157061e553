"""Keyed stores kept as an append-only change log on plain Parquet.

Each batch lands in its own ``batch=<id>`` folder, written with overwrite,
so replaying a batch rewrites the same folder and changes nothing. The
current store is a reduction of the log (latest row per key), which gives
the same result whatever the split of rows into batches or their order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators.latest import latest_by


def write_batch(df: DataFrame, log: str, batch_id) -> None:
    df.write.mode("overwrite").parquet(os.path.join(log, f"batch={batch_id}"))


def has_batches(spark: SparkSession, log: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and any(
        s.getPath().getName().startswith("batch=") for s in fs.listStatus(path))


def batch_names(spark: SparkSession, log: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(path))
    return sorted((n.removeprefix("batch=") for n in names if n.startswith("batch=")),
                  key=lambda n: (len(n), n))


def read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(log)


def reduce_log(log_df: DataFrame, keys, order) -> DataFrame:
    cols = [c for c in log_df.columns if c != "batch"]
    return latest_by(log_df.select(*cols), keys, order)
