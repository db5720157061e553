"""Token ids of documents in ORC files, in the order of the documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.bpe import codec


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int, key: str = "doc_id", text: str = "text",
                      files: int = 0) -> None:
    """Writes the ids of every text, followed by `end`, to new ORC files in ascending order of the key.

    Each file has a range of keys. A row has the key, its file's number (`part`),
    how many ids the file has before it (`at`), and its own (`n_tokens`, and `ids`
    as run-length encoded integers). Stripes carry row indexes and a Bloom filter on the key,
    so that a reader of few documents skips the others, and tasks read stripes in
    parallel. A null text counts as empty, a null key comes first, rows with equal
    keys are all kept, and other columns are ignored. `files` is the number of
    files, by default that of the session's shuffle partitions.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, at, part = codec(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            first, sizes, held = 0, [], []
            for i, value in enumerate(batch.column("_text"), 1):
                held.append(np.append(own.encode(value.as_py()), np.uint32(end)))
                sizes.append(len(held[-1]))
                if sum(sizes) > 1 << 20 or i == len(batch):
                    ends = np.cumsum([0, *sizes])
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(held).view(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").slice(first, i - first), pa.array([part] * len(sizes), pa.int32()),
                         pa.array(at + ends[:-1]), pa.array(sizes, pa.int64()), ids], ["_key", "part", "at", "n_tokens", "ids"])
                    at, first, sizes, held = at + int(ends[-1]), i, [], []

    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    order = [F.col("_key").asc_nulls_first(), F.xxhash64("_text")]
    count = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(count, *order).sortWithinPartitions(*order)
    kind = docs.schema[key].dataType.simpleString()
    sorted_rows.mapInArrow(encode, f"_key {kind}, part int, at bigint, n_tokens bigint, ids array<int>").withColumnRenamed("_key", key).write.option(
        "orc.bloom.filter.columns", key).option("orc.row.index.stride", "1000").mode("errorifexists").orc(path)


def read_token_files(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The rows of written files with `start`, the number of ids in all files before them.

    A condition `wanted` on the key is left to the files' indexes; starts still
    count every document.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("at") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    found = rows if wanted is None else rows.where(wanted)
    return found.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("at")).drop("part", "at", "before")


def with_checksum(rows: DataFrame, ids: str = "ids", into: str = "ids_crc32") -> DataFrame:
    """Replaces the ids by the CRC-32 of their bytes as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.drop_columns([ids]).append_column(into, pa.array(sums, pa.int64()))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != ids)
    return rows.mapInArrow(run, f"{kept}, `{into}` bigint")
