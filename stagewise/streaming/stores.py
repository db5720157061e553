"""Streaming upserts and windowed counts over landed tables.

Each job reads a landed table as a file stream, lands every micro-batch in the
change log under its epoch number (``foreachBatch``, overwrite per epoch, so a
replayed epoch changes nothing) and keeps its progress in a checkpoint. The
current state is the reduction of the log, so restarts and any split into
micro-batches give the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators.changelog import read_log, write_batch
from stagewise.session import run_dir


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder, or over one Parquet file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.getFileStatus(at).isDirectory():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def run_stream(stream: DataFrame, state: str, take, stop_after_batches: int | None = None) -> None:
    """Hands every new micro-batch and its number to ``take``; progress is kept in ``{state}/checkpoint``.

    Runs until the available input is consumed (``availableNow``), or until
    ``stop_after_batches`` micro-batches when simulating a stop.
    """
    done = {"n": 0}

    def count(batch: DataFrame, number: int) -> None:
        take(batch, number)
        done["n"] += 1

    query = (stream.writeStream.foreachBatch(count)
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and done["n"] < stop_after_batches:
            query.awaitTermination(0.2)
        query.stop()


def land_stream(stream: DataFrame, state: str, stop_after_batches: int | None = None,
                batch_fn=None) -> None:
    """Land every micro-batch of ``stream`` under ``{state}/log/batch=<epoch>``."""
    log = os.path.join(state, "log")
    run_stream(stream, state, lambda batch, epoch: write_batch(batch_fn(batch) if batch_fn else batch, log, epoch),
               stop_after_batches)


def detail_store_view(log: DataFrame) -> DataFrame:
    """Current detail store from a log of fetched records."""
    from stagewise.plans.sync import store_view

    return store_view(log)


def detail_store_stream(spark: SparkSession, base: str, state: str | None = None,
                        max_files: int | None = None, stop_after_batches: int | None = None
                        ) -> DataFrame:
    state = state or run_dir(spark, "detail_store_stream")
    stream = read_stream(spark, f"{base}/candidate_records.parquet", max_files)
    land_stream(stream, state, stop_after_batches)
    return detail_store_view(read_log(spark, os.path.join(state, "log")))


def listing_view(log: DataFrame) -> DataFrame:
    from stagewise.operators.latest import latest_by

    cols = ["id", "name", "job", "stage", "disqualified", "updated_at", "snapshot_id"]
    cur = latest_by(log.select(*cols), ["id"], ["snapshot_id", "updated_at"])
    return cur.select("id", "name", F.col("job.shortcode").alias("job_shortcode"), "stage",
                      "disqualified", "updated_at", "snapshot_id")


def listing_upsert_stream(spark: SparkSession, base: str, state: str | None = None,
                          max_files: int | None = None, stop_after_batches: int | None = None
                          ) -> DataFrame:
    state = state or run_dir(spark, "listing_upsert_stream")
    stream = read_stream(spark, f"{base}/candidate_listing.parquet", max_files)
    land_stream(stream, state, stop_after_batches)
    return listing_view(read_log(spark, os.path.join(state, "log")))


def hourly_moves_view(log: DataFrame) -> DataFrame:
    return (log.select("window_start", "job_shortcode", "id").distinct()
            .groupBy("window_start", "job_shortcode").agg(F.count(F.lit(1)).alias("moves")))


def hourly_moves_stream(spark: SparkSession, base: str, state: str | None = None,
                        max_files: int | None = None, stop_after_batches: int | None = None
                        ) -> DataFrame:
    """Moves per job and UTC hour, counting each activity id once.

    Late rows are counted whatever their delay: there is no watermark, and
    instead of unbounded in-memory dedup state each micro-batch lands its
    (hour, job, id) keys, deduplicated within the batch, in the log; the
    final count deduplicates across batches.
    """
    state = state or run_dir(spark, "hourly_moves_stream")
    acts = read_stream(spark, f"{base}/stage_activities.parquet", max_files)
    keys = (acts.where((F.col("action") == "moved") & F.col("created_at").isNotNull())
            .select(F.date_trunc("hour", "created_at").alias("window_start"), "job_shortcode",
                    "id"))
    land_stream(keys, state, stop_after_batches, batch_fn=lambda b: b.distinct())
    return hourly_moves_view(read_log(spark, os.path.join(state, "log")))
