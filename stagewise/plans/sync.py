"""Incremental detail sync: changed versions since the cursor, detail
lookups, keyed store upserts, résumé texts and cursor advance."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.config import DEFAULT_BATCH_SIZE, DEFAULT_CURSOR
from stagewise.functions.text import attachment_type
from stagewise.functions.timefmt import parse_iso_text
from stagewise.operators.changelog import batch_names, write_batch
from stagewise.operators.extract import assemble_text, extract_pages
from stagewise.operators.latest import latest_by
from stagewise.operators.snapshots import DETAIL_COLUMNS, DETAIL_DDL
from stagewise.plans.common import Funnel
from stagewise.session import run_dir
from stagewise.sources.api_pages import detail_outcomes

STORE_COLUMNS = ("id", "updated_at", "fetched_at", "stage", "disqualified", "hired_at",
                 "job_shortcode", "versions")


# --- keyed detail store ------------------------------------------------------------

def store_view(log: DataFrame) -> DataFrame:
    """Current store from fetched records: per id the last write (greatest
    fetched_at, then updated_at) and the number of distinct versions seen."""
    versions = (log.select("id", "updated_at", "fetched_at").distinct()
                .groupBy(F.col("id").alias("_vid")).agg(F.count(F.lit(1)).alias("versions")))
    cols = ["id", "updated_at", "fetched_at", "stage", "disqualified", "hired_at", "job"]
    cur = latest_by(log.select(*cols), ["id"], ["fetched_at", "updated_at"])
    return (cur.join(versions, cur["id"] == versions["_vid"])
            .select("id", "updated_at", "fetched_at", "stage", "disqualified", "hired_at",
                    F.col("job.shortcode").alias("job_shortcode"), "versions"))


def candidate_store_upsert(spark: SparkSession, base: str, store: str | None = None,
                           batch_id: str = "candidate_records") -> DataFrame:
    """Apply the fetched records as one batch of the store's change log.

    The batch lands under its own id with overwrite, so rerunning the same
    batch leaves the store unchanged; returns the current store.
    """
    store = store or run_dir(spark, "candidate_store")
    records = Funnel(spark, base).read("candidate_records")
    write_batch(records, os.path.join(store, "log"), batch_id)
    return store_view(spark.read.parquet(os.path.join(store, "log")))


# --- change selection ---------------------------------------------------------------

def cursor_text(spark: SparkSession, sync_cursor: DataFrame, name: str = "candidates"
                ) -> DataFrame:
    """One row: the stored cursor text for ``name``, or the default."""
    stored = sync_cursor.where(F.col("name") == name).agg(F.max("cursor").alias("_c"))
    return stored.select(F.coalesce(F.col("_c"), F.lit(DEFAULT_CURSOR)).alias("cursor_text"))


def cursor_time(text: Column) -> Column:
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def changed_versions(listing: DataFrame, jobs: DataFrame, cursor: DataFrame,
                     processed: DataFrame, dept: str, n: int) -> DataFrame:
    """Oldest ``n`` (id, updated_at) versions in ``dept`` at or after the cursor
    that were not processed before."""
    target = (jobs.where(F.col("department") == F.lit(dept))
              .select(F.col("shortcode").alias("_sc")).distinct())
    versions = (listing.join(target, F.col("job.shortcode") == F.col("_sc"), "left_semi")
                .select("id", "updated_at").distinct())
    since = cursor.select("cursor_text").first()[0]  # a constant, so that the scan skips older files
    fresh = versions.where(F.col("updated_at") >= cursor_time(F.lit(since)))
    done = processed.select(F.col("id").alias("_pid"), F.col("updated_at").alias("_pu"))
    pending = fresh.join(done, (F.col("id") == F.col("_pid")) & (F.col("updated_at") == F.col("_pu")),
                         "left_anti")
    return pending.orderBy("updated_at", "id").limit(n)


def changed_candidates(spark: SparkSession, base: str, dept: str | None = None,
                       n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    f = Funnel(spark, base, dept)
    return changed_versions(f.read("candidate_listing"), f.read("job_postings"),
                            cursor_text(spark, f.read("sync_cursor")), f.read("sync_progress"),
                            f.cfg.dept, n)


# --- detail lookups ------------------------------------------------------------------

DETAIL_TIMES = ("hired_at", "created_at", "updated_at", "disqualified_at")
TEXT_TIMES = DETAIL_DDL.replace(" TIMESTAMP", " STRING")


def fetched_records(stored: DataFrame) -> DataFrame:
    """Detail records (id, record with times as text, fetched_at) as rows of the store; unreadable times are null."""
    fields = [F.col("id") if c == "id" else parse_iso_text(f"record.{c}").alias(c) if c in DETAIL_TIMES
              else F.col(f"record.{c}") for c in DETAIL_COLUMNS]
    return stored.select(*fields, "fetched_at")


def downloaded_texts(records: DataFrame, files: DataFrame) -> DataFrame:
    """(id, resume) of records whose résumé address has a readable newest download."""
    routed = records.where(attachment_type("resume_url").isNotNull()).select("id", F.col("resume_url").alias("url"))
    newest = latest_by(files.join(routed, ["id", "url"], "left_semi").select("id", "url", "ext", "content", "fetched_at"),
                       ["id", "url"], ["fetched_at"])
    texts = assemble_text(extract_pages(newest))
    return texts.where(F.col("error").isNull()).select("id", F.col("text").alias("resume"))


def candidate_sync(spark: SparkSession, base: str, dept: str | None = None,
                   n: int = DEFAULT_BATCH_SIZE, state: str | None = None,
                   frames: dict[str, DataFrame] | None = None) -> DataFrame:
    """One incremental detail sync over the recorded API responses.

    State (``state`` folder, a new one by default) holds the detail store and
    résumé logs, the processed versions and the cursor, one ``batch=<b>``
    folder each per run. A run writes store, résumés and processed versions
    first and the cursor last; a rerun after a stop gets the same batch number
    (the cursor was not saved), overwrites the same folders and resumes
    without loss or duplicates. Returns the batch's versions with outcome and
    the new cursor. ``frames`` replace landed tables by name.
    """
    f = Funnel(spark, base, dept, frames)
    state = state or run_dir(spark, "candidate_sync")
    cursors = batch_names(spark, os.path.join(state, "cursor"))
    batch = int(cursors[-1]) + 1 if cursors else 1
    if cursors:
        cursor = spark.read.parquet(os.path.join(state, "cursor")).where(
            F.col("batch") == int(cursors[-1])).select("cursor_text")
        processed = f.read("sync_progress").select("id", "updated_at").unionByName(
            spark.read.parquet(os.path.join(state, "progress"))
            .where(F.col("batch") <= int(cursors[-1])).select("id", "updated_at"))
    else:
        cursor = cursor_text(spark, f.read("sync_cursor"))
        processed = f.read("sync_progress")
    selected = changed_versions(f.read("candidate_listing"), f.read("job_postings"), cursor,
                                processed, f.cfg.dept, n).checkpoint()
    if selected.isEmpty():
        return spark.createDataFrame([], "id string, updated_at timestamp, outcome string, "
                                         "new_cursor string")
    wanted = selected.select(F.concat(F.lit("candidates/"), "id").alias("request_path"))
    lookups = detail_outcomes(f.read("api_pages").join(wanted, "request_path", "left_semi"), TEXT_TIMES)
    rows = (selected.join(lookups, "id", "left")
            .select("id", "updated_at", F.coalesce("outcome", F.lit("failed")).alias("outcome"),
                    "record", "fetched_at").checkpoint())
    first_failed = rows.where(F.col("outcome") == "failed").agg(
        F.min(F.struct("updated_at", "id")).alias("_ff"))
    ok_before = (rows.withColumn("_k", F.lit(1))
                 .join(first_failed.withColumn("_k", F.lit(1)), "_k")
                 .where(F.col("_ff").isNull() | (F.struct("updated_at", "id") < F.col("_ff")))
                 .agg(F.max("updated_at").alias("_max")))
    new_cursor = (ok_before.withColumn("_k", F.lit(1))
                  .join(cursor.withColumn("_k", F.lit(1)), "_k")
                  .select(F.coalesce(F.date_format("_max", "yyyy-MM-dd HH:mm:ss"),
                                     F.col("cursor_text")).alias("new_cursor")))
    result = (rows.select("id", "updated_at", "outcome", "record", "fetched_at")
              .withColumn("_k", F.lit(1)).join(new_cursor.withColumn("_k", F.lit(1)), "_k")
              .drop("_k"))
    stored = result.where(F.col("outcome") == "stored")
    write_batch(fetched_records(stored), os.path.join(state, "store"), batch)
    written_records = spark.read.parquet(os.path.join(state, "store", f"batch={batch}"))
    write_batch(downloaded_texts(written_records, f.read("resume_downloads")), os.path.join(state, "resumes"), batch)
    done = result.where(F.col("outcome") != "failed").select(
        "id", "updated_at", "outcome", F.current_timestamp().alias("processed_at"),
        F.lit(batch).cast("bigint").alias("batch_id"))
    write_batch(done, os.path.join(state, "progress"), batch)
    out = result.select("id", "updated_at", "outcome", "new_cursor")
    write_batch(out, os.path.join(state, "runs"), batch)
    written = spark.read.parquet(os.path.join(state, "runs")).where(F.col("batch") == batch)
    write_batch(written.select(F.col("new_cursor").alias("cursor_text")).limit(1),
                os.path.join(state, "cursor"), batch)
    return written.select("id", "updated_at", "outcome", "new_cursor")


def synced_stores(spark: SparkSession, base: str, state: str) -> dict[str, DataFrame]:
    """The detail and résumé stores after the finished syncs in ``state``, under the names of the tables they replace.

    A synced id holds only its last write; all other rows stay as they are.
    """
    f, stores = Funnel(spark, base), {}
    cursors = batch_names(spark, os.path.join(state, "cursor"))
    for name, log in (("candidate_records", "store"), ("resume_texts", "resumes")):
        table = f.read(name)
        if cursors:
            done = spark.read.parquet(os.path.join(state, log)).where(F.col("batch") <= int(cursors[-1]))
            last = latest_by(done, ["id"], ["batch"]).select(*table.columns)
            table = table.join(last.select("id"), "id", "left_anti").select(*table.columns).unionByName(last)
        stores[name] = table
    return stores
