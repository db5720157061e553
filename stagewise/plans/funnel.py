"""Funnel jobs: profile, stage events, flow, intervals and daily stage rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.funnel import stage_order
from stagewise.operators.events import EVENT_COLUMNS, event_key
from stagewise.operators.snapshots import normalise_arrays
from stagewise.operators.temporal import daily_counts, expand_days_evenly, with_next_date
from stagewise.plans.common import Funnel, as_date
from stagewise.session import run_dir

DAILY_COLUMNS = ("uuid", "candidate_id", "job_shortcode", "stage", "stage_order", "day")


def candidate_profile(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    return Funnel(spark, base, dept).profile


def candidate_details(spark: SparkSession, base: str) -> DataFrame:
    """Detail store, one current record per id, missing arrays as empty arrays."""
    return normalise_arrays(Funnel(spark, base).details)


def recorded_stage_events(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    return Funnel(spark, base, dept).recorded.select(*EVENT_COLUMNS)


def current_stage_events(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    return Funnel(spark, base, dept).current.select(*EVENT_COLUMNS)


def terminal_events(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    return Funnel(spark, base, dept).terminal.select(*EVENT_COLUMNS)


def written(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Writes a new table ``{folder}/{name}`` and reads it back."""
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").options(**{"compression": "zstd"} | options).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_flow(spark: SparkSession, base: str, dept: str | None = None, out: str | None = None
               ) -> DataFrame:
    """The stage-event log, written as ``stage_flow`` under ``out`` (a new folder by default)."""
    return written(Funnel(spark, base, dept).flow, out or run_dir(spark, "stages"), "stage_flow")


def stage_intervals(spark: SparkSession, base: str, dept: str | None = None, out: str | None = None
                    ) -> DataFrame:
    """The written stage flow with each event's end, written beside it."""
    out = out or run_dir(spark, "stages")
    return written_intervals(stage_flow(spark, base, dept, out), out)


def written_intervals(flow: DataFrame, folder: str) -> DataFrame:
    """Writes the stored stage flow with each event's end and reads it back; event keys are made anew, not shuffled."""
    ended = with_next_date(flow.drop("uuid"), stored=True).withColumn(
        "uuid", event_key(F.col("branch"), F.col("candidate_id"), F.col("activity_id")))
    return written(ended.select(*flow.columns, "max_date"), folder, "stage_intervals")


def written_days(intervals: DataFrame, as_of, folder: str) -> DataFrame:
    """Writes the daily stage table of stored intervals and reads it back.

    Its files hold about as many days each, and as many files fall to each task
    that writes or reads them. A candidate's days lie together and repeat all but
    the date, which long pages store as runs; their least and greatest keys would
    tell a reader nothing, so they are not gathered.
    """
    rows = expand_days_evenly(intervals, as_date(as_of), "candidate_id", intervals.sparkSession.sparkContext.defaultParallelism)
    return written(rows.select(*DAILY_COLUMNS), folder, "daily_stage", **{
        "parquet.page.row.count.limit": str(1 << 20),
        "parquet.size.statistics.enabled": "false",
        **{f"parquet.column.statistics.enabled#{c}": "false" for c in ("uuid", "candidate_id", "job_shortcode")}})


def cumulative_flow(spark: SparkSession, base: str, as_of=None, dept: str | None = None,
                    out: str | None = None) -> DataFrame:
    """The daily stage table, written beside the stage flow and intervals it is built from."""
    out = out or run_dir(spark, "stages")
    return written_days(stage_intervals(spark, base, dept, out), as_of, out)


def daily_stage_counts(spark: SparkSession, base: str, as_of=None, dept: str | None = None
                       ) -> DataFrame:
    """Candidates per day and stage, by running sums of interval starts and ends."""
    f = Funnel(spark, base, dept)
    counts = daily_counts(f.intervals, as_date(as_of), ["stage"], count="candidates")
    return counts.select("day", "stage", stage_order("stage", f.cfg).alias("stage_order"),
                         "candidates")


def stage_on_day(spark: SparkSession, base: str, on_day=None, dept: str | None = None
                 ) -> DataFrame:
    """Each candidate's stage at the end of ``on_day``."""
    day = F.lit(as_date(on_day)).cast("date")
    iv = Funnel(spark, base, dept).intervals
    held = iv.where(F.col("date").isNotNull() & (F.col("date") <= day)
                    & (F.col("max_date").isNull() | (day < F.col("max_date"))))
    return held.select("candidate_id", "uuid", "stage", "stage_order", "job_shortcode",
                       F.col("date").alias("since"),
                       F.datediff(day, F.col("date")).alias("days_in_stage"))
