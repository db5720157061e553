"""Stage periods of candidates, kept up to date from the activity feed as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.timefmt import utc_date
from stagewise.operators.temporal import with_next
from stagewise.plans.kept import KeptRows
from stagewise.session import run_dir
from stagewise.streaming.stores import read_stream, run_stream

PERIOD_COLUMNS = ("id", "candidate_id", "job_shortcode", "stage", "entered_at", "left_at")


def stage_periods(activities: DataFrame) -> DataFrame:
    """One period per staged activity, until the candidate's next one; activities are one row per id."""
    staged = activities.where("stage_name IS NOT NULL AND candidate.id IS NOT NULL AND created_at IS NOT NULL").select(
        "id", F.col("candidate.id").alias("candidate_id"), "job_shortcode", F.col("stage_name").alias("stage"),
        F.col("created_at").alias("entered_at"), utc_date("created_at").alias("date"))
    return with_next(staged, "candidate_id", ("entered_at", "id"), "date", ["entered_at"]).withColumnRenamed(
        "next_entered_at", "left_at").select(*PERIOD_COLUMNS)


class KeptPeriods(KeptRows):
    """The periods table, of which a micro-batch changes only the candidates it is about.

    A late activity splits the period it falls into, however late it is: the
    state of a candidate is its stored activities, not what fits in memory. Table
    and batch number are committed together, so a batch that runs again after a
    stop is not applied twice.
    """

    def take(self, batch: DataFrame, number: int) -> None:
        if number <= int(self.store.notes.get("batch", -1)):
            return
        changed = self.merge_activities(batch).distinct().checkpoint()
        held = self.store.read("activities", self.hit(changed)).join(changed, "owner", "left_semi")
        periods = stage_periods(held.where(F.col("owner") == F.col("candidate.id")).drop("owner")).checkpoint()
        self.merge("periods", periods, changed.select(F.col("owner").alias("candidate_id")), "candidate_id")
        self.store.notes["batch"] = str(number)
        self.store.commit()


def stage_periods_stream(spark: SparkSession, base: str, state: str | None = None, max_files: int | None = None,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Reads the activities that are new since the last run and returns the periods table.

    ``state`` (a new folder by default) keeps the table and the stream's progress.
    """
    state = state or run_dir(spark, "stage_periods_stream")
    kept = KeptPeriods(spark, os.path.join(state, "table"))
    stream = read_stream(spark, f"{base}/stage_activities.parquet", max_files)
    run_stream(stream, state, kept.take, stop_after_batches)
    return kept.store.read("periods")
