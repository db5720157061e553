"""Shared building blocks of the jobs: parameter defaults and the funnel graph."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stagewise.config import FunnelConfig
from stagewise.operators import events as ev
from stagewise.operators import snapshots as snap
from stagewise.operators.profile import CORE_DETAIL_COLUMNS, candidate_profile
from stagewise.operators.temporal import with_next_date
from stagewise.session import work_dir
from stagewise.sources.tables import Tables


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value) -> dt.date:
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class Funnel:
    """The funnel's DataFrames over one folder of landed tables, built lazily."""

    def __init__(self, spark: SparkSession, base: str, dept: str | None = None,
                 frames: dict[str, DataFrame] | None = None, reduced: bool = False):
        """``frames`` replace landed tables by name; with ``reduced`` they already
        hold one row per key (jobs, candidates, activities), so the reduction
        shuffles are skipped."""
        work_dir(spark)  # shared steps are checkpointed
        self.spark = spark
        self.tables = Tables(spark, base)
        self.cfg = FunnelConfig(dept=dept) if dept else FunnelConfig()
        self.frames = dict(frames or {})
        self.reduced = reduced

    def read(self, name: str) -> DataFrame:
        """A landed table, or the frame given for it (e.g. an already reduced copy)."""
        if name in self.frames:
            return self.frames[name]
        return self.tables.read(name)

    @cached_property
    def jobs(self) -> DataFrame:
        if self.reduced:
            return self.read("job_postings").select(*snap.JOB_COLUMNS)
        return snap.jobs_current(self.read("job_postings"))

    @cached_property
    def listing(self) -> DataFrame:
        if self.reduced:
            return snap.flatten_listing(self.read("candidate_listing"))
        return snap.listing_current(self.read("candidate_listing"))

    # Activity columns the stage-event log needs (no message body or recruiter).
    EVENT_ACTIVITY_COLUMNS = ("id", "action", "stage_name", "created_at", "candidate",
                              "job_shortcode", "snapshot_id")

    def activities_with(self, *columns: str) -> DataFrame:
        """One row per activity id (greatest snapshot), without the message body unless asked for.

        The body is the last column that breaks ties, so leaving it out never
        changes the others.
        """
        raw = self.read("stage_activities")
        cols = [c for c in raw.columns if c != "body" or "body" in columns]
        if self.reduced:
            return raw.select(*cols)
        return snap.activities_latest(raw.select(*cols))

    @cached_property
    def activities(self) -> DataFrame:
        """One row per activity id with the columns the event log uses.

        The event log reads it three times; it is checkpointed so the
        reduction runs once per job, and a later job reads the tables anew.
        Activities that are stored reduced are read as they are.
        """
        rows = self.activities_with(*self.EVENT_ACTIVITY_COLUMNS).select(*self.EVENT_ACTIVITY_COLUMNS)
        return rows if self.reduced else rows.checkpoint()

    @cached_property
    def all_activities(self) -> DataFrame:
        """One row per activity id, every column kept."""
        return snap.activities_latest(self.read("stage_activities"))

    @cached_property
    def details(self) -> DataFrame:
        return snap.details_current(self.read("candidate_records"))

    @cached_property
    def profile(self) -> DataFrame:
        """The full profile: every detail column and the résumé text."""
        return candidate_profile(self.read("candidate_records"), self.read("job_postings"),
                                 self.read("candidate_listing"), self.read("stage_activities"),
                                 self.read("resume_texts"), self.cfg)

    @cached_property
    def core(self) -> DataFrame:
        """Profile rows with the columns the event log and reports use.

        Every event branch and the attribute join use it, and the filters
        pushed into each branch differ, so their shuffles would not be reused;
        it is checkpointed so it is built once per job, and a later job reads
        the tables anew. A written profile given as a frame is used as it is.
        """
        if "candidate_profile" in self.frames:
            return self.frames["candidate_profile"]
        return candidate_profile(self.read("candidate_records"), self.read("job_postings"),
                                 self.read("candidate_listing"),
                                 self.read("stage_activities").select("candidate", "stage_name"),
                                 None, self.cfg, columns=CORE_DETAIL_COLUMNS).checkpoint()

    @cached_property
    def recorded(self) -> DataFrame:
        return ev.recorded_stage_events(self.activities, self.jobs, self.core, self.cfg)

    @cached_property
    def current(self) -> DataFrame:
        return ev.current_stage_events(self.activities, self.core)

    @cached_property
    def terminal(self) -> DataFrame:
        return ev.terminal_events(self.core)

    @cached_property
    def flow(self) -> DataFrame:
        return ev.stage_flow(self.events, self.core, self.listing, self.cfg)

    @cached_property
    def events(self) -> DataFrame:
        """The stage events alone; reports that need no candidate attributes skip two joins."""
        return ev.stage_events(self.recorded, self.current, self.terminal, self.cfg)

    @cached_property
    def intervals(self) -> DataFrame:
        """The stage events with the date each one ends."""
        return with_next_date(self.events)
