"""Stage events: recorded, inferred current-stage and terminal events, and the
stage-event log that unions them with candidate attributes and calendar keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.config import FunnelConfig
from stagewise.functions.funnel import stage_order
from stagewise.functions.timefmt import month_start, utc_date, week_start

EVENT_COLUMNS = ("candidate_id", "job_shortcode", "job_title", "stage", "created_at",
                 "activity_id")

BRANCH_RECORDED, BRANCH_CURRENT, BRANCH_TERMINAL = 0, 1, 2

FLOW_COLUMNS = (
    "uuid", "candidate_id", "candidate_name", "domain", "referral", "seniority", "sourced",
    "status", "make_contact", "interview", "proposal", "candidate_created_at",
    "candidate_updated_at", "hired_at", "job_title", "job_shortcode", "stage", "created_at",
    "date", "week", "month", "stage_order", "branch", "activity_id",
)


def target_jobs(jobs: DataFrame, dept: str) -> DataFrame:
    """Current jobs whose department equals ``dept`` exactly (null never does)."""
    return jobs.where(F.col("department") == F.lit(dept))


def recorded_stage_events(activities: DataFrame, jobs: DataFrame, profile: DataFrame,
                          cfg: FunnelConfig = FunnelConfig()) -> DataFrame:
    """Staged activities of target-department jobs for profiled candidates.

    ``activities`` holds one row per activity id (nested ``candidate``);
    ``jobs`` one row per shortcode. The job side is the department's job
    list, tiny next to the log; AQE turns the join into a broadcast from the
    measured size of that side.
    """
    tj = target_jobs(jobs, cfg.dept).select(F.col("shortcode").alias("_jsc"),
                                             F.col("title").alias("_jtitle"))
    ids = profile.select(F.col("id").alias("_pid"))
    staged = activities.where(F.col("stage_name").isNotNull()).select(
        "id", "stage_name", "created_at", "job_shortcode",
        F.col("candidate.id").alias("candidate_id"))
    return (staged
            .join(tj, F.col("job_shortcode") == F.col("_jsc"), "inner")
            .join(ids, F.col("candidate_id") == F.col("_pid"), "left_semi")
            .select("candidate_id", "job_shortcode", F.col("_jtitle").alias("job_title"),
                    F.col("stage_name").alias("stage"), "created_at",
                    F.col("id").alias("activity_id")))


def current_stage_events(activities: DataFrame, profile: DataFrame) -> DataFrame:
    """Infer an event where the activity log does not end in the current stage.

    Per candidate (any job): the latest staged activities are those at the
    greatest non-null staged time, ties all kept. A candidate with none gets
    one event at its creation time; otherwise each latest activity whose stage
    differs from the profile stage yields an event dated at the candidate's
    last 'moved' activity (null if none).
    """
    acts = activities.select(
        "id", "stage_name", "created_at", "action",
        F.col("candidate.id").alias("candidate_id")).where(F.col("candidate_id").isNotNull())
    per_cand = acts.groupBy("candidate_id").agg(
        F.max(F.when(F.col("stage_name").isNotNull(), F.col("created_at"))).alias("_last_staged"),
        F.max(F.when(F.col("action") == "moved", F.col("created_at"))).alias("_last_moved"),
    )
    latest = (acts.where(F.col("stage_name").isNotNull() & F.col("created_at").isNotNull())
              .join(per_cand.where(F.col("_last_staged").isNotNull())
                    .select(F.col("candidate_id").alias("_c"), "_last_staged", "_last_moved"),
                    (F.col("candidate_id") == F.col("_c"))
                    & (F.col("created_at") == F.col("_last_staged")), "inner")
              .select(F.col("candidate_id").alias("_lc"), F.col("id").alias("_lid"),
                      F.col("stage_name").alias("_lstage"), "_last_moved"))
    # One join gives both kinds: candidates without a latest activity, and those whose latest has another stage.
    prof = profile.select(F.col("id").alias("candidate_id"),
                          F.col("job.shortcode").alias("job_shortcode"),
                          F.col("job.title").alias("job_title"),
                          "stage", "created_at")
    none = F.col("_lc").isNull()
    return (prof.join(latest, F.col("candidate_id") == F.col("_lc"), "left")
            .where(none | (F.col("_lstage") != F.col("stage")))
            .select("candidate_id", "job_shortcode", "job_title", "stage",
                    F.when(none, F.col("created_at")).otherwise(F.col("_last_moved")).alias("created_at"),
                    F.col("_lid").alias("activity_id")))


def terminal_events(profile: DataFrame) -> DataFrame:
    """A 'Disqualified' event one hour after each disqualified candidate's update."""
    return (profile.where(F.col("disqualified") == F.lit(True))
            .select(F.col("id").alias("candidate_id"),
                    F.col("job.shortcode").alias("job_shortcode"),
                    F.col("job.title").alias("job_title"),
                    F.lit("Disqualified").alias("stage"),
                    (F.col("updated_at") + F.expr("INTERVAL 1 HOUR")).alias("created_at"),
                    F.lit(None).cast("string").alias("activity_id")))


def event_key(branch, candidate_id, activity_id):
    """Stable event key: SHA-256 of 'branch:candidate:activity' (activity may be empty)."""
    text = F.concat_ws(":", branch.cast("string"), candidate_id,
                       F.coalesce(activity_id, F.lit("")))
    return F.sha2(text, 256)


def stage_events(recorded: DataFrame, current: DataFrame, terminal: DataFrame,
                 cfg: FunnelConfig = FunnelConfig()) -> DataFrame:
    """All stage events with keys, calendar buckets and stage order, without candidate attributes."""
    events = (recorded.select(*EVENT_COLUMNS).withColumn("branch", F.lit(BRANCH_RECORDED))
              .unionByName(current.select(*EVENT_COLUMNS)
                           .withColumn("branch", F.lit(BRANCH_CURRENT)))
              .unionByName(terminal.select(*EVENT_COLUMNS)
                           .withColumn("branch", F.lit(BRANCH_TERMINAL))))
    return with_event_keys(events.withColumn("branch", F.col("branch").cast("int")), cfg)


def with_event_keys(events: DataFrame, cfg: FunnelConfig = FunnelConfig()) -> DataFrame:
    """Adds (or replaces) the columns that follow from an event's own: key, calendar buckets and stage order."""
    return (events
            .withColumn("uuid", event_key(F.col("branch"), F.col("candidate_id"),
                                          F.col("activity_id")))
            .withColumn("date", utc_date("created_at"))
            .withColumn("week", week_start(F.col("date")))
            .withColumn("month", month_start(F.col("date")))
            .withColumn("stage_order", stage_order("stage", cfg)))


def stage_flow(events: DataFrame, profile: DataFrame, listing: DataFrame,
               cfg: FunnelConfig = FunnelConfig()) -> DataFrame:
    """The stage-event log: events (``stage_events``) with the attributes of their candidates.

    ``listing`` is the current candidate list (``listing_current``). Event keys
    are digests, which no codec makes smaller, so they are made after the joins
    instead of being shuffled.
    """
    attrs = profile.select(F.col("id").alias("_pid"), F.col("name").alias("candidate_name"),
                           "domain", "referral", "seniority", "status", "make_contact",
                           "interview", "proposal")
    lst = listing.select(F.col("id").alias("_lid"), "sourced",
                         F.col("created_at").alias("candidate_created_at"),
                         F.col("updated_at").alias("candidate_updated_at"),
                         F.col("hired_at_ts").alias("hired_at"))
    own = events.select(*EVENT_COLUMNS, "branch")
    joined = (own.join(attrs, F.col("candidate_id") == F.col("_pid"), "left")
              .join(lst, F.col("candidate_id") == F.col("_lid"), "left"))
    return with_event_keys(joined, cfg).select(*FLOW_COLUMNS)
