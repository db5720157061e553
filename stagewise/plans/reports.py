"""Reports over the funnel: stage, hire, recruiter and job breakdowns.

All are aggregations of the profile, the stage-event log or the activity log;
each runs as partial (map-side) aggregation followed by one shuffle on the
report's grouping keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.functions.funnel import milestone_of_label, stage_order
from stagewise.functions.text import normalise_label, strip_edges
from stagewise.functions.timefmt import month_start, parse_utc_text, utc_date, week_start
from stagewise.operators import snapshots as snap
from stagewise.operators.profile import milestones_by_candidate
from stagewise.plans.common import Funnel, as_date
from stagewise.plans.funnel import written


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def _status_counts() -> list[Column]:
    return [_count_if(F.col("status") == s).cast("bigint").alias(s)
            for s in ("open", "hired", "disqualified")]


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row through a one-row equi-join."""
    return df.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k").drop("_k")


# --- snapshots -----------------------------------------------------------------

def jobs_current(spark: SparkSession, base: str) -> DataFrame:
    return Funnel(spark, base).jobs


def listing_current(spark: SparkSession, base: str) -> DataFrame:
    return Funnel(spark, base).listing


def activities_current(spark: SparkSession, base: str) -> DataFrame:
    return snap.activities_current(Funnel(spark, base).read("stage_activities"))


def published_jobs(spark: SparkSession, base: str) -> DataFrame:
    jobs = Funnel(spark, base).jobs
    return (jobs.where(F.col("state") == F.lit("published"))
            .select("shortcode", "title", "department", "state", "created_at"))


# --- stage-event log -----------------------------------------------------------

def weekly_stage_entries(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    f = Funnel(spark, base, dept)
    out = (f.flow.where(F.col("week").isNotNull()).groupBy("week", "stage")
           .agg(F.count(F.lit(1)).alias("events"),
                F.countDistinct("candidate_id").alias("candidates")))
    return out.select("week", "stage", stage_order("stage", f.cfg).alias("stage_order"),
                      "events", "candidates")


def stage_reach_by_job(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    flow = Funnel(spark, base, dept).flow.select("job_shortcode", "stage_order", "candidate_id")
    # one pass over the flow: each (job, candidate) with the stage orders it reached
    per_cand = (flow.groupBy("job_shortcode", "candidate_id")
                .agg(F.collect_set("stage_order").alias("_orders"))
                .checkpoint())
    reach = (per_cand.select("job_shortcode", F.explode("_orders").alias("stage_order"))
             .groupBy("job_shortcode", "stage_order").agg(F.count(F.lit(1)).alias("candidates")))
    per_job = (per_cand.groupBy(F.col("job_shortcode").alias("_j"))
               .agg(F.count(F.lit(1)).alias("_job_candidates")))
    joined = reach.join(per_job, reach["job_shortcode"].eqNullSafe(per_job["_j"]), "left")
    return joined.select("job_shortcode", "stage_order", "candidates",
                         (F.col("candidates") / F.col("_job_candidates")).alias("share"))


def _stage_days(intervals: DataFrame, as_of) -> DataFrame:
    day = F.lit(as_date(as_of)).cast("date")
    kept = intervals.where(F.col("date").isNotNull() & (F.col("date") <= day))
    end = F.least(F.coalesce(F.col("max_date"), day), day)
    return kept.withColumn("days", F.datediff(end, F.col("date")))


def time_in_stage_stats(spark: SparkSession, base: str, as_of=None, dept: str | None = None
                        ) -> DataFrame:
    spans = _stage_days(Funnel(spark, base, dept).intervals, as_of)
    return (spans.groupBy("stage_order", "stage")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("days").alias("mean_days"),
                 F.max("days").cast("int").alias("max_days")))


def approx_stage_duration_quantiles(spark: SparkSession, base: str, as_of=None,
                                    dept: str | None = None) -> DataFrame:
    spans = _stage_days(Funnel(spark, base, dept).intervals, as_of)
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    out = spans.groupBy("stage_order").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return out.select("stage_order", "events", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"))


def candidate_stage_path(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    events = Funnel(spark, base, dept).events
    key = F.struct(F.col("created_at").isNotNull().alias("k0"), F.col("created_at").alias("k1"),
                   F.col("branch").alias("k2"), F.col("activity_id").isNotNull().alias("k3"),
                   F.col("activity_id").alias("k4"), F.col("uuid").alias("k5"),
                   F.col("stage").alias("stage"))
    per = events.groupBy("candidate_id").agg(F.array_sort(F.collect_list(key)).alias("_p"),
                                         F.min("date").alias("first_date"))
    return per.select("candidate_id", F.transform("_p", lambda x: x["stage"]).alias("stages"),
                      F.size("_p").cast("int").alias("events"), "first_date",
                      F.element_at("_p", -1)["stage"].alias("last_stage"))


def _transitions(events: DataFrame, col: str) -> DataFrame:
    """Consecutive event pairs per candidate: (candidate_id, _from, _to)."""
    from stagewise.operators.temporal import with_next

    ev = events.select("candidate_id", "created_at", "branch", "activity_id", "date", col)
    nxt = with_next(ev, "candidate_id", ("created_at", "branch", "activity_id"), "date", [col],
                    prefix="_next_")
    return nxt.where(F.col("has_next")).select(
        "candidate_id", F.col(col).alias("_from"), F.col(f"_next_{col}").alias("_to"))


def stage_transition_counts(spark: SparkSession, base: str, dept: str | None = None
                            ) -> DataFrame:
    t = _transitions(Funnel(spark, base, dept).events, "stage")
    return (t.groupBy(F.col("_from").alias("from_stage"), F.col("_to").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.countDistinct("candidate_id").alias("candidates")))


def stalled_candidates(spark: SparkSession, base: str, as_of=None, min_days: int = 14,
                       dept: str | None = None) -> DataFrame:
    day = F.lit(as_date(as_of)).cast("date")
    f = Funnel(spark, base, dept)
    open_ids = f.core.where(F.col("status") == "open").select(F.col("id").alias("candidate_id"))
    last = f.intervals.where(F.col("max_date").isNull() & F.col("date").isNotNull() & (F.col("date") <= day)).join(
        open_ids, "candidate_id", "left_semi")
    out = last.select("candidate_id", "stage", "stage_order", "job_shortcode",
                      F.col("date").alias("since"),
                      F.datediff(day, F.col("date")).alias("days_stalled"))
    return out.where(F.col("days_stalled") >= F.lit(min_days))


def weekly_cumulative_flow_by_job(spark: SparkSession, base: str, as_of=None,
                                  dept: str | None = None) -> DataFrame:
    """Candidates per job and stage at each week's end (Sunday, or as_of).

    Each interval is expanded only over the snapshot days it covers (one per
    week), not over every day.
    """
    f = Funnel(spark, base, dept)
    day = F.lit(as_date(as_of)).cast("date")
    iv = f.intervals.where(F.col("date").isNotNull())
    last = F.least(F.date_sub(F.col("max_date"), 1), day)
    iv = iv.withColumn("_last", last).where(F.col("date") <= F.col("_last"))
    first_sunday = F.next_day(F.date_sub(F.col("date"), 1), "Sun")
    sundays = F.when(first_sunday <= F.col("_last"),
                     F.sequence(first_sunday, F.col("_last"), F.expr("INTERVAL 7 DAYS"))
                     ).otherwise(F.array().cast("array<date>"))
    closing = F.when((F.col("_last") == day) & (F.dayofweek(day) != 1), F.array(day)).otherwise(
        F.array().cast("array<date>"))
    snaps = iv.withColumn("day", F.explode(F.concat(sundays, closing)))
    out = (snaps.groupBy(week_start("day").alias("week"), "job_shortcode", "stage")
           .agg(F.count(F.lit(1)).alias("candidates")))
    return out.select("week", "job_shortcode", "stage",
                      stage_order("stage", f.cfg).alias("stage_order"), "candidates")


def stage_hire_probability(spark: SparkSession, base: str, dept: str | None = None
                           ) -> DataFrame:
    """Absorption probability into the hired stage from observed stage moves.

    Spark counts the moves between stage orders; the result is a transition
    matrix over the ten stage orders, whose absorbing-chain equations are
    solved on the driver (its size is fixed by the stage list, not the data).
    """
    from stagewise.operators.markov import hire_absorption

    f = Funnel(spark, base, dept)
    events = f.events.select("candidate_id", "created_at", "branch", "activity_id", "date", "stage_order").checkpoint()
    t = _transitions(events, "stage_order")
    moves = t.groupBy(F.col("_from").alias("s"), F.col("_to").alias("t")).agg(
        F.count(F.lit(1)).alias("n"))
    states = events.select(F.col("stage_order").alias("s")).distinct()
    return hire_absorption(spark, moves, states)


# --- profile -------------------------------------------------------------------

def monthly_hires_by_job(spark: SparkSession, base: str) -> DataFrame:
    prof = Funnel(spark, base).core.where(F.col("status") == "hired")
    return (prof.groupBy(month_start(utc_date("hired_at")).alias("month"),
                         F.col("job.shortcode").alias("job_shortcode"))
            .agg(F.count(F.lit(1)).alias("hires")))


def time_to_hire(spark: SparkSession, base: str) -> DataFrame:
    prof = Funnel(spark, base).core.where((F.col("status") == "hired")
                                             & F.col("created_at").isNotNull())
    days = (F.unix_micros("hired_at") - F.unix_micros("created_at")) / F.lit(86400e6)
    return (prof.withColumn("days", days)
            .groupBy(F.col("job.shortcode").alias("job_shortcode"))
            .agg(F.count(F.lit(1)).alias("hires"), F.avg("days").alias("mean_days"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days")))


def seniority_mix_by_job(spark: SparkSession, base: str) -> DataFrame:
    prof = Funnel(spark, base).core
    return (prof.groupBy(F.col("job.shortcode").alias("job_shortcode"), "seniority")
            .agg(F.count(F.lit(1)).alias("candidates"), *_status_counts()))


def referral_outcomes(spark: SparkSession, base: str) -> DataFrame:
    prof = Funnel(spark, base).core
    out = prof.groupBy("referral").agg(F.count(F.lit(1)).alias("candidates"), *_status_counts(),
                                       _share(F.col("interview")).alias("interview_rate"))
    return out.select("referral", "candidates", "open", "hired", "disqualified",
                      (F.col("hired") / F.col("candidates")).alias("hire_rate"),
                      "interview_rate")


def source_outcomes(spark: SparkSession, base: str) -> DataFrame:
    prof = Funnel(spark, base).core
    return prof.groupBy("sourced", "domain").agg(
        F.count(F.lit(1)).alias("candidates"), *_status_counts(),
        _count_if(F.col("proposal") == F.lit(True)).cast("bigint").alias("reached_proposal"))


def job_board_snapshot(spark: SparkSession, base: str) -> DataFrame:
    f = Funnel(spark, base)
    out = (f.core.where(F.col("status") == "open")
           .groupBy(F.col("job.shortcode").alias("job_shortcode"), "stage")
           .agg(F.count(F.lit(1)).alias("open_candidates")))
    return out.select("job_shortcode", "stage", stage_order("stage", f.cfg).alias("stage_order"),
                      "open_candidates")


def department_job_load(spark: SparkSession, base: str) -> DataFrame:
    f = Funnel(spark, base)
    jobs = f.jobs.select("shortcode", "department", "state")
    per_group = jobs.groupBy("department", "state").agg(F.count(F.lit(1)).alias("jobs"))
    open_per_job = (f.core.where(F.col("status") == "open")
                    .groupBy(F.col("job.shortcode").alias("_sc"))
                    .agg(F.count(F.lit(1)).alias("_n")))
    open_per_group = (jobs.join(open_per_job, jobs["shortcode"] == open_per_job["_sc"], "inner")
                      .groupBy(F.col("department").alias("_d"), F.col("state").alias("_s"))
                      .agg(F.sum("_n").alias("_open")))
    cond = (per_group["department"].eqNullSafe(open_per_group["_d"])
            & per_group["state"].eqNullSafe(open_per_group["_s"]))
    return (per_group.join(open_per_group, cond, "left")
            .select("department", "state", "jobs",
                    F.coalesce(F.col("_open"), F.lit(0)).cast("bigint").alias("open_candidates")))


def funnel_cohorts(spark: SparkSession, base: str) -> DataFrame:
    prof = Funnel(spark, base).core.where(F.col("created_at").isNotNull())
    return prof.groupBy(month_start(utc_date("created_at")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("candidates"),
        _share(F.col("make_contact")).alias("make_contact_share"),
        _share(F.col("interview")).alias("interview_share"),
        _share(F.col("proposal")).alias("proposal_share"),
        _share(F.col("status") == "hired").alias("hired_share"))


# --- activity log ----------------------------------------------------------------

def recruiter_weekly_activity(spark: SparkSession, base: str) -> DataFrame:
    acts = Funnel(spark, base).activities_with("action", "created_at", "candidate", "member")
    kept = acts.where(F.col("member").isNotNull() & F.col("created_at").isNotNull())
    return (kept.groupBy(F.col("member.id").alias("member_id"),
                         week_start(utc_date("created_at")).alias("week"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 _count_if(F.col("action") == "moved").cast("bigint").alias("moves"),
                 _count_if(F.col("action") == "comment").cast("bigint").alias("comments"),
                 F.countDistinct("candidate.id").alias("candidates")))


def top_jobs_by_activity(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest jobs; the top-k is the feature, planned as a bounded
    take-ordered over the per-job counts."""
    acts = (Funnel(spark, base).activities_with("job_shortcode", "candidate")
            .where(F.col("job_shortcode").isNotNull()))
    per_job = acts.groupBy("job_shortcode").agg(
        F.count(F.lit(1)).alias("activities"), F.countDistinct("candidate.id").alias("candidates"))
    top = per_job.orderBy(F.col("activities").desc(), F.col("job_shortcode").asc()).limit(n)
    w = Window.orderBy(F.col("activities").desc(), F.col("job_shortcode").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "job_shortcode",
                      "activities", "candidates")


def activity_heatmap(spark: SparkSession, base: str) -> DataFrame:
    acts = Funnel(spark, base).activities_with("action", "created_at").where(
        F.col("created_at").isNotNull())
    weekday = ((F.dayofweek("created_at") + 5) % 7 + 1).cast("int")
    return (acts.groupBy(weekday.alias("weekday"), F.hour("created_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 _count_if(F.col("action") == "moved").cast("bigint").alias("moves")))


def milestones_reached(spark: SparkSession, base: str) -> DataFrame:
    return milestones_by_candidate(Funnel(spark, base).read("stage_activities"))


def stage_label_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    acts = (Funnel(spark, base).activities_with("stage_name", "candidate")
            .where(F.col("stage_name").isNotNull()))
    vocab = acts.groupBy("stage_name").agg(F.count(F.lit(1)).alias("activities"),
                                           F.countDistinct("candidate.id").alias("candidates"))
    return vocab.select("stage_name", "activities", "candidates",
                        stage_order("stage_name").alias("stage_order"),
                        milestone_of_label("stage_name").alias("milestone"),
                        normalise_label("stage_name").alias("normalised"))


def approx_candidates_by_job(spark: SparkSession, base: str) -> DataFrame:
    acts = Funnel(spark, base).read("stage_activities").where(F.col("job_shortcode").isNotNull())
    return acts.groupBy("job_shortcode").agg(
        F.approx_count_distinct("candidate.id", 0.01).cast("double").alias("candidates_estimate"))


def pseudonymised_activities(spark: SparkSession, base: str) -> DataFrame:
    acts = Funnel(spark, base).read("stage_activities")
    return acts.select("id", "action", "stage_name", "created_at",
                       F.col("candidate.id").alias("candidate_id"),
                       F.sha1(F.col("candidate.name")).alias("candidate_name"),
                       F.col("member.id").alias("member_id"),
                       F.sha1(F.col("member.name")).alias("member_name"),
                       F.lit("").alias("body"), "job_shortcode", "snapshot_id")


# --- data quality ------------------------------------------------------------------

def hired_at_formats(spark: SparkSession, base: str) -> DataFrame:
    t = F.col("hired_at")
    frac = r"(\.\d+)?"
    form = (F.when(t.isNull(), "null")
            .when(strip_edges(t) == "", "empty")
            .when(t.rlike(rf"^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}{frac}Z$"), "iso_z")
            .when(t.rlike(rf"^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}{frac}[+-]\d{{2}}:\d{{2}}$"),
                  "iso_offset")
            .when(t.rlike(rf"^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}{frac}$"), "space")
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), "date")
            .otherwise("other"))
    parsed = F.when(~form.isin("null", "empty", "other") & F.try_to_timestamp(t).isNotNull(), 1)
    lst = Funnel(spark, base).read("candidate_listing")
    return (lst.groupBy(form.alias("form"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(parsed).alias("parsed")))


def _known_ids(f: Funnel) -> DataFrame:
    return (f.read("candidate_listing").select("id")
            .unionByName(f.read("candidate_records").select("id")).distinct())


def activity_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality counts of the landed activities; whole rows are only compared with each other, never joined."""
    f = Funnel(spark, base)
    acts = f.read("stage_activities")
    snap_hour = F.to_timestamp(F.col("snapshot_id").cast("string"), "yyyyMMddHH")
    rows = F.count(F.lit(1))
    whole = acts.agg(
        rows.alias("rows"),
        (rows - F.count_distinct(F.struct(*acts.columns))).alias("repeated_rows"),
        (rows - F.count_distinct("id")).alias("repeated_ids"),
        _count_if(F.col("created_at").isNull()).alias("null_created_at"),
        _count_if(F.col("created_at") > snap_hour).alias("future_created_at"),
        _count_if(F.col("candidate.id").isNull()).alias("null_candidate"))
    jobs = f.read("job_postings").select("shortcode").distinct()
    owners = acts.select("job_shortcode", F.col("candidate.id").alias("candidate_id"))
    unknown = (owners.join(jobs, F.col("job_shortcode") == F.col("shortcode"), "left")
               .join(_known_ids(f), F.col("candidate_id") == F.col("id"), "left").agg(
        _count_if(F.col("shortcode").isNull()).alias("unknown_job"),
        _count_if(F.col("candidate_id").isNotNull() & F.col("id").isNull()).alias("unknown_candidate")))
    return reduce(DataFrame.unionByName, [counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count")) for c in counts.columns])))
        for counts in (whole, unknown)])


def orphan_reasons(f: Funnel) -> DataFrame:
    """Current activities without their bodies, and why they are orphans (null if they are none)."""
    acts = f.activities_with()
    jobs = f.read("job_postings").select(F.col("shortcode").alias("_sc")).distinct()
    ids = _known_ids(f).withColumnRenamed("id", "_cid")
    joined = (acts.join(jobs, acts["job_shortcode"] == jobs["_sc"], "left")
              .join(ids, acts["candidate.id"] == ids["_cid"], "left"))
    reason = (F.when(F.col("candidate").isNull() | F.col("candidate.id").isNull(), "no_candidate")
              .when(F.col("_cid").isNull(), "unknown_candidate")
              .when(F.col("_sc").isNull(), "unknown_job"))
    return joined.withColumn("reason", reason).drop("_sc", "_cid")


def orphan_activities(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine activities with no known candidate or job.

    Writes the quarantined rows and the clean activities to separate tables
    under ``out`` (a new folder under the work folder by default) and returns
    the quarantined rows as written.
    """
    from stagewise.session import run_dir

    f = Funnel(spark, base)
    out = out or run_dir(spark, "activity_quarantine")
    orphans = written(orphan_reasons(f).where(F.col("reason").isNotNull()).select(
        "id", "reason", F.col("candidate.id").alias("candidate_id"), "job_shortcode"), out, "quarantine")
    written(f.all_activities.join(orphans, "id", "left_anti"), out, "clean")
    return orphans


def listing_details_drift(spark: SparkSession, base: str) -> DataFrame:
    f = Funnel(spark, base)
    lst = f.listing.select(F.col("id").alias("_lid"), F.col("stage").alias("_ls"),
                           F.col("disqualified").alias("_ld"),
                           F.col("hired_at_ts").isNotNull().alias("_lh"),
                           F.col("updated_at").alias("_lu"))
    details = snap.details_current(f.read("candidate_records"), ("id", "stage", "disqualified", "hired_at", "updated_at"))
    det = details.select("id", "stage", "disqualified",
                           F.col("hired_at").isNotNull().alias("_dh"), "updated_at")
    j = det.join(lst, det["id"] == lst["_lid"], "inner")
    diffs = [("stage", ~F.col("_ls").eqNullSafe(F.col("stage"))),
             ("disqualified", ~F.col("_ld").eqNullSafe(F.col("disqualified"))),
             ("hired", F.col("_lh") != F.col("_dh")),
             ("updated_at", ~F.col("_lu").eqNullSafe(F.col("updated_at")))]
    fields = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in diffs]))
    out = j.select("id", fields.alias("fields"),
                   (F.col("_lu") > F.col("updated_at")).alias("listing_newer"))
    return out.where(F.size("fields") > 0)


def sync_latency_daily(spark: SparkSession, base: str) -> DataFrame:
    sp = Funnel(spark, base).read("sync_progress")
    lag = (F.unix_micros("processed_at") - F.unix_micros("updated_at")) / F.lit(3600e6)
    return (sp.groupBy(utc_date("processed_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("versions"), F.avg(lag).alias("mean_lag_hours"),
                 F.max(lag).alias("max_lag_hours")))


def parse_hire_text(col="hired_at") -> Column:
    return parse_utc_text(col)


def recruiter_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per recruiter: a gap over ``gap_minutes`` starts a new one."""
    acts = Funnel(spark, base).activities_with("created_at", "candidate", "member").where(
        F.col("member.id").isNotNull() & F.col("created_at").isNotNull())
    from stagewise.operators.temporal import running_count_before, with_next

    a = acts.select(F.col("member.id").alias("member_id"), "created_at",
                    F.col("candidate.id").alias("candidate_id"), "id",
                    utc_date("created_at").alias("_day"))
    order = ("created_at", "id")
    a = with_next(a, "member_id", order, "_day", ["created_at"], prefix="_next_")
    gap = F.unix_micros("_next_created_at") - F.unix_micros("created_at")
    a = a.withColumn("_ends", ~F.col("has_next") | (gap > F.lit(gap_minutes * 60_000_000)))
    a = running_count_before(a, "member_id", order, "_day", "_ends", "_s")
    return a.groupBy("member_id", "_s").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("activities"),
        F.countDistinct("candidate_id").alias("candidates")).drop("_s")
