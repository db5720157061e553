"""How candidates progress: their history, moves between stages, waits and expected hires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.config import HIRED_STAGE_ORDER, OTHER_STAGE_ORDER
from stagewise.functions.funnel import candidate_status, stage_order
from stagewise.functions.text import normalise_label
from stagewise.functions.timefmt import utc_date, week_start
from stagewise.operators.latest import latest_by
from stagewise.operators.temporal import with_next, with_state_at
from stagewise.plans.common import Funnel
from stagewise.plans.funnel import written
from stagewise.plans.reports import stage_hire_probability
from stagewise.session import run_dir


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def candidate_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Periods in which a candidate's stage, status and job stayed the same.

    ``valid_to`` is exclusive and null for the current period, so a filter
    on both bounds tells what was known at any past time. Written as
    ``candidate_history`` under ``out`` (a new folder by default).
    """
    seen = Funnel(spark, base).read("candidate_records").where(F.col("updated_at").isNotNull()).select(
        "id", "updated_at", "fetched_at", "stage", candidate_status().alias("status"),
        F.col("job.shortcode").alias("job_shortcode"))
    versions = latest_by(seen, ["id", "updated_at"], ["fetched_at", "stage", "status", "job_shortcode"])
    state, by_time = F.struct("stage", "status", "job_shortcode"), Window.partitionBy("id").orderBy("updated_at")
    starts = versions.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    periods = starts.select("id", F.col("updated_at").alias("valid_from"),
                            F.lead("updated_at").over(by_time).alias("valid_to"), "stage", "status", "job_shortcode")
    return written(periods, out or run_dir(spark, "history"), "candidate_history")


def activity_known_state(spark: SparkSession, base: str) -> DataFrame:
    """Every activity with the stage, status and job on record for its candidate when it happened.

    What was recorded later never shows, so the rows can train or check a model
    without knowledge of the future.
    """
    activities = Funnel(spark, base).activities_with().select(
        "id", "action", F.col("candidate.id").alias("candidate_id"), "job_shortcode", "created_at").checkpoint()
    history = candidate_history(spark, base).select(
        F.col("id").alias("candidate_id"), "valid_from", F.col("stage").alias("known_stage"), F.col("status").alias("known_status"),
        F.col("job_shortcode").alias("known_job"), F.col("valid_from").alias("known_since"))
    return with_state_at(activities, history, "candidate_id", "created_at", "valid_from",
                         ["known_stage", "known_status", "known_job", "known_since"])


def stage_regressions(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    """Per job, moves of candidates back to an earlier funnel stage, by the stages they left and reached.

    Only events in the funnel count; others neither are moves nor separate them.
    """
    events = Funnel(spark, base, dept).events.where(
        F.col("created_at").isNotNull() & (F.col("stage_order") <= HIRED_STAGE_ORDER)).select(
        "candidate_id", "job_shortcode", F.struct("candidate_id", "job_shortcode").alias("place"), "stage", "stage_order",
        "created_at", "branch", "activity_id", "date")
    pairs = with_next(events, "place", ("created_at", "branch", "activity_id"), "date", ["stage", "stage_order"])
    return pairs.where(F.col("next_stage_order") < F.col("stage_order")).groupBy(
        "job_shortcode", F.col("stage").alias("from_stage"), F.col("next_stage").alias("to_stage")).agg(
        F.count("*").alias("regressions"), F.count_distinct("candidate_id").alias("candidates"))


def funnel_conversion_by_job(spark: SparkSession, base: str, dept: str | None = None, within_hours: int = 720
                             ) -> DataFrame:
    """Per job, week and stage: candidates who entered it, and those who reached a later stage in time."""
    events = Funnel(spark, base, dept).events.where(
        F.col("created_at").isNotNull() & (F.col("stage_order") <= HIRED_STAGE_ORDER)).select(
        "candidate_id", "job_shortcode", "stage_order", "created_at").distinct().checkpoint()
    keys = ["candidate_id", "job_shortcode", "stage_order"]
    entries = events.where(F.col("stage_order") < HIRED_STAGE_ORDER).groupBy(*keys).agg(F.min("created_at").alias("entry"))
    later = events.toDF("_candidate", "_job", "_order", "_at")
    wait = hours_between(F.col("entry"), F.col("_at"))
    moved = entries.join(later, F.col("candidate_id").eqNullSafe(F.col("_candidate"))
                         & F.col("job_shortcode").eqNullSafe(F.col("_job")) & (F.col("_order") > F.col("stage_order"))
                         & (wait >= 0) & (wait <= within_hours), "left")
    each = moved.groupBy(*keys, "entry").agg(F.max(F.col("_at").isNotNull().cast("int")).alias("moved"))
    return each.groupBy("job_shortcode", week_start(utc_date("entry")).alias("week"), "stage_order").agg(
        F.count("*").alias("entered"), F.sum("moved").alias("moved_on"), F.avg("moved").alias("share"))


def recruiter_response_time(spark: SparkSession, base: str) -> DataFrame:
    """Per recruiter, hours from candidates' applications to the first recruiter action on them."""
    acts = Funnel(spark, base).activities_with("action", "created_at", "candidate", "member", "job_shortcode").select(
        F.col("candidate.id").alias("candidate"), F.col("job_shortcode").alias("job"), "created_at",
        F.coalesce(F.col("action") == "applied", F.lit(False)).alias("applied"), F.col("member.id").alias("member_id"),
    ).where(F.col("candidate").isNotNull() & F.col("created_at").isNotNull()).checkpoint()
    applied = acts.where("applied").groupBy("candidate", "job").agg(F.min("created_at").alias("since"))
    actions = acts.where(~F.col("applied") & F.col("member_id").isNotNull()).select(
        F.col("candidate").alias("_candidate"), F.col("job").alias("_job"), "created_at", "member_id")
    first = applied.join(actions, (F.col("candidate") == F.col("_candidate")) & F.col("job").eqNullSafe(F.col("_job"))
                         & (F.col("created_at") >= F.col("since"))).groupBy("candidate", "job", "since").agg(
        F.min(F.struct("created_at", "member_id")).alias("first"))
    waits = first.select("first.member_id", hours_between(F.col("since"), F.col("first.created_at")).alias("hours"))
    return waits.groupBy("member_id").agg(
        F.count("*").alias("responses"), F.avg("hours").alias("mean_hours"),
        F.median("hours").alias("median_hours"), F.max("hours").alias("max_hours"))


def expected_hires_by_job(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    """Per job, its open candidates and the sum of their chances of hire from their current stage."""
    f = Funnel(spark, base, dept)
    chances = stage_hire_probability(spark, base, dept).select(F.col("stage_order").alias("_order"), "p_hired")
    candidates = f.core.where(F.col("status") == "open").select(
        F.col("job.shortcode").alias("job_shortcode"), stage_order("stage", f.cfg).alias("stage_order"))
    return candidates.join(chances, F.col("stage_order") == F.col("_order"), "left").groupBy("job_shortcode").agg(
        F.count("*").alias("open_candidates"), F.sum(F.coalesce("p_hired", F.lit(0.0))).alias("expected_hires"))


def stage_label_mapping(spark: SparkSession, base: str, dept: str | None = None, out: str | None = None) -> DataFrame:
    """The funnel stage and order of every stage label in use, by normalised label or alias.

    Written as ``stage_label_mapping`` under ``out`` (a new folder by default).
    """
    f = Funnel(spark, base, dept)
    labels = f.read("stage_activities").select("stage_name").union(f.read("candidate_records").select("stage")).where(
        F.col("stage_name").isNotNull()).distinct().withColumn("normalised", normalise_label("stage_name"))
    stages = spark.createDataFrame(f.cfg.stage_order_map(), "stage string, stage_order bigint").withColumn(
        "form", normalise_label("stage"))
    aliases = f.read("stage_aliases").select(normalise_label("alias").alias("label"), normalise_label("stage").alias("form"))
    named = F.struct("stage_order", "stage")
    direct = stages.select(F.col("form").alias("label"), named.alias("own"), F.lit(None).cast("struct<stage_order:bigint,stage:string>").alias("other"))
    through = aliases.join(stages, "form").select("label", F.lit(None).cast("struct<stage_order:bigint,stage:string>").alias("own"), named.alias("other"))
    known = direct.union(through).groupBy("label").agg(F.coalesce(F.min("own"), F.min("other")).alias("to"))
    mapping = labels.join(known, F.col("normalised") == F.col("label"), "left").select(
        "stage_name", "normalised", "to.stage", F.coalesce("to.stage_order", F.lit(OTHER_STAGE_ORDER)).cast("bigint").alias("stage_order"))
    return written(mapping, out or run_dir(spark, "labels"), "stage_label_mapping")
