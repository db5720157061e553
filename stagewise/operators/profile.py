"""Candidate profile: current details plus referral, seniority, status,
milestone flags and résumé text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.config import FunnelConfig
from stagewise.functions.funnel import (
    candidate_status,
    milestone_flag,
    referral_flag,
    seniority_class,
)
from stagewise.operators.snapshots import DETAIL_COLUMNS, details_current, jobs_current

PROFILE_EXTRA = ("referral", "seniority", "status", "mapea", "make_contact", "interview",
                 "proposal", "resume")


def milestones_by_candidate(stage_activities: DataFrame, cfg: FunnelConfig = FunnelConfig()
                            ) -> DataFrame:
    """Per candidate id, whether any activity's stage reached each milestone.

    One conditional aggregate (partial aggregation before the shuffle) instead
    of one distinct scan and join per milestone.
    """
    acts = stage_activities.select(F.col("candidate.id").alias("candidate_id"), "stage_name")
    aggs = [F.coalesce(F.bool_or(milestone_flag("stage_name", prefix)), F.lit(False)).alias(name)
            for name, prefix in cfg.milestones]
    return acts.where(F.col("candidate_id").isNotNull()).groupBy("candidate_id").agg(*aggs)


def resume_by_id(resume_texts: DataFrame) -> DataFrame:
    """One stored résumé text per id (the greatest if several)."""
    return resume_texts.groupBy("id").agg(F.max("resume").alias("resume"))


# Detail columns the stage-event log and the reports need; reducing only these
# keeps wide text and nested arrays out of the shuffle.
CORE_DETAIL_COLUMNS = ("id", "tags", "domain", "hired_at", "disqualified", "stage", "sourced",
                       "job", "created_at", "name", "updated_at")


def profiled_details(candidate_records: DataFrame, job_postings: DataFrame,
                     candidate_listing: DataFrame, columns=DETAIL_COLUMNS) -> DataFrame:
    """Current details of candidates whose job is known and who are still listed."""
    details = details_current(candidate_records, columns)
    known_jobs = job_postings.select(F.col("shortcode").alias("_sc")).distinct()
    listed = candidate_listing.select(F.col("id").alias("_lid")).distinct()
    return (details
            .join(known_jobs, F.col("job.shortcode") == F.col("_sc"), "left_semi")
            .join(listed, F.col("id") == F.col("_lid"), "left_semi"))


def candidate_profile(candidate_records: DataFrame, job_postings: DataFrame,
                      candidate_listing: DataFrame, stage_activities: DataFrame,
                      resume_texts: DataFrame | None, cfg: FunnelConfig = FunnelConfig(),
                      columns=DETAIL_COLUMNS) -> DataFrame:
    """Profile over the given detail ``columns``; without ``resume_texts`` the
    résumé column is left out."""
    details = profiled_details(candidate_records, job_postings, candidate_listing, columns)
    jobs = jobs_current(job_postings).select(F.col("shortcode").alias("_jsc"),
                                             F.col("department").alias("_dept"))
    miles = milestones_by_candidate(stage_activities, cfg).withColumnRenamed("candidate_id", "_mid")
    flags = [name for name, _ in cfg.milestones]
    joined = details.join(miles, F.col("id") == F.col("_mid"), "left")
    extra = []
    if resume_texts is not None:
        resumes = resume_by_id(resume_texts).withColumnRenamed("id", "_rid")
        joined = (joined.join(jobs, F.col("job.shortcode") == F.col("_jsc"), "left")
                  .join(resumes, F.col("id") == F.col("_rid"), "left"))
        extra = [F.when(F.col("_dept") == F.lit(cfg.dept), F.col("resume")).alias("resume")]
    return joined.select(
        *columns,
        referral_flag("tags", cfg).alias("referral"),
        seniority_class("tags", cfg).alias("seniority"),
        candidate_status().alias("status"),
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
        *extra,
    )
