"""Ingest jobs over recorded API responses: collections read by following
next links, per-job activity fan-out, detail lookups and chain audits."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.config import DEFAULT_PAGE_LIMIT, FunnelConfig
from stagewise.functions.timefmt import parse_iso_text
from stagewise.operators.latest import latest_by
from stagewise.plans.common import Funnel
from stagewise.session import work_dir
from stagewise.sources.api_pages import (
    chain_records,
    detail_outcomes,
    is_detail_path,
    payload_key,
    triage,
    usable_pages,
    usable_responses,
    walk_chains,
)

JOB_ELEMENT = "struct<shortcode:string,title:string,department:string,state:string>"
CANDIDATE_ELEMENT = ("struct<id:string,name:string,stage:string,job:struct<shortcode:string>,"
                     "sourced:boolean,disqualified:boolean,created_at:string,updated_at:string,"
                     "hired_at:string>")
ACTIVITY_ELEMENT = ("struct<id:string,action:string,stage_name:string,created_at:string,"
                    "candidate:struct<id:string,name:string>>")
DETAIL_RECORD = ("struct<name:string,stage:string,job:struct<shortcode:string>,"
                 "updated_at:string,tags:array<string>,resume_url:string>")


def _responses(spark: SparkSession, base: str) -> DataFrame:
    work_dir(spark)
    return Funnel(spark, base).read("api_pages")


def _collection(pages: DataFrame, key: str, element: str) -> DataFrame:
    starts = pages.sparkSession.createDataFrame([(key, f"{key}?limit={DEFAULT_PAGE_LIMIT}")], "chain string, path string")
    return chain_records(starts, pages, key, element)


def _pages_of(spark: SparkSession, base: str, key: str) -> DataFrame:
    return usable_pages(_responses(spark, base).where(payload_key("request_path") == key))


def api_response_triage(spark: SparkSession, base: str) -> DataFrame:
    return triage(_responses(spark, base)).select("request_path", "attempt", "fetched_at", "kind",
                                                  "records", "next_path")


def jobs_from_pages(spark: SparkSession, base: str) -> DataFrame:
    r = _collection(_pages_of(spark, base, "jobs"), "jobs", JOB_ELEMENT)
    return r.select("page_no", "position", "e.shortcode", "e.title", "e.department", "e.state")


def candidates_from_pages(spark: SparkSession, base: str) -> DataFrame:
    r = _collection(_pages_of(spark, base, "candidates"), "candidates", CANDIDATE_ELEMENT)
    return r.select("page_no", "position", "e.id", "e.name", "e.stage",
                    F.col("e.job.shortcode").alias("job_shortcode"), "e.sourced", "e.disqualified",
                    parse_iso_text("e.created_at").alias("created_at"),
                    parse_iso_text("e.updated_at").alias("updated_at"),
                    parse_iso_text("e.hired_at").alias("hired_at"))


def _activity_records(requested: DataFrame, pages: DataFrame, jobs: DataFrame, element: str) -> DataFrame:
    """Records of each job's activity pages; a job whose first page is not among the ``requested`` paths has none."""
    starts = jobs.select(F.col("shortcode").alias("chain"), F.concat(
        F.lit("jobs/"), F.col("shortcode"), F.lit(f"/activities?limit={DEFAULT_PAGE_LIMIT}")).alias("path"))
    asked = requested.select(F.col("request_path").alias("path")).distinct()
    return chain_records(starts.join(asked, "path", "left_semi"), pages, "activities", element)


def activities_from_pages(spark: SparkSession, base: str, dept: str | None = None) -> DataFrame:
    """Activities of each target-department job, stamped with the job's code."""
    f = Funnel(spark, base, dept)
    r = _activity_records(_responses(spark, base).select("request_path"), _pages_of(spark, base, "activities"), f.jobs.where(F.col("department") == F.lit(f.cfg.dept)), ACTIVITY_ELEMENT)
    return r.select(F.col("chain").alias("job_shortcode"), "page_no", "position", "e.id",
                    "e.action", "e.stage_name", parse_iso_text("e.created_at").alias("created_at"),
                    F.col("e.candidate.id").alias("candidate_id"),
                    F.col("e.candidate.name").alias("candidate_name"))


RAW_JOB = "struct<shortcode:string,title:string,department:string,state:string,created_at:string>"
RAW_CANDIDATE = ("struct<id:string,name:string,job:struct<title:string,shortcode:string>,stage:string,disqualified:boolean,"
                 "sourced:boolean,domain:string,created_at:string,updated_at:string,hired_at:string>")
RAW_ACTIVITY = ("struct<id:string,action:string,stage_name:string,created_at:string,candidate:struct<id:string,name:string>,"
                "member:struct<id:string,name:string>,body:string>")


def collections_from_pages(pages: DataFrame, requested: DataFrame, dept: str | None = None) -> Iterator[tuple[str, DataFrame]]:
    """Jobs, candidates and activities as read from the pages, under the names of the landed tables they stand for.

    ``pages`` holds ``usable_pages``, ``requested`` the paths that were asked for.
    Of an element read several times its last place counts. Activities are those
    of the jobs of ``dept`` among the jobs read here.
    """
    def last(rows: DataFrame, key: str, *order: str) -> DataFrame:
        times = {c: parse_iso_text(f"e.{c}") for c in ("created_at", "updated_at") if c in rows.schema["e"].dataType.names}
        fields = [times.get(c, F.col(f"e.{c}")).alias(c) for c in rows.schema["e"].dataType.names]
        told = rows.where(F.col(f"e.{key}").isNotNull()).select(
            F.col("chain").alias("job_shortcode"), "page_no", "position", *fields, F.lit(None).cast("bigint").alias("snapshot_id"))
        return latest_by(told, [key], [*order, "page_no", "position"]).drop("page_no", "position")

    jobs = last(_collection(pages, "jobs", RAW_JOB), "shortcode").drop("job_shortcode").checkpoint()
    yield "job_postings", jobs
    yield "candidate_listing", last(_collection(pages, "candidates", RAW_CANDIDATE), "id").drop("job_shortcode")
    target = jobs.where(F.col("department") == FunnelConfig(**({"dept": dept} if dept else {})).dept)
    yield "stage_activities", last(_activity_records(requested, pages, target, RAW_ACTIVITY), "id", "job_shortcode")


def candidate_detail_lookup(spark: SparkSession, base: str) -> DataFrame:
    found = detail_outcomes(_responses(spark, base), DETAIL_RECORD)
    return found.select("id", "outcome", "record.name", "record.stage",
                        F.col("record.job.shortcode").alias("job_shortcode"),
                        parse_iso_text("record.updated_at").alias("updated_at"),
                        "record.tags", "record.resume_url")


def page_chain_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per paged chain: pages followed, records, retries, completeness, last path."""
    t = triage(_responses(spark, base).where(~is_detail_path("request_path"))).select(
        "request_path", "attempt", "fetched_at", "kind", "records", "next_path").checkpoint()
    usable = usable_responses(t).checkpoint()
    targets = t.where(F.col("next_path").isNotNull()).select(
        F.col("next_path").alias("path")).distinct()
    starts = (t.select(F.col("request_path").alias("path")).distinct()
              .join(targets, "path", "left_anti").withColumn("chain", F.col("path")))
    visited = walk_chains(starts, usable)
    u = usable.select(F.col("request_path").alias("path"), F.col("records").alias("_rec"),
                      F.col("next_path").alias("_next"), F.lit(True).alias("_ok"))
    retries = (t.where(F.col("kind") != "usable").groupBy(F.col("request_path").alias("path"))
               .agg(F.count(F.lit(1)).alias("_retries")))
    v = visited.join(u, "path", "left").join(retries, "path", "left")
    last = F.max_by(F.struct("path", "_ok", "_next"), "page_no")
    per = v.groupBy("chain").agg(
        F.count(F.col("_ok")).cast("int").alias("pages"),
        F.coalesce(F.sum("_rec"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("_retries"), F.lit(0)).cast("int").alias("retries"),
        last.alias("_last"))
    complete = F.coalesce(F.col("_last._ok"), F.lit(False)) & F.col("_last._next").isNull()
    return per.select(F.col("chain").alias("start_path"), "pages", "records", "retries",
                      complete.alias("complete"), F.col("_last.path").alias("last_path"))
