"""Reduce landed snapshots to their current rows.

Each landing run appends a full snapshot, and runs can replay. These operators
pick, per business key, the row of the latest landing, so that replays and
copies never multiply rows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.timefmt import parse_utc_text
from stagewise.operators.latest import latest_by

# The declared nested detail schema, in declared order (fetched_at excluded).
DETAIL_COLUMNS = (
    "id", "tags", "resume_url", "experience_entries", "summary", "cover_letter", "domain",
    "skills", "education_entries", "uploader_id", "email", "social_profiles", "answers",
    "phone", "profile_url", "image_url", "account", "address", "hired_at", "disqualified",
    "stage", "sourced", "disqualification_reason", "job", "created_at", "name", "updated_at",
    "outbound_mailbox", "headline", "disqualified_at", "lastname", "firstname",
)
# Declared types of the detail record, as the detail schema states them.
DETAIL_DDL = (
    "id STRING, tags ARRAY<STRING>, resume_url STRING, "
    "experience_entries ARRAY<STRUCT<current: BOOLEAN, industry: STRING, company: STRING, "
    "id: STRING, end_date: DATE, summary: STRING, start_date: DATE, title: STRING>>, "
    "summary STRING, cover_letter STRING, domain STRING, skills ARRAY<STRUCT<name: STRING>>, "
    "education_entries ARRAY<STRUCT<field_of_study: STRING, start_date: DATE, school: STRING, "
    "degree: STRING, end_date: DATE, id: STRING>>, uploader_id STRING, email STRING, "
    "social_profiles ARRAY<STRUCT<url: STRING, username: STRING, name: STRING, type: STRING>>, "
    "answers ARRAY<STRUCT<answer: STRUCT<body: STRING, checked: BOOLEAN, "
    "choices: ARRAY<STRUCT<body: STRING>>>, question: STRUCT<body: STRING>>>, phone STRING, "
    "profile_url STRING, image_url STRING, account STRUCT<name: STRING, subdomain: STRING>, "
    "address STRING, hired_at TIMESTAMP, disqualified BOOLEAN, stage STRING, sourced BOOLEAN, "
    "disqualification_reason STRING, job STRUCT<title: STRING, shortcode: STRING>, "
    "created_at TIMESTAMP, name STRING, updated_at TIMESTAMP, outbound_mailbox STRING, "
    "headline STRING, disqualified_at TIMESTAMP, lastname STRING, firstname STRING"
)
DETAIL_ARRAYS = ("tags", "experience_entries", "skills", "education_entries",
                 "social_profiles", "answers")


JOB_COLUMNS = ("shortcode", "title", "department", "state", "created_at", "snapshot_id")


# Rows tied at the greatest snapshot can differ; the greatest values in this order win.
JOB_ORDER = ("snapshot_id", "created_at", "state", "title", "department")
ACTIVITY_ORDER = ("snapshot_id", "created_at", "action", "stage_name", "candidate.id", "job_shortcode",
                  "member.id", "candidate.name", "member.name", "body")


def jobs_current(job_postings: DataFrame) -> DataFrame:
    """One row per shortcode, from its greatest snapshot_id."""
    cols = list(JOB_COLUMNS)
    out = latest_by(job_postings.select(*cols), ["shortcode"], JOB_ORDER)
    return out.select(*cols)


def listing_latest(candidate_listing: DataFrame) -> DataFrame:
    """One list row per id: greatest snapshot_id, then greatest updated_at."""
    return latest_by(candidate_listing, ["id"], ["snapshot_id", "updated_at"])


def listing_current(candidate_listing: DataFrame) -> DataFrame:
    """Current candidate list with the job flattened and hire text parsed."""
    return flatten_listing(listing_latest(candidate_listing))


def flatten_listing(cur: DataFrame) -> DataFrame:
    """List rows (one per id) with the job flattened and hire text parsed."""
    return cur.select(
        "id", "name",
        F.col("job.title").alias("job_title"), F.col("job.shortcode").alias("job_shortcode"),
        "stage", "disqualified", "sourced", "domain", "created_at", "updated_at", "hired_at",
        parse_utc_text("hired_at").alias("hired_at_ts"), "snapshot_id",
    )


def activities_latest(stage_activities: DataFrame, columns=None) -> DataFrame:
    """One activity per id, from its greatest snapshot_id (nested structs kept)."""
    order = [c for c in ACTIVITY_ORDER if c.split(".")[0] in stage_activities.columns]
    return latest_by(stage_activities, ["id"], order, columns=columns)


def activities_current(stage_activities: DataFrame) -> DataFrame:
    cur = activities_latest(stage_activities)
    return cur.select(
        "id", "action", "stage_name", "created_at",
        F.col("candidate.id").alias("candidate_id"), F.col("candidate.name").alias("candidate_name"),
        F.col("member.id").alias("member_id"), F.col("member.name").alias("member_name"),
        "body", "job_shortcode", "snapshot_id",
    )


def details_current(candidate_records: DataFrame, columns=DETAIL_COLUMNS) -> DataFrame:
    """Detail store: per id the record with greatest fetched_at, then updated_at."""
    cols = list(dict.fromkeys(["id", *columns, "fetched_at", "updated_at"]))
    out = latest_by(candidate_records.select(*cols), ["id"], ["fetched_at", "updated_at"])
    return out.select(*columns)


def normalise_arrays(details: DataFrame) -> DataFrame:
    """Missing (null) arrays become empty arrays of the declared element type."""
    out = details
    for name in DETAIL_ARRAYS:
        if name in details.columns:
            dtype = details.schema[name].dataType.simpleString()
            out = out.withColumn(name, F.coalesce(F.col(name), F.expr(f"CAST(array() AS {dtype})")))
    return out
