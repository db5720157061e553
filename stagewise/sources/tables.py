"""Access to the landed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.session import ensure_utc

# Columns each landed table must carry for the jobs here to run.
REQUIRED_COLUMNS = {
    "job_postings": ["shortcode", "title", "department", "state", "created_at", "snapshot_id"],
    "candidate_listing": ["id", "name", "job", "stage", "disqualified", "sourced", "domain",
                          "created_at", "updated_at", "hired_at", "snapshot_id"],
    "candidate_records": ["id", "fetched_at", "updated_at", "job", "stage", "tags"],
    "stage_activities": ["id", "action", "stage_name", "created_at", "candidate", "member",
                         "body", "job_shortcode", "snapshot_id"],
    "resume_texts": ["id", "resume"],
    "resume_files": ["id", "ext", "url", "content", "fetched_at"],
    "resume_downloads": ["id", "ext", "url", "content", "fetched_at"],
    "api_pages": ["request_path", "attempt", "fetched_at", "status_code", "body"],
    "sync_progress": ["id", "updated_at", "outcome", "processed_at", "batch_id"],
    "sync_cursor": ["name", "cursor", "saved_at"],
    "stage_aliases": ["alias", "stage"],
    "landed_lines": ["line_id", "collection", "line"],
}


class MissingColumnsError(ValueError):
    pass


class Tables:
    """Reads ``{base}/{name}.parquet`` tables, checking required columns."""

    def __init__(self, spark: SparkSession, base: str):
        ensure_utc(spark)
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        missing = [c for c in REQUIRED_COLUMNS.get(name, []) if c not in df.columns]
        if missing:
            raise MissingColumnsError(f"{name} lacks {missing}")
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in REQUIRED_COLUMNS:
            return self.read(name)
        raise AttributeError(name)
