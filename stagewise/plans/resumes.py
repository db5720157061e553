"""Résumé jobs: text extraction and the stored-text refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators.extract import assemble_text, extract_pages
from stagewise.operators.latest import latest_by
from stagewise.operators.parts import PartedTables, part_of
from stagewise.operators.profile import resume_by_id
from stagewise.plans.common import Funnel
from stagewise.session import run_dir


def latest_files(files: DataFrame) -> DataFrame:
    """Newest download per candidate and type."""
    return latest_by(files.select("id", "ext", "content", "fetched_at"), ["id", "ext"],
                     ["fetched_at"])


def resume_text_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Page texts of the newest download per candidate and type; unreadable files
    give one row with an error and no text."""
    return extract_pages(latest_files(Funnel(spark, base).read("resume_files")))


def refreshed_texts(files: DataFrame, texts: DataFrame) -> DataFrame:
    """Per candidate: the newly extracted text where extraction worked, else the
    earlier stored text (the greatest if several)."""
    newest = latest_by(files.select("id", "ext", "content", "fetched_at"), ["id"], ["fetched_at"])
    fresh = assemble_text(extract_pages(newest)).select(
        F.col("id").alias("_fid"), F.col("text").alias("_new"), "error")
    old = texts.groupBy("id").agg(F.max("resume").alias("_old"))
    j = old.join(fresh, old["id"] == fresh["_fid"], "full_outer")
    cid = F.coalesce(F.col("id"), F.col("_fid"))
    use_new = F.col("_new").isNotNull() & (F.length("_new") > 0)
    return j.select(cid.alias("id"),
                    F.when(use_new, F.col("_new")).otherwise(F.col("_old")).alias("resume"),
                    F.when(use_new, "extracted").when(F.col("_old").isNotNull(), "kept")
                    .otherwise("missing").alias("source"),
                    F.col("error")).where(F.col("resume").isNotNull() | F.col("error").isNotNull())


def resume_store_refresh(spark: SparkSession, base: str, store: str | None = None, parts: int = 64) -> DataFrame:
    """Brings the stored texts in ``store`` up to date with the downloaded files and tells what became of each candidate.

    A new store (the default is a new folder) starts from ``resume_texts``. Only
    parts with newly extracted texts are rewritten.
    """
    f, tables = Funnel(spark, base), PartedTables(spark, store or run_dir(spark, "resume_store"))
    if "resumes" not in tables.schemas:
        tables.replace("resumes", resume_by_id(f.read("resume_texts")), part_of("id", parts))
    refreshed = refreshed_texts(f.read("resume_files"), tables.read("resumes")).checkpoint()
    fresh = refreshed.where("source = 'extracted'").select("id", "resume")
    tables.merge("resumes", fresh, fresh.select("id"), "id", parts)
    tables.commit()
    return refreshed
