"""Recorded API pages read as a stream, each parsed once and kept until its collection is read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators.latest import latest_by
from stagewise.operators.parts import PartedTables
from stagewise.session import work_dir
from stagewise.sources.api_pages import is_detail_path, usable_pages
from stagewise.streaming.stores import read_stream, run_stream


class KeptPages:
    """The usable response of every collection page so far, and the paths that were requested.

    A micro-batch of responses changes only the parts of its paths. Pages and
    batch number are committed together, so reading goes on after the last
    finished batch and a repeated one changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, parts: int = 64):
        work_dir(spark)
        self.spark, self.folder, self.count = spark, folder, parts
        self.store = PartedTables(spark, os.path.join(folder, "table"))

    def take(self, batch: DataFrame, number: int) -> None:
        if number <= int(self.store.notes.get("batch", -1)):
            return
        fresh = usable_pages(batch)
        paths = batch.where(~is_detail_path("request_path")).select("request_path").distinct().checkpoint()
        if "pages" in self.store.schemas:
            fresh = latest_by(fresh.unionByName(self.store.read("pages").join(paths, "request_path", "left_semi")),
                              ["request_path"], ["attempt", "fetched_at"]).checkpoint()
        self.store.merge("pages", fresh, paths, "request_path", self.count)
        self.store.merge("requested", paths, paths, "request_path", self.count)
        self.store.notes["batch"] = str(number)
        self.store.commit()

    def read(self, path: str, max_files: int | None = None, stop_after_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Takes the responses recorded under ``path`` since the last call; returns all usable pages and requested paths."""
        run_stream(read_stream(self.spark, path, max_files), self.folder, self.take, stop_after_batches)
        return self.store.read("pages"), self.store.read("requested")
