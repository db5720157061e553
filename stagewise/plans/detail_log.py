"""The log of candidate detail writes: appended to, compacted, and read as of any recent time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.timefmt import utc_date
from stagewise.operators.latest import latest_by
from stagewise.operators.parts import PartedTables, part_of
from stagewise.operators.temporal import with_next
from stagewise.plans.common import Funnel
from stagewise.session import run_dir, work_dir


def still_read(log: DataFrame, keep_from: Column) -> DataFrame:
    """Exactly the rows that the store holds as of ``keep_from`` or any later time, each once.

    Per id that is the last write up to then and every later one; of writes
    fetched at one time, the greatest updated_at. Rows that are out of reach are
    dropped by narrow columns, before whole records are shuffled.
    """
    early = F.when(F.col("fetched_at") <= keep_from, F.col("fetched_at"))
    last = log.groupBy("id").agg(F.max(early).alias("_last"))
    kept = log.join(last, "id").where((F.col("fetched_at") > keep_from) | (F.col("fetched_at") == F.col("_last")))
    return latest_by(kept.drop("_last"), ["id", "fetched_at"], ["updated_at"]).select(*log.columns)


class DetailLog:
    """A log in parts by candidate, each a list of written files.

    ``append`` adds files, so reading slows down with the number of appends;
    ``compact`` writes every part anew with one set of files and then commits.
    Readers keep the files that were current when they began, and a stop before
    the commit leaves the log as it was. The older files stay on disk.
    """

    def __init__(self, spark: SparkSession, folder: str, parts: int = 64):
        work_dir(spark)
        self.store, self.count = PartedTables(spark, folder), parts

    def append(self, records: DataFrame) -> None:
        self.store.add("records", records, part_of("id", self.count))
        self.store.commit()

    def compact(self, keep_from) -> None:
        """Drops what no reader as of ``keep_from`` or later sees."""
        kept = still_read(self.store.read("records"), F.lit(keep_from).cast("timestamp"))
        self.store.replace("records", kept, part_of("id", self.count))
        self.store.commit()

    def records(self) -> DataFrame:
        return self.store.read("records")

    def as_of(self, time=None) -> DataFrame:
        """The store at a time, by default now: one record per id."""
        rows = self.records()
        seen = rows if time is None else rows.where(F.col("fetched_at") <= F.lit(time).cast("timestamp"))
        return latest_by(seen, ["id"], ["fetched_at", "updated_at"])


def detail_log_compaction(spark: SparkSession, base: str, keep_from="2024-06-01 00:00:00", folder: str | None = None) -> DataFrame:
    """Appends the fetched records to the log in ``folder`` (a new one by default), compacts it and lists its writes."""
    log = DetailLog(spark, folder or run_dir(spark, "detail_log"))
    log.append(Funnel(spark, base).read("candidate_records"))
    log.compact(keep_from)
    writes = log.records().select("id", "fetched_at", "updated_at", utc_date("fetched_at").alias("date"))
    return with_next(writes, "id", ("fetched_at",), "date", ["fetched_at"]).select(
        "id", "fetched_at", "updated_at", F.col("next_fetched_at").alias("replaced_at"))
