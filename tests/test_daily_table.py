"""Tasks share the writing of the daily stage table, and its days go nowhere but into the table."""

import os

import pyarrow.parquet as pq

from stagewise.operators import temporal
from stagewise.plans import funnel


def size(folder):
    return sum(os.path.getsize(os.path.join(d, name)) for d, _, names in os.walk(folder) for name in names)


def test_tasks_share_the_days_to_write(spark, sf001, tmp_path):
    """Few intervals fit one task; their many days don't have to."""
    funnel.cumulative_flow(spark, sf001, "2027-01-01", out=str(tmp_path))
    rows = [pq.read_metadata(file).num_rows for file in (tmp_path / "daily_stage").glob("*.parquet")]
    assert max(rows) < 0.5 * sum(rows)


def test_files_fall_evenly_to_the_tasks_of_a_reader(spark, tmp_path, monkeypatch):
    """Files for one and a quarter tasks each would leave some tasks waiting for the others."""
    monkeypatch.setattr(temporal, "ROWS_PER_TASK", 80_000)
    tasks = spark.sparkContext.defaultParallelism
    spark.range(4000).selectExpr(
        "cast(id AS string) AS uuid", "cast(id AS string) AS candidate_id", "'J' AS job_shortcode", "'Applied' AS stage", "1L AS stage_order",
        "date'2024-01-01' AS date", "date_add(date'2024-01-01', cast(50 + id % 101 AS int)) AS max_date").write.parquet(str(tmp_path / "intervals"))
    days = funnel.written_days(spark.read.parquet(str(tmp_path / "intervals")), "2024-12-31", str(tmp_path))
    rows = [pq.read_metadata(file).num_rows for file in (tmp_path / "daily_stage").glob("*.parquet")]
    assert sum(rows) == sum(50 + i % 101 for i in range(4000)) == days.distinct().count()
    assert len(rows) == 2 * tasks and max(rows) < 1.2 * sum(rows) / len(rows)
    assert days.rdd.getNumPartitions() == tasks
