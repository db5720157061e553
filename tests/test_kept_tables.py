"""Streams, logs and loads that keep tables between runs: any split, order or stop gives the same result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagewise.operators.temporal import with_state_at
from stagewise.plans.detail_log import DetailLog, detail_log_compaction, still_read
from stagewise.plans.growing import GrowingTables, growing_tables_load, type_changes
from stagewise.plans.progress import activity_known_state, candidate_history
from stagewise.streaming.periods import KeptPeriods, stage_periods_stream
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_dir

PERIODS = """
WITH current AS (
  SELECT * FROM stage_activities QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, created_at DESC NULLS LAST,
    action DESC NULLS LAST, stage_name DESC NULLS LAST, candidate.id DESC NULLS LAST, job_shortcode DESC NULLS LAST) = 1)
SELECT id, candidate.id AS candidate_id, job_shortcode, stage_name AS stage, created_at AS entered_at,
       lead(created_at) OVER (PARTITION BY candidate.id ORDER BY created_at, id) AS left_at
FROM current WHERE stage_name IS NOT NULL AND candidate.id IS NOT NULL AND created_at IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_of_a_stream_equal_sql(spark, scale):
    base = data_dir(scale)
    assert_same(stage_periods_stream(spark, base), duck(base), PERIODS)


def test_a_stopped_stream_goes_on_to_the_same_periods(spark, sf001, tmp_path):
    activities = spark.read.parquet(f"{sf001}/stage_activities.parquet")
    activities.repartition(4, F.xxhash64("id", "snapshot_id")).write.parquet(f"{tmp_path}/stage_activities.parquet")
    state = str(tmp_path / "state")
    stage_periods_stream(spark, str(tmp_path), state, max_files=1, stop_after_batches=2)
    periods = stage_periods_stream(spark, str(tmp_path), state, max_files=1)
    assert_same(periods, duck(sf001), PERIODS)
    kept = KeptPeriods(spark, f"{state}/table")
    for number in (1, 99):  # a batch that comes again, under its number or another one
        kept.take(activities.limit(500), number)
    assert spark_rows(kept.store.read("periods")) == spark_rows(periods)


def test_state_at_equals_a_plain_search(spark):
    at = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    events = [(i, k, None if i % 17 == 0 else at(i * 7 % 200 - 20)) for i in range(150) for k in ("a", "b", None)]
    states = [("a", at(h), f"s{h}") for h in (0, 1, 30, 31, 150)] + [("b", at(-15), None), ("b", at(48), "x"), (None, at(0), "n")]
    found = with_state_at(spark.createDataFrame(events, "i int, k string, t timestamp"),
                          spark.createDataFrame(states, "k string, s timestamp, v string"), "k", "t", "s", ["v"])
    value = lambda k, t: max(((s, v) for key, s, v in states if key == k and s <= t), key=lambda r: r[0], default=(0, None))[1]
    want = [(i, k, t, value(k, t) if k and t else None) for i, k, t in events]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_known_state_is_that_of_the_period(spark, scale):
    """Every activity once, with the period of the history that holds its time."""
    base = data_dir(scale)
    known, history = activity_known_state(spark, base).checkpoint(), candidate_history(spark, base).withColumnRenamed("id", "candidate_id")
    assert known.count() == known.select("id").distinct().count() == spark.read.parquet(f"{base}/stage_activities.parquet").select("id").distinct().count()
    holds = (F.col("valid_from") <= F.col("created_at")) & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to")))
    pairs = known.join(history.where("candidate_id IS NOT NULL"), "candidate_id").where(holds)
    right = F.struct("known_stage", "known_status", "known_job", "known_since").eqNullSafe(F.struct(
        F.col("stage").alias("known_stage"), F.col("status").alias("known_status"), history["job_shortcode"].alias("known_job"),
        F.col("valid_from").alias("known_since")))
    assert pairs.where(~right).isEmpty() and pairs.count() == known.where("known_since IS NOT NULL").count() > 0


LOG = """
WITH writes AS (SELECT id, fetched_at, max(updated_at) AS updated_at FROM candidate_records GROUP BY ALL),
kept AS (SELECT * FROM writes w WHERE fetched_at > TIMESTAMPTZ '2024-06-01 00:00:00+00' OR fetched_at = (
  SELECT max(fetched_at) FROM writes o WHERE o.id = w.id AND fetched_at <= TIMESTAMPTZ '2024-06-01 00:00:00+00'))
SELECT *, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS replaced_at FROM kept
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compacted_log_equals_sql(spark, scale):
    assert_same(detail_log_compaction(spark, data_dir(scale)), duck(data_dir(scale)), LOG)


def test_compaction_keeps_what_can_be_read(spark, sf001, tmp_path):
    """Readers see the same store before and after; a compaction without its commit changes nothing."""
    records, log = spark.read.parquet(f"{sf001}/candidate_records.parquet"), DetailLog(spark, str(tmp_path), parts=4)
    for i in range(3):
        log.append(records.where(F.pmod(F.xxhash64("id", "fetched_at"), F.lit(3)) == i))
    times, view = ["2024-05-01", "2024-06-10", None], lambda one, t: spark_rows(one.as_of(t).select("id", "fetched_at", "stage"))
    before = [view(log, t) for t in times]
    log.store.replace("records", still_read(log.records(), F.lit("2024-05-01").cast("timestamp")), F.lit(0))  # and stops here
    again = DetailLog(spark, str(tmp_path), parts=4)
    assert [view(again, t) for t in times] == before and len(again.store.folders("records")) == 12
    for keep_from in ("2024-04-01", "2024-05-01", "2024-05-01"):
        again.compact(keep_from)
        assert [view(DetailLog(spark, str(tmp_path), parts=4), t) for t in times] == before
    assert len(again.store.folders("records")) == 4 and again.records().columns == records.columns


LINES = [  # made up for the test; \t and a broken line included
    (1, "jobs", '{"a": 1, "b": {"x": 1}}'), (2, "jobs", '\t{"a": 2.50, "n": null}'), (3, "jobs", "{broken"), (4, "jobs", '{"a": "t", "b": {"y": "z"}}'),
    (5, "jobs", '{"a": 1, "b": {"x": 1}}'), (6, "candidates", '{"t": "2024-01-01T00:00:00Z", "l": [1]}'), (7, "candidates", '{"t": "2024-01-01T00:00:00+01:00", "l": [2]}'),
    (8, "activities", "[1]"), (9, "candidates", '{"t": true}')]


def test_any_loads_give_the_same_tables(spark, tmp_path):
    lines, results = spark.createDataFrame(LINES, "line_id bigint, collection string, line string"), []
    for i, loads in enumerate([[range(10)], [range(5, 10), range(5)], [[7, 9], [1], [2, 3, 4, 5], [1, 2, 6, 8, 3]]]):
        tables = GrowingTables(spark, str(tmp_path / str(i)), parts=2)
        for load in loads:
            tables.load(lines.where(F.col("line_id").isin(*load)))
        tables = GrowingTables(spark, str(tmp_path / str(i)), parts=2)
        results.append([spark_rows(type_changes(tables.shapes())), *[(tables.table(n).schema, spark_rows(tables.table(n))) for n in ("jobs", "candidates")],
                        spark_rows(tables.store.read("unreadable"))])
    assert results[0] == results[1] == results[2]
    assert ("jobs", "a", 2, "bigint", "double") in results[0][0] and len(results[0][1][1]) == 3 and len(results[0][3]) == 2
    assert sorted(r.a for r in tables.table("jobs").collect()) == ["1", "2.5", "t"]
