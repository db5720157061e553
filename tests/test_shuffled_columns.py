"""Wide values go through a shuffle once, and digests are made after it."""

from stagewise.operators.latest import latest_by
from stagewise.operators.snapshots import activities_latest
from stagewise.plans.common import Funnel

ACTIVITY = "id string, snapshot_id long, created_at timestamp, action string, stage_name string, " \
           "candidate struct<id:string,name:string>, member struct<id:string,name:string>, body string, job_shortcode string"


def test_latest_row_packs_each_value_once(spark):
    # Made-up activities: one landed twice, one without its structs, one with structs that hold only nulls.
    rows = [("a", 1, None, "moved", None, ("c", "C"), None, "old", "J"), ("a", 2, None, "moved", None, ("c", None), ("m", "M"), "new", "J"),
            ("b", 1, None, None, None, None, None, None, None), ("b", 1, None, None, None, (None, None), None, None, None)]
    raw = spark.createDataFrame(rows, ACTIVITY)
    latest = activities_latest(raw)
    assert sorted(map(tuple, latest.collect()), key=lambda r: r[0]) == [rows[1], rows[3]]
    packing = [line for line in latest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert len(packing) == 1 and packing[0].count(", body#") == 1


def test_latest_row_with_order_columns_only(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("b", None)], "id string, n long")
    assert sorted(map(tuple, latest_by(rows, ["id"], ["n"]).collect())) == [("a", 3), ("b", None)]


def test_event_keys_are_made_after_the_joins(spark, sf001):
    plan = Funnel(spark, sf001).flow._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first_join = next(i for i, line in enumerate(plan) if "Join" in line)
    assert [i for i, line in enumerate(plan) if "sha2(" in line and i > first_join] == []
