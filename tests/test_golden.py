"""A hand-worked funnel: seven candidates, eight activities, as_of 2024-01-10.

All names, ids and texts are made up for the test. The expected events,
interval ends and daily rows were worked out by hand from the funnel rules.
"""

import datetime as dt
import os
import tempfile

import pytest

from stagewise.operators.snapshots import DETAIL_DDL
from stagewise.plans import funnel

AS_OF = "2024-01-10"


def ts(day, hh, mm=0):
    return dt.datetime(2024, 1, day, hh, mm, tzinfo=dt.timezone.utc)


def _write(spark, folder, name, rows, ddl):
    fields = [f.name for f in spark.createDataFrame([], ddl).schema.fields]
    full = [tuple(r.get(f) for f in fields) for r in rows]
    spark.createDataFrame(full, ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))


CANDIDATES = [
    # id, job, stage, tags, disqualified, hired_at, created_at, updated_at
    ("c1", "J1", "Proposta", ["referrals", "sr"], False, None, ts(1, 9), ts(8, 10)),
    ("c2", "J1", "Sourced", ["senior", "jr"], None, None, ts(7, 12), ts(7, 12)),
    ("c3", "J1", "Applied", ["plano"], True, ts(5, 10), ts(4, 8), ts(5, 23, 30)),
    ("c4", "J1", "Mapea", ["Senior"], False, None, ts(2, 8), ts(6, 8)),
    ("c5", "J1", "Proposta", None, False, ts(9, 12), ts(8, 8), ts(9, 12)),
    ("c6", "J2", "Applied", [], False, None, ts(9, 8), ts(9, 8)),
    ("c7", "J1", "Applied", [], False, None, ts(1, 8), ts(1, 8)),
]
HIRE_TEXT = {"c3": "2024-01-05T10:00:00Z", "c5": "2024-01-09 12:00:00"}
ACTIVITIES = [
    ("a1", "c1", "applied", "Applied", ts(1, 9)),
    ("a2", "c1", "moved", "Fazer Contato", ts(3, 10)),
    ("a3", "c1", "moved", "Entrevista RH", ts(3, 15)),
    ("a4", "c1", "moved", "Proposta", ts(8, 10)),
    ("a5", "c3", "applied", "Applied", ts(4, 8)),
    ("a6", "c4", "applied", "Applied", ts(2, 8)),
    ("a7", "c5", "moved", "Mapea", ts(9, 11)),
    ("a8", "c2", "comment", None, ts(8, 9)),
]


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="golden-")
    jobs = {"J1": ("Dev", "ORBITA"), "J2": ("Ops", "OTHER")}
    _write(spark, out, "job_postings",
           [{"shortcode": k, "title": t, "department": d, "state": "published",
             "created_at": ts(1, 0), "snapshot_id": 2024011000} for k, (t, d) in jobs.items()],
           "shortcode string, title string, department string, state string, "
           "created_at timestamp, snapshot_id bigint")
    job = {k: {"title": t, "shortcode": k} for k, (t, _) in jobs.items()}
    listing, records = [], []
    for cid, j, stage, tags, disq, hired, created, updated in CANDIDATES:
        base = {"id": cid, "name": cid.upper(), "job": job[j], "stage": stage,
                "disqualified": disq, "sourced": False, "created_at": created,
                "updated_at": updated}
        if cid != "c7":
            listing.append({**base, "hired_at": HIRE_TEXT.get(cid), "snapshot_id": 2024011000})
        records.append({**base, "tags": tags, "hired_at": hired, "fetched_at": ts(10, 0)})
    _write(spark, out, "candidate_listing", listing,
           "id string, name string, job struct<title:string,shortcode:string>, stage string, "
           "disqualified boolean, sourced boolean, domain string, created_at timestamp, "
           "updated_at timestamp, hired_at string, snapshot_id bigint")
    _write(spark, out, "candidate_records", records, DETAIL_DDL + ", fetched_at timestamp")
    _write(spark, out, "stage_activities",
           [{"id": a, "candidate": {"id": c, "name": c.upper()}, "action": act,
             "stage_name": st, "created_at": t, "job_shortcode": "J1",
             "snapshot_id": 2024011000} for a, c, act, st, t in ACTIVITIES],
           "id string, action string, stage_name string, created_at timestamp, "
           "candidate struct<id:string,name:string>, member struct<id:string,name:string>, "
           "body string, job_shortcode string, snapshot_id bigint")
    _write(spark, out, "resume_texts", [{"id": "c1", "resume": "cv one"},
                                        {"id": "c6", "resume": "cv six"}],
           "id string, resume string")
    return out


def test_profile(spark, folder):
    rows = {r["id"]: r for r in funnel.candidate_profile(spark, folder).collect()}
    assert sorted(rows) == ["c1", "c2", "c3", "c4", "c5", "c6"]
    want = {
        "c1": (True, "SR", "open", (False, True, True, True), "cv one"),
        "c2": (False, "JR", "open", (False, False, False, False), None),
        "c3": (False, "PL", "disqualified", (False, False, False, False), None),
        "c4": (False, None, "open", (False, False, False, False), None),
        "c5": (False, None, "hired", (True, False, False, False), None),
        "c6": (False, None, "open", (False, False, False, False), None),
    }
    for cid, (ref, sen, status, miles, resume) in want.items():
        r = rows[cid]
        assert (r["referral"], r["seniority"], r["status"]) == (ref, sen, status), cid
        assert (r["mapea"], r["make_contact"], r["interview"], r["proposal"]) == miles, cid
        assert r["resume"] == resume, cid


def test_intervals_and_daily_rows(spark, folder):
    iv = funnel.stage_intervals(spark, folder).collect()
    got = sorted((r["candidate_id"], r["stage"], r["branch"], r["created_at"], r["max_date"])
                 for r in iv)
    d = dt.date
    want = sorted([
        ("c1", "Applied", 0, ts(1, 9), d(2024, 1, 3)),
        ("c1", "Fazer Contato", 0, ts(3, 10), d(2024, 1, 3)),
        ("c1", "Entrevista RH", 0, ts(3, 15), d(2024, 1, 8)),
        ("c1", "Proposta", 0, ts(8, 10), None),
        ("c2", "Sourced", 1, ts(7, 12), None),
        ("c3", "Applied", 0, ts(4, 8), d(2024, 1, 6)),
        ("c3", "Disqualified", 2, ts(6, 0, 30), None),
        ("c4", "Mapea", 1, None, d(2024, 1, 2)),
        ("c4", "Applied", 0, ts(2, 8), None),
        ("c5", "Mapea", 0, ts(9, 11), d(2024, 1, 9)),
        ("c5", "Proposta", 1, ts(9, 11), None),
        ("c6", "Applied", 1, ts(9, 8), None),
    ], key=lambda r: (r[0], r[1], r[2], str(r[3]), str(r[4])))
    got = sorted(((c, s, b, t.astimezone(dt.timezone.utc) if t else None, m)
                  for c, s, b, t, m in got), key=lambda r: (r[0], r[1], r[2], str(r[3]), str(r[4])))
    assert got == want
    stage_orders = {r["stage"]: r["stage_order"] for r in iv}
    assert stage_orders["Entrevista RH"] == 10 and stage_orders["Proposta"] == 7
    c2 = [r for r in iv if r["candidate_id"] == "c2"][0]
    assert str(c2["week"]) == "2024-01-01" and str(c2["month"]) == "2024-01-01"

    daily = funnel.cumulative_flow(spark, folder, as_of=AS_OF).collect()
    assert len(daily) == 34
    per = {}
    for r in daily:
        per[(r["candidate_id"], r["stage"])] = per.get((r["candidate_id"], r["stage"]), 0) + 1
    assert per == {("c1", "Applied"): 2, ("c1", "Entrevista RH"): 5, ("c1", "Proposta"): 3,
                   ("c2", "Sourced"): 4, ("c3", "Applied"): 2, ("c3", "Disqualified"): 5,
                   ("c4", "Applied"): 9, ("c5", "Proposta"): 2, ("c6", "Applied"): 2}
    days = {(r["candidate_id"], r["day"]) for r in daily}
    assert len(days) == 34  # at most one row per candidate per day
    counts = {(r["day"], r["stage"]): r["candidates"]
              for r in funnel.daily_stage_counts(spark, folder, as_of=AS_OF).collect()}
    assert sum(counts.values()) == 34
    assert counts[(d(2024, 1, 10), "Proposta")] == 2
