"""Jobs without a SQL statement, checked against plain-Python computations
over the same tables or against their stated error bounds."""

import json
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from stagewise.plans import details, ingest, model, reports
from stagewise.plans.common import Funnel


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _current_details(base):
    best = {}
    for r in _table(base, "candidate_records"):
        k = (r["fetched_at"], r["updated_at"] is not None, r["updated_at"])
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r)
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in _current_details(base):
        keys = []
        email = (r["email"] or "").strip().lower()
        if email:
            keys.append("e:" + email)
        digits = re.sub(r"[^0-9]", "", r["phone"] or "")
        if len(digits) >= 8:
            keys.append("p:" + digits)
        for k in keys:
            a, b = find(r["id"]), find(k)
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        if not node.startswith(("e:", "p:")):
            groups.setdefault(find(node), []).append(node)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in details.candidate_identity_clusters(spark, base).collect()}
    assert got == want


def test_page_chain_audit_matches_python_walk(spark, sf01):
    rows = _table(sf01, "api_pages")
    usable, retries, requested = {}, {}, set()
    for r in rows:
        p = r["request_path"]
        if re.match(r"^candidates/[^/?]+$", p):
            continue
        requested.add(p)
        key = p.split("?")[0].split("/")[-1]
        try:
            body = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            body = None
        if isinstance(body, dict) and isinstance(body.get(key), list):
            k = (r["attempt"], r["fetched_at"])
            if p not in usable or k > usable[p][0]:
                nxt = (body.get("paging") or {}).get("next")
                nxt = None if nxt is None else (nxt.split("/v3/", 1)[1] if "/v3/" in nxt else "")
                usable[p] = (k, len(body[key]), nxt)
        else:
            retries[p] = retries.get(p, 0) + 1
    targets = {u[2] for u in usable.values() if u[2] is not None}
    want = {}
    for start in requested - targets:
        path, seen, pages, recs, ret, complete = start, set(), 0, 0, 0, False
        while True:
            seen.add(path)
            ret += retries.get(path, 0)
            if path not in usable:
                break
            _, n, nxt = usable[path]
            pages, recs = pages + 1, recs + n
            if nxt is None:
                complete = True
                break
            if nxt in seen:
                break
            path = nxt
        want[start] = (pages, recs, ret, complete, path)
    got = {r["start_path"]: (r["pages"], r["records"], r["retries"], r["complete"], r["last_path"])
           for r in ingest.page_chain_audit(spark, sf01).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {}
    for r in _table(sf01, "stage_activities"):
        if r["job_shortcode"] is not None and r["candidate"] and r["candidate"]["id"]:
            exact.setdefault(r["job_shortcode"], set()).add(r["candidate"]["id"])
    got = {r["job_shortcode"]: r["candidates_estimate"]
           for r in reports.approx_candidates_by_job(spark, sf01).collect()}
    for job, ids in exact.items():
        assert abs(got[job] - len(ids)) <= 0.05 * len(ids), job


def test_approx_quantiles_within_rank_bound(spark, sf01):
    spans = reports._stage_days(Funnel(spark, sf01).intervals, None)
    days = {}
    for r in spans.select("stage_order", "days").collect():
        days.setdefault(r["stage_order"], []).append(r["days"])
    for r in reports.approx_stage_duration_quantiles(spark, sf01).collect():
        values = sorted(days[r["stage_order"]])
        n = len(values)
        assert r["events"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_hire_probabilities_solve_the_chain(spark, sf01):
    out = {r["stage_order"]: (r["moves_out"], r["p_hired"])
           for r in reports.stage_hire_probability(spark, sf01).collect()}
    moves = reports._transitions(Funnel(spark, sf01).intervals, "stage_order").collect()
    counts = {}
    for m in moves:
        counts[(m["_from"], m["_to"])] = counts.get((m["_from"], m["_to"]), 0) + 1
    p = {s: v[1] for s, v in out.items()}
    assert p.get(8, 1.0) == 1.0 and p.get(9, 0.0) == 0.0
    for s, (n_out, ps) in out.items():
        assert 0.0 <= ps <= 1.0
        if s in (8, 9) or n_out == 0:
            continue
        rhs = sum(n * p.get(t, 0.0) for (a, t), n in counts.items() if a == s) / n_out
        assert ps == pytest.approx(rhs, abs=1e-9)


def test_hire_model_holdout_auc(spark, sf01):
    auc = model.holdout_auc(Funnel(spark, sf01).profile, seed=11)
    assert auc >= 0.75
    scored = model.hire_outcome_model(spark, sf01).collect()
    assert scored and all(0.0 <= r["p_hire"] <= 1.0 for r in scored)
