"""Candidate history, waits, conversion, expected hires and label mapping."""

import datetime as dt
from collections import defaultdict
from statistics import median

from stagewise.plans import funnel, progress


def test_history_joins_like_neighbours_and_keeps_returns(spark, tmp_path):
    def day(n):
        return dt.datetime(2024, 1, n)

    rows = [("a", 1, 1, "Applied"), ("a", 2, 2, "Applied"), ("a", 3, 3, "Mapea"), ("a", 3, 4, "Proposta"), ("a", 3, 4, "Proposta"),
            ("a", 5, 5, "Applied"), ("b", 1, 1, None)]
    spark.createDataFrame([(i, day(u), day(f), s, None, None, None, []) for i, u, f, s in rows],
                          "id string, updated_at timestamp, fetched_at timestamp, stage string, disqualified boolean, "
                          "hired_at timestamp, job struct<shortcode:string>, tags array<string>").write.parquet(
        f"{tmp_path}/candidate_records.parquet")
    found = {(r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.stage)
             for r in progress.candidate_history(spark, str(tmp_path)).collect()}
    assert found == {("a", 1, 3, "Applied"), ("a", 3, 5, "Proposta"), ("a", 5, None, "Applied"), ("b", 1, None, None)}


def test_response_times_equal_a_plain_walk(spark, sf001):
    from stagewise.plans.reports import activities_current

    rows = [r for r in activities_current(spark, sf001).collect() if r.candidate_id and r.created_at]
    groups, waits = defaultdict(list), defaultdict(list)
    for r in rows:
        groups[r.candidate_id, r.job_shortcode].append(r)
    for group in groups.values():
        since = min((r.created_at for r in group if r.action == "applied"), default=None)
        acts = [(r.created_at, r.member_id) for r in group if r.action != "applied" and r.member_id and since and r.created_at >= since]
        if acts:
            at, member = min(acts)
            waits[member].append((at - since).total_seconds() / 3600)
    found = {r.member_id: r for r in progress.recruiter_response_time(spark, sf001).collect()}
    assert waits and found.keys() == waits.keys()
    for member, hours in waits.items():
        assert found[member].responses == len(hours) and abs(found[member].median_hours - median(hours)) < 1e-6


def test_conversion_equals_a_plain_walk(spark, sf001):
    events = defaultdict(list)
    for r in funnel.stage_flow(spark, sf001).where("created_at is not null and stage_order <= 8").collect():
        events[r.candidate_id, r.job_shortcode].append((r.stage_order, r.created_at))
    expected = defaultdict(lambda: [0, 0])
    for (_, job), group in events.items():
        for order in {o for o, _ in group if o < 8}:
            entry = min(at for o, at in group if o == order)
            week = entry.date() - dt.timedelta(days=entry.weekday())
            counts = expected[job, week, order]
            counts[0] += 1
            counts[1] += any(o > order and entry <= at <= entry + dt.timedelta(hours=720) for o, at in group)
    found = {(r.job_shortcode, r.week, r.stage_order): [r.entered, r.moved_on]
             for r in progress.funnel_conversion_by_job(spark, sf001).collect()}
    assert found and found == dict(expected)


def test_expected_hires_lie_between_none_and_all(spark, sf001):
    rows = progress.expected_hires_by_job(spark, sf001).collect()
    assert rows and all(0 <= r.expected_hires <= r.open_candidates for r in rows)


def test_labels_map_whatever_their_case_and_spaces(spark, sf001):
    rows = {r.stage_name: r for r in progress.stage_label_mapping(spark, sf001).collect()}
    assert rows["Applied"].stage_order == 2
    forms = defaultdict(set)
    for r in rows.values():
        forms[r.normalised].add((r.stage, r.stage_order))
    assert all(len(found) == 1 for found in forms.values())


def test_stage_stats_equal_a_plain_count(spark, sf001):
    """Days from each event to the candidate's next one, or to the given day if that is earlier."""
    from stagewise.plans.reports import time_in_stage_stats

    as_of, spans = dt.date(2024, 3, 1), defaultdict(list)
    for r in funnel.stage_intervals(spark, sf001).collect():
        if r.date and r.date <= as_of:
            spans[r.stage_order, r.stage].append((min(r.max_date or as_of, as_of) - r.date).days)
    found = {(r.stage_order, r.stage): (r.events, round(r.mean_days, 9), r.max_days) for r in time_in_stage_stats(spark, sf001, as_of).collect()}
    assert spans and found == {k: (len(d), round(sum(d) / len(d), 9), max(d)) for k, d in spans.items()}


def test_moves_back_equal_a_plain_walk(spark, sf001):
    walks, pairs = defaultdict(list), defaultdict(list)
    for r in funnel.stage_flow(spark, sf001).collect():
        if r.created_at and r.stage_order <= 8:
            walks[r.candidate_id, r.job_shortcode].append(((r.created_at, r.branch, r.activity_id is not None, r.activity_id or ""), r))
    for (candidate, job), walk in walks.items():
        steps = [r for _, r in sorted(walk, key=lambda s: s[0])]
        for a, b in zip(steps, steps[1:], strict=False):
            if b.stage_order < a.stage_order:
                pairs[job, a.stage, b.stage].append(candidate)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in progress.stage_regressions(spark, sf001).collect()}
    assert pairs and found == {k: (len(c), len(set(c))) for k, c in pairs.items()}
