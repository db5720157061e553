"""Report jobs against reference SQL run by DuckDB on the same tables."""

import pytest

from stagewise.plans import details, reports, sync, text
from stagewise.plans import reports_sql as q
from tests.compare import assert_same, duck

CASES = [
    (reports.monthly_hires_by_job, q.MONTHLY_HIRES_BY_JOB),
    (reports.time_to_hire, q.TIME_TO_HIRE),
    (reports.seniority_mix_by_job, q.SENIORITY_MIX_BY_JOB),
    (reports.referral_outcomes, q.REFERRAL_OUTCOMES),
    (reports.source_outcomes, q.SOURCE_OUTCOMES),
    (reports.job_board_snapshot, q.JOB_BOARD_SNAPSHOT),
    (reports.department_job_load, q.DEPARTMENT_JOB_LOAD),
    (reports.funnel_cohorts, q.FUNNEL_COHORTS),
    (reports.recruiter_weekly_activity, q.RECRUITER_WEEKLY_ACTIVITY),
    (reports.top_jobs_by_activity, q.TOP_JOBS_BY_ACTIVITY),
    (reports.activity_heatmap, q.ACTIVITY_HEATMAP),
    (reports.milestones_reached, q.MILESTONES_REACHED),
    (reports.activity_quality_report, q.ACTIVITY_QUALITY_REPORT),
    (reports.orphan_activities, q.ORPHAN_ACTIVITIES),
    (reports.listing_details_drift, q.LISTING_DETAILS_DRIFT),
    (reports.stage_label_vocabulary, q.STAGE_LABEL_VOCABULARY),
    (reports.pseudonymised_activities, q.PSEUDONYMISED_ACTIVITIES),
    (reports.sync_latency_daily, q.SYNC_LATENCY_DAILY),
    (reports.published_jobs, q.PUBLISHED_JOBS),
    (details.disqualification_reasons, q.DISQUALIFICATION_REASONS),
    (details.disqualification_timing, q.DISQUALIFICATION_TIMING),
    (details.duplicate_candidates_by_email, q.DUPLICATE_CANDIDATES_BY_EMAIL),
    (details.tag_vocabulary, q.TAG_VOCABULARY),
    (details.experience_entries_flat, q.EXPERIENCE_ENTRIES_FLAT),
    (details.screening_answers_flat, q.SCREENING_ANSWERS_FLAT),
    (details.skills_frequency, q.SKILLS_FREQUENCY),
    (details.screening_answer_distribution, q.SCREENING_ANSWER_DISTRIBUTION),
    (details.resume_type_routing, q.RESUME_TYPE_ROUTING),
    (details.resume_backlog, q.RESUME_BACKLOG),
    (sync.changed_candidates, q.CHANGED_CANDIDATES),
    (text.resume_term_frequency, q.RESUME_TERM_FREQUENCY),
    (text.resume_keyword_search, q.RESUME_KEYWORD_SEARCH),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, duck(base)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data, fn, sql):
    base, con = data
    assert_same(fn(spark, base), con, sql)
