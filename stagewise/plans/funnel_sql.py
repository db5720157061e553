"""Reference SQL (DuckDB dialect) for the funnel jobs, over the landed tables
registered as views under their own names.

Written in the direct form (calendar join, self-join for the latest activity,
one scan per milestone) so that it checks the rewritten Spark plans
independently. Department 'ORBITA'.
"""

from stagewise.config import MILESTONE_PREFIXES, SENIORITY_TAGS

_JOBS = """
jobs AS (
  SELECT shortcode, title, department, state, created_at, snapshot_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY shortcode
      ORDER BY snapshot_id DESC, created_at DESC NULLS LAST, state DESC NULLS LAST,
               title DESC NULLS LAST, department DESC NULLS LAST) AS rn
    FROM job_postings) WHERE rn = 1
)"""

_LISTING = """
listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY snapshot_id DESC, updated_at DESC NULLS LAST, name DESC NULLS LAST,
               job IS NOT NULL DESC, job.title DESC NULLS LAST, job.shortcode DESC NULLS LAST,
               stage DESC NULLS LAST, disqualified DESC NULLS LAST, sourced DESC NULLS LAST,
               domain DESC NULLS LAST, created_at DESC NULLS LAST, hired_at DESC NULLS LAST) AS rn
    FROM candidate_listing) WHERE rn = 1
),
listing_cur AS (
  SELECT id, name, job.title AS job_title, job.shortcode AS job_shortcode, stage, disqualified,
         sourced, domain, created_at, updated_at, hired_at,
         CASE
           WHEN regexp_matches(hired_at, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|\\+00:00)?$')
             THEN try_strptime(regexp_replace(regexp_replace(hired_at, '(Z|\\+00:00)$', ''), 'T', ' '),
                               ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])::TIMESTAMP AT TIME ZONE 'UTC'
           WHEN regexp_matches(hired_at, '^\\d{4}-\\d{2}-\\d{2}$')
             THEN try_strptime(hired_at, '%Y-%m-%d')::TIMESTAMP AT TIME ZONE 'UTC'
         END AS hired_at_ts,
         snapshot_id
  FROM listing
)"""

_ACTS = """
acts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY snapshot_id DESC, created_at DESC NULLS LAST, action DESC NULLS LAST,
               stage_name DESC NULLS LAST, candidate.id DESC NULLS LAST, job_shortcode DESC NULLS LAST,
               member.id DESC NULLS LAST, candidate.name DESC NULLS LAST,
               member.name DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM stage_activities) WHERE rn = 1
)"""

_DETAILS = """
details AS (
  SELECT * EXCLUDE (rn, fetched_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY fetched_at DESC, updated_at DESC NULLS LAST) AS rn
    FROM candidate_records) WHERE rn = 1
)"""

_PROFILE = """
prof AS (
  SELECT d.*,
    coalesce(list_contains(d.tags, 'referrals'), false) AS referral,
    CASE {seniority}
    END AS seniority,
    CASE WHEN d.disqualified = true THEN 'disqualified'
         WHEN d.hired_at IS NOT NULL THEN 'hired' ELSE 'open' END AS status,
    {milestones},
    CASE WHEN j.department = 'ORBITA' THEN (SELECT max(resume) FROM resume_texts r WHERE r.id = d.id) END AS resume
  FROM details d
  LEFT JOIN jobs j ON j.shortcode = d.job.shortcode
  WHERE d.job.shortcode IN (SELECT shortcode FROM job_postings)
    AND d.id IN (SELECT id FROM candidate_listing)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


_SENIORITY = " ".join(f"WHEN list_has_any(d.tags, {list(tags)}) THEN '{label}'" for label, tags in SENIORITY_TAGS)
_MILESTONES = ", ".join(f"""EXISTS (SELECT 1 FROM stage_activities a WHERE a.candidate.id = d.id
      AND starts_with(upper(a.stage_name), '{prefix}')) AS {name}""" for name, prefix in MILESTONE_PREFIXES)
_ALL = _with(_JOBS, _LISTING, _ACTS, _DETAILS, _PROFILE).replace(
    "{seniority}", _SENIORITY).replace("{milestones}", _MILESTONES)

JOBS_CURRENT = _with(_JOBS) + "SELECT * FROM jobs"
LISTING_CURRENT = _with(_LISTING) + "SELECT * FROM listing_cur"
ACTIVITIES_CURRENT = _with(_ACTS) + """SELECT id, action, stage_name, created_at,
  candidate.id AS candidate_id, candidate.name AS candidate_name,
  member.id AS member_id, member.name AS member_name, body, job_shortcode, snapshot_id FROM acts"""
CANDIDATE_PROFILE = _ALL + "SELECT * FROM prof"
