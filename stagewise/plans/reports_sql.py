"""Reference SQL (DuckDB dialect) for the report, detail-store and
data-quality jobs, over the landed tables registered under their own names.

Parameters take their defaults: department 'ORBITA', min_days 14.
"""

from stagewise.config import FunnelConfig
from stagewise.plans.funnel_sql import _ALL, _DETAILS, _JOBS, _LISTING, _ACTS, _with

_ORDER = "CAST(CASE {c} " + " ".join(
    f"WHEN '{label}' THEN {order}" for label, order in FunnelConfig().stage_order_map()) + " ELSE 10 END AS BIGINT)"

_TRIM_LOWER = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


MONTHLY_HIRES_BY_JOB = _ALL + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', hired_at) AS DATE)) AS DATE) AS month,
       job.shortcode AS job_shortcode, count(*) AS hires
FROM prof WHERE status = 'hired' GROUP BY ALL"""

TIME_TO_HIRE = _ALL + """
SELECT job.shortcode AS job_shortcode, count(*) AS hires,
       avg((epoch_us(hired_at) - epoch_us(created_at)) / 86400e6) AS mean_days,
       min((epoch_us(hired_at) - epoch_us(created_at)) / 86400e6) AS min_days,
       max((epoch_us(hired_at) - epoch_us(created_at)) / 86400e6) AS max_days
FROM prof WHERE status = 'hired' AND created_at IS NOT NULL GROUP BY ALL"""

SENIORITY_MIX_BY_JOB = _ALL + """
SELECT job.shortcode AS job_shortcode, seniority, count(*) AS candidates,
       count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'hired') AS hired,
       count(*) FILTER (WHERE status = 'disqualified') AS disqualified
FROM prof GROUP BY ALL"""


REFERRAL_OUTCOMES = _ALL + """
SELECT referral, count(*) AS candidates,
       count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'hired') AS hired,
       count(*) FILTER (WHERE status = 'disqualified') AS disqualified,
       (count(*) FILTER (WHERE status = 'hired')) / count(*) AS hire_rate,
       avg(CASE WHEN interview THEN 1.0 ELSE 0.0 END) AS interview_rate
FROM prof GROUP BY referral"""

SOURCE_OUTCOMES = _ALL + """
SELECT sourced, domain, count(*) AS candidates,
       count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'hired') AS hired,
       count(*) FILTER (WHERE status = 'disqualified') AS disqualified,
       count(*) FILTER (WHERE proposal) AS reached_proposal
FROM prof GROUP BY ALL"""

JOB_BOARD_SNAPSHOT = _ALL + f"""
SELECT job.shortcode AS job_shortcode, stage, {_ORDER.format(c='stage')} AS stage_order,
       count(*) AS open_candidates
FROM prof WHERE status = 'open' GROUP BY ALL"""

DEPARTMENT_JOB_LOAD = _ALL + """
SELECT j.department, j.state, count(*) AS jobs,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS open_candidates
FROM jobs j
LEFT JOIN (SELECT job.shortcode AS sc, count(*) AS n FROM prof WHERE status = 'open' GROUP BY ALL) o
  ON o.sc = j.shortcode
GROUP BY ALL"""

FUNNEL_COHORTS = _ALL + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS cohort,
       count(*) AS candidates,
       avg(CASE WHEN make_contact THEN 1.0 ELSE 0.0 END) AS make_contact_share,
       avg(CASE WHEN interview THEN 1.0 ELSE 0.0 END) AS interview_share,
       avg(CASE WHEN proposal THEN 1.0 ELSE 0.0 END) AS proposal_share,
       avg(CASE WHEN status = 'hired' THEN 1.0 ELSE 0.0 END) AS hired_share
FROM prof WHERE created_at IS NOT NULL GROUP BY ALL"""

RECRUITER_WEEKLY_ACTIVITY = _with(_ACTS) + """
SELECT member.id AS member_id,
       CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week,
       count(*) AS activities, count(*) FILTER (WHERE action = 'moved') AS moves,
       count(*) FILTER (WHERE action = 'comment') AS comments,
       count(DISTINCT candidate.id) AS candidates
FROM acts WHERE member IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""

TOP_JOBS_BY_ACTIVITY = _with(_ACTS) + """
SELECT CAST(row_number() OVER (ORDER BY activities DESC, job_shortcode) AS INTEGER) AS rank, *
FROM (SELECT job_shortcode, count(*) AS activities, count(DISTINCT candidate.id) AS candidates
      FROM acts WHERE job_shortcode IS NOT NULL GROUP BY ALL)
ORDER BY activities DESC, job_shortcode LIMIT 20"""

ACTIVITY_HEATMAP = _with(_ACTS) + """
SELECT CAST(isodow(timezone('UTC', created_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour,
       count(*) AS activities, count(*) FILTER (WHERE action = 'moved') AS moves
FROM acts WHERE created_at IS NOT NULL GROUP BY ALL"""

MILESTONES_REACHED = """
SELECT candidate.id AS candidate_id,
       bool_or(coalesce(starts_with(upper(stage_name), 'MAPEA'), false)) AS mapea,
       bool_or(coalesce(starts_with(upper(stage_name), 'FAZER CONTATO'), false)) AS make_contact,
       bool_or(coalesce(starts_with(upper(stage_name), 'ENTREVISTA'), false)) AS interview,
       bool_or(coalesce(starts_with(upper(stage_name), 'PROPOSTA'), false)) AS proposal
FROM stage_activities WHERE candidate.id IS NOT NULL GROUP BY ALL"""

ACTIVITY_QUALITY_REPORT = """
WITH a AS (SELECT * FROM stage_activities),
ids AS (SELECT id FROM candidate_listing UNION SELECT id FROM candidate_records),
c AS (
  SELECT count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS repeated_rows,
         count(*) - count(DISTINCT id) AS repeated_ids,
         count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
         count(*) FILTER (WHERE created_at > strptime(CAST(snapshot_id AS VARCHAR), '%Y%m%d%H')::TIMESTAMP AT TIME ZONE 'UTC') AS future_created_at,
         count(*) FILTER (WHERE candidate IS NULL OR candidate.id IS NULL) AS null_candidate,
         count(*) FILTER (WHERE job_shortcode IS NULL OR job_shortcode NOT IN (SELECT shortcode FROM job_postings)) AS unknown_job,
         count(*) FILTER (WHERE candidate.id IS NOT NULL AND candidate.id NOT IN (SELECT id FROM ids)) AS unknown_candidate
  FROM a
)
SELECT 'rows' AS "check", rows AS count FROM c
UNION ALL SELECT 'repeated_rows', repeated_rows FROM c
UNION ALL SELECT 'repeated_ids', repeated_ids FROM c
UNION ALL SELECT 'null_created_at', null_created_at FROM c
UNION ALL SELECT 'future_created_at', future_created_at FROM c
UNION ALL SELECT 'null_candidate', null_candidate FROM c
UNION ALL SELECT 'unknown_job', unknown_job FROM c
UNION ALL SELECT 'unknown_candidate', unknown_candidate FROM c"""

ORPHAN_ACTIVITIES = _with(_ACTS) + """
SELECT * FROM (
  SELECT id,
         CASE WHEN candidate IS NULL OR candidate.id IS NULL THEN 'no_candidate'
              WHEN candidate.id NOT IN (SELECT id FROM candidate_listing UNION SELECT id FROM candidate_records) THEN 'unknown_candidate'
              WHEN job_shortcode IS NULL OR job_shortcode NOT IN (SELECT shortcode FROM job_postings) THEN 'unknown_job'
         END AS reason,
         candidate.id AS candidate_id, job_shortcode
  FROM acts) WHERE reason IS NOT NULL"""

LISTING_DETAILS_DRIFT = _with(_LISTING, _DETAILS) + """
SELECT id, fields, listing_newer FROM (
  SELECT d.id,
         list_filter([CASE WHEN l.stage IS DISTINCT FROM d.stage THEN 'stage' END,
                      CASE WHEN l.disqualified IS DISTINCT FROM d.disqualified THEN 'disqualified' END,
                      CASE WHEN (l.hired_at_ts IS NOT NULL) <> (d.hired_at IS NOT NULL) THEN 'hired' END,
                      CASE WHEN l.updated_at IS DISTINCT FROM d.updated_at THEN 'updated_at' END],
                     lambda x: x IS NOT NULL) AS fields,
         l.updated_at > d.updated_at AS listing_newer
  FROM details d JOIN listing_cur l ON l.id = d.id) WHERE len(fields) > 0"""

STAGE_LABEL_VOCABULARY = _with(_ACTS) + f"""
SELECT stage_name, count(*) AS activities, count(DISTINCT candidate.id) AS candidates,
       {_ORDER.format(c='stage_name')} AS stage_order,
       CASE WHEN starts_with(upper(stage_name), 'MAPEA') THEN 'mapea'
            WHEN starts_with(upper(stage_name), 'FAZER CONTATO') THEN 'make_contact'
            WHEN starts_with(upper(stage_name), 'ENTREVISTA') THEN 'interview'
            WHEN starts_with(upper(stage_name), 'PROPOSTA') THEN 'proposal' END AS milestone,
       lower(nfc_normalize(regexp_replace(stage_name, '^\\s+|\\s+$', '', 'g'))) AS normalised
FROM acts WHERE stage_name IS NOT NULL GROUP BY stage_name"""

DISQUALIFICATION_REASONS = _with(_DETAILS) + f"""
SELECT reason, count(*) AS candidates, count(*) / (SELECT count(*) FROM details WHERE disqualified) AS share
FROM (SELECT nullif({_TRIM_LOWER.format(c='disqualification_reason')}, '') AS reason
      FROM details WHERE disqualified) GROUP BY reason"""

DISQUALIFICATION_TIMING = _with(_DETAILS) + f"""
SELECT nullif({_TRIM_LOWER.format(c='disqualification_reason')}, '') AS reason, count(*) AS candidates,
       avg((epoch_us(disqualified_at) - epoch_us(created_at)) / 86400e6) AS mean_days,
       max((epoch_us(disqualified_at) - epoch_us(created_at)) / 86400e6) AS max_days
FROM details WHERE disqualified AND created_at IS NOT NULL AND disqualified_at IS NOT NULL
GROUP BY ALL"""

DUPLICATE_CANDIDATES_BY_EMAIL = _with(_DETAILS) + f"""
SELECT email_key, list_sort(list(DISTINCT id)) AS ids, CAST(count(DISTINCT id) AS INTEGER) AS candidates
FROM (SELECT id, {_TRIM_LOWER.format(c='email')} AS email_key FROM details)
WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(DISTINCT id) >= 2"""

TAG_VOCABULARY = _with(_DETAILS) + """
SELECT tag, count(DISTINCT id) AS candidates,
       CASE WHEN tag IN ('jr', 'junior', 'jr1', 'jr1_inicio', 'jr2', 'junior_2', 'junior1', 'junior2', 'junor') THEN 'JR'
            WHEN tag IN ('plano', 'pleno', 'pleno_1', 'pleno_2', 'pleno1', 'pleno2', 'pl', 'pl1', 'pl2', 'pl1_incio', 'pl2_inicio') THEN 'PL'
            WHEN tag IN ('senior', 'senior_1', 'senior_2', 'senior1', 'senior2', 'sr', 'sr1', 'sr1_inicio', 'sr1_ressalvas', 'sr2', 'sr3') THEN 'SR' END AS seniority,
       tag = 'referrals' AS referral
FROM (SELECT id, unnest(tags) AS tag FROM details) WHERE tag IS NOT NULL GROUP BY tag"""

EXPERIENCE_ENTRIES_FLAT = _with(_DETAILS) + """
SELECT id, CAST(pos - 1 AS INTEGER) AS position, e.company, e.title, e.industry, e.start_date,
       e.end_date, e.current
FROM (SELECT id, unnest(experience_entries) AS e, unnest(range(1, len(experience_entries) + 1)) AS pos
      FROM details WHERE len(experience_entries) > 0)"""

SCREENING_ANSWERS_FLAT = _with(_DETAILS) + """
SELECT id, CAST(pos - 1 AS INTEGER) AS position, a.question.body AS question,
       a.answer.body AS answer, a.answer.checked AS checked,
       coalesce(list_transform(a.answer.choices, lambda c: c.body), []) AS choices
FROM (SELECT id, unnest(answers) AS a, unnest(range(1, len(answers) + 1)) AS pos
      FROM details WHERE len(answers) > 0)"""

SKILLS_FREQUENCY = _with(_DETAILS) + f"""
SELECT skill, count(DISTINCT id) AS candidates
FROM (SELECT id, {_TRIM_LOWER.format(c='s.name')} AS skill
      FROM (SELECT id, unnest(skills) AS s FROM details))
WHERE skill IS NOT NULL AND skill <> '' GROUP BY skill"""

SCREENING_ANSWER_DISTRIBUTION = _with(_DETAILS) + """
SELECT question, answer, count(DISTINCT id) AS candidates FROM (
  SELECT id, a.question.body AS question, a.answer.body AS answer
  FROM (SELECT id, unnest(answers) AS a FROM details) WHERE a.answer.body IS NOT NULL
  UNION ALL
  SELECT id, question, c.body FROM (
    SELECT id, a.question.body AS question, unnest(a.answer.choices) AS c
    FROM (SELECT id, unnest(answers) AS a FROM details) WHERE a.answer.body IS NULL)
  WHERE c.body IS NOT NULL)
GROUP BY ALL"""

RESUME_TYPE_ROUTING = _with(_DETAILS) + """
SELECT * FROM (
  SELECT id, resume_url,
         CASE WHEN contains(resume_url, '.pdf') THEN 'pdf' WHEN contains(resume_url, '.docx') THEN 'docx'
              WHEN contains(resume_url, '.doc') THEN 'doc' END AS ext
  FROM details WHERE resume_url IS NOT NULL AND resume_url <> '') WHERE ext IS NOT NULL"""

RESUME_BACKLOG = _with(_DETAILS) + """
SELECT id, ext, resume_url, updated_at FROM (
  SELECT id, resume_url, updated_at,
         CASE WHEN contains(resume_url, '.pdf') THEN 'pdf' WHEN contains(resume_url, '.docx') THEN 'docx'
              WHEN contains(resume_url, '.doc') THEN 'doc' END AS ext
  FROM details WHERE resume_url IS NOT NULL AND resume_url <> '')
WHERE ext IS NOT NULL
  AND id NOT IN (SELECT id FROM resume_texts WHERE length(resume) > 0)
  AND id NOT IN (SELECT id FROM resume_files)"""

PSEUDONYMISED_ACTIVITIES = """
SELECT id, action, stage_name, created_at, candidate.id AS candidate_id, sha1(candidate.name) AS candidate_name,
       member.id AS member_id, sha1(member.name) AS member_name, '' AS body, job_shortcode, snapshot_id
FROM stage_activities"""

SYNC_LATENCY_DAILY = """
SELECT CAST(timezone('UTC', processed_at) AS DATE) AS day, outcome, count(*) AS versions,
       avg((epoch_us(processed_at) - epoch_us(updated_at)) / 3600e6) AS mean_lag_hours,
       max((epoch_us(processed_at) - epoch_us(updated_at)) / 3600e6) AS max_lag_hours
FROM sync_progress GROUP BY ALL"""

PUBLISHED_JOBS = _with(_JOBS) + """
SELECT shortcode, title, department, state, created_at FROM jobs WHERE state = 'published'"""

CHANGED_CANDIDATES = """
WITH cur AS (
  SELECT coalesce(max(cursor), '2020-01-01') AS c FROM sync_cursor WHERE name = 'candidates'
),
bound AS (
  SELECT coalesce(try_strptime(c, '%Y-%m-%d %H:%M:%S'), try_strptime(c, '%Y-%m-%d'))::TIMESTAMP AT TIME ZONE 'UTC' AS b FROM cur
),
versions AS (
  SELECT DISTINCT id, updated_at FROM candidate_listing
  WHERE job.shortcode IN (SELECT shortcode FROM job_postings WHERE department = 'ORBITA')
)
SELECT v.id, v.updated_at FROM versions v, bound
WHERE v.updated_at >= bound.b
  AND NOT EXISTS (SELECT 1 FROM sync_progress p WHERE p.id = v.id AND p.updated_at = v.updated_at)
ORDER BY v.updated_at, v.id LIMIT 6000"""

RESUME_TERM_FREQUENCY = """
WITH docs AS (SELECT id, max(resume) AS resume FROM resume_texts GROUP BY id HAVING length(max(resume)) > 0),
t AS (SELECT id, unnest(regexp_split_to_array(lower(resume), '[^\\pL\\pN]+')) AS term FROM docs)
SELECT term, count(DISTINCT id) AS documents, count(*) AS occurrences FROM t WHERE term <> '' GROUP BY term"""

RESUME_KEYWORD_SEARCH = """
WITH docs AS (SELECT id, max(resume) AS resume FROM resume_texts GROUP BY id HAVING length(max(resume)) > 0),
t AS (SELECT id, unnest(regexp_split_to_array(lower(resume), '[^\\pL\\pN]+')) AS term FROM docs)
SELECT id, count(*) AS hits FROM t WHERE term IN ('experiência', 'example')
GROUP BY id HAVING count(DISTINCT term) = 2"""


CANDIDATE_DETAILS_LOAD = _with(_DETAILS) + """
SELECT * REPLACE (coalesce(tags, []) AS tags, coalesce(experience_entries, []) AS experience_entries,
                  coalesce(skills, []) AS skills, coalesce(education_entries, []) AS education_entries,
                  coalesce(social_profiles, []) AS social_profiles, coalesce(answers, []) AS answers)
FROM details"""

RECRUITER_SESSIONS = _with(_ACTS) + """,
a AS (
  SELECT member.id AS member_id, created_at, candidate.id AS candidate_id, id,
         lag(created_at) OVER (PARTITION BY member.id ORDER BY created_at, id) AS prev
  FROM acts WHERE member.id IS NOT NULL AND created_at IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY member_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS sid
  FROM a
)
SELECT member_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS activities, count(DISTINCT candidate_id) AS candidates
FROM s GROUP BY member_id, sid"""

EXPERIENCE_COVERAGE = _with(_DETAILS) + """,
e AS (
  SELECT id, x.start_date AS s,
         CASE WHEN x.current = true OR x.end_date IS NULL THEN CAST(timezone('UTC', now()) AS DATE)
              ELSE x.end_date END AS t
  FROM (SELECT id, unnest(experience_entries) AS x FROM details)
  WHERE x.start_date IS NOT NULL
),
covering AS (SELECT * FROM e WHERE s <= t),
days AS (
  SELECT DISTINCT id, CAST(d AS DATE) AS day
  FROM covering, range(s::TIMESTAMP, t::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
)
SELECT c.id, CAST(d.n AS INTEGER) AS covered_days, CAST(c.k AS INTEGER) AS entries, c.first_day
FROM (SELECT id, count(*) AS k, min(s) AS first_day FROM covering GROUP BY id) c
JOIN (SELECT id, count(*) AS n FROM days GROUP BY id) d ON d.id = c.id"""

_TRIAGE = """
t AS (
  SELECT *,
         regexp_matches(request_path, '^candidates/[^/?]+$') AS detail,
         CASE WHEN regexp_matches(request_path, '^candidates/[^/?]+$') THEN 'candidate'
              ELSE string_split(string_split(request_path, '?')[1], '/')[-1] END AS key,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM api_pages
),
k AS (
  SELECT *,
         CASE WHEN detail AND json_extract_string(obj, '$.error') = 'Not found' THEN 'not_found'
              WHEN detail AND json_type(json_extract(obj, '$.' || key)) = 'OBJECT' THEN 'usable'
              WHEN NOT detail AND json_type(json_extract(obj, '$.' || key)) = 'ARRAY' THEN 'usable'
              ELSE 'retry' END AS kind
  FROM t
)"""

API_RESPONSE_TRIAGE = "WITH " + _TRIAGE.strip("\n") + """
SELECT request_path, attempt, fetched_at, kind,
       CAST(CASE WHEN kind = 'usable' AND detail THEN 1
                 WHEN kind = 'usable' THEN json_array_length(json_extract(obj, '$.' || key))
                 ELSE 0 END AS INTEGER) AS records,
       CASE WHEN kind = 'usable' AND NOT detail AND json_extract_string(obj, '$.paging.next') IS NOT NULL
            THEN coalesce(regexp_extract(json_extract_string(obj, '$.paging.next'), '^.*?/v3/(.*)$', 1), '')
       END AS next_path
FROM k"""

CANDIDATE_DETAIL_LOOKUP = "WITH " + _TRIAGE.strip("\n") + """,
d AS (SELECT *, regexp_extract(request_path, '^candidates/([^/?]+)$', 1) AS id FROM k WHERE detail),
best AS (
  SELECT id, json_extract(obj, '$.candidate') AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY attempt DESC, fetched_at DESC) AS rn
    FROM d WHERE kind = 'usable') WHERE rn = 1
),
o AS (
  SELECT id, CASE WHEN bool_or(kind = 'usable') THEN 'stored'
                  WHEN bool_or(kind = 'not_found' AND json_keys(obj) = ['error']) THEN 'not_found'
                  ELSE 'failed' END AS outcome
  FROM d GROUP BY id
)
SELECT o.id, o.outcome,
       json_extract_string(b.c, '$.name') AS name, json_extract_string(b.c, '$.stage') AS stage,
       json_extract_string(b.c, '$.job.shortcode') AS job_shortcode,
       try_cast(json_extract_string(b.c, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
       CAST(json_extract(b.c, '$.tags') AS VARCHAR[]) AS tags,
       json_extract_string(b.c, '$.resume_url') AS resume_url
FROM o LEFT JOIN best b ON b.id = o.id AND o.outcome = 'stored'"""

HIRED_AT_FORMATS = """
SELECT form, count(*) AS rows,
       count(*) FILTER (WHERE form NOT IN ('null', 'empty', 'other')
                          AND try_cast(hired_at AS TIMESTAMPTZ) IS NOT NULL) AS parsed
FROM (SELECT hired_at,
        CASE WHEN hired_at IS NULL THEN 'null'
             WHEN trim(hired_at) = '' THEN 'empty'
             WHEN regexp_matches(hired_at, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z$') THEN 'iso_z'
             WHEN regexp_matches(hired_at, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?[+-]\\d{2}:\\d{2}$') THEN 'iso_offset'
             WHEN regexp_matches(hired_at, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?$') THEN 'space'
             WHEN regexp_matches(hired_at, '^\\d{4}-\\d{2}-\\d{2}$') THEN 'date'
             ELSE 'other' END AS form
      FROM candidate_listing) GROUP BY form"""

ATTACHMENT_ARCHIVE = """
SELECT id, ext, content, CAST(octet_length(content) AS BIGINT) AS bytes,
       CASE WHEN content IS NOT NULL THEN sha256(content) END AS sha256, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id, ext
                                   ORDER BY fetched_at DESC, content DESC NULLS LAST, url DESC) AS rn
      FROM resume_files) WHERE rn = 1"""

CANDIDATE_STORE_UPSERT = """
WITH v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, updated_at, fetched_at FROM candidate_records) GROUP BY id),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, updated_at DESC NULLS LAST) AS rn
                 FROM candidate_records) WHERE rn = 1
)
SELECT c.id, c.updated_at, c.fetched_at, c.stage, c.disqualified, c.hired_at,
       c.job.shortcode AS job_shortcode, v.versions
FROM cur c JOIN v ON v.id = c.id"""

DETAIL_STORE_STREAM = CANDIDATE_STORE_UPSERT

LISTING_UPSERT_STREAM = _with(_LISTING) + """
SELECT id, name, job.shortcode AS job_shortcode, stage, disqualified, updated_at, snapshot_id
FROM listing"""

HOURLY_MOVES_STREAM = """
SELECT date_trunc('hour', timezone('UTC', created_at)) AT TIME ZONE 'UTC' AS window_start,
       job_shortcode, count(DISTINCT id) AS moves
FROM stage_activities WHERE action = 'moved' AND created_at IS NOT NULL GROUP BY ALL"""

_USABLE = "WITH RECURSIVE " + _TRIAGE.strip("\n") + """,
usable AS (
  SELECT request_path, obj, key FROM (
    SELECT *, row_number() OVER (PARTITION BY request_path ORDER BY attempt DESC, fetched_at DESC) AS rn
    FROM k WHERE kind = 'usable' AND NOT detail) WHERE rn = 1
),
links AS (
  SELECT request_path, obj, key,
         CASE WHEN json_extract_string(obj, '$.paging.next') IS NOT NULL
              THEN coalesce(regexp_extract(json_extract_string(obj, '$.paging.next'), '^.*?/v3/(.*)$', 1), '')
         END AS next_path
  FROM usable
)"""


def _walk(starts: str) -> str:
    return f""",
chain(chain, path, page_no, seen) AS (
  SELECT chain, path, 1, [path] FROM ({starts})
  UNION ALL
  SELECT c.chain, l.next_path, c.page_no + 1, list_append(c.seen, l.next_path)
  FROM chain c JOIN links l ON l.request_path = c.path
  WHERE l.next_path IS NOT NULL AND NOT list_contains(c.seen, l.next_path)
),
elements AS (
  SELECT c.chain, c.page_no, e.pos - 1 AS position, e.val AS e
  FROM chain c JOIN links l ON l.request_path = c.path,
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(json_extract(l.obj, '$.' || l.key)) AS BIGINT) + 1)) AS pos,
                       unnest(CAST(json_extract(l.obj, '$.' || l.key) AS JSON[])) AS val) e
)"""


JOBS_FROM_PAGES = _USABLE + _walk("SELECT 'jobs' AS chain, 'jobs?limit=3000' AS path") + """
SELECT CAST(page_no AS INTEGER) AS page_no, CAST(position AS INTEGER) AS position,
       json_extract_string(e, '$.shortcode') AS shortcode, json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.department') AS department, json_extract_string(e, '$.state') AS state
FROM elements"""

CANDIDATES_FROM_PAGES = _USABLE + _walk(
    "SELECT 'candidates' AS chain, 'candidates?limit=3000' AS path") + """
SELECT CAST(page_no AS INTEGER) AS page_no, CAST(position AS INTEGER) AS position,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.stage') AS stage,
       json_extract_string(e, '$.job.shortcode') AS job_shortcode,
       CAST(json_extract(e, '$.sourced') AS BOOLEAN) AS sourced,
       CAST(json_extract(e, '$.disqualified') AS BOOLEAN) AS disqualified,
       try_cast(nullif(json_extract_string(e, '$.created_at'), '') AS TIMESTAMPTZ) AS created_at,
       try_cast(nullif(json_extract_string(e, '$.updated_at'), '') AS TIMESTAMPTZ) AS updated_at,
       try_cast(nullif(json_extract_string(e, '$.hired_at'), '') AS TIMESTAMPTZ) AS hired_at
FROM elements"""

ACTIVITIES_FROM_PAGES = _USABLE.replace("WITH RECURSIVE ", "WITH RECURSIVE " + _JOBS.strip("\n") + ",") + _walk(
    "SELECT shortcode AS chain, 'jobs/' || shortcode || '/activities?limit=3000' AS path FROM jobs "
    "WHERE department = 'ORBITA' AND 'jobs/' || shortcode || '/activities?limit=3000' IN "
    "(SELECT request_path FROM api_pages)") + """
SELECT chain AS job_shortcode, CAST(page_no AS INTEGER) AS page_no, CAST(position AS INTEGER) AS position,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.action') AS action,
       json_extract_string(e, '$.stage_name') AS stage_name,
       try_cast(nullif(json_extract_string(e, '$.created_at'), '') AS TIMESTAMPTZ) AS created_at,
       json_extract_string(e, '$.candidate.id') AS candidate_id,
       json_extract_string(e, '$.candidate.name') AS candidate_name
FROM elements"""
