"""Snapshot, store, API-response and point-in-time jobs against reference SQL."""

import os

import pytest

from stagewise.plans import details, ingest
from stagewise.plans import reports_sql as q
from stagewise.plans import funnel
from tests.compare import assert_same, duck

PAGE_CASES = [
    (ingest.jobs_from_pages, q.JOBS_FROM_PAGES),
    (ingest.candidates_from_pages, q.CANDIDATES_FROM_PAGES),
    (ingest.activities_from_pages, q.ACTIVITIES_FROM_PAGES),
]


@pytest.mark.parametrize("fn,sql", PAGE_CASES, ids=[c[0].__name__ for c in PAGE_CASES])
def test_pages_match_recursive_sql(spark, sf01, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, duck(base)
