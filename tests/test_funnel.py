import pytest

from stagewise.plans import funnel
from stagewise.plans import funnel_sql as q
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, duck(base)


@pytest.mark.parametrize("name,sql", [
    ("candidate_profile", q.CANDIDATE_PROFILE),
])
def test_funnel_tables_match_sql(spark, data, name, sql):
    base, con = data
    df = getattr(funnel, name)(spark, base)
    assert_same(df, con, sql)
