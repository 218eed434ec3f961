"""Check that every query with reference SQL returns the same rows as that SQL."""

from importlib.resources import files

import pytest

from cupcast.queries import catalog
from tests.comparison import assert_same_table, get_expected_rows
from tests.conftest import CLUSTER_LIKE_SETTINGS

QUERIES = catalog.get_queries_by_name()
QUERIES_WITH_SQL = [
    name for name in QUERIES if (files("cupcast.queries") / f"sql/{name}.sql").is_file()
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, in_background, data_dir, awkward_dir):
    session = spark.newSession()
    if data_dir == awkward_dir:
        for key, value in CLUSTER_LIKE_SETTINGS.items():
            session.conf.set(key, value)

    def run_query(name: str):
        return QUERIES[name](session, data_dir).toArrow()

    return {name: in_background(run_query, name) for name in QUERIES_WITH_SQL}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, data_dir, name):
    assert_same_table(results[name].result(), get_expected_rows(name, data_dir))
