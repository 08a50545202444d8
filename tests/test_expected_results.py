"""Check that every query expressible in plain SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clubmart.catalog import QUERIES
from clubmart.expected import expected_sql, has_expected_sql
from clubmart.session import overridden
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]

# Spark config overrides for each warehouse fixture.
WAREHOUSE_SETTINGS = {
    "small_dir": {},
    "messy_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    paths = {folder: request.getfixturevalue(folder) for folder in WAREHOUSE_SETTINGS}

    def run_comparison(name, folder):
        session = spark.newSession()
        with overridden(session, WAREHOUSE_SETTINGS[folder]):
            result_df = QUERIES[name](session, paths[folder])
            return assert_matches_sql(result_df, paths[folder], expected_sql(name))

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_a_query_equals_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", WAREHOUSE_SETTINGS)
@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_a_query_equals_its_sql(comparisons, name, folder):
    row_count = comparisons[name, folder].result()
    assert row_count > 0 or folder != "messy_dir"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_EXPECTED_SQL]
)
def test_queries_without_expected_sql_handle_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        36 if name == "mart_deploy" else 0
    )
