"""Tests that compare each catalog query with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.queries.catalog import get_all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()
SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def started(request, spark, data_dirs):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(name, data):
        result_df = QUERIES[name](spark, data_dirs[data])
        return result_df.columns, result_df.collect()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(started, data_dirs, name, data):
    columns, rows = started[name, data].result()
    expected_columns, expected_rows = run_sql(data_dirs[data], SQL[name])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL[name]])
def test_query_without_reference_sql_handles_empty_tables(started, name, data):
    _, rows = started[name, data].result()
    assert len(rows) == (1 if name == "price_response_fit" else 0)
