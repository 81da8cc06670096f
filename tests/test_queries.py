"""Test that each catalog query runs on edge-case and empty tables and matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from codecensus.queries.catalog import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
CASES = [
    (name, folder)
    for folder in ("odd_dir", "empty_dir", "sample_dir")
    for name, query in QUERIES.items()
    if query.sql or folder != "sample_dir"
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one query on small tables leaves most cores idle."""

    def run_query(name, data_dir):
        df = QUERIES[name].run(spark, data_dir)
        return df.columns, df.collect()

    tests = (item for item in request.session.items if item.module is request.module)
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query(request, results, name, folder):
    columns, rows = results[name, folder].result()
    if QUERIES[name].sql:
        sql_columns, sql_rows = run_sql(
            QUERIES[name].sql, request.getfixturevalue(folder)
        )
        assert columns == sql_columns
        assert_same_rows(rows, sql_rows)
    elif folder == "empty_dir":
        assert rows == []
