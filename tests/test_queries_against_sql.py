"""Test every query that has a SQL equivalent against that SQL, on sample, edge-case and empty tables.

A query's reference SQL is the uppercase constant of the same name in the `sql` module next to the query's module.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark import inheritable_thread_target

from snapdiff.queries import discover_queries
from tests.support import bag, connect_duckdb

QUERIES = discover_queries()
# These queries have no single correct result or are hard to express in SQL; other test modules cover them.
WITHOUT_SQL = {
    "approx_distinct_check",
    "approx_quantile_check",
    "approx_row_overlap",
    "partition_fingerprints",
    "recovery_estimate",
    "restore_duration_forecast",
    "restore_failure_risk",
    "sampled_copy_check",
}
# These queries need the general-purpose tables and a later metadata snapshot, which only the provided datasets contain.
NEEDS_MORE_TABLES = {
    "backup_data_tables",
    "backup_in_format",
    "catch_up_replica",
    "compare_two_backups",
}
STATEMENTS = {
    name: getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper()
    )
    for name, query in QUERIES.items()
    if name not in WITHOUT_SQL
}
CASES = [
    (name, tables)
    for name in STATEMENTS
    for tables in ("odd_tables", "awkward_tables", "empty_tables")
    if name not in NEEDS_MORE_TABLES or tables == "odd_tables"
]


@pytest.fixture(scope="module")
def running(spark, request):
    """Yield a future for each selected case. They run concurrently, since each is too small to saturate Spark."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, bag(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            inheritable_thread_target(spark)(run_query),
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, running, name, tables):
    columns, rows = running[name, tables].result()
    with connect_duckdb(request.getfixturevalue(tables)) as connection:
        expected = connection.sql(STATEMENTS[name])
        assert columns == expected.columns
        assert rows == bag(expected.fetchall())
