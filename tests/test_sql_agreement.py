"""Tests that every built-in query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from roadflow.plans import loads, streams
from roadflow.plans.catalog import discover_queries
from tests.support import assert_rows_equal, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
READ_ONLY_QUERIES = [
    name
    for name in SQL_STATEMENTS
    if QUERIES[name].__module__ not in (loads.__name__, streams.__name__)
]

# Together, these queries cover every code path specific to skewed groups or large lookup tables.
SCALE_SENSITIVE_QUERIES = (
    "classify_congestion",
    "congestion_replay",
    "congestion_spread",
    "history_pages",
    "iqr_fences",
    "stuck_sensor_runs",
    "travel_time_consistency",
    "reconcile_feed_history",
    "geometry_variants",
    "first_load_pages",
    "merge_late_readings",
    "refresh_hourly_medians",
    "stream_borough_windows",
)


def assert_query_matches_sql(spark, dataset, query_name):
    """Assert that a query matches its reference SQL and return the number of rows compared."""
    actual_df = QUERIES[query_name](spark, dataset)
    expected = run_sql(dataset, SQL_STATEMENTS[query_name])
    assert actual_df.columns == list(expected.columns)
    expected_rows = expected.fetchall()
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, awkward_dataset, name):
    assert assert_query_matches_sql(spark, awkward_dataset, name) > 0


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_read_only_query_matches_sql_on_sample_data(spark, small_dataset, name):
    assert_query_matches_sql(spark, small_dataset, name)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", SCALE_SENSITIVE_QUERIES)
def test_large_scale_code_paths_match_sql(spark, awkward_dataset, name):
    assert_query_matches_sql(spark, awkward_dataset, name)
