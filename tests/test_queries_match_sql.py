"""Compare each built-in query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from ringledger.plans.catalog import QUERIES
from ringledger.sources.lake import NoInputError
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    recorded_writes,
    run_sql,
    get_query_sql,
    without_broadcast,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
QUERIES_REQUIRING_RUN = (
    "analytics_report_run",
    "etl_then_analytics",
    "latest_run_scan",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


class QueryResult(NamedTuple):
    columns: list
    rows: list
    plan: str


def run_selected_queries(request, spark, data_dir):
    """Run the queries for all selected tests that use the calling fixture, concurrently since they are small."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(
            result_df.columns, result_df.collect(), get_physical_plan(result_df)
        )

    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def ordinary_answers(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_answers(request, spark, odd_dir):
    """Run the edge-case queries and check their write plans, which the final plan shows only as scans."""
    with without_broadcast(spark), recorded_writes() as plans:
        futures = run_selected_queries(request, spark, odd_dir)
    assert [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ] == []
    return futures


@pytest.fixture(scope="module")
def empty_answers(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def assert_query_result(result, data_dir, query_name):
    expected_columns, expected_rows = run_sql(data_dir, get_query_sql(query_name))
    assert result.columns == expected_columns
    assert_rows_equal(result.rows, expected_rows)
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ] == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_tables(ordinary_answers, data_dir, name):
    result = ordinary_answers[name].result()
    assert result.rows
    assert_query_result(result, data_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcast(odd_answers, odd_dir, name):
    result = odd_answers[name].result()
    assert result.rows
    assert_query_result(result, odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_answers, empty_dir, name):
    if name in QUERIES_REQUIRING_RUN:
        with pytest.raises(NoInputError, match="cdr-data/"):
            empty_answers[name].result()
    elif get_query_sql(name):
        assert_query_result(empty_answers[name].result(), empty_dir, name)
    else:
        assert empty_answers[name].result().rows == []
