"""Tests that compare sketch-based approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from ringledger.plans import estimates
from tests.support import with_call_ids, run_sql, write_tables


@pytest.fixture(params=["large", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def assert_counts_are_close(result_df, num_exact_cols, expected_rows):
    """Assert that the leading columns match exactly and the rest are within tolerance.

    The tolerance is 5% or 2, whichever is larger. Zero counts must match exactly.
    """
    actual = {row[:num_exact_cols]: row[num_exact_cols:] for row in result_df.collect()}
    assert actual.keys() == {row[:num_exact_cols] for row in expected_rows}
    for row in expected_rows:
        for estimate, exact in zip(
            actual[row[:num_exact_cols]], row[num_exact_cols:], strict=True
        ):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_distinct_counts(spark, folder):
    sql = """
    SELECT CAST(date_trunc('month', call_start_time) AS DATE), service_type, count(*),
           count(DISTINCT customer_id), count(DISTINCT destination_number)
    FROM cdr_records GROUP BY ALL
    """
    result_df = estimates.approx_unique_customers(spark, folder)
    assert_counts_are_close(result_df, 3, run_sql(folder, sql)[1])


def test_rolling_active_customers(spark, folder):
    sql = """
    WITH calls AS (
        SELECT customer_id, CAST(call_start_time AS DATE) AS called FROM cdr_records
        WHERE customer_id IS NOT NULL
    ), days AS (SELECT called AS day, count(*) AS total FROM calls GROUP BY called)
    SELECT day, total, count(DISTINCT customer_id) FILTER (called = day),
           count(DISTINCT customer_id) FILTER (called > day - 7), count(DISTINCT customer_id)
    FROM days JOIN calls ON called BETWEEN day - 29 AND day GROUP BY day, total
    """
    result_df = estimates.approx_rolling_active_customers(spark, folder)
    assert_counts_are_close(result_df, 2, run_sql(folder, sql)[1])


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
    SELECT service_type, call_type, measure, list(value ORDER BY value)
    FROM (SELECT * REPLACE (CAST(cost AS DOUBLE) AS cost) FROM cdr_records)
    UNPIVOT (value FOR measure IN (duration_seconds, cost)) GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in run_sql(folder, sql)[1]}
    rows = estimates.approx_call_quantiles(spark, folder).collect()
    assert {row[:3]: row.value_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        values = groups[row[:3]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) / len(values) <= quantile + 0.005
            assert bisect_right(values, estimate) / len(values) >= quantile - 0.005


def assert_heavy_destinations(spark, folder):
    sql = """
    SELECT regexp_replace(destination_number, '[^0-9]', '', 'g') AS digits, count(*)
    FROM cdr_records WHERE digits <> '' GROUP BY digits
    """
    exact_counts = dict(run_sql(folder, sql)[1])
    total = sum(exact_counts.values())
    rows = estimates.approx_heavy_destinations(spark, folder).collect()
    assert {n for n, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for number, estimate, total_calls in rows:
        assert total_calls == total
        assert (
            abs(estimate - exact_counts[number])
            <= 0.001 * total
            <= exact_counts[number]
        )


def test_heavy_destinations(spark, folder):
    assert_heavy_destinations(spark, folder)


def test_finds_heavy_destinations_at_threshold_in_long_tail_data(spark, tmp_path):
    numbers = [*range(100, 39_510), *[1, 2, 3, 4, 5] * 80, *[6, 7, 8, 9, 10] * 38]
    calls = with_call_ids(
        {"destination_number": str(n)} for n in Random(1).sample(numbers, 40_000)
    )
    assert_heavy_destinations(spark, write_tables(tmp_path, cdr_records=calls))
