"""Query tests on small inputs with hand-calculated expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from ringledger.plans.catalog import QUERIES
from tests.support import assert_rows_equal, at, with_call_ids, sample, write_tables

OLD = "cdr-data/2024/11/01/run_old"
NEW = "cdr-data/2024/11/02/run_new"
TWO_RUNS = [
    (f"{run_prefix}/{file_name}", written_at, 1)
    for run_prefix, written_at in ((OLD, "2024-11-01 01:00"), (NEW, "2024-11-02 01:00"))
    for file_name in ("_SUCCESS", "a.parquet")
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_overlapping_calls(run):
    def make_call(call_type, start, end, customer_id="a"):
        times = {
            "call_start_time": f"2025-01-01 {start}",
            "call_end_time": f"2025-01-01 {end}",
        }
        return {"customer_id": customer_id, "call_type": call_type, **times}

    calls = [
        make_call("Voice", "10:50", "11:10"),
        make_call(" video", "11:05", "11:20"),
        make_call("voice", "11:20", "11:21"),
        make_call("voice", "11:20", "11:21"),
        make_call("voice", "15:00", "15:01"),
        make_call("data", "11:00", "11:01"),
        make_call("voice", "11:00", "11:01", customer_id="b"),
    ]
    overlaps_df = run("overlapping_calls", cdr_records=with_call_ids(calls)).drop(
        "call_start_time"
    )
    assert_rows_equal(
        overlaps_df, [(2, "a", 1, 300.0, False, 0.25), (4, "a", 3, 60.0, True, 0.25)]
    )


def test_revenue_history(run):
    lake_rows = make_records(
        "cdr_id call_start_time cost object_key",
        ("1", "2024-11-01 00:00:00", 9.0, f"{NEW}/a.parquet"),
        ("7", "2024-11-01 00:00:00", 9.0, f"{OLD}/a.parquet"),
        ("7", "2024-11-01 00:00:00", 2.0, f"{NEW}/a.parquet"),
    )
    legacy_rows = make_records(
        "call_start_time cost", *[("2024-10-05", " 4 ")] * 2, ("2024-10-06", "free")
    )
    source_rows = with_call_ids(
        make_records("call_start_time cost", *[("2024-11-01", "0.50")] * 2)
    )
    history_df = run(
        "revenue_history",
        cdr_records=source_rows,
        cdr_legacy=legacy_rows,
        lake_cdr=lake_rows,
        lake_objects=TWO_RUNS,
    )
    october = date(2024, 10, 1)
    november = date(2024, 11, 1)
    expected = [
        (october, "legacy", 2, 1, 4.0),
        (november, "lake", 1, 0, 2.0),
        (november, "source", 2, 0, 1.0),
    ]
    assert_rows_equal(history_df.drop("service_type"), expected)


def test_monthly_statements(run):
    calls = make_records(
        "customer_id call_start_time cost",
        *[("a", "2025-01-01", "2.50")] * 3,
        ("a", "2025-01-31 23:59:59", "-1.00"),
        ("a", "2025-01-09", None),
        ("a", None, "7.00"),
        (None, "2025-01-01", "7.00"),
    )
    amounts = map(Decimal, ("2.50", "1.00", "1.50"))
    expected = [("a", date(2025, 1, 1), 3, 1, *amounts, 2, Decimal("5.00"))]
    assert_rows_equal(
        run("monthly_statements", cdr_records=with_call_ids(calls)), expected
    )


def test_series_health(run):
    values = [
        ("00:58", 5.0),
        ("00:58", 7.0),
        ("00:59", math.nan),
        ("01:03", 2.0),
        ("01:04", 3.0),
    ]
    samples = [
        sample(f"2025-01-01 {time}", "a_total", value, pod="p")
        for time, value in values
    ]
    time_range = at("2025-01-01 00:58"), at("2025-01-01 01:04")
    expected = [("a_total", "pod=p", *time_range, 5, 1, 1, 1, 300.0, 1)]
    assert_rows_equal(run("series_health", metric_samples=samples), expected)


def test_report_lineage(run):
    publish_times = {
        "early": "2024-11-01 00:00",
        "stale": "2024-11-02 00:00",
        "prompt": "2024-11-02 01:00",
    }
    reports = [
        (f"cdr-report-csv/{name}/summary/a.json", time, 1)
        for name, time in publish_times.items()
    ]
    lineage_df = run("report_lineage", lake_objects=TWO_RUNS + reports).drop(
        "published_at"
    )
    assert_rows_equal(
        lineage_df,
        [("early", None, None), ("stale", OLD, 82_800.0), ("prompt", NEW, 0.0)],
    )


def test_lake_superseded_runs(run):
    cdr_run_pairs = [
        ("1", OLD),
        ("1", NEW),
        ("2", NEW),
        ("3", "cdr-data/2024/11/03/run_unfinished"),
    ]
    lake_rows = [
        {"cdr_id": cdr_id, "object_key": f"{run_prefix}/a.parquet"}
        for cdr_id, run_prefix in cdr_run_pairs
    ]
    runs_df = run("lake_superseded_runs", lake_cdr=lake_rows, lake_objects=TWO_RUNS)
    assert_rows_equal(runs_df, [(OLD, 1, 0, True), (NEW, 2, 2, False)])


def test_arrival_delays(run):
    arrivals = [("2025-01-01 00:00:59", "1"), ("2025-01-01 00:05", "2"), (None, "8")]
    calls = make_records(
        "call_start_time created_at cost", *(("2025-01-01", *row) for row in arrivals)
    )
    delays_df = run("arrival_delays", cdr_records=with_call_ids(calls)).filter(
        "wait_minutes <= 15"
    )
    late_cost = Decimal("2.00")
    zero_cost = Decimal("0.00")
    assert_rows_equal(
        delays_df,
        [(1, 1, 0.5, late_cost), (5, 1, 0.5, late_cost), (15, 0, 0.0, zero_cost)],
    )


def test_legacy_cast_losses(run):
    durations = [" 12 ", "12.9", "12s", "3000000000", None]
    losses_df = run(
        "legacy_cast_losses", cdr_legacy=[{"duration_seconds": d} for d in durations]
    )
    expected = [
        ("duration_seconds", True, 4, 2, "12s"),
        ("destination_number", False, 0, 0, None),
    ]
    assert_rows_equal(losses_df.filter("column_name LIKE 'd%'"), expected)
