"""Streaming results must match batch results regardless of input order, batching and restarts."""

import math
import os
import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ringledger.monitoring.job_operator import QUEUE_ADDS, QUEUE_DEPTH
from ringledger.schemas import TABLES
from ringledger.sources.tables import read_tables, stream_table
from ringledger.streaming import calls, lake, metrics
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    list_files,
    make_df,
    with_call_ids,
    sample,
    get_query_sql,
)

JOBS = {
    "stream_cdr_ingest": (calls.CallIngest, "cdr_records"),
    "stream_hourly_service_metrics": (calls.HourlyServiceMetrics, "cdr_records"),
    "stream_churn_risk": (calls.ChurnRisk, "cdr_records"),
    "stream_plan_revenue": (calls.PlanRevenue, "cdr_records", "customers"),
    "stream_call_sessions": (calls.CallSessions, "cdr_records"),
    "stream_lake_revenue": (lake.LakeRevenue, "lake_cdr", "lake_objects"),
    "stream_counter_rate": (metrics.QueueRates, "metric_samples"),
    "stream_queue_depth_alerts": (metrics.QueueDepthAlerts, "metric_samples"),
}


class FileStreamSource:
    """A Parquet source that appends one file at a time and streams one file per micro-batch."""

    def __init__(self, spark, folder, table_name):
        self.schema = TABLES[table_name]
        self.files = folder / f"{table_name}.parquet"
        self.files.mkdir()
        self.stream = stream_table(spark, str(folder), table_name, files_per_batch=1)

    def add(self, rows, days_old=0):
        path = self.files / f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows)[0], path)
        os.utime(path, 2 * (time.time() - days_old * 86_400,))
        return self.stream


def delete_last_commit(job):
    """Simulate a failure after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_rows_replay_and_backdated_file(
    spark, odd_dir, tmp_path, name
):
    job_class, table_name, *lookup_tables = JOBS[name]
    rows = generate_edge_case_tables()[table_name]
    source = FileStreamSource(spark, tmp_path, table_name)
    Random(2).shuffle(rows)

    def create_job():
        return job_class(
            spark, str(tmp_path / "job"), *read_tables(spark, odd_dir, *lookup_tables)
        )

    interrupted_job = create_job()
    source.add(rows[0::3])
    interrupted_job.catch_up(source.add(rows[1::3]))
    delete_last_commit(interrupted_job)
    result_df = create_job().catch_up(source.add(rows[2::3], days_old=30))
    assert_matches_sql(result_df, odd_dir, get_query_sql(name))


def test_late_call_merges_two_sessions(spark, tmp_path):
    job = calls.CallSessions(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "cdr_records")

    def ingest_and_get_sessions(*times):
        rows = [
            {"customer_id": "a", "call_start_time": f"2025-01-01 {time}"}
            for time in times
        ]
        sessions = job.catch_up(source.add(rows)).collect()
        return sorted((f"{row.first_start:%H:%M}", row.calls) for row in sessions)

    assert ingest_and_get_sessions("01:00", "10:00", "11:00") == [
        ("01:00", 1),
        ("10:00", 1),
        ("11:00", 1),
    ]
    assert ingest_and_get_sessions("10:30") == [("01:00", 1), ("10:00", 3)]


def test_late_samples_merge_and_split_alerts(spark, tmp_path):
    job = metrics.QueueDepthAlerts(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "metric_samples")

    def ingest_and_get_alerts(depth_by_minute):
        rows = [
            sample(f"2025-01-01 00:{minute:02}", QUEUE_DEPTH, depth, endpoint="metrics")
            for minute, depth in depth_by_minute.items()
        ]
        alerts = job.catch_up(source.add(rows)).collect()
        return sorted((row.first_ts.minute, row.last_ts.minute) for row in alerts)

    depths_above_threshold = dict.fromkeys([0, 5, 10, 20, 25, 30, 50], 90.0)
    assert ingest_and_get_alerts(depths_above_threshold) == [
        (0, 10),
        (20, 30),
        (50, 50),
    ]
    assert ingest_and_get_alerts({15: 80.0, 20: 1.0}) == [(0, 30), (50, 50)]
    assert ingest_and_get_alerts({27: 79.0}) == [(0, 25), (30, 30), (50, 50)]


def test_late_call_merges_into_session_spanning_many_hours(spark, tmp_path):
    job = calls.CallSessions(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "cdr_records")

    def ingest_and_get_call_counts(*times):
        rows = [{"customer_id": "a", "call_start_time": time} for time in times]
        return sorted(
            row.calls
            for row in job.catch_up(source.add(rows)).select("calls").collect()
        )

    half_hourly_times = [
        f"2025-01-01 {hour:02}:{minute}"
        for hour in range(1, 24)
        for minute in ("00", "30")
    ]
    assert ingest_and_get_call_counts(*half_hourly_times) == [46]
    assert ingest_and_get_call_counts(
        "2025-01-01 12:10", "0001-01-01", "9999-12-31 23:59"
    ) == [1, 1, 47]
    assert ingest_and_get_call_counts("2025-01-01 00:40", "0001-01-01 00:10") == [
        1,
        2,
        48,
    ]


def test_distant_samples_in_one_batch_update_only_affected_alerts(spark, tmp_path):
    job = metrics.QueueDepthAlerts(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "metric_samples")

    def ingest_and_get_sample_counts(depth, minutes):
        times = (f"2025-01-01 {minute // 60:02}:{minute % 60:02}" for minute in minutes)
        rows = [sample(time, QUEUE_DEPTH, depth, endpoint="metrics") for time in times]
        return [
            row.samples
            for row in job.catch_up(source.add(rows)).orderBy("first_ts").collect()
        ]

    assert ingest_and_get_sample_counts(
        90.0, [*range(0, 400, 4), 600, *range(900, 1300, 4)]
    ) == [100, 1, 100]
    assert ingest_and_get_sample_counts(1.0, [1, 1101]) == [1, 99, 1, 51, 49]
    assert ingest_and_get_sample_counts(1.0, [901]) == [1, 99, 1, 1, 50, 49]


@pytest.mark.parametrize(
    ("job_class", "metric"),
    [(metrics.QueueRates, QUEUE_ADDS), (metrics.QueueDepthAlerts, QUEUE_DEPTH)],
)
def test_samples_at_min_and_max_timestamps_are_processed(
    spark, tmp_path, job_class, metric
):
    times = [
        "0001-01-01 00:00",
        "0001-01-01 00:01",
        "9999-12-31 23:58",
        "9999-12-31 23:59",
    ]
    rows = [sample(time, metric, 90.0, endpoint="metrics") for time in times]
    job = job_class(spark, str(tmp_path / "job"))
    assert (
        job.catch_up(
            FileStreamSource(spark, tmp_path, "metric_samples").add(rows)
        ).count()
        == 2
    )


def test_extreme_costs_are_summed_and_fully_retracted_on_correction(spark, tmp_path):
    object_keys = ["run/_SUCCESS", "run/1.parquet", "run/2.parquet"]
    objects_df = make_df(
        spark, TABLES["lake_objects"], [(key, "2025-01-01", 1) for key in object_keys]
    )
    job = lake.LakeRevenue(spark, str(tmp_path / "job"), objects_df)
    source = FileStreamSource(spark, tmp_path, "lake_cdr")

    def ingest_and_get_revenue(object_key, **costs):
        rows = [
            {
                "cdr_id": cdr_id,
                "service_type": cdr_id[0],
                "cost": cost,
                "object_key": object_key,
            }
            for cdr_id, cost in costs.items()
        ]
        totals = job.catch_up(source.add(rows)).orderBy("service_type").collect()
        return [repr(row.total_revenue) for row in totals]

    costs = {
        "a1": 2.0**70,
        "a2": 0.25,
        "b1": math.inf,
        "b2": 2.0**-100,
        "c1": math.nan,
        "d1": 0.0,
    }
    assert ingest_and_get_revenue(object_keys[1], **costs) == [
        repr(2.0**70),
        "inf",
        "nan",
        "0.0",
    ]
    corrected_revenue = ingest_and_get_revenue(object_keys[2], a1=0.5, b1=None, c1=None)
    assert corrected_revenue == ["0.75", repr(2.0**-100), "None", "0.0"]


def test_ingest_limits_output_files_per_date_partition(spark, tmp_path):
    rows = with_call_ids({"call_start_time": "2025-01-01"} for _ in range(60))
    source = FileStreamSource(spark, tmp_path, "cdr_records")
    for file_index in range(12):
        source.add(rows[file_index::12])
    job = calls.CallIngest(spark, str(tmp_path / "job"), files_per_date=2)
    stored_df = job.catch_up(stream_table(spark, str(tmp_path), "cdr_records"))
    assert_rows_equal(
        stored_df.select("cdr_id"), [(str(row["cdr_id"]),) for row in rows]
    )
    assert len(list_files(job.folder, "calls/*/*.parquet")) <= 2
