import csv
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringledger.analytics.reports import REPORTS, CallReports
from ringledger.jobs.analytics import run_analytics
from ringledger.schemas import CANONICAL_CALLS
from ringledger.settings import AnalyticsSettings, Run
from ringledger.sinks.files import read_csv, write_csv
from ringledger.sources.lake import FileLake, NoInputError, get_latest_run
from ringledger.sources.text import count_lines_containing
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    collect_column,
    list_files,
    make_df,
)

RUN = Run(at("2025-01-02 03:04:05"), "report")


def write_lake_file(lake, key, calls, written_at=1000, schema=CANONICAL_CALLS):
    path = Path(lake.path(key))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, calls)[0], path)
    os.utime(path, (written_at, written_at))


def test_latest_run_includes_all_files_in_newest_file_folder(spark, lake):
    mtimes = {
        "cdr-data/2025/01/09/run_old/a.parquet": 1000,
        "cdr-data/2025/01/01/run_a/a.parquet": 3000,
        "cdr-data/2025/01/01/run_b/a.parquet": 3000,
        "cdr-data/2025/01/01/run_b/b.parquet": 500,
        "cdr-data/2025/01/01/run_b/c.PARQUET": 9000,
        "cdr-data/2025/01/01/run_c/_temporary/0/a.parquet": 9000,
        "cdr-data-copy/a.parquet": 9000,
    }
    for key, written_at in mtimes.items():
        write_lake_file(lake, key, [{}], written_at)
    run = get_latest_run(FileLake(spark, lake.root), "cdr-data")
    assert run.object_key == "cdr-data/2025/01/01/run_b/a.parquet"
    assert sorted(collect_column(run.calls, "object_key")) == [
        run.object_key,
        f"{run.folder}/b.parquet",
    ]


def test_finds_latest_run_by_mtime_across_listing_batches(spark, lake, monkeypatch):
    monkeypatch.setattr("ringledger.sources.lake.DAYS_PER_LISTING", 2)
    for year_digit, written_at in enumerate([1000, 3000, 3000, 2000, 1000], 1):
        write_lake_file(
            lake, f"cdr-data/202{year_digit}/01/01/run_r/a.parquet", [{}], written_at
        )
    file_lake = FileLake(spark, lake.root)
    assert [len(batch.inputFiles()) for batch in file_lake.listings("cdr-data")] == [
        2,
        2,
        1,
    ]
    assert get_latest_run(file_lake, "cdr-data").folder == "cdr-data/2023/01/01/run_r"


def test_uses_lake_as_workspace_on_cluster_without_checkpoint_dir(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("ringledger.workspace.CHECKPOINT_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    write_lake_file(lake, "cdr-data/run_1/a.parquet", [{}])
    assert (
        run_analytics(spark, AnalyticsSettings(lake, RUN)).metrics["total_records"] == 1
    )
    assert list_files(lake.path("workspace"))


def test_missing_input_raises_with_prefix_and_writes_nothing(spark, lake):
    write_lake_file(lake, "customer-data/a.parquet", [{}])
    with pytest.raises(NoInputError, match="cdr-data/"):
        run_analytics(spark, AnalyticsSettings(lake, RUN))
    assert list_files(lake.root) == ["customer-data/a.parquet"]


def test_rerun_overwrites_all_outputs(spark, lake):
    write_lake_file(
        lake, "cdr-data/run_1/a.parquet", [("old",)], schema="customer_id string"
    )
    first_result = run_analytics(spark, AnalyticsSettings(lake, RUN))
    assert first_result.metrics["total_revenue"] == 0.0

    calls = [
        {"customer_id": f"c{n}", "cost": float(n), "duration_seconds": 30}
        for n in range(20)
    ]
    write_lake_file(lake, "cdr-data/run_2/a.parquet", calls, written_at=2000)
    second_result = run_analytics(spark, AnalyticsSettings(lake, RUN, single_file=True))

    expected = CallReports(make_df(spark, CANONICAL_CALLS, calls))
    for name in REPORTS:
        assert_rows_equal(
            second_result.open(spark).report(name), expected.by_name(name).collect()
        )
    root = Path(lake.path("cdr-report-csv/report"))
    (usage_path,), (summary_path,) = root.glob("customer_usage/*.csv"), root.glob(
        "summary/*.json"
    )
    total_spent = [
        float(row["total_spent"])
        for row in csv.DictReader(usage_path.read_text().splitlines())
    ]
    assert total_spent == list(range(19, -1, -1))
    assert json.loads(summary_path.read_text()) == {
        "generated_at": "2025-01-02 03:04:05",
        "source_object": "cdr-data/run_2/a.parquet",
        "total_records": 20,
        "unique_customers": 20,
        "total_revenue": 190.0,
        "avg_call_duration_seconds": 30.0,
        "high_churn_risk_customers": 20,
    }


def test_csv_round_trip_preserves_edge_case_keys(spark, tmp_path):
    keys = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#",
        "key",
    ]
    report_df = make_df(
        spark, "key string, value double", [(key, 0.1 + 0.2) for key in keys]
    )
    write_csv(report_df, f"{tmp_path}/report")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/report", report_df.schema), report_df.collect()
    )


def test_line_count_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "one.log").write_bytes(b"aa\rab\r\nA\n\nb")
    (tmp_path / "two.log").write_bytes(b"a")
    assert_rows_equal(
        count_lines_containing(spark, str(tmp_path), {"a": "a", "b": "b"}), [(3, 2)]
    )
