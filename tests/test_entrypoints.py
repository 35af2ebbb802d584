import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from ringledger import cli, entrypoints
from ringledger.functions.object_keys import parent_folder
from ringledger.jobs.merge import MergedCallsTable
from ringledger.plans.catalog import QUERIES
from ringledger.session import job_session
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_files,
    with_call_ids,
    get_query_sql,
    write_tables,
)


@pytest.fixture
def env(tmp_path, lake):
    start_times = ["2024-12-30 10:00", "2024-12-31 23:45", "2025-01-01 00:10"]
    calls = with_call_ids(
        {"customer_id": "a", "call_start_time": t, "cost": "0.50"} for t in start_times
    )
    source_dir = write_tables(
        tmp_path / "source", cdr_records=calls, customers=[{"customer_id": "a"}]
    )
    return {
        "SOURCE_FOLDER": source_dir,
        "LAKE_ROOT": lake.root,
        "RUN_CLOCK": "2025-01-01 00:30",
    }


def test_extract_and_analytics_print_results_and_keep_session_open(spark, env, capsys):
    entrypoints.extract(spark, env)
    entrypoints.analytics(env=env)
    manifest, analytics_result = map(json.loads, capsys.readouterr().out.splitlines())

    assert manifest["counts"] == {"cdr_records": 2, "customers": 1}
    assert manifest["outputs"]["cdr_path"] == "cdr-data/2024/12/31/run_20250101_003000"
    assert analytics_result["source"]["folder"] == manifest["outputs"]["cdr_path"]
    assert analytics_result["metrics"]["total_revenue"] == 1.0
    assert analytics_result["outputs"]["report_root"].endswith(
        "/cdr-report-csv/20250101_003000"
    )
    assert spark.range(3).count() == 3


def test_backfill_excludes_current_day(spark, env):
    assert entrypoints.backfill(spark, env).written == [
        "cdr-data/2024/12/30/run_20241231_000000",
        "cdr-data/2024/12/31/run_20250101_000000",
    ]


def test_incremental_extract_reports_watermark(spark, env, capsys):
    entrypoints.arrivals(spark, env)
    assert json.loads(capsys.readouterr().out) == {
        "mark": "2025-01-01T00:30:00",
        "calls": 3,
    }


def test_merge_processes_each_committed_run_once(spark, env, lake):
    def extract(**overrides):
        return entrypoints.extract(spark, env | overrides).outputs["cdr_path"]

    assert entrypoints.merge(spark, env).merged == []
    hourly_run = extract(RUN_ID="hourly")
    uncommitted_run = extract(RUN_ID="stopped", EXTRACT_MODE="full")
    Path(lake.path(uncommitted_run), "_SUCCESS").unlink()
    assert entrypoints.merge(spark, env).merged == [hourly_run]

    overlapping_run = extract(RUN_ID="overlapping", RUN_CLOCK="2025-01-01 01:00")
    result = entrypoints.merge(spark, env)
    assert result.merged == [overlapping_run]
    merged_df = MergedCallsTable(spark, result.table).read()
    lineage_df = merged_df.select("cdr_id", parent_folder(merged_df["object_key"]))
    assert_rows_equal(lineage_df, [("2", hourly_run), ("3", overlapping_run)])


def test_job_runs_as_standalone_process(env, lake):
    submit_args = "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    process = subprocess.run(
        [sys.executable, "-m", "ringledger", "extract"],
        env=os.environ
        | env
        | {"EXTRACT_MODE": "full", "PYSPARK_SUBMIT_ARGS": submit_args},
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        timeout=300,
        check=True,
    )
    assert json.loads(process.stdout)["counts"]["cdr_records"] == 3
    assert len(list_files(lake.root, "**/_SUCCESS")) == 2


def test_invalid_setting_exits_with_error_message(monkeypatch, capsys):
    monkeypatch.setenv("EXTRACT_MODE", "daily")
    with pytest.raises(SystemExit, match="1"):
        cli.main(["extract"])
    assert "'daily'" in capsys.readouterr().err


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_command_writes_result_to_output_dir(spark, env, tmp_path):
    source_dir = env["SOURCE_FOLDER"]
    output_dir = str(tmp_path / "result")
    cli.main(["query", "summary", source_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), source_dir, get_query_sql("summary")
    )


def test_stream_resumes_from_checkpoint(spark, env, tmp_path):
    name = "stream_cdr_ingest"
    source_dir = env["SOURCE_FOLDER"]
    job_dir = str(tmp_path / "job")
    cli.main(["stream", name, source_dir, job_dir])
    written_files = list_files(job_dir, "**/*.parquet")
    assert_matches_sql(
        QUERIES[name](spark, source_dir, job_dir), source_dir, get_query_sql(name)
    )
    assert list_files(job_dir, "**/*.parquet") == written_files


def test_s3_settings_propagate_to_hadoop_conf(spark):
    session = spark.newSession()
    with job_session(
        "test", session, {"S3_BUCKET": "b", "S3_ENDPOINT": "store.invalid"}
    ):
        hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
        assert hadoop_conf.get("fs.s3a.bucket.b.endpoint") == "store.invalid"
