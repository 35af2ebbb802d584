from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from ringledger.functions.times import TimeRange, truncate_to_date
from ringledger.jobs import arrivals
from ringledger.jobs.arrivals import IncrementalExtract
from ringledger.jobs.backfill import describe_runs, run_backfill
from ringledger.jobs.extract import run_extract, write_calls
from ringledger.jobs.repair import run_repair
from ringledger.schemas import CANONICAL_CALLS, SOURCE_CALLS
from ringledger.settings import ExtractSettings, Run
from ringledger.sinks.files import write_parquet
from ringledger.sinks.runs import RunWindowStore, write_unless_empty
from ringledger.sources import storage
from ringledger.sources.tables import ParquetDumpSource
from tests.support import (
    assert_rows_equal,
    at,
    collect_column,
    list_files,
    make_df,
    with_call_ids,
    recorded_writes,
    write_tables,
)


def make_calls_starting_at(*start_times):
    return with_call_ids({"call_start_time": start_time} for start_time in start_times)


def make_source(folder, calls, customers=({"customer_id": "a"},)):
    return ParquetDumpSource(
        write_tables(folder / "source", cdr_records=calls, customers=customers)
    )


def read_cdr_ids(spark, lake, folder):
    return sorted(collect_column(spark.read.parquet(lake.path(folder)), "cdr_id"))


def test_extract_window_is_half_open_and_partitioned_by_start_date(
    spark, tmp_path, lake
):
    boundary_times = [
        "2024-12-31 23:29:59.999999",
        "2024-12-31 23:30",
        "2025-01-01 00:29:59.999999",
    ]
    source = make_source(
        tmp_path, make_calls_starting_at(*boundary_times, "2025-01-01 00:30", None)
    )
    manifest = run_extract(
        spark, source, ExtractSettings(lake, Run(at("2025-01-01 00:30"), "r"))
    )

    assert manifest.outputs == {
        "cdr_path": "cdr-data/2024/12/31/run_r",
        "customers_path": "customer-data/2024/12/31/run_r",
    }
    output_df = spark.read.parquet(lake.path(manifest.outputs["cdr_path"]))
    assert output_df.schema == CANONICAL_CALLS
    assert sorted(collect_column(output_df, "cdr_id")) == ["2", "3"]


def test_extract_skips_empty_calls_but_writes_empty_customers(spark, tmp_path, lake):
    source = make_source(tmp_path, make_calls_starting_at("2020-01-01"), customers=[])
    manifest = run_extract(
        spark, source, ExtractSettings(lake, Run(at("2025-01-01 12:00"), "r"))
    )

    assert manifest.counts == {"cdr_records": 0, "customers": 0}
    assert manifest.outputs["cdr_path"] is None
    assert not Path(lake.path("cdr-data")).exists()
    assert (
        spark.read.parquet(lake.path(manifest.outputs["customers_path"])).count() == 0
    )


def test_extract_handles_missing_source_columns(spark, tmp_path, lake):
    for table, id_column in (("cdr_records", "cdr_id"), ("customers", "customer_id")):
        spark.range(2).toDF(id_column).write.parquet(f"{tmp_path}/{table}.parquet")
    manifest = run_extract(
        spark, ParquetDumpSource(str(tmp_path)), ExtractSettings(lake, mode="full")
    )

    assert (
        spark.read.parquet(lake.path(manifest.outputs["cdr_path"])).schema
        == CANONICAL_CALLS
    )
    customers_df = spark.read.parquet(lake.path(manifest.outputs["customers_path"]))
    assert_rows_equal(
        customers_df, [(customer_id, *[None] * 5) for customer_id in "01"]
    )


def test_restart_overwrites_only_its_own_run(spark, tmp_path, lake):
    source = make_source(
        tmp_path, make_calls_starting_at("2025-01-01 01:30", "2025-01-01 02:30")
    )
    settings = ExtractSettings(lake, Run(at("2025-01-01 02:00"), "nightly"))
    other_folder = write_calls(
        spark, source, replace(settings, run=Run(settings.run.clock, "other"))
    ).folder
    folder = write_calls(spark, source, settings).folder
    stale_files, other_files = (
        list_files(lake.path(f), "*.parquet") for f in (folder, other_folder)
    )

    run_extract(
        spark, source, replace(settings, run=Run(at("2025-01-01 03:00"), "nightly"))
    )

    assert read_cdr_ids(spark, lake, folder) == ["2"]
    assert not set(stale_files) & set(list_files(lake.path(folder)))
    assert list_files(lake.path(other_folder), "*.parquet") == other_files
    assert "_SUCCESS" in list_files(lake.path("customer-data/2025/01/01/run_nightly"))


@pytest.mark.parametrize(("single_file", "files"), [(False, 3), (True, 1)])
def test_single_file_output_is_configurable(spark, tmp_path, single_file, files):
    assert (
        write_parquet(spark.range(9, numPartitions=3), f"{tmp_path}/out", single_file)
        == 9
    )
    assert len(list_files(tmp_path, "out/*.parquet")) == files


def test_restarted_backfill_writes_only_incomplete_and_missing_days(spark, lake):
    calls = make_calls_starting_at(
        "2025-01-01", "2025-01-02", "2025-01-02 23:59:59.9", "2025-01-04", None
    )
    complete_run, incomplete_run = run_backfill(
        make_df(spark, SOURCE_CALLS, calls[:2]), lake
    ).written
    Path(lake.path(incomplete_run), "_SUCCESS").unlink()
    files_before = list_files(lake.path(complete_run))

    restart_result = run_backfill(make_df(spark, SOURCE_CALLS, calls), lake)
    rerun_result = run_backfill(make_df(spark, SOURCE_CALLS, calls), lake)

    missing_run = "cdr-data/2025/01/04/run_20250105_000000"
    assert (restart_result.written, rerun_result.written) == (
        [incomplete_run, missing_run],
        [],
    )
    assert list_files(lake.path(complete_run)) == files_before
    runs_df = describe_runs(spark, lake).select("run_folder", "calls")
    assert_rows_equal(
        runs_df, [(complete_run, 1), (incomplete_run, 2), (missing_run, 1)]
    )
    assert {path.name for path in Path(lake.root).iterdir()} == {
        "cdr-data",
        "run-windows",
    }


def test_backfill_writes_full_day_when_hourly_run_has_same_folder(
    spark, tmp_path, lake
):
    calls = make_calls_starting_at(*(f"2025-01-01 {hour:02}:30" for hour in range(24)))
    hourly_settings = ExtractSettings(lake, Run.at(at("2025-01-02")))
    folder = run_extract(spark, make_source(tmp_path, calls), hourly_settings).outputs[
        "cdr_path"
    ]
    assert read_cdr_ids(spark, lake, folder) == ["24"]

    assert run_backfill(make_df(spark, SOURCE_CALLS, calls), lake).written == [folder]
    assert read_cdr_ids(spark, lake, folder) == sorted(map(str, range(1, 25)))
    assert run_backfill(make_df(spark, SOURCE_CALLS, calls), lake).written == []


def test_backfill_and_incremental_extract_do_not_overwrite_each_other(
    spark, tmp_path, lake
):
    first_late_call = {
        "call_start_time": "2024-12-01",
        "created_at": "2025-01-01 05:00",
    }
    second_late_call = {
        "call_start_time": "2025-01-01 09:00",
        "created_at": "2025-01-03",
    }
    calls = with_call_ids([first_late_call, second_late_call])
    job = IncrementalExtract(spark, make_source(tmp_path, calls), lake)
    for run_time in ("2025-01-01", "2025-01-02"):
        job.run(at(run_time))
    run_backfill(make_df(spark, SOURCE_CALLS, calls), lake)

    assert read_cdr_ids(spark, lake, "cdr-data/2025/01/01/run_20250102_000000") == ["2"]
    assert_rows_equal(job.read().select("cdr_id", "run_id"), [("1", "20250102_000000")])


def test_empty_window_preserves_existing_output(spark, tmp_path, lake):
    source = make_source(tmp_path, make_calls_starting_at("2025-01-01 01:30"))
    write_calls(spark, source, ExtractSettings(lake, Run(at("2025-01-01 02:00"), "r")))
    files_before = list_files(lake.root)
    rerun_result = write_calls(
        spark, source, ExtractSettings(lake, Run(at("2025-01-01 09:00"), "r"))
    )
    assert (rerun_result.folder, list_files(lake.root)) == (None, files_before)


def test_extract_scans_source_once_with_partition_pruning(spark, tmp_path, lake):
    calls_df = make_df(
        spark, SOURCE_CALLS, make_calls_starting_at("2025-01-01 01:30", "2025-01-05")
    )
    dump_path = tmp_path / "cdr_records.parquet"
    dated_df = calls_df.withColumn("call_date", truncate_to_date("call_start_time"))
    dated_df.write.parquet(str(dump_path), partitionBy="call_date")
    # Corrupt the partition outside the window so that the read fails unless it is pruned.
    next(dump_path.glob("call_date=2025-01-05/*.parquet")).write_bytes(b"unreadable")
    settings = ExtractSettings(lake, Run(at("2025-01-01 02:00"), "r"))
    with recorded_writes() as plans:
        assert write_calls(spark, ParquetDumpSource(str(tmp_path)), settings).rows == 1
    assert sum("call_date" in plan for plan in plans) == 1


def test_repair_fills_only_gaps_after_interruption(spark, tmp_path, lake, monkeypatch):
    start_times = ("00:30", "02:30", "05:00", "06:59:59.9", "07:00", "08:30", "09:30")
    source = make_source(
        tmp_path,
        make_calls_starting_at(*(f"2025-01-01 {time}" for time in start_times), None),
    )
    for window_end, window_hours in (("03:00", 1), ("05:00", 2), ("08:00", 1)):
        run = Run.at(at(f"2025-01-01 {window_end}"))
        run_extract(spark, source, ExtractSettings(lake, run, hours=window_hours))
    files_before = set(list_files(lake.root))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunWindowStore, "record", Mock(side_effect=InterruptedError))
        run_repair(spark, source, lake, at("2025-01-01 09:00"))
    result = run_repair(spark, source, lake, at("2025-01-01 10:00"))

    repaired_ids = [read_cdr_ids(spark, lake, folder) for folder in result.written]
    assert repaired_ids == [["1"], ["3", "4"], ["6", "7"]]
    assert sum(collect_column(describe_runs(spark, lake), "calls")) == 7
    assert files_before < set(list_files(lake.root))
    assert run_repair(spark, source, lake, at("2025-01-01 10:00")).gaps == 0


def test_new_runs_are_written_only_once(spark, tmp_path, lake):
    source = make_source(
        tmp_path,
        make_calls_starting_at(*(f"2025-01-01 0{hour}:30" for hour in range(3))),
    )
    with recorded_writes() as extract_plans:
        run_extract(
            spark, source, ExtractSettings(lake, Run.at(at("2025-01-01 02:00")))
        )
    with recorded_writes() as repair_plans:
        run_repair(spark, source, lake, at("2025-01-01 03:00"))

    assert [
        sum("cdr_id" in plan for plan in plans)
        for plans in (extract_plans, repair_plans)
    ] == [1, 1]
    assert collect_column(describe_runs(spark, lake), "calls") == [1, 1, 1]


@pytest.mark.parametrize(("renaming", "writes"), [(("file",), 1), ((), 3)])
def test_repair_preserves_duplicate_and_null_ids_with_or_without_rename_support(
    spark, tmp_path, lake, monkeypatch, renaming, writes
):
    monkeypatch.setattr(storage, "RENAMING_SCHEMES", renaming)
    duplicate_call = {"cdr_id": 1, "call_start_time": "2025-01-01"}
    null_id_call = {"call_start_time": "2025-01-05"}
    null_start_call = {"cdr_id": 2}
    source = make_source(
        tmp_path, [duplicate_call, duplicate_call, null_id_call, null_start_call]
    )
    for day in ("02", "04"):
        window = TimeRange(at(f"2025-01-{day}"), at(f"2025-01-{day} 12:00"))
        RunWindowStore(spark, lake).record(f"cdr-data/2025/01/{day}/run_quiet", window)
    with recorded_writes() as plans:
        result = run_repair(spark, source, lake, at("2025-01-06"))

    first_run = "cdr-data/0001/01/01/run_gap_first"
    last_run = "cdr-data/2025/01/04/run_gap_20250104_120000"
    assert (result.gaps, result.written, len(plans)) == (
        3,
        {first_run: 2, last_run: 1},
        writes,
    )
    assert_rows_equal(
        describe_runs(spark, lake).select("run_folder", "calls"), result.written.items()
    )
    assert (
        read_cdr_ids(spark, lake, first_run),
        read_cdr_ids(spark, lake, last_run),
    ) == (["1", "1"], [None])
    assert spark.read.parquet(lake.path(first_run)).schema == CANONICAL_CALLS
    assert {path.name for path in Path(lake.root).iterdir()} == {
        "cdr-data",
        "run-windows",
    }


def test_staged_write_supports_single_file_output(spark, lake):
    assert (
        write_unless_empty(
            spark.range(9, numPartitions=3), lake, "run", single_file=True
        )
        == 9
    )
    assert len(list_files(lake.root, "run/*.parquet")) == 1


def test_folder_renames_only_from_its_own_staging_directory(spark, lake):
    owner = storage.Folder(spark, lake.root)
    non_owner = storage.Folder(spark, lake.root)
    with owner.staging() as staging_dir:
        owner.write_text(f"{staging_dir}/rows/part")
        assert not non_owner.rename_staged(f"{staging_dir}/rows", "day/run")
        assert owner.rename_staged(f"{staging_dir}/rows", "day/run")
    assert list_files(lake.root) == ["day/run/part"]


def test_gaps_exclude_full_runs_and_backfilled_days(spark, tmp_path, lake):
    source = make_source(tmp_path, [])
    run_extract(
        spark, source, ExtractSettings(lake, Run.at(at("2025-01-01")), mode="full")
    )
    run_backfill(
        make_df(
            spark, SOURCE_CALLS, make_calls_starting_at("2025-01-01", "2025-01-03")
        ),
        lake,
    )
    gaps = RunWindowStore(spark, lake).gaps(at("2025-01-03 12:00"))
    assert gaps == [TimeRange(at("2025-01-02"), at("2025-01-03"))]


def test_failure_before_watermark_update_causes_no_data_loss_or_duplicates(
    spark, tmp_path, lake, monkeypatch
):
    late_call = {"call_start_time": "2024-12-01", "created_at": "2025-01-01"}
    calls = with_call_ids(
        [{}, late_call, {"call_start_time": "2025-01-02"}, {"created_at": "2025-01-03"}]
    )
    job = IncrementalExtract(spark, make_source(tmp_path, calls), lake)
    job.run(at("2025-01-01"))

    def write_then_fail(*args):
        write_unless_empty(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(arrivals, "write_unless_empty", write_then_fail)
        job.run(at("2025-01-02"))
    assert job.mark() == at("2025-01-01")
    assert collect_column(job.read(), "cdr_id") == ["1"]

    assert job.run(at("2025-01-03")).calls == 2
    assert job.run(at("2025-01-02 12:00")).calls == 0
    extracted_df = job.read().select("cdr_id", "run_id")
    assert_rows_equal(
        extracted_df, [(str(day), f"2025010{day}_000000") for day in (1, 2, 3)]
    )
