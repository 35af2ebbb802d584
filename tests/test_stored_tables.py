"""Tests for KeyedTable and the jobs that update tables incrementally across runs."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from ringledger.analytics.copies import get_committed_files
from ringledger.functions.times import MINUTE, timestamp_ntz_lit
from ringledger.jobs.customers import CustomerTable
from ringledger.jobs.merge import MergedCallsTable
from ringledger.jobs.rollups import roll_up_metrics, store_caller_sketches
from ringledger.jobs.validation import run_validation
from ringledger.plans.lake import customer_snapshot_upsert
from ringledger.plans.lake_sql import LAKE_MERGE_RUNS
from ringledger.schemas import METRIC_SAMPLES, SOURCE_CALLS
from ringledger.settings import Run
from ringledger.sinks.keyed_table import INDEX, TOMBSTONE_COLUMN, KeyedTable
from ringledger.sinks.periods import (
    MAX_RANGES,
    MinuteRanges,
    key_range_filter,
    collect_distinct_hours,
)
from ringledger.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    count_scanned_rows,
    sample,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)


def test_upserts_and_deletes_match_dict_semantics_across_compactions(spark, table):
    rng, expected, snapshots = Random(3), {}, []
    for version in range(7):
        keys = rng.sample([*"abcd", None], 3)
        changes = [(key, version, rng.random() < 0.3) for key in keys]
        table.upsert(
            make_df(spark, f"{KEY_VALUE_SCHEMA}, {TOMBSTONE_COLUMN} boolean", changes),
            version,
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        snapshots.append([pair for pair in expected.items() if pair[1] is not None])
        assert_rows_equal(table.read(), snapshots[-1])
        assert_rows_equal(table.read(before=version), snapshots[-2] if version else [])


def test_writer_deletes_only_its_own_superseded_versions(spark, table, tmp_path):
    def make_version_df(version):
        return spark.range(1, numPartitions=1).selectExpr(
            "'a' AS key", f"{version} AS value"
        )

    table.upsert(make_version_df(0), 0)
    second_writer = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=4
    )
    for version in range(1, 100):
        second_writer.upsert(make_version_df(version), version)
        assert len(list(tmp_path.glob("[0-9]*"))) <= 12
    assert [Path(folder).name for folder in second_writer.superseded()] == [
        "0000000000-0000000000"
    ]
    assert_rows_equal(table.read(), [("a", 99)])


def test_truncated_index_falls_back_to_directory_listing(spark, table):
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    table.folder.write_text(INDEX, "00000")
    assert_rows_equal(table.read(), [("a", 1)])


def test_add_is_idempotent_and_uncommitted_versions_are_ignored(spark, table, tmp_path):
    table.add(make_df(spark, KEY_VALUE_SCHEMA, [("a", 100)]), 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.read().collect() == []

    table.add(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)]), 0)
    for _ in range(2):
        table.add(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("a", 3)]), 1)
    assert_rows_equal(table.read(), [("a", 6), ("b", 1)])


def test_reading_two_distant_hours_prunes_most_rows(spark, tmp_path):
    shuffled_minutes = timestamp_ntz_lit(at("2025-01-01")) + F.lit(MINUTE) * (
        F.col("id") * 7 % 200_000
    )
    table = KeyedTable(spark, str(tmp_path), "ts timestamp_ntz", ["ts"])
    table.replace(
        spark.range(200_000, numPartitions=1).select(shuffled_minutes.alias("ts"))
    )
    batch_df = make_df(
        spark, "ts timestamp_ntz", [("2025-01-02 03:04",), ("2025-05-01",)]
    )
    two_hours_df = table.read(
        during=MinuteRanges.of_hours(
            batch_df.agg(collect_distinct_hours("ts")).first()[0]
        )
    )
    assert len(two_hours_df.collect()) == 120
    assert count_scanned_rows(two_hours_df) < 50_000


def test_key_range_filter_uses_separate_ranges_for_distant_keys(spark):
    lookup_keys_df = make_df(
        spark, "key string", [("1005",), ("1007",), ("9000",), (None,)]
    )
    all_keys_df = spark.range(1000, 10_000).selectExpr(
        "nullif(string(id), '5000') AS key"
    )
    filtered_df = all_keys_df.filter(key_range_filter(lookup_keys_df, "key"))
    assert_rows_equal(
        filtered_df, [("1005",), ("1006",), ("1007",), ("9000",), (None,)]
    )


def test_minute_ranges_are_merged_without_losing_coverage():
    assert MinuteRanges.covering([(5, 6), (1, 2), (20, 20)], MINUTE).minutes == (
        (0, 7),
        (19, 21),
    )
    cubes = [n**3 for n in range(2, 100)]
    ranges = MinuteRanges.covering((minute, minute) for minute in cubes).minutes
    assert ranges == (
        (8, cubes[-MAX_RANGES]),
        *((n, n) for n in cubes[1 - MAX_RANGES :]),
    )


def test_merge_is_idempotent_with_out_of_order_runs_and_partial_failure(
    spark, odd_dir, tmp_path
):
    calls_df, objects_df = read_tables(spark, odd_dir, "lake_cdr", "lake_objects")
    table = MergedCallsTable(spark, str(tmp_path))
    files_df = get_committed_files(objects_df)
    table.merge(calls_df, files_df.filter(F.col("object_key") > "cdr-data/2024/11/02"))
    table.merge(calls_df, files_df)
    # Simulate a failure after the merge wrote its calls but before it marked its files processed.
    max(tmp_path.glob("files/*/_SUCCESS")).unlink()
    table.merge(calls_df, files_df)
    assert_matches_sql(table.read(), odd_dir, LAKE_MERGE_RUNS)


def test_customer_merge_sets_change_type_and_soft_deletes(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))

    def merge(**plans):
        table.merge(
            make_df(spark, "customer_id string, plan_type string", plans.items())
        )
        return {
            row.customer_id: (row.plan_type, row.change_type)
            for row in table.read().collect()
        }

    merge(a=None, b=None, c="x")
    assert merge(a=None, b="") == {
        "a": (None, "unchanged"),
        "b": ("", "updated"),
        "c": ("x", "deleted"),
    }
    assert merge(a=None, b="") == {
        "a": (None, "unchanged"),
        "b": ("", "unchanged"),
        "c": ("x", "deleted"),
    }
    assert merge(c="x")["c"] == ("x", "inserted")


def test_snapshot_upsert_preserves_raw_stored_values(spark, tmp_path):
    dates = {"a": "2024-01-01", "b": "0000-00-00 00:00:00", "c": ""}
    snapshot_rows = [
        {
            "customer_id": customer_id,
            "registration_date": raw_date,
            "snapshot_at": "2024-12-01",
        }
        for customer_id, raw_date in dates.items()
    ]
    source_dir = write_tables(
        tmp_path, lake_customers=snapshot_rows, customers=[{"customer_id": "c"}]
    )
    merged_df = customer_snapshot_upsert(spark, source_dir).select(
        "registration_date", "change_type"
    )
    assert_rows_equal(
        merged_df, [(dates["a"], "deleted"), (dates["b"], "deleted"), (None, "updated")]
    )


def test_rollup_rerun_overwrites_only_affected_hours(spark, tmp_path):
    def roll_up(*samples):
        hourly_df = roll_up_metrics(
            make_df(spark, METRIC_SAMPLES, samples), str(tmp_path)
        )
        return hourly_df.select("hour_start", "samples", "last_value")

    early_sample = sample("2025-01-01 00:10", "m", 1.0)
    late_sample = sample("2025-01-01 01:10", "m", 2.0)
    roll_up(early_sample, late_sample)
    assert_rows_equal(
        roll_up(late_sample, sample("2025-01-01 01:20", "m", 3.0)),
        [(at("2025-01-01 00:00"), 1, 1.0), (at("2025-01-01 01:00"), 2, 3.0)],
    )


def test_daily_sketches_accumulate_without_reprocessing_old_calls(spark, tmp_path):
    def store_sketches_for_days(*days):
        calls = [
            {"customer_id": "a", "call_start_time": f"2025-01-0{day}"} for day in days
        ]
        return store_caller_sketches(make_df(spark, SOURCE_CALLS, calls), str(tmp_path))

    store_sketches_for_days(1, 2)
    expected = [
        (date(2025, 1, day), call_count) for day, call_count in ((1, 1), (2, 2), (3, 1))
    ]
    assert_rows_equal(
        store_sketches_for_days(2, 2, 3).select("call_date", "calls"), expected
    )


def test_union_of_accepted_and_quarantined_calls_equals_input(spark, odd_dir, lake):
    calls_df, customers_df = read_tables(spark, odd_dir, "cdr_records", "customers")
    result = run_validation(calls_df, customers_df, lake, Run.at())
    assert not result.accepted.isEmpty()
    assert_rows_equal(
        result.accepted.union(result.quarantined.drop("reasons")), calls_df.collect()
    )
