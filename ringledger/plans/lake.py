"""Lake maintenance: discovering, auditing and merging runs and snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics import audits, copies, revenue, snapshots
from ringledger.entrypoints import print_job_result
from ringledger.functions.times import timestamp_ntz_lit
from ringledger.jobs.customers import CustomerTable, write_history
from ringledger.jobs.erasure import Archive
from ringledger.jobs.merge import MergedCallsTable
from ringledger.schemas import LAKE_CALLS
from ringledger.settings import LakeLayout
from ringledger.sources.lake import CatalogLake, get_latest_objects, get_latest_run
from ringledger.sources.tables import read_table, read_tables
from ringledger.workspace import new_temp_path


def latest_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Parquet object per prefix, which determines the run a job reads."""
    return get_latest_objects(read_table(spark, data_dir, "lake_objects"))


def latest_run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics job's input: the calls from every file of the latest run."""
    return get_latest_run(
        CatalogLake.in_folder(spark, data_dir), LakeLayout.cdr_prefix
    ).calls


def lake_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each extract run's commit status, size and stray files to detect incomplete runs."""
    return audits.audit_extract_runs(
        *read_tables(spark, data_dir, "lake_objects", "lake_cdr")
    )


def report_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the status of all six outputs of each analytics run to detect missing reports."""
    return audits.audit_report_runs(read_table(spark, data_dir, "lake_objects"))


def report_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analytics run's source extract run and its age at publication time."""
    return audits.report_lineage(read_table(spark, data_dir, "lake_objects"))


def lake_merge_runs(
    spark: SparkSession,
    data_dir: str,
    first_merge_at: datetime = datetime(2024, 11, 15),
) -> DataFrame:
    """Return the latest version of each call after an initial merge and an upsert of later runs."""
    calls, objects = read_tables(spark, data_dir, "lake_cdr", "lake_objects")
    table = MergedCallsTable(spark, new_temp_path(spark, "merged-calls"))
    committed_files = copies.get_committed_files(objects)
    table.merge(
        calls,
        committed_files.filter(
            F.col("last_modified") < timestamp_ntz_lit(first_merge_at)
        ),
    )
    table.merge(calls, committed_files)
    return table.read()


def lake_repriced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls whose cost changed between runs, to explain why reports on a period differ."""
    return copies.find_repriced_calls(_read_valid_copies(spark, data_dir))


def lake_superseded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run holds the latest version of any call or could be deleted."""
    return copies.find_superseded_runs(_read_valid_copies(spark, data_dir))


def revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per service across the legacy table, the lake and the source."""
    calls, legacy_calls = read_tables(spark, data_dir, "cdr_records", "cdr_legacy")
    lake_calls = _read_latest_copies(
        spark, data_dir, "call_start_time", "service_type", "cost"
    )
    return revenue.revenue_history(calls, lake_calls, legacy_calls)


def revenue_by_plan_at_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue of lake calls by the customer's plan as of the call time."""
    calls = _read_latest_copies(
        spark, data_dir, "customer_id", "call_start_time", "cost"
    )
    customer_snapshots = read_table(spark, data_dir, "lake_customers")
    return revenue.revenue_by_plan_at_call_time(calls, customer_snapshots)


def customer_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current source customers into the lake's latest customer snapshot."""
    table = CustomerTable(spark, new_temp_path(spark, "customers"))
    table.load(
        snapshots.get_latest_snapshot(read_table(spark, data_dir, "lake_customers"))
    )
    table.merge(read_table(spark, data_dir, "customers"))
    return table.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer snapshots as an SCD Type 2 history for point-in-time lookups."""
    path = new_temp_path(spark, "customer-history")
    return write_history(read_table(spark, data_dir, "lake_customers"), path)


def lake_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase cancelled customers from a copy of the lake and return the remaining calls."""
    archive = Archive(spark, new_temp_path(spark, "archive"))
    archive.store(*read_tables(spark, data_dir, "lake_cdr", "lake_customers"))
    print_job_result(archive.erase_cancelled(read_table(spark, data_dir, "customers")))
    return archive.calls.read().select(LAKE_CALLS.names)


def _read_valid_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    calls, objects = read_tables(spark, data_dir, "lake_cdr", "lake_objects")
    return copies.get_committed_call_versions(
        calls, copies.get_committed_files(objects)
    )


def _read_latest_copies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    versions = _read_valid_copies(spark, data_dir)
    return copies.get_latest_call_versions(
        versions.select("cdr_id", *copies.VERSION_ORDER_COLUMNS, *columns)
    )
