"""Extract and analytics job runs, each against a new lake with a fixed run time."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger import entrypoints
from ringledger.analytics.reconciliation import reconcile
from ringledger.jobs import analytics, backfill, extract, repair
from ringledger.jobs.arrivals import IncrementalExtract
from ringledger.operators.conform import canonicalize_calls
from ringledger.schemas import CANONICAL_CUSTOMERS
from ringledger.session import run_concurrently
from ringledger.settings import AnalyticsSettings, Env, ExtractSettings, LakeLayout, Run
from ringledger.sources.lake import FileLake, NoInputError
from ringledger.sources.tables import ParquetDumpSource, read_table
from ringledger.workspace import new_temp_path

AFTER_ALL_CALLS = datetime(2025, 3, 6)
NEW_YEAR_NIGHT = datetime(2025, 1, 1, 0, 30)


def etl_full_run(
    spark: SparkSession, data_dir: str, run_time: datetime = AFTER_ALL_CALLS
) -> DataFrame:
    """Run a full extract and return the written calls with their run folder."""
    env = _build_job_env(spark, run_time, SOURCE_FOLDER=data_dir, EXTRACT_MODE="full")
    return _read_manifest_calls(spark, entrypoints.extract(spark, env))


def etl_incremental_run(
    spark: SparkSession, data_dir: str, run_time: datetime = NEW_YEAR_NIGHT
) -> DataFrame:
    """Extract the hour before ``run_time`` and return the written calls with their run folder."""
    env = _build_job_env(spark, run_time, SOURCE_FOLDER=data_dir)
    return _read_manifest_calls(spark, entrypoints.extract(spark, env))


def etl_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored manifests of a full run, a run spanning midnight and an empty run."""
    lake = _create_temp_lake(spark)
    source = ParquetDumpSource(data_dir)
    runs = [
        ExtractSettings(lake, Run(AFTER_ALL_CALLS, "all"), mode="full"),
        ExtractSettings(lake, Run(NEW_YEAR_NIGHT, "midnight")),
        ExtractSettings(lake, Run(datetime(2025, 3, 6, 12), "quiet")),
    ]
    run_concurrently(
        spark, [partial(extract.run_extract, spark, source, run) for run in runs]
    )
    return extract.read_manifests(spark, lake)


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a nightly extract after it writes its calls, then restart it twelve hours later.

    Returns the final contents of the run folder.
    """
    source = ParquetDumpSource(data_dir)
    stopped = ExtractSettings(
        _create_temp_lake(spark), Run(datetime(2025, 2, 1), "nightly"), hours=24
    )
    partial_output = extract.write_calls(spark, source, stopped)
    restarted = replace(stopped, run=Run(datetime(2025, 2, 1, 12), "nightly"))
    folder = (
        extract.run_extract(spark, source, restarted).outputs["cdr_path"]
        or partial_output.folder
    )
    calls = _read_run(spark, stopped.lake.root, folder)
    return calls.select("cdr_id", "customer_id", "call_start_time", "cost")


def etl_rerun_wider_window(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 3, 12)
) -> DataFrame:
    """Rerun an empty extract with a wider window and return the outcome of each attempt.

    Runs extract and analytics with windows of an hour, a week and an hour again. An empty extract
    writes no calls folder, so analytics either finds no input or reprocesses the wider run.
    """
    lake = _create_temp_lake(spark)
    source = ParquetDumpSource(data_dir)

    def run_attempt(run_id: str, hours: int) -> DataFrame:
        run = Run(run_time, run_id)
        manifest = extract.run_extract(
            spark, source, ExtractSettings(lake, run, hours=hours)
        )
        try:
            published = analytics.run_analytics(spark, AnalyticsSettings(lake, run))
            status, folder, metrics = (
                "reported",
                published.source["folder"],
                published.metrics,
            )
        except NoInputError:
            status, folder, metrics = "no_input", None, {}
        return spark.range(1, numPartitions=1).select(
            F.lit(run_id).alias("run_id"),
            F.lit(manifest.counts["cdr_records"]).cast("long").alias("extracted_calls"),
            F.lit(status).alias("status"),
            F.lit(folder).cast("string").alias("source_folder"),
            F.lit(metrics.get("total_records")).cast("long").alias("total_records"),
            F.lit(metrics.get("total_revenue")).cast("double").alias("total_revenue"),
        )

    return reduce(
        DataFrame.union,
        [run_attempt("r1", 1), run_attempt("r2", 168), run_attempt("r3", 1)],
    )


def etl_then_analytics(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 3, 1),
    hours: int = 168,
) -> DataFrame:
    """Run extract and analytics on a week of calls and return all published report measures."""
    env = _build_job_env(
        spark, run_time, SOURCE_FOLDER=data_dir, INCREMENTAL_HOURS=str(hours)
    )
    entrypoints.extract(spark, env)
    return entrypoints.analytics(spark, env).open(spark).measures()


def analytics_report_run(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 12, 1, 2)
) -> DataFrame:
    """Publish reports for the latest run in the lake tables and return the written summary."""
    env = _build_job_env(spark, run_time, LAKE_TABLES=data_dir)
    return entrypoints.analytics(spark, env).open(spark).summary()


def etl_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one run per day and return each run's call count, time range and revenue."""
    lake = _create_temp_lake(spark)
    backfill.run_backfill(read_table(spark, data_dir, "cdr_records"), lake)
    return backfill.describe_runs(spark, lake)


def etl_gap_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Backfill and return the gaps left by three completed extracts and an interrupted one."""
    lake = _create_temp_lake(spark)
    source = ParquetDumpSource(data_dir)
    attempts = [
        (extract.run_extract, datetime(2024, 12, 20), 240),
        (extract.run_extract, datetime(2024, 12, 25), 168),
        (extract.run_extract, datetime(2025, 1, 1), 1),
        (extract.write_calls, datetime(2025, 2, 1), 24),
    ]
    runs = (
        (job, ExtractSettings(lake, Run.at(end), hours=hours))
        for job, end, hours in attempts
    )
    run_concurrently(
        spark, [partial(job, spark, source, settings) for job, settings in runs]
    )
    repair.run_repair(spark, source, lake, run_time)
    return repair.describe_repairs(spark, lake)


def extract_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three monthly extracts by arrival time; return each call's run and late-arrival flag."""
    job = IncrementalExtract(
        spark, ParquetDumpSource(data_dir), _create_temp_lake(spark)
    )
    for month in (1, 2, 3):
        job.run(datetime(2025, month, 1))
    is_late = F.coalesce(F.col("call_start_time") < F.col("mark"), F.lit(False))
    return job.read().select("cdr_id", "run_id", is_late.alias("started_before_mark"))


def etl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all calls, read them back, and reconcile them against the source by day."""
    settings = ExtractSettings(_create_temp_lake(spark), mode="full")
    output = extract.write_calls(spark, ParquetDumpSource(data_dir), settings)
    lake_calls = _read_run(spark, settings.lake.root, output.folder)
    return reconcile(read_table(spark, data_dir, "cdr_records"), lake_calls)


def normalize_cdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source calls in the canonical schema without writing them."""
    return canonicalize_calls(read_table(spark, data_dir, "cdr_records"))


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical customer snapshot as written by an extract."""
    settings = ExtractSettings(_create_temp_lake(spark))
    output = extract.write_customers(spark, ParquetDumpSource(data_dir), settings)
    return spark.read.schema(CANONICAL_CUSTOMERS).parquet(
        settings.lake.path(output.folder)
    )


def safe_cast_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast untyped legacy calls to the canonical schema; missing or invalid values become null."""
    return canonicalize_calls(read_table(spark, data_dir, "cdr_legacy"))


def _create_temp_lake(spark: SparkSession) -> LakeLayout:
    return LakeLayout(new_temp_path(spark, "lake"))


def _build_job_env(spark: SparkSession, run_time: datetime, **env_vars: str) -> Env:
    """Build the environment variables for a job that writes to a new lake."""
    return {
        "LAKE_ROOT": _create_temp_lake(spark).root,
        "RUN_CLOCK": run_time.isoformat(),
        **env_vars,
    }


def _read_manifest_calls(spark: SparkSession, manifest: extract.Manifest) -> DataFrame:
    folder = manifest.outputs["cdr_path"]
    calls = _read_run(spark, manifest.lake_root, folder)
    return calls.withColumn("run_folder", F.lit(folder).cast("string"))


def _read_run(spark: SparkSession, root: str, folder: str | None) -> DataFrame:
    return FileLake(spark, root).runs([folder] if folder else []).drop("run")
