"""Job entry points for schedulers and notebooks.

Each job reads its settings from environment variables, prints its result as a single line of
JSON, and returns that result. Settings are validated before a Spark session is started.
"""

import json
import os
from dataclasses import asdict
from datetime import datetime, time

from pyspark.sql import SparkSession

from ringledger.functions.times import TimeRange
from ringledger.jobs.analytics import AnalyticsResult, run_analytics
from ringledger.jobs.arrivals import IncrementalExtractResult, IncrementalExtract
from ringledger.jobs.backfill import BackfillResult, run_backfill
from ringledger.jobs.extract import Manifest, run_extract
from ringledger.jobs.merge import MergeResult, run_merge
from ringledger.jobs.repair import RepairResult, run_repair
from ringledger.session import job_session
from ringledger.settings import AnalyticsSettings, Env, ExtractSettings, LakeLayout, Run
from ringledger.sources.database import Database
from ringledger.sources.lake import CatalogLake
from ringledger.sources.tables import Source, ParquetDumpSource


def extract(spark: SparkSession | None = None, env: Env = os.environ) -> Manifest:
    """Extract calls and customers from the source into a dated run folder in the lake."""
    settings = ExtractSettings.from_env(env)
    source = _create_source(env)
    with job_session("extract", spark, env) as session:
        return print_job_result(run_extract(session, source, settings))


def analytics(
    spark: SparkSession | None = None, env: Env = os.environ
) -> AnalyticsResult:
    """Publish five CSV reports and a JSON summary for the latest run of calls in the lake."""
    settings = AnalyticsSettings.from_env(env)
    tables_dir = env.get("LAKE_TABLES")
    with job_session("analytics", spark, env) as session:
        lake = CatalogLake.in_folder(session, tables_dir) if tables_dir else None
        return print_job_result(run_analytics(session, settings, lake))


def backfill(
    spark: SparkSession | None = None, env: Env = os.environ
) -> BackfillResult:
    """Backfill one run for each day before the run date that is missing from the lake."""
    lake = LakeLayout.from_env(env)
    source = _create_source(env)
    backfill_range = TimeRange(None, datetime.combine(Run.from_env(env).clock, time()))
    with job_session("backfill", spark, env) as session:
        calls_df = source.read(
            session, "cdr_records", backfill_range.sql("call_start_time")
        )
        return print_job_result(run_backfill(calls_df, lake))


def repair(spark: SparkSession | None = None, env: Env = os.environ) -> RepairResult:
    """Extract the time ranges before the run timestamp that no committed run covers."""
    lake = LakeLayout.from_env(env)
    source = _create_source(env)
    run = Run.from_env(env)
    with job_session("repair", spark, env) as session:
        return print_job_result(run_repair(session, source, lake, run.clock))


def arrivals(
    spark: SparkSession | None = None, env: Env = os.environ
) -> IncrementalExtractResult:
    """Extract calls that arrived since the last incremental run, regardless of start time."""
    lake = LakeLayout.from_env(env)
    source = _create_source(env)
    run = Run.from_env(env)
    with job_session("arrivals", spark, env) as session:
        return print_job_result(
            IncrementalExtract(session, source, lake).run(run.clock)
        )


def merge(spark: SparkSession | None = None, env: Env = os.environ) -> MergeResult:
    """Merge the runs committed since the last merge into the deduplicated calls table."""
    lake = LakeLayout.from_env(env)
    with job_session("merge", spark, env) as session:
        return print_job_result(run_merge(session, lake))


def _create_source(env: Env) -> Source:
    source_dir = env.get("SOURCE_FOLDER")
    return ParquetDumpSource(source_dir) if source_dir else Database.from_env(env)


def print_job_result[Record](result: Record) -> Record:
    """Print a job result as a single line of JSON and return it."""
    print(json.dumps(asdict(result)))
    return result
