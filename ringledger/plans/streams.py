"""Streaming jobs, each run until it has processed all available data in its source table.

A job stores its output table and checkpoint in ``folder``. Given the folder of a completed or
interrupted run, it resumes from the checkpoint and reads only new data. Otherwise it starts from
scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.tables import read_table, stream_table
from ringledger.streaming import calls, lake, metrics
from ringledger.workspace import new_temp_path


def stream_cdr_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the extract as a stream, appending each call once to a date-partitioned lake table."""
    job = calls.CallIngest(spark, folder or new_temp_path(spark, "call-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "cdr_records"))


def stream_hourly_service_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute hourly metrics per service, updating them for late-arriving calls."""
    job = calls.HourlyServiceMetrics(
        spark, folder or new_temp_path(spark, "hourly-services")
    )
    return job.catch_up(stream_table(spark, data_dir, "cdr_records"))


def stream_churn_risk(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each customer's activity and churn risk incrementally, without a nightly rerun."""
    job = calls.ChurnRisk(spark, folder or new_temp_path(spark, "churn-risk"))
    return job.catch_up(stream_table(spark, data_dir, "cdr_records"))


def stream_plan_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute daily revenue per plan, looking up each call's plan on arrival."""
    customers_df = read_table(spark, data_dir, "customers")
    job = calls.PlanRevenue(
        spark, folder or new_temp_path(spark, "plan-revenue"), customers_df
    )
    return job.catch_up(stream_table(spark, data_dir, "cdr_records"))


def stream_call_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each customer's calls with a 30-minute gap; a late call may merge two sessions."""
    job = calls.CallSessions(spark, folder or new_temp_path(spark, "call-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "cdr_records"))


def stream_lake_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute revenue per service from calls deduplicated across all lake runs."""
    objects_df = read_table(spark, data_dir, "lake_objects")
    job = lake.LakeRevenue(
        spark, folder or new_temp_path(spark, "lake-revenue"), objects_df
    )
    return job.catch_up(stream_table(spark, data_dir, "lake_cdr"))


def stream_counter_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute five-minute work queue add and retry rates, updating them for late samples."""
    job = metrics.QueueRates(spark, folder or new_temp_path(spark, "queue-rates"))
    return job.catch_up(stream_table(spark, data_dir, "metric_samples"))


def stream_queue_depth_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit one alert per interval in which a work queue's depth stays at or above the threshold."""
    job = metrics.QueueDepthAlerts(
        spark, folder or new_temp_path(spark, "queue-alerts")
    )
    return job.catch_up(stream_table(spark, data_dir, "metric_samples"))
