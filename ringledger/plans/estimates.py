"""Approximate, sketch-based reports on the source call records."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import estimates
from ringledger.jobs.rollups import store_caller_sketches
from ringledger.sources.tables import read_table
from ringledger.workspace import new_temp_path


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and destinations per month and service, saving a shuffle."""
    return estimates.estimate_monthly_reach(read_table(spark, data_dir, "cdr_records"))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored daily sketches."""
    calls_df = read_table(spark, data_dir, "cdr_records")
    sketches_df = store_caller_sketches(
        calls_df, new_temp_path(spark, "caller-sketches")
    )
    return estimates.estimate_rolling_active_customers(sketches_df)


def approx_call_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration and cost quantiles per service and call type."""
    return estimates.estimate_call_quantiles(read_table(spark, data_dir, "cdr_records"))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination numbers with a large share of all calls, without exact per-number counts."""
    return estimates.find_frequent_destinations(
        read_table(spark, data_dir, "cdr_records")
    )
