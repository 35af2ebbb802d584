"""Data quality checks on the source call tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics import quality
from ringledger.jobs.validation import run_validation
from ringledger.operators.conform import count_cast_failures
from ringledger.operators.profile import profile_columns
from ringledger.schemas import PARSED_CALLS
from ringledger.settings import LakeLayout, Run
from ringledger.sources.tables import read_table, read_tables
from ringledger.workspace import new_temp_path


def cdr_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split calls into accepted and quarantined, and return one row per rule violation."""
    calls_df, customers_df = read_tables(spark, data_dir, "cdr_records", "customers")
    result = run_validation(
        calls_df, customers_df, LakeLayout(new_temp_path(spark, "lake")), Run.at()
    )
    return result.quarantined.select("cdr_id", F.explode("reasons").alias("rule"))


def cdr_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the call records with null, blank and distinct counts for each column."""
    return profile_columns(read_table(spark, data_dir, "cdr_records"))


def duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls duplicated under a different ID, which inflate the revenue reports."""
    return quality.find_duplicate_calls(read_table(spark, data_dir, "cdr_records"))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voice and video calls that start while the same customer is still on another call."""
    return quality.overlapping_calls(read_table(spark, data_dir, "cdr_records"))


def late_calls_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the calls and revenue missed by hourly extracts that filter on start time."""
    return quality.summarize_missed_late_calls(
        read_table(spark, data_dir, "cdr_records")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls and revenue not yet received after delays from one minute to one week."""
    return quality.arrival_delays(read_table(spark, data_dir, "cdr_records"))


def legacy_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each legacy column that fail to cast and become null in the lake."""
    return count_cast_failures(read_table(spark, data_dir, "cdr_legacy"), PARSED_CALLS)
