"""Standard reports and their summary, computed over all source calls."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics.reports import CallReports, with_minutes
from ringledger.sources.tables import read_table


def revenue_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, call count and distinct customer count per service."""
    return _load_call_reports(spark, data_dir).revenue_by_service()


def revenue_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and call count per call type."""
    return _load_call_reports(spark, data_dir).revenue_by_call_type()


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call count, distinct customer count, minutes and revenue per service."""
    return _load_call_reports(spark, data_dir).service_metrics()


def customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, minutes, spend and service/call type counts per customer, top spend first."""
    return _load_call_reports(spark, data_dir).customer_usage()


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, spend and service/call type counts per customer, as input to churn scoring."""
    return _load_call_reports(spark, data_dir).customer_activity()


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity and churn risk: high below 5 calls, medium below 10."""
    return _load_call_reports(spark, data_dir).churn_risk()


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with high churn risk, among those with at least one call."""
    return _load_call_reports(spark, data_dir).high_risk_customers()


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with call, customer and high-risk counts, revenue and average duration."""
    return _load_call_reports(spark, data_dir).summary()


def call_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's duration in seconds and in minutes, the unit of the usage reports."""
    calls_df = read_table(spark, data_dir, "cdr_records")
    return with_minutes(calls_df.select("cdr_id", "customer_id", "duration_seconds"))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer IDs in the call records, including null."""
    return read_table(spark, data_dir, "cdr_records").select("customer_id").distinct()


def _load_call_reports(spark: SparkSession, data_dir: str) -> CallReports:
    return CallReports(read_table(spark, data_dir, "cdr_records"))
