"""Revenue, traffic and retention queries over the full source history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import billing, retention, revenue, traffic
from ringledger.functions.times import TimeRange
from ringledger.sources.tables import read_table, read_tables

FEBRUARY = TimeRange(datetime(2025, 2, 1), datetime(2025, 3, 1))


def hourly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analytics summary for all hours at once, instead of one job run per hour."""
    return traffic.compute_hourly_summaries(read_table(spark, data_dir, "cdr_records"))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent calls per service, for capacity planning."""
    return traffic.peak_concurrent_calls(read_table(spark, data_dir, "cdr_records"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, service and call type, with all subtotals for drill-down."""
    return revenue.revenue_cube(read_table(spark, data_dir, "cdr_records"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per service, with rolling 7-day and month-to-date totals."""
    return revenue.compute_daily_revenue_trend(
        read_table(spark, data_dir, "cdr_records")
    )


def top_customers_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend per service and month, to identify key accounts."""
    return revenue.top_customers_by_service(read_table(spark, data_dir, "cdr_records"))


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, customer counts and revenue per customer by plan and status."""
    return revenue.compute_revenue_by_plan(
        *read_tables(spark, data_dir, "cdr_records", "customers")
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly charges, credits and amount due, excluding duplicates."""
    return billing.monthly_statements(read_table(spark, data_dir, "cdr_records"))


def retention_list(
    spark: SparkSession, data_dir: str, recent: TimeRange = FEBRUARY
) -> DataFrame:
    """List active customers with few or no recent calls, along with their contact details."""
    customers_df, calls_df = read_tables(spark, data_dir, "customers", "cdr_records")
    return retention.build_retention_list(customers_df, calls_df, recent)


def churn_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly customer transitions between risk levels, as an early indicator of churn."""
    return retention.count_churn_level_transitions(
        read_table(spark, data_dir, "cdr_records")
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and revenue for each registration-month cohort."""
    return retention.compute_cohort_activity(
        *read_tables(spark, data_dir, "customers", "cdr_records")
    )
