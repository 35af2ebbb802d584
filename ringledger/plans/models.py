"""Model queries that train on earlier calls and score later ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.models import anomalies, churn, forecast, segments, tariff
from ringledger.sources.tables import read_table, read_tables

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)
MARCH = datetime(2025, 3, 1)
LAST_WEEK = datetime(2025, 2, 22)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of making no February calls, with the actual outcome."""
    calls, customers = read_tables(spark, data_dir, "cdr_records", "customers")
    scores = churn.score_churn(calls, customers, JANUARY, FEBRUARY, MARCH)
    return scores.withColumnRenamed("recent_calls", "january_calls")


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caller's usage and assigned segment (one of five), for targeting offers."""
    return segments.segment_customers_by_usage(
        read_table(spark, data_dir, "cdr_records")
    )


def call_cost_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Predict call costs from the fitted tariff, to impute missing costs and validate new ones."""
    calls, customers = read_tables(spark, data_dir, "cdr_records", "customers")
    return tariff.estimate_costs(calls, customers, cutoff)


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime = LAST_WEEK
) -> DataFrame:
    """Return a week of forecast and actual hourly calls per service, for capacity planning."""
    return forecast.forecast_week(read_table(spark, data_dir, "cdr_records"), start)


def unusual_usage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason per customer and active day, for fraud/billing checks."""
    return anomalies.score_usage_anomalies(
        *read_tables(spark, data_dir, "cdr_records", "customers")
    )
