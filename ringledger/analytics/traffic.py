"""Call traffic metrics: hourly extract volume and peak network concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.reports import to_partial_aggregates, compute_summary_metrics
from ringledger.functions.times import HOUR, time_bucket_index, time_bucket_start
from ringledger.operators.intervals import daily_peak_concurrency


def compute_hourly_summaries(calls: DataFrame) -> DataFrame:
    """Compute the analytics job's summary metrics for each clock hour that has calls."""
    hour_bucket = time_bucket_index(F.col("call_start_time"), HOUR).alias(
        "window_start"
    )
    partial_aggregates = to_partial_aggregates(
        calls.dropna(subset="call_start_time"), hour_bucket
    )
    return compute_summary_metrics(partial_aggregates, "window_start").withColumn(
        "window_start", time_bucket_start(F.col("window_start"), HOUR)
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Compute peak concurrent calls per service and date, and when the peak was first reached.

    A call that spans midnight counts on every date it overlaps. Calls that do not end after
    their start are excluded.
    """
    peaks = daily_peak_concurrency(
        calls, ["service_type"], "call_start_time", "call_end_time"
    )
    return peaks.withColumnsRenamed({"day": "call_date", "peak": "peak_calls"})
