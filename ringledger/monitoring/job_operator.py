"""Chart queries for the jobs and work queues of the Kubernetes Spark operator.

Counts have one row per minute (``eval_time``), rates one per five-minute sliding window
(``window_start``), and single-value stats one per dashboard range (``range_start``).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.labels import (
    label,
    label_columns,
    metric_in,
    value_for_series,
)
from ringledger.functions.times import MINUTE
from ringledger.operators import series

# Metric names exported by the operator.
JOBS_SUBMITTED = "spark_application_submit_count"
JOBS_RUNNING = "spark_application_running_count"
JOBS_SUCCEEDED = "spark_application_success_count"
EXECUTORS_FAILED = "spark_application_executor_failure_count"
EXECUTORS_RUNNING = "spark_executor_running_count"
EXECUTORS_SUCCEEDED = "spark_executor_success_count"
SUCCESS_SECONDS = "spark_application_success_execution_time_seconds_sum"
SUCCESS_DURATION_COUNT = "spark_application_success_execution_time_seconds_count"
FAILURE_SECONDS = "spark_application_failure_execution_time_seconds_sum"
QUEUE_ADDS = "workqueue_adds_total"
QUEUE_RETRIES = "workqueue_retries_total"
QUEUE_DEPTH = "workqueue_depth"
QUEUE_UNFINISHED = "workqueue_unfinished_work_seconds"
QUEUE_LONGEST_RUNNING = "workqueue_longest_running_processor_seconds"
QUEUE_WAIT_BUCKETS = "workqueue_queue_duration_seconds_bucket"
QUEUE_WORK_BUCKETS = "workqueue_work_duration_seconds_bucket"

QUEUES = ("spark-application-controller", "scheduled-spark-application-controller")
COUNTER_SUFFIXES = ("_total", "_sum", "_bucket", "_count")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DASHBOARD_RANGE = 15 * MINUTE
QUEUE_DEPTH_RED_THRESHOLD = 80


def scraped(*metrics: str) -> Column:
    """Return a filter for the operator's main endpoint, as another endpoint duplicates some series."""
    is_main_endpoint = label("endpoint") == "metrics"
    return metric_in(*metrics) & is_main_endpoint if metrics else is_main_endpoint


def is_work_queue_metric(*metrics: str, queues: tuple[str, ...] = QUEUES) -> Column:
    """Return a filter for the metrics of each controller's own work queue."""
    controller = label("controller")
    return scraped(*metrics) & controller.isin(*queues) & (label("name") == controller)


def is_counter() -> Column:
    """Return a filter for counter metrics, which increase monotonically between resets."""
    metric_name = F.col("metric")
    has_suffix = reduce(
        or_, (metric_name.endswith(suffix) for suffix in COUNTER_SUFFIXES)
    )
    return has_suffix & ~metric_name.endswith("_running_count")


def band(value: Column, red_threshold: float = QUEUE_DEPTH_RED_THRESHOLD) -> Column:
    """Return the gauge colour: red at or above the threshold, otherwise green (including nulls)."""
    return F.when(value >= red_threshold, "red").otherwise("green")


def latest_values(samples: DataFrame) -> DataFrame:
    """Return the current value of every operator series."""
    return series.current_values(samples.filter(scraped())).select(
        "eval_time", "metric", "label_text", "sample_ts", "value"
    )


def job_totals(samples: DataFrame) -> DataFrame:
    """Sum the current job and executor counts across the operator's pods."""
    job_metrics = (JOBS_SUBMITTED, JOBS_RUNNING, JOBS_SUCCEEDED)
    executor_metrics = (EXECUTORS_FAILED, EXECUTORS_RUNNING, EXECUTORS_SUCCEEDED)
    return (
        series.current_values(samples.filter(scraped(*job_metrics, *executor_metrics)))
        .groupBy("eval_time", "metric")
        .agg(F.sum("value").alias("total"), F.count("*").alias("series_count"))
    )


def failed_jobs(samples: DataFrame) -> DataFrame:
    """Compute submitted minus succeeded jobs where both are non-null. Running jobs count as failed."""
    return (
        series.current_values(samples.filter(scraped(JOBS_SUBMITTED, JOBS_SUCCEEDED)))
        .groupBy("eval_time")
        .agg(
            F.sum(value_for_series(metric_in(JOBS_SUBMITTED))).alias("submitted"),
            F.sum(value_for_series(metric_in(JOBS_SUCCEEDED))).alias("succeeded"),
        )
        .withColumn("failed", F.col("submitted") - F.col("succeeded"))
        .filter(F.isnotnull("failed"))
    )


def all_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase and rate of every counter, regardless of its exporter."""
    return _selected_counter_rates(samples, is_counter()).select(
        "metric", "label_text", "window_start", "increase", "rate_per_second"
    )


def is_success_duration_metric() -> Column:
    """Return a filter for the duration sum and count of successful jobs."""
    return scraped(SUCCESS_SECONDS, SUCCESS_DURATION_COUNT)


def is_queue_bucket_metric() -> Column:
    """Return a filter for the histogram buckets of queue wait time and processing time."""
    return is_work_queue_metric(QUEUE_WAIT_BUCKETS, QUEUE_WORK_BUCKETS)


def summed_rates(samples: DataFrame, selector: Column) -> DataFrame:
    """Sum ``rate`` across pods, grouped by window, metric, ``controller`` and bucket ``bound``."""
    bound = series.bucket_bound(label("le")).alias("bound")
    return (
        _selected_counter_rates(samples, selector)
        .groupBy("metric", *label_columns("controller"), "window_start", bound)
        .agg(F.sum("rate_per_second").alias("rate"))
    )


def mean_job_duration(samples: DataFrame) -> DataFrame:
    """Compute the mean duration of successful jobs per window, or null if none succeeded."""
    return mean_duration_from_rates(summed_rates(samples, is_success_duration_metric()))


def mean_duration_from_rates(rates: DataFrame) -> DataFrame:
    """Compute :func:`mean_job_duration` from :func:`summed_rates` that include the duration metrics."""

    def sum_rate(metric: str) -> Column:
        return F.sum(F.when(metric_in(metric), F.col("rate")))

    return (
        rates.groupBy("window_start")
        .agg(
            sum_rate(SUCCESS_SECONDS).alias("seconds_rate"),
            sum_rate(SUCCESS_DURATION_COUNT).alias("jobs_rate"),
        )
        .dropna()
        .withColumn("mean_seconds", F.try_divide("seconds_rate", "jobs_rate"))
    )


def queue_bucket_rates(samples: DataFrame) -> DataFrame:
    """Compute per-bucket rates of the queue wait and processing time histograms, summed across pods."""
    return (
        _selected_counter_rates(
            samples, is_queue_bucket_metric() & label("le").isNotNull()
        )
        .groupBy(
            "metric", *label_columns("controller"), "window_start", *label_columns("le")
        )
        .agg(
            F.sum("rate_per_second").alias("rate_per_second"),
            F.count("*").alias("series_count"),
        )
    )


def queue_time_quantiles(samples: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 wait and processing times for both queues."""
    return quantiles_from_rates(summed_rates(samples, is_queue_bucket_metric()))


def quantiles_from_rates(rates: DataFrame) -> DataFrame:
    """Compute :func:`queue_time_quantiles` from :func:`summed_rates` that include the queue buckets."""
    histograms = rates.filter(metric_in(QUEUE_WAIT_BUCKETS, QUEUE_WORK_BUCKETS))
    buckets = histograms.dropna(subset="bound").withColumnRenamed("rate", "cumulative")
    return series.histogram_quantiles(
        buckets, ["metric", "controller", "window_start"], QUANTILES
    )


def queue_statistics(samples: DataFrame) -> DataFrame:
    """Return the last non-null value of each queue statistic per range, or zero if all are null."""
    selector = is_work_queue_metric(
        QUEUE_ADDS, QUEUE_RETRIES, QUEUE_UNFINISHED, QUEUE_LONGEST_RUNNING
    )
    return series.last_in_range(
        samples.filter(selector), DASHBOARD_RANGE, skip_nulls=True
    ).select(
        "metric",
        "label_text",
        "range_start",
        "sample_ts",
        F.zeroifnull("value").alias("value"),
    )


def queue_depth_gauges(samples: DataFrame) -> DataFrame:
    """Return each queue's last depth per range, even if null, with its gauge colour."""
    depth_samples = samples.filter(is_work_queue_metric(QUEUE_DEPTH))
    return series.last_in_range(
        depth_samples, DASHBOARD_RANGE, skip_nulls=False
    ).select(
        "label_text",
        "range_start",
        "sample_ts",
        F.col("value").alias("depth"),
        band(F.col("value")).alias("band"),
    )


def _selected_counter_rates(samples: DataFrame, selector: Column) -> DataFrame:
    return series.counter_rates(series.to_points(samples.filter(selector)))
