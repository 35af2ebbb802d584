"""Chart, dashboard and hourly rollup queries over ``metric_samples``."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.jobs.rollups import roll_up_metrics
from ringledger.monitoring import applications, dashboards, job_operator, scrapes
from ringledger.sources.tables import read_table
from ringledger.workspace import new_temp_path


def application_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all application dashboard panels: pods, resource requests, memory and schedulers."""
    return dashboards.application_dashboard(_read_samples(spark, data_dir))


def operator_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all operator dashboard panels: job counts, durations and both work queues."""
    return dashboards.operator_dashboard(_read_samples(spark, data_dir))


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the namespaces, pods and endpoints that populate the dashboard dropdowns."""
    return dashboards.dropdown_values(_read_samples(spark, data_dir))


def running_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count driver and executor pods per namespace and minute."""
    return applications.running_pods(_read_samples(spark, data_dir))


def resource_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum requested cores and memory per namespace and minute."""
    return applications.resource_requests(_read_samples(spark, data_dir))


def namespace_resource_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum requested core-hours and GiB-hours per namespace and date, for cost chargeback."""
    return applications.resource_hours(_read_samples(spark, data_dir))


def metric_regex_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the memory series of driver pods by matching label patterns."""
    return applications.memory_series(_read_samples(spark, data_dir))


def executor_heap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each executor's used and maximum heap per minute, to detect memory pressure."""
    return applications.executor_heap_usage(_read_samples(spark, data_dir))


def scheduler_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduler and listener bus metrics per application and minute, to detect backlogs."""
    return applications.scheduler_activity(_read_samples(spark, data_dir))


def driver_memory_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver pod's requested memory with its peak usage, to right-size jobs."""
    return applications.memory_sizing(_read_samples(spark, data_dir))


def metric_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each operator series per minute."""
    return job_operator.latest_values(_read_samples(spark, data_dir))


def metric_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum job and executor counts across all operator pods per minute."""
    return job_operator.job_totals(_read_samples(spark, data_dir))


def failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted minus succeeded jobs per minute, which the dashboard shows as failed."""
    return job_operator.failed_jobs(_read_samples(spark, data_dir))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's rate over sliding five-minute windows, handling counter resets."""
    return job_operator.all_counter_rates(_read_samples(spark, data_dir))


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration of successful jobs per window as a ratio of two counter rates."""
    return job_operator.mean_job_duration(_read_samples(spark, data_dir))


def bucket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work queue histogram rates per bucket and window, used to estimate percentiles."""
    return job_operator.queue_bucket_rates(_read_samples(spark, data_dir))


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time and processing time percentiles per work queue and window."""
    return job_operator.queue_time_quantiles(_read_samples(spark, data_dir))


def last_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value of each work queue metric per time range, for stat panels."""
    return job_operator.queue_statistics(_read_samples(spark, data_dir))


def threshold_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work queue's latest depth per time range, banded red if >= 80, else green."""
    return job_operator.queue_depth_gauges(_read_samples(spark, data_dir))


def metric_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all series and write them to an hourly table for long-term retention."""
    return roll_up_metrics(
        _read_samples(spark, data_dir), new_temp_path(spark, "hourly-metrics")
    )


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and conflicting samples, longest gap and resets per series."""
    return scrapes.series_health(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
