"""Chart queries for running Spark applications: pods, resources, memory and schedulers.

Unless stated otherwise, each query returns one row per minute (``eval_time``) and group, computed
from the current value of each series. Missing labels are null and form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.labels import (
    label,
    label_columns,
    label_matches,
    metric_in,
    value_for_series,
)
from ringledger.functions.times import truncate_to_date
from ringledger.operators.series import current_values, finite_value

# Metric names exported by Kubernetes and by the JVM exporter of a Spark application.
POD_INFO = "kube_pod_info"
POD_LABELS = "kube_pod_labels"
RESOURCE_REQUESTS = "kube_pod_container_resource_requests"
JVM_MAX = "jvm_memory_bytes_max"
JVM_USED = "jvm_memory_bytes_used"
JVM_COMMITTED = "jvm_memory_bytes_committed"
JVM_POOL_USED = "jvm_memory_pool_bytes_used"
RESIDENT_MEMORY = "process_resident_memory_bytes"
EXECUTOR_HEAP_MAX = "spark_executor_jvm_total_max_type_gauges"
EXECUTOR_HEAP_USED = "spark_executor_jvm_total_used_type_gauges"
SCHEDULER_MESSAGES = "spark_driver_dagscheduler_messageprocessingtime_type_timers_count"
EVENTS_POSTED = "spark_driver_livelistenerbus_numeventsposted_type_counters_count"
STATUS_QUEUE_SIZE = "spark_driver_livelistenerbus_queue_appstatus_size_type_gauges"

ROLES = ("driver", "executor")
RESOURCES = ("cpu", "memory")
BYTES_PER_GIB = 2**30


def pods(*roles: str) -> Column:
    """Return a filter for the series that report 1 for each running pod with the given roles."""
    return metric_in(POD_LABELS) & label("label_spark_role").isin(*roles)


def is_spark_resource_request(
    resources: tuple[str, ...] = RESOURCES, roles: tuple[str, ...] = ROLES
) -> Column:
    """Return a filter for the resource requests of Spark containers, excluding sidecars."""
    return (
        metric_in(RESOURCE_REQUESTS)
        & label("resource").isin(*resources)
        & label("container").isin(*(f"spark-kubernetes-{role}" for role in roles))
    )


def memory_selectors() -> dict[str, Column]:
    """Return the series selector for each driver memory panel, keyed by panel name."""
    selectors = {
        "heap": metric_in(JVM_MAX, JVM_USED) & (label("area") == "heap"),
        "nonheap": metric_in(JVM_USED, JVM_COMMITTED) & (label("area") == "nonheap"),
        "pool": metric_in(JVM_POOL_USED) & label_matches("pool", "PS.*"),
        "resident": metric_in(RESIDENT_MEMORY),
    }
    return {
        name: selector & label_matches("pod", ".*driver.*")
        for name, selector in selectors.items()
    }


def running_pods(samples: DataFrame) -> DataFrame:
    """Count the driver and executor pods per namespace."""
    return (
        current_values(samples.filter(pods(*ROLES)))
        .groupBy("eval_time", *label_columns("namespace"))
        .agg(
            *(
                F.zeroifnull(F.sum(value_for_series(pods(role)))).alias(f"{role}s")
                for role in ROLES
            )
        )
    )


def resource_requests(samples: DataFrame) -> DataFrame:
    """Sum the requested cores and bytes per namespace, by role and in total."""
    role_sums = [
        F.sum(value_for_series(is_spark_resource_request(roles=(role,)))).alias(
            f"{role}_amount"
        )
        for role in ROLES
    ]
    return (
        current_values(samples.filter(is_spark_resource_request()))
        .groupBy("eval_time", *label_columns("namespace", "resource"))
        .agg(*role_sums, F.sum("value").alias("total_amount"))
    )


def resource_hours(samples: DataFrame) -> DataFrame:
    """Compute the requested core-hours and GiB-hours per namespace and date, for chargeback."""

    def sum_resource_hours(resource: str) -> Column:
        return F.zeroifnull(F.sum(value_for_series(label("resource") == resource))) / 60

    return (
        current_values(samples.filter(is_spark_resource_request()))
        .groupBy(
            truncate_to_date("eval_time").alias("usage_date"),
            *label_columns("namespace"),
        )
        .agg(
            sum_resource_hours("cpu").alias("core_hours"),
            (sum_resource_hours("memory") / BYTES_PER_GIB).alias("gib_hours"),
        )
    )


def memory_series(samples: DataFrame) -> DataFrame:
    """Return the driver memory series, each tagged with its ``panel``."""
    panel = F.coalesce(
        *(F.when(selector, name) for name, selector in memory_selectors().items())
    )
    # The panel filter implies this one, but only the metric name filter can be pushed down to the scan.
    is_memory_metric = metric_in(
        JVM_MAX, JVM_USED, JVM_COMMITTED, JVM_POOL_USED, RESIDENT_MEMORY
    )
    return current_values(samples.filter(is_memory_metric & panel.isNotNull())).select(
        "eval_time", "metric", "label_text", panel.alias("panel"), "value"
    )


def executor_heap_usage(samples: DataFrame) -> DataFrame:
    """Return the used and maximum heap size of each executor."""
    metrics = {"max_bytes": EXECUTOR_HEAP_MAX, "used_bytes": EXECUTOR_HEAP_USED}
    return _pivot_metrics(samples, metrics, "app_namespace", "app_id", "executor_id")


def scheduler_activity(samples: DataFrame) -> DataFrame:
    """Each application's scheduler messages, posted events and status queue size."""
    metrics = {
        "messages": SCHEDULER_MESSAGES,
        "events_posted": EVENTS_POSTED,
        "queue_size": STATUS_QUEUE_SIZE,
    }
    return _pivot_metrics(samples, metrics, "app_namespace", "app_id")


def memory_sizing(samples: DataFrame) -> DataFrame:
    """Return one row per driver pod with its requested memory and peak usage."""
    selectors = {
        "requested_bytes": is_spark_resource_request(("memory",), ("driver",)),
        "peak_resident_bytes": metric_in(RESIDENT_MEMORY),
        "peak_heap_bytes": metric_in(JVM_USED) & (label("area") == "heap"),
    }
    return (
        samples.filter(metric_in(RESOURCE_REQUESTS, RESIDENT_MEMORY, JVM_USED))
        .filter(finite_value().isNotNull())
        .groupBy(*label_columns("namespace", "pod"))
        .agg(
            *(
                F.max(value_for_series(selector)).alias(name)
                for name, selector in selectors.items()
            )
        )
        .dropna(subset=["namespace", "pod", "requested_bytes"])
        .withColumn(
            "used_share", F.try_divide("peak_resident_bytes", "requested_bytes")
        )
    )


def _pivot_metrics(
    samples: DataFrame, metrics: dict[str, str], *labels: str
) -> DataFrame:
    """Pivot to one column per metric, taking the maximum when several series share the labels."""
    return (
        current_values(samples.filter(metric_in(*metrics.values())))
        .groupBy("eval_time", *label_columns(*labels))
        .agg(
            *(
                F.max(value_for_series(metric_in(metric))).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
