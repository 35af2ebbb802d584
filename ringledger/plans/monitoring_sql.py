"""DuckDB SQL equivalents of the queries in :mod:`ringledger.plans.monitoring`."""

IS_MAIN_ENDPOINT = "labels['endpoint'] = 'metrics'"
IS_WORK_QUEUE = f"""
{IS_MAIN_ENDPOINT} AND labels['name'] = labels['controller'] AND labels['controller']
IN ('spark-application-controller', 'scheduled-spark-application-controller')
"""
IS_SPARK_REQUEST = """
metric = 'kube_pod_container_resource_requests' AND labels['resource'] IN ('cpu', 'memory')
AND labels['container'] IN ('spark-kubernetes-driver', 'spark-kubernetes-executor')
"""
IS_COUNTER = """
regexp_matches(metric, '_(total|sum|bucket|count)$') AND NOT ends_with(metric, '_running_count')
"""

# Shared CTEs for the queries below: samples, points, instants and rates.
SERIES_CTES = """
WITH samples AS (
    SELECT ts, metric, map_from_entries(entries) AS labels,
           coalesce(array_to_string([e.key || '=' || e.value FOR e IN entries], ','), '')
           AS label_text,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM (SELECT *, list_sort([e FOR e IN map_entries(labels) IF e.value IS NOT NULL]) AS entries
          FROM metric_samples)
), points AS (
    SELECT metric, labels, label_text, ts, max(value) AS value
    FROM samples WHERE value IS NOT NULL GROUP BY ALL
), nearby AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(-5, 6))) AS tick FROM points
), instants AS (
    SELECT metric, labels, label_text, tick AS eval_time,
           max(ts) AS sample_ts, arg_max(value, ts) AS value
    FROM nearby WHERE ts <= tick AND ts > tick - INTERVAL 5 MINUTE GROUP BY ALL
), rates AS (
    SELECT metric, labels, label_text, tick AS window_start,
           sum(if(value < earlier, value, value - earlier)) AS increase,
           increase * 1e6 / (epoch_us(max(ts)) - epoch_us(min(ts))) AS rate
    FROM (SELECT *, lag(value) OVER (PARTITION BY metric, labels, tick ORDER BY ts) AS earlier
          FROM nearby WHERE ts >= tick AND ts < tick + INTERVAL 5 MINUTE)
    GROUP BY metric, labels, label_text, tick HAVING count(*) > 1
)
"""

LABEL_VALUES = f"""
SELECT DISTINCT * FROM (
    SELECT 'namespace' AS label, labels['namespace'] AS label_value FROM metric_samples
    WHERE metric = 'kube_pod_info'
    UNION ALL SELECT 'pod', labels['pod'] FROM metric_samples
    WHERE metric = 'spark_application_submit_count' AND {IS_MAIN_ENDPOINT}
    UNION ALL SELECT 'endpoint', labels['endpoint'] FROM metric_samples
    WHERE metric = 'spark_application_submit_count'
) WHERE label_value <> ''
"""

RUNNING_PODS = f"""{SERIES_CTES}
SELECT eval_time, labels['namespace'] AS namespace,
       sum(if(labels['label_spark_role'] = 'driver', value, 0)) AS drivers,
       sum(if(labels['label_spark_role'] = 'executor', value, 0)) AS executors
FROM instants
WHERE metric = 'kube_pod_labels' AND labels['label_spark_role'] IN ('driver', 'executor')
GROUP BY ALL
"""

RESOURCE_REQUESTS = f"""{SERIES_CTES}
SELECT eval_time, labels['namespace'] AS namespace, labels['resource'] AS resource,
       sum(value) FILTER (labels['container'] = 'spark-kubernetes-driver') AS driver_amount,
       sum(value) FILTER (labels['container'] = 'spark-kubernetes-executor') AS executor_amount,
       sum(value) AS total_amount
FROM instants WHERE {IS_SPARK_REQUEST} GROUP BY ALL
"""

NAMESPACE_RESOURCE_HOURS = f"""{SERIES_CTES}
SELECT CAST(eval_time AS DATE) AS usage_date, labels['namespace'] AS namespace,
       sum(if(labels['resource'] = 'cpu', value, 0)) / 60 AS core_hours,
       sum(if(labels['resource'] = 'memory', value, 0)) / 60 / pow(2, 30) AS gib_hours
FROM instants WHERE {IS_SPARK_REQUEST} GROUP BY ALL
"""

METRIC_REGEX_SELECT = f"""{SERIES_CTES}
SELECT eval_time, metric, label_text,
       CASE WHEN metric IN ('jvm_memory_bytes_max', 'jvm_memory_bytes_used')
                 AND labels['area'] = 'heap' THEN 'heap'
            WHEN metric IN ('jvm_memory_bytes_committed', 'jvm_memory_bytes_used')
                 AND labels['area'] = 'nonheap' THEN 'nonheap'
            WHEN metric = 'jvm_memory_pool_bytes_used' AND labels['pool'] LIKE 'PS%' THEN 'pool'
            WHEN metric = 'process_resident_memory_bytes' THEN 'resident' END AS panel,
       value
FROM instants WHERE labels['pod'] LIKE '%driver%' AND panel IS NOT NULL
"""

EXECUTOR_HEAP_USAGE = f"""{SERIES_CTES}
SELECT eval_time, labels['app_namespace'] AS app_namespace, labels['app_id'] AS app_id,
       labels['executor_id'] AS executor_id,
       max(value) FILTER (metric = 'spark_executor_jvm_total_max_type_gauges') AS max_bytes,
       max(value) FILTER (metric = 'spark_executor_jvm_total_used_type_gauges') AS used_bytes
FROM instants GROUP BY ALL HAVING coalesce(max_bytes, used_bytes) IS NOT NULL
"""

SCHEDULER_ACTIVITY = f"""{SERIES_CTES}
SELECT eval_time, labels['app_namespace'] AS app_namespace, labels['app_id'] AS app_id,
       max(value) FILTER (
           metric = 'spark_driver_dagscheduler_messageprocessingtime_type_timers_count'
       ) AS messages,
       max(value) FILTER (
           metric = 'spark_driver_livelistenerbus_numeventsposted_type_counters_count'
       ) AS events_posted,
       max(value) FILTER (
           metric = 'spark_driver_livelistenerbus_queue_appstatus_size_type_gauges'
       ) AS queue_size
FROM instants GROUP BY ALL HAVING coalesce(messages, events_posted, queue_size) IS NOT NULL
"""

DRIVER_MEMORY_SIZING = f"""{SERIES_CTES}
SELECT labels['namespace'] AS namespace, labels['pod'] AS pod,
       max(value) FILTER ({IS_SPARK_REQUEST} AND labels['resource'] = 'memory'
                          AND labels['container'] = 'spark-kubernetes-driver') AS requested_bytes,
       max(value) FILTER (metric = 'process_resident_memory_bytes') AS peak_resident_bytes,
       max(value) FILTER (metric = 'jvm_memory_bytes_used'
                          AND labels['area'] = 'heap') AS peak_heap_bytes,
       peak_resident_bytes / nullif(requested_bytes, 0) AS used_share
FROM points WHERE namespace IS NOT NULL AND pod IS NOT NULL
GROUP BY namespace, pod HAVING requested_bytes IS NOT NULL
"""

METRIC_LATEST = f"""{SERIES_CTES}
SELECT eval_time, metric, label_text, sample_ts, value FROM instants WHERE {IS_MAIN_ENDPOINT}
"""

METRIC_SUM = f"""{SERIES_CTES}
SELECT eval_time, metric, sum(value) AS total, count(*) AS series_count FROM instants
WHERE {IS_MAIN_ENDPOINT} AND metric IN (
    'spark_application_submit_count', 'spark_application_running_count',
    'spark_application_success_count', 'spark_application_executor_failure_count',
    'spark_executor_running_count', 'spark_executor_success_count')
GROUP BY ALL
"""

FAILED_JOBS = f"""
WITH totals AS ({METRIC_SUM})
SELECT eval_time, a.total AS submitted, b.total AS succeeded, a.total - b.total AS failed
FROM totals a JOIN totals b USING (eval_time)
WHERE a.metric = 'spark_application_submit_count' AND b.metric = 'spark_application_success_count'
"""

COUNTER_RATE = f"""{SERIES_CTES}
SELECT metric, label_text, window_start, increase, rate AS rate_per_second FROM rates
WHERE {IS_COUNTER}
"""

MEAN_DURATION = f"""{SERIES_CTES}
SELECT window_start,
       sum(rate) FILTER (
           metric = 'spark_application_success_execution_time_seconds_sum') AS seconds_rate,
       sum(rate) FILTER (
           metric = 'spark_application_success_execution_time_seconds_count') AS jobs_rate,
       seconds_rate / nullif(jobs_rate, 0) AS mean_seconds
FROM rates WHERE {IS_MAIN_ENDPOINT}
GROUP BY window_start HAVING seconds_rate IS NOT NULL AND jobs_rate IS NOT NULL
"""

BUCKET_RATES = f"""{SERIES_CTES}
SELECT metric, labels['controller'] AS controller, window_start, labels['le'] AS le,
       sum(rate) AS rate_per_second, count(*) AS series_count
FROM rates
WHERE metric IN ('workqueue_queue_duration_seconds_bucket',
                 'workqueue_work_duration_seconds_bucket')
  AND {IS_WORK_QUEUE} AND le IS NOT NULL
GROUP BY ALL
"""

HISTOGRAM_QUANTILES = rf"""
WITH buckets AS (
    SELECT metric, controller, window_start, TRY_CAST(le AS DOUBLE) AS bound,
           sum(rate_per_second) AS weight
    FROM ({BUCKET_RATES})
    WHERE regexp_full_match(le, '\+Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') GROUP BY ALL
), ladder AS (
    SELECT *, lag(bound, 1, 0) OVER upwards AS low, lag(weight, 1, 0) OVER upwards AS below,
           max(weight) FILTER (isinf(bound)) OVER whole AS total,
           max(bound) FILTER (isfinite(bound)) OVER whole AS highest
    FROM buckets
    WINDOW whole AS (PARTITION BY metric, controller, window_start),
           upwards AS (PARTITION BY metric, controller, window_start ORDER BY bound)
), reached AS (
    SELECT *, if(isinf(bound), highest,
                 low + (bound - low) * (total * q - below) / (weight - below)) AS estimate
    FROM (SELECT *, unnest([0.5, 0.9, 0.99]) AS q FROM ladder)
    WHERE total > 0 AND highest IS NOT NULL AND weight >= total * q * (1 - 1e-9)
)
SELECT metric, controller, window_start, arg_min(estimate, bound) FILTER (q = 0.5) AS p50,
       arg_min(estimate, bound) FILTER (q = 0.9) AS p90,
       arg_min(estimate, bound) FILTER (q = 0.99) AS p99
FROM reached GROUP BY ALL
"""

LAST_NOT_NULL = f"""{SERIES_CTES}
SELECT metric, label_text, time_bucket(INTERVAL 15 MINUTE, ts) AS range_start,
       if(value IS NULL, NULL, ts) AS sample_ts, coalesce(value, 0) AS value
FROM samples
WHERE {IS_WORK_QUEUE} AND metric IN (
    'workqueue_adds_total', 'workqueue_retries_total', 'workqueue_unfinished_work_seconds',
    'workqueue_longest_running_processor_seconds')
QUALIFY row_number() OVER (PARTITION BY metric, labels, range_start
                           ORDER BY sample_ts DESC NULLS LAST, samples.value DESC) = 1
"""

THRESHOLD_BAND = f"""{SERIES_CTES}
SELECT label_text, time_bucket(INTERVAL 15 MINUTE, ts) AS range_start, ts AS sample_ts,
       value AS depth, if(value >= 80, 'red', 'green') AS band
FROM samples WHERE {IS_WORK_QUEUE} AND metric = 'workqueue_depth'
QUALIFY row_number() OVER (PARTITION BY labels, range_start
                           ORDER BY ts DESC, value DESC NULLS LAST) = 1
"""

METRIC_HOURLY_ROLLUP = f"""{SERIES_CTES}
SELECT metric, label_text, date_trunc('hour', ts) AS hour_start, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS last_value
FROM points GROUP BY metric, labels, label_text, hour_start
"""

SERIES_HEALTH = f"""{SERIES_CTES}, moves AS (
    SELECT metric, labels, max(pause) AS pause, count(*) FILTER (dropped) AS drops
    FROM (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) / 1e6 AS pause,
                 value < lag(value) OVER in_order AS dropped
          FROM points WINDOW in_order AS (PARTITION BY metric, labels ORDER BY ts))
    GROUP BY metric, labels
), compared AS (
    SELECT *, value < max(value) OVER (PARTITION BY metric, labels, ts) AS overruled FROM samples
)
SELECT metric, label_text, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
       count(*) - count(value) AS unusable_samples,
       count(*) - count(DISTINCT ts) AS repeated_samples,
       count(DISTINCT ts) FILTER (overruled) AS conflicts, pause AS longest_pause_seconds,
       CASE WHEN {IS_COUNTER} THEN coalesce(drops, 0) END AS restarts
FROM compared LEFT JOIN moves USING (metric, labels)
GROUP BY metric, labels, label_text, pause, drops
"""
