"""DuckDB SQL equivalents of the final tables produced by :mod:`ringledger.plans.streams`."""

from ringledger.plans.business_sql import DECIMAL_REVENUE
from ringledger.plans.extracts_sql import ETL_FULL_RUN
from ringledger.plans.lake_sql import LAKE_MERGE_RUNS
from ringledger.plans.monitoring_sql import IS_MAIN_ENDPOINT, SERIES_CTES
from ringledger.plans.reports_sql import RISK_LEVEL

STREAM_CDR_INGEST = f"""
SELECT * EXCLUDE (run_folder), CAST(left(call_start_time, 10) AS DATE) AS call_date
FROM ({ETL_FULL_RUN})
"""

STREAM_HOURLY_SERVICE_METRICS = """
SELECT date_trunc('hour', call_start_time) AS window_start, service_type, count(*) AS total_calls,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(duration_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(cost) AS DECIMAL(20, 2)) AS total_revenue
FROM cdr_records WHERE call_start_time IS NOT NULL GROUP BY ALL
"""

STREAM_CHURN_RISK = f"""
SELECT customer_id, count(*) AS total_calls, CAST(sum(cost) AS DECIMAL(20, 2)) AS total_spent,
       count(DISTINCT service_type) AS service_types_used,
       count(DISTINCT call_type) AS call_types_used,
       max(call_start_time) AS last_call_time, {RISK_LEVEL} AS churn_risk_level
FROM cdr_records GROUP BY customer_id
"""

STREAM_PLAN_REVENUE = f"""
SELECT CAST(call_start_time AS DATE) AS call_date, customers.customer_id IS NOT NULL AS known,
       plan_type, count(*) AS total_calls, {DECIMAL_REVENUE} AS total_revenue
FROM cdr_records LEFT JOIN customers ON cdr_records.customer_id = customers.customer_id
GROUP BY ALL
"""

STREAM_CALL_SESSIONS = f"""
WITH gaps AS (
    SELECT *, call_start_time > lag(call_start_time) OVER (
        PARTITION BY customer_id ORDER BY call_start_time) + INTERVAL 30 MINUTE AS opens
    FROM cdr_records WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY customer_id ORDER BY call_start_time) AS number
    FROM gaps
)
SELECT customer_id, min(call_start_time) AS first_start, max(call_start_time) AS last_start,
       count(*) AS calls, {DECIMAL_REVENUE} AS total_cost
FROM numbered GROUP BY customer_id, number
"""

STREAM_LAKE_REVENUE = f"""
SELECT service_type, count(*) AS total_calls, count(*) - count(cost) AS unpriced_calls,
       sum(CAST(cost AS DOUBLE)) AS total_revenue
FROM ({LAKE_MERGE_RUNS}) GROUP BY service_type
"""

STREAM_COUNTER_RATE = f"""{SERIES_CTES}
SELECT metric, labels['controller'] AS controller, window_start, sum(rate) AS rate_per_second,
       count(*) AS series_count
FROM rates
WHERE metric IN ('workqueue_adds_total', 'workqueue_retries_total') AND {IS_MAIN_ENDPOINT}
  AND window_start = time_bucket(INTERVAL 5 MINUTE, window_start)
GROUP BY ALL
"""

STREAM_QUEUE_DEPTH_ALERTS = f"""{SERIES_CTES}, gaps AS (
    SELECT *, lag(value) OVER in_order < 80
              OR ts > lag(ts) OVER in_order + INTERVAL 5 MINUTE AS opens
    FROM points WHERE metric = 'workqueue_depth' AND {IS_MAIN_ENDPOINT}
    WINDOW in_order AS (PARTITION BY labels ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY labels ORDER BY ts) AS number FROM gaps
)
SELECT label_text, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
       max(value) AS peak_depth
FROM numbered WHERE value >= 80 GROUP BY labels, label_text, number
"""
