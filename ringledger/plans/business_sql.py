"""DuckDB reference SQL for the queries in :mod:`ringledger.plans.business`."""

from ringledger.plans.quality_sql import DUPLICATE_CALLS
from ringledger.plans.reports_sql import CALLS, RISK_LEVEL

CALL_MONTH = "CAST(date_trunc('month', call_start_time) AS DATE)"
DECIMAL_REVENUE = "CAST(coalesce(sum(cost), 0) AS DECIMAL(20, 2))"

HOURLY_SUMMARIES = f"""
WITH calls AS (
    SELECT *, date_trunc('hour', call_start_time) AS window_start,
           count(*) OVER (PARTITION BY window_start, customer_id) AS own_calls
    FROM {CALLS} WHERE call_start_time IS NOT NULL
)
SELECT window_start, count(*) AS total_records, count(DISTINCT [customer_id]) AS unique_customers,
       coalesce(sum(cost), 0) AS total_revenue,
       coalesce(avg(duration_seconds), 0) AS avg_call_duration_seconds,
       count(DISTINCT [customer_id]) FILTER (own_calls < 5) AS high_churn_risk_customers
FROM calls GROUP BY window_start
"""

PEAK_CONCURRENT_CALLS = """
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('day', call_start_time), call_end_time, INTERVAL 1 DAY))
              AS midnight
    FROM cdr_records WHERE call_end_time > call_start_time
), changes AS (
    SELECT service_type, midnight, greatest(call_start_time, midnight) AS instant, 1 AS step
    FROM pieces
    UNION ALL SELECT service_type, midnight, call_end_time, -1 FROM pieces
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY service_type, midnight ORDER BY instant) AS level
    FROM changes
)
SELECT service_type, CAST(midnight AS DATE) AS call_date, CAST(level AS BIGINT) AS peak_calls,
       instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY service_type, midnight ORDER BY level DESC, instant) = 1
"""

REVENUE_CUBE = f"""
SELECT CAST(grouping(call_month, service_type, call_type) AS INTEGER) AS totalled,
       call_month, service_type, call_type, count(*) AS total_calls,
       count(DISTINCT customer_id) AS unique_customers, {DECIMAL_REVENUE} AS total_revenue
FROM (SELECT *, {CALL_MONTH} AS call_month FROM cdr_records)
GROUP BY CUBE (call_month, service_type, call_type) HAVING count(*) > 0
"""

DAILY_REVENUE_TREND = f"""
WITH calls AS (
    SELECT *, CAST(call_start_time AS DATE) AS started_on FROM cdr_records
    WHERE call_start_time IS NOT NULL
), dates AS (
    SELECT CAST(unnest(generate_series(min(started_on), max(started_on), INTERVAL 1 DAY)) AS DATE)
           AS call_date
    FROM calls
), daily AS (
    SELECT grid.service_type, call_date, count(cdr_id) AS calls, {DECIMAL_REVENUE} AS revenue
    FROM (FROM (SELECT DISTINCT service_type FROM calls), dates) grid
    LEFT JOIN calls
      ON started_on = call_date AND calls.service_type IS NOT DISTINCT FROM grid.service_type
    GROUP BY ALL
)
SELECT *, CAST(sum(revenue) OVER (by_date ROWS 6 PRECEDING) AS DECIMAL(20, 2)) AS revenue_7d,
       CAST(sum(revenue) OVER in_month AS DECIMAL(20, 2)) AS month_to_date,
       CAST(revenue - lag(revenue, 7) OVER by_date AS DECIMAL(20, 2)) AS week_change
FROM daily
WINDOW by_date AS (PARTITION BY service_type ORDER BY call_date),
       in_month AS (PARTITION BY service_type, date_trunc('month', call_date) ORDER BY call_date)
"""

TOP_CUSTOMERS_BY_SERVICE = f"""
SELECT call_month, service_type,
       CAST(row_number() OVER (PARTITION BY call_month, service_type
                               ORDER BY total_spent DESC, customer_id) AS INTEGER) AS place,
       customer_id, total_spent, total_calls
FROM (SELECT {CALL_MONTH} AS call_month, service_type, customer_id,
             {DECIMAL_REVENUE} AS total_spent, count(*) AS total_calls
      FROM cdr_records
      WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL AND cost IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
"""

REVENUE_BY_PLAN = f"""
SELECT customers.customer_id IS NOT NULL AS known, plan_type, status,
       count(DISTINCT customers.customer_id) AS customer_count,
       count(DISTINCT cdr_records.customer_id) AS calling_customers,
       count(cdr_id) AS total_calls, {DECIMAL_REVENUE} AS total_revenue,
       CAST(total_revenue AS DOUBLE) / nullif(customer_count, 0) AS revenue_per_customer
FROM customers FULL JOIN cdr_records ON customers.customer_id = cdr_records.customer_id
GROUP BY known, plan_type, status
"""

MONTHLY_STATEMENTS = f"""
WITH records AS (
    SELECT *, cdr_id IN (SELECT cdr_id FROM ({DUPLICATE_CALLS})) AS again FROM cdr_records
    WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL
)
SELECT customer_id, {CALL_MONTH} AS call_month, count(*) FILTER (NOT again) AS calls,
       count(*) FILTER (NOT again AND cost IS NULL) AS unpriced_calls,
       CAST(coalesce(sum(cost) FILTER (NOT again AND cost > 0), 0) AS DECIMAL(20, 2)) AS charges,
       CAST(coalesce(-sum(cost) FILTER (NOT again AND cost < 0), 0) AS DECIMAL(20, 2)) AS credits,
       CAST(charges - credits AS DECIMAL(20, 2)) AS amount_due,
       count(*) FILTER (again) AS repeated_records,
       CAST(coalesce(sum(cost) FILTER (again), 0) AS DECIMAL(20, 2)) AS repeated_amount
FROM records GROUP BY customer_id, call_month
"""

RETENTION_LIST = """
SELECT customer_id, name, phone_number, plan_type,
       count(*) FILTER (call_start_time >= TIMESTAMP '2025-02-01') AS recent_calls,
       max(call_start_time) AS last_call_time,
       CAST(coalesce(sum(cost) FILTER (call_start_time < TIMESTAMP '2025-02-01'), 0)
            AS DECIMAL(20, 2)) AS earlier_revenue
FROM customers
LEFT JOIN (FROM cdr_records WHERE call_start_time < TIMESTAMP '2025-03-01') USING (customer_id)
WHERE regexp_full_match(status, ' *[Aa][Cc][Tt][Ii][Vv][Ee] *')
GROUP BY ALL HAVING recent_calls < 5
"""

CHURN_LEVEL_TRANSITIONS = f"""
WITH active AS (
    SELECT customer_id, {CALL_MONTH} AS call_month, {RISK_LEVEL} AS level FROM cdr_records
    WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(call_month), max(call_month), INTERVAL 1 MONTH)) AS DATE)
           AS call_month
    FROM active
), moves AS (
    SELECT call_month, coalesce(level, 'Silent') AS to_level,
           lag(to_level) OVER (PARTITION BY customer_id ORDER BY call_month) AS from_level
    FROM (FROM (SELECT DISTINCT customer_id FROM active), calendar)
    LEFT JOIN active USING (customer_id, call_month)
)
SELECT call_month, from_level, to_level, count(*) AS customer_count
FROM moves WHERE from_level IS NOT NULL GROUP BY ALL
"""

COHORT_ACTIVITY = f"""
WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
    FROM customers
), calls AS (
    SELECT customer_id, {CALL_MONTH} AS call_month, cdr_id, cost
    FROM cdr_records JOIN members USING (customer_id) WHERE call_start_time IS NOT NULL
)
SELECT cohort_month, call_month, count(DISTINCT customer_id) AS cohort_size,
       count(DISTINCT customer_id) FILTER (cdr_id IS NOT NULL) AS active_customers,
       active_customers / cohort_size AS active_share, {DECIMAL_REVENUE} AS revenue
FROM (FROM members, (SELECT DISTINCT call_month FROM calls))
LEFT JOIN calls USING (customer_id, call_month)
GROUP BY cohort_month, call_month
"""
