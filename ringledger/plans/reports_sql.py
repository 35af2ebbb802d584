"""DuckDB SQL equivalents of the queries in :mod:`ringledger.plans.reports`."""

# Casting via VARCHAR yields the nearest 32-bit float regardless of the decimal's size.
STORED_COST = "CAST(CAST(cost AS VARCHAR) AS FLOAT)"
CALLS = f"(SELECT * REPLACE (CAST({STORED_COST} AS DOUBLE) AS cost) FROM cdr_records)"
RISK_LEVEL = (
    "CASE WHEN count(*) < 5 THEN 'High' WHEN count(*) < 10 THEN 'Medium' ELSE 'Low' END"
)

REVENUE_BY_SERVICE = f"""
SELECT service_type, sum(cost) AS total_revenue, avg(cost) AS avg_revenue_per_call,
       count(*) AS total_calls, count(DISTINCT customer_id) AS unique_customers
FROM {CALLS} GROUP BY service_type ORDER BY total_revenue DESC NULLS LAST
"""

REVENUE_BY_CALL_TYPE = f"""
SELECT call_type, sum(cost) AS total_revenue, avg(cost) AS avg_revenue_per_call,
       count(*) AS total_calls
FROM {CALLS} GROUP BY call_type ORDER BY total_revenue DESC NULLS LAST
"""

SERVICE_METRICS = f"""
SELECT service_type, count(*) AS total_calls, count(DISTINCT customer_id) AS unique_customers,
       sum(duration_seconds / 60) AS total_minutes, avg(duration_seconds / 60) AS avg_call_duration,
       sum(cost) AS total_revenue, avg(cost) AS avg_cost_per_call
FROM {CALLS} GROUP BY service_type ORDER BY total_revenue DESC NULLS LAST
"""

CUSTOMER_USAGE = f"""
SELECT customer_id, count(*) AS total_calls, sum(duration_seconds / 60) AS total_minutes,
       sum(cost) AS total_spent, count(DISTINCT service_type) AS service_types_used,
       count(DISTINCT call_type) AS call_types_used
FROM {CALLS} GROUP BY customer_id ORDER BY total_spent DESC NULLS LAST
"""

CHURN_RISK = f"""
SELECT customer_id, count(*) AS total_calls, sum(cost) AS total_spent,
       count(DISTINCT service_type) AS service_types_used,
       count(DISTINCT call_type) AS call_types_used, {RISK_LEVEL} AS churn_risk_level
FROM {CALLS} GROUP BY customer_id
"""

CUSTOMER_ACTIVITY = f"SELECT * EXCLUDE (churn_risk_level) FROM ({CHURN_RISK})"

HIGH_RISK_CUSTOMERS = f"SELECT * FROM ({CHURN_RISK}) WHERE total_calls < 5"

SUMMARY = f"""
SELECT count(*) AS total_records,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM cdr_records)) AS unique_customers,
       coalesce(sum(cost), 0) AS total_revenue,
       coalesce(avg(duration_seconds), 0) AS avg_call_duration_seconds,
       (SELECT count(*) FROM ({HIGH_RISK_CUSTOMERS})) AS high_churn_risk_customers
FROM {CALLS}
"""

CALL_MINUTES = """
SELECT cdr_id, customer_id, duration_seconds, duration_seconds / 60 AS call_duration_minutes
FROM cdr_records
"""

DISTINCT_CUSTOMERS = "SELECT DISTINCT customer_id FROM cdr_records"
