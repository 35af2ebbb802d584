"""DuckDB SQL equivalents of the queries in :mod:`ringledger.plans.quality`."""

from ringledger.plans.canonical_sql import LEGACY_COLUMNS
from ringledger.schemas import SOURCE_CALLS

CDR_VALIDATION = """
SELECT cdr_id, 'missing_value' AS rule FROM cdr_records
WHERE customer_id IS NULL OR call_start_time IS NULL OR call_end_time IS NULL
   OR duration_seconds IS NULL OR cost IS NULL
UNION ALL SELECT cdr_id, 'unknown_customer' FROM cdr_records
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT cdr_id, 'ends_before_start' FROM cdr_records WHERE call_end_time < call_start_time
UNION ALL SELECT cdr_id, 'negative_duration' FROM cdr_records WHERE duration_seconds < 0
UNION ALL SELECT cdr_id, 'duration_mismatch' FROM cdr_records
WHERE abs(epoch_us(call_end_time) - epoch_us(call_start_time)
          - CAST(duration_seconds AS BIGINT) * 1000000) > 1000000
"""

CDR_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_values,
           count(*) FILTER (regexp_full_match(CAST({name} AS VARCHAR), ' *')) AS blank_values,
           count(DISTINCT {name}) AS distinct_values,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM cdr_records GROUP BY {name})) AS top_value_rows
    FROM cdr_records
    """ for name in SOURCE_CALLS.names)

DUPLICATE_CALLS = """
SELECT cdr_id, min(cdr_id) OVER same_call AS original_cdr_id, customer_id, cost
FROM cdr_records WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL
WINDOW same_call AS (PARTITION BY customer_id, call_start_time, call_end_time, duration_seconds,
                                  call_type, service_type, cost, destination_number)
QUALIFY cdr_id > original_cdr_id
"""

OVERLAPPING_CALLS = """
WITH talks AS (
    SELECT cdr_id, customer_id, call_start_time AS opens, call_end_time AS closes,
           cdr_id > min(cdr_id) OVER (
               PARTITION BY customer_id, call_start_time, call_end_time, duration_seconds,
                            call_type, service_type, cost, destination_number) AS is_repeat
    FROM cdr_records
    WHERE lower(trim(call_type, ' ')) IN ('voice', 'video') AND call_end_time > call_start_time
), found AS (
    SELECT own.cdr_id, own.customer_id, own.opens AS call_start_time,
           other.cdr_id AS earlier_cdr_id,
           (epoch_us(least(own.closes, other.closes)) - epoch_us(own.opens)) / 1e6
               AS overlap_seconds,
           own.is_repeat
    FROM talks own JOIN talks other ON own.customer_id = other.customer_id
     AND other.opens <= own.opens AND own.opens < other.closes
    WHERE other.opens < own.opens OR other.cdr_id < own.cdr_id
    QUALIFY row_number() OVER (
        PARTITION BY own.cdr_id ORDER BY other.closes DESC, other.cdr_id DESC) = 1
)
SELECT found.*,
       count(*) FILTER (NOT is_repeat) OVER (PARTITION BY customer_id) / originals
           AS customer_overlap_share
FROM found
JOIN (SELECT customer_id, count(*) AS originals FROM talks WHERE NOT is_repeat GROUP BY 1)
USING (customer_id)
"""

LATE_CALLS_MISSED = """
SELECT CAST(call_start_time AS DATE) AS call_date, service_type, count(*) AS calls,
       count(*) FILTER (missed) AS missed_calls,
       CAST(coalesce(sum(cost) FILTER (missed), 0) AS DECIMAL(20, 2)) AS missed_revenue
FROM (SELECT *, call_start_time IS NULL
                OR created_at >= date_trunc('hour', call_start_time) + INTERVAL 1 HOUR AS missed
      FROM cdr_records)
GROUP BY ALL
"""

ARRIVAL_DELAYS = "UNION ALL".join(f"""
    SELECT {minutes} AS wait_minutes, count(*) FILTER (waiting) AS outstanding_calls,
           avg(CAST(waiting AS INTEGER)) AS outstanding_share,
           CAST(coalesce(sum(cost) FILTER (waiting), 0) AS DECIMAL(20, 2)) AS outstanding_revenue
    FROM (SELECT cost, created_at >= call_start_time + INTERVAL {minutes} MINUTE AS waiting
          FROM cdr_records)
    """ for minutes in (1, 5, 15, 60, 360, 1440, 4320, 10080))

LEGACY_CAST_LOSSES = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, {name != "destination_number"} AS in_source,
           count(text) AS filled_values, count(text) - count(value) AS lost_values,
           min(text) FILTER (value IS NULL) AS example
    FROM (SELECT to_json(raw) ->> '{name}' AS text, {name} AS value
          FROM (SELECT cdr_legacy AS raw, {LEGACY_COLUMNS} FROM cdr_legacy))
    """ for name in SOURCE_CALLS.names)
