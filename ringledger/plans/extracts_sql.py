"""DuckDB SQL equivalents of the queries in :mod:`ringledger.plans.extracts`."""

from ringledger.plans import reports_sql
from ringledger.plans.business_sql import DECIMAL_REVENUE
from ringledger.plans.canonical_sql import (
    CANONICAL_CUSTOMERS,
    LEGACY_COLUMNS,
    canonical_calls_sql,
    format_timestamp,
)
from ringledger.plans.lake_sql import LATEST_RUN_SCAN, NEWEST_CALL_OBJECT
from ringledger.plans.reports_sql import STORED_COST


def _start_time_filter(start: str, end: str) -> str:
    return f"call_start_time >= TIMESTAMP '{start}' AND call_start_time < TIMESTAMP '{end}'"


def _rewrite_for_run(query: str) -> str:
    """Rewrite a report query to read from the ``run`` relation instead of ``cdr_records``."""
    return query.replace("cdr_records", "run")


def _unpivot_report(name: str, key: str, query: str) -> str:
    return f"""
    SELECT '{name}' AS report, {key} AS group_key, measure, value
    FROM (SELECT {key}, CAST(COLUMNS(* EXCLUDE ({key})) AS DOUBLE) FROM ({_rewrite_for_run(query)}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({key}))))
    """


ETL_FULL_RUN = f"""
SELECT *, 'cdr-data/2025/03/06/run_20250306_000000' AS run_folder FROM ({canonical_calls_sql()})
"""

ETL_INCREMENTAL_RUN = f"""
SELECT *, 'cdr-data/2024/12/31/run_20250101_003000' AS run_folder
FROM ({canonical_calls_sql(_start_time_filter("2024-12-31 23:30:00", "2025-01-01 00:30:00"))})
"""

ETL_MANIFEST = """
WITH runs(run_id, extract_mode, opens, closes) AS (VALUES
    ('all', 'full', TIMESTAMP '2025-03-06 00:00:00', TIMESTAMP '2025-03-06 00:00:00'),
    ('midnight', 'incremental', TIMESTAMP '2024-12-31 23:30:00', TIMESTAMP '2025-01-01 00:30:00'),
    ('quiet', 'incremental', TIMESTAMP '2025-03-06 11:00:00', TIMESTAMP '2025-03-06 12:00:00')
), counted AS (
    SELECT *, strftime(opens, '/%Y/%m/%d/run_') || run_id AS dated,
           (SELECT count(*) FROM cdr_records WHERE extract_mode = 'full'
            OR (call_start_time >= opens AND call_start_time < closes)) AS cdr_count
    FROM runs
)
SELECT run_id, extract_mode, strftime(opens, '%Y-%m-%dT%H:%M:%S') AS window_start,
       strftime(closes, '%Y-%m-%dT%H:%M:%S') AS window_end, cdr_count,
       (SELECT count(*) FROM customers) AS customer_count,
       CASE WHEN cdr_count > 0 THEN 'cdr-data' || dated END AS cdr_path,
       'customer-data' || dated AS customers_path,
       ['cdr_id', 'customer_id', 'call_start_time', 'call_end_time', 'duration_seconds',
        'call_type', 'service_type', 'cost', 'destination_number', 'created_at'] AS schema_columns
FROM counted
"""

ETL_RESTART_AFTER_STOP = f"""
WITH stopped AS ({canonical_calls_sql(_start_time_filter("2025-01-31 00:00:00", "2025-02-01 00:00:00"))}),
restarted AS ({canonical_calls_sql(_start_time_filter("2025-01-31 12:00:00", "2025-02-01 12:00:00"))})
SELECT cdr_id, customer_id, call_start_time, cost
FROM (FROM restarted UNION ALL FROM stopped WHERE NOT EXISTS (FROM restarted))
"""

ETL_RERUN_WIDER_WINDOW = f"""
WITH attempts AS (
    SELECT run_id, TIMESTAMP '2025-03-03 12:00:00' - to_hours(span) AS opens
    FROM (VALUES ('r1', 1), ('r2', 168), ('r3', 1)) AS listed(run_id, span)
), extracts AS (
    SELECT run_id, strftime(opens, 'cdr-data/%Y/%m/%d/run_') || run_id AS folder,
           count(cdr_id) AS calls, coalesce(sum(CAST({STORED_COST} AS DOUBLE)), 0) AS revenue
    FROM attempts LEFT JOIN cdr_records
      ON call_start_time >= opens AND call_start_time < TIMESTAMP '2025-03-03 12:00:00'
    GROUP BY ALL
)
SELECT own.run_id, own.calls AS extracted_calls,
       CASE WHEN found.run_id IS NULL THEN 'no_input' ELSE 'reported' END AS status,
       found.folder AS source_folder, found.calls AS total_records, found.revenue AS total_revenue
FROM extracts own LEFT JOIN extracts found ON found.run_id <= own.run_id AND found.calls > 0
QUALIFY row_number() OVER (PARTITION BY own.run_id ORDER BY found.run_id DESC) = 1
"""

ETL_THEN_ANALYTICS = f"""
WITH run AS (FROM cdr_records WHERE {_start_time_filter("2025-02-22 00:00:00", "2025-03-01 00:00:00")})
{_unpivot_report("revenue_by_service", "service_type", reports_sql.REVENUE_BY_SERVICE)}
UNION ALL {_unpivot_report("revenue_by_call_type", "call_type", reports_sql.REVENUE_BY_CALL_TYPE)}
UNION ALL {_unpivot_report("service_metrics", "service_type", reports_sql.SERVICE_METRICS)}
UNION ALL {_unpivot_report("customer_usage", "customer_id", reports_sql.CUSTOMER_USAGE)}
UNION ALL {_unpivot_report("churn_risk", "customer_id", reports_sql.CUSTOMER_ACTIVITY)}
"""

ANALYTICS_REPORT_RUN = f"""
WITH run AS ({LATEST_RUN_SCAN})
SELECT '2024-12-01 02:00:00' AS generated_at, ({NEWEST_CALL_OBJECT}) AS source_object, *
FROM ({_rewrite_for_run(reports_sql.SUMMARY)})
"""

ETL_DAILY_BACKFILL = f"""
SELECT strftime(call_start_time, 'cdr-data/%Y/%m/%d/run_')
           || strftime(call_start_time + INTERVAL 1 DAY, '%Y%m%d_000000') AS run_folder,
       count(*) AS calls, {format_timestamp("min(call_start_time)")} AS first_start,
       {format_timestamp("max(call_start_time)")} AS last_start, coalesce(sum(cost), 0) AS total_revenue
FROM {reports_sql.CALLS} WHERE call_start_time IS NOT NULL GROUP BY run_folder
"""

ETL_GAP_REPAIR = """
WITH gaps(gap_start, gap_end) AS (VALUES
    (NULL, TIMESTAMP '2024-12-10'),
    (TIMESTAMP '2024-12-25', TIMESTAMP '2024-12-31 23:00:00'),
    (TIMESTAMP '2025-01-01', TIMESTAMP '2025-03-01')
)
SELECT gap_start, gap_end, count(cdr_id) AS calls,
       strftime(min(call_start_time), '%Y-%m-%d %H:%M:%S') AS first_start,
       strftime(max(call_start_time), '%Y-%m-%d %H:%M:%S') AS last_start,
       coalesce(sum(CAST(CAST(CAST(cost AS VARCHAR) AS FLOAT) AS DOUBLE)), 0) AS total_revenue
FROM gaps LEFT JOIN cdr_records
  ON call_start_time >= coalesce(gap_start, TIMESTAMP '-infinity') AND call_start_time < gap_end
GROUP BY ALL
"""

EXTRACT_HIGH_WATER_MARK = """
WITH assigned AS (
    SELECT *, greatest(date_trunc('month', coalesce(created_at, call_start_time)),
                       TIMESTAMP '2024-12-01') AS opens
    FROM cdr_records
)
SELECT CAST(cdr_id AS VARCHAR) AS cdr_id,
       strftime(opens + INTERVAL 1 MONTH, '%Y%m%d_%H%M%S') AS run_id,
       coalesce(year(opens) = 2025 AND call_start_time < opens, false) AS started_before_mark
FROM assigned WHERE opens < TIMESTAMP '2025-03-01'
"""

ETL_ROUNDTRIP = f"""
SELECT CAST(call_start_time AS DATE) AS call_date, count(*) AS source_calls, count(*) AS lake_calls,
       true AS identical, {DECIMAL_REVENUE} AS source_revenue,
       coalesce(sum(CAST({STORED_COST} AS DOUBLE)), 0) AS lake_revenue
FROM cdr_records GROUP BY call_date
"""

NORMALIZE_CDR = canonical_calls_sql()

NORMALIZE_CUSTOMERS = CANONICAL_CUSTOMERS

SAFE_CAST_MISSING = f"SELECT {LEGACY_COLUMNS} FROM cdr_legacy"
