"""DuckDB SQL equivalents of the queries in :mod:`ringledger.plans.lake`."""

from ringledger.plans.canonical_sql import (
    CANONICAL_CUSTOMERS,
    LEGACY_COLUMNS,
    canonical_calls_sql,
)


def _parent_folder(key: str) -> str:
    return f"regexp_extract({key}, '(?s)^(.*)/', 1)"


CUSTOMER_ATTRIBUTES = "name, phone_number, plan_type, registration_date, status"

NEWEST_CALL_OBJECT = """
SELECT object_key FROM lake_objects
WHERE starts_with(object_key, 'cdr-data/') AND ends_with(object_key, '.parquet')
ORDER BY last_modified DESC, object_key DESC LIMIT 1
"""

VALID_COPIES = f"""
SELECT lake_cdr.*, last_modified FROM lake_cdr JOIN lake_objects USING (object_key)
WHERE {_parent_folder("object_key")} || '/_SUCCESS' IN (SELECT object_key FROM lake_objects)
"""

LATEST_OBJECT = f"""
SELECT split_part(object_key, '/', 1) AS prefix, object_key, last_modified,
       {_parent_folder("object_key")} AS run_folder
FROM lake_objects WHERE contains(object_key, '/') AND ends_with(object_key, '.parquet')
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY last_modified DESC, object_key DESC) = 1
"""

LATEST_RUN_SCAN = f"""
SELECT * FROM lake_cdr WHERE {_parent_folder("object_key")} = {_parent_folder(f"({NEWEST_CALL_OBJECT})")}
"""

LAKE_RUN_AUDIT = """
WITH files AS (
    SELECT *, string_split(object_key, '/') AS parts,
           len(parts) = 6 AND ends_with(object_key, '.parquet') AS is_data,
           len(parts) = 6 AND parts[6] = '_SUCCESS' AS is_marker
    FROM lake_objects
    LEFT JOIN (SELECT object_key, count(*) AS held FROM lake_cdr GROUP BY 1) USING (object_key)
)
SELECT array_to_string(parts[1:5], '/') AS run_folder, count(*) FILTER (is_data) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (is_data), 0) AS BIGINT) AS data_bytes,
       bool_or(is_marker) AS committed,
       count(*) FILTER (NOT is_data AND NOT is_marker) AS stray_files,
       CAST(coalesce(sum(held) FILTER (is_data), 0) AS BIGINT) AS call_rows,
       max(last_modified) AS last_modified
FROM files
WHERE len(parts) >= 6 AND parts[1] IN ('cdr-data', 'customer-data')
  AND starts_with(parts[5], 'run_')
GROUP BY 1
"""

REPORT_OUTPUT_AUDIT = """
WITH files AS (
    SELECT string_split(object_key, '/') AS parts FROM lake_objects
    WHERE object_key LIKE 'cdr-report-csv/%/%'
), expected AS (
    SELECT run_id, unnest(['revenue_by_service', 'revenue_by_call_type', 'customer_usage',
                           'service_metrics', 'churn_risk', 'summary']) AS output
    FROM (SELECT DISTINCT parts[2] AS run_id FROM files)
), found AS (
    SELECT run_id, output, count(*) FILTER (parts[4] = '_SUCCESS') AS markers,
           count(*) FILTER (ends_with(parts[4], if(output = 'summary', '.json', '.csv')))
           AS data_files
    FROM expected LEFT JOIN files ON parts[2] = run_id AND parts[3] = output AND len(parts) = 4
    GROUP BY ALL
)
SELECT run_id, output, data_files,
       CASE WHEN data_files > 0 THEN if(markers > 0, 'ok', 'no_marker')
            ELSE if(markers > 0, 'no_data', 'missing') END AS status
FROM found
"""

REPORT_LINEAGE = f"""
WITH reports AS (
    SELECT split_part(object_key, '/', 2) AS run_id, min(last_modified) AS published_at
    FROM lake_objects WHERE object_key LIKE 'cdr-report-csv/%/%' GROUP BY run_id
)
SELECT run_id, published_at, {_parent_folder("object_key")} AS source_folder,
       (epoch_us(published_at) - epoch_us(last_modified)) / 1e6 AS source_age_seconds
FROM reports LEFT JOIN lake_objects
  ON object_key LIKE 'cdr-data/%.parquet' AND last_modified <= published_at
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY last_modified DESC, object_key DESC) = 1
"""

LAKE_MERGE_RUNS = f"""
SELECT * EXCLUDE (last_modified) FROM ({VALID_COPIES})
QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY last_modified DESC, object_key DESC) = 1
"""

LAKE_REPRICED_CALLS = f"""
SELECT cdr_id, object_key, lag(object_key) OVER copies AS previous_object_key,
       lag(cost) OVER copies AS old_cost, cost AS new_cost
FROM ({VALID_COPIES})
WINDOW copies AS (PARTITION BY cdr_id ORDER BY last_modified, object_key)
QUALIFY previous_object_key IS NOT NULL AND old_cost IS DISTINCT FROM new_cost
"""

LAKE_SUPERSEDED_RUNS = f"""
WITH ranked AS (
    SELECT object_key, row_number() OVER (
        PARTITION BY cdr_id ORDER BY last_modified DESC, object_key DESC) AS age
    FROM ({VALID_COPIES})
)
SELECT {_parent_folder("object_key")} AS run_folder, count(*) AS call_rows,
       count(*) FILTER (age = 1) AS current_rows, min(age) > 1 AS superseded
FROM ranked GROUP BY run_folder
"""

REVENUE_HISTORY = f"""
WITH everything AS (
    SELECT *, 'source' AS origin FROM ({canonical_calls_sql()})
    UNION ALL BY NAME SELECT *, 'lake' AS origin FROM ({LAKE_MERGE_RUNS})
    WHERE cdr_id NOT IN (SELECT CAST(cdr_id AS VARCHAR) FROM cdr_records)
    UNION ALL BY NAME SELECT {LEGACY_COLUMNS}, 'legacy' AS origin
    FROM (SELECT DISTINCT * FROM cdr_legacy)
)
SELECT CAST(date_trunc('month', TRY_CAST(call_start_time AS TIMESTAMP)) AS DATE) AS call_month,
       service_type, origin, count(*) AS total_calls, count(*) - count(cost) AS unpriced_calls,
       coalesce(sum(CAST(cost AS DOUBLE)), 0) AS total_revenue
FROM everything GROUP BY ALL
"""

REVENUE_BY_PLAN_AT_CALL_TIME = f"""
WITH credited AS (
    SELECT cost, plan_type, snapshot_at IS NOT NULL AS matched
    FROM ({LAKE_MERGE_RUNS}) calls LEFT JOIN lake_customers plans
      ON calls.customer_id = plans.customer_id AND length(call_start_time) = 19
     AND snapshot_at <= try_strptime(call_start_time, '%Y-%m-%d %H:%M:%S')
    QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY snapshot_at DESC) = 1
)
SELECT matched, plan_type, count(*) AS total_calls,
       coalesce(sum(CAST(cost AS DOUBLE)), 0) AS total_revenue
FROM credited GROUP BY ALL
"""

CUSTOMER_SNAPSHOT_UPSERT = f"""
WITH stored AS (
    SELECT * EXCLUDE (snapshot_at) FROM lake_customers
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM lake_customers)
), fresh AS ({CANONICAL_CUSTOMERS})
SELECT *, 'unchanged' AS change_type FROM (FROM fresh INTERSECT FROM stored)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted')
FROM (FROM fresh EXCEPT FROM stored)
UNION ALL
SELECT *, 'deleted' FROM stored WHERE customer_id NOT IN (SELECT customer_id FROM fresh)
"""

CUSTOMER_HISTORY = f"""
WITH calendar AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS number
    FROM (SELECT DISTINCT snapshot_at FROM lake_customers)
), numbered AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY customer_id, {CUSTOMER_ATTRIBUTES} ORDER BY number) AS stretch
    FROM lake_customers JOIN calendar USING (snapshot_at)
), stretches AS (
    SELECT customer_id, {CUSTOMER_ATTRIBUTES}, min(snapshot_at) AS valid_from, max(number) + 1 AS number
    FROM numbered GROUP BY customer_id, {CUSTOMER_ATTRIBUTES}, stretch
)
SELECT customer_id, valid_from, snapshot_at AS valid_to, {CUSTOMER_ATTRIBUTES}
FROM stretches LEFT JOIN calendar USING (number)
"""

LAKE_CUSTOMER_ERASURE = """
WITH erased AS (
    SELECT customer_id FROM customers WHERE lower(trim(status, ' ')) = 'cancelled'
), numbers AS (
    SELECT regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM (SELECT customer_id, phone_number FROM customers
          UNION SELECT customer_id, phone_number FROM lake_customers)
    SEMI JOIN erased USING (customer_id) WHERE digits <> ''
)
SELECT * REPLACE (
    if(regexp_replace(destination_number, '[^0-9]', '', 'g') IN (FROM numbers),
       NULL, destination_number) AS destination_number)
FROM lake_cdr ANTI JOIN erased USING (customer_id)
"""
