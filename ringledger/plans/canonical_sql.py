"""DuckDB SQL that converts tables to the canonical schema, shared by other reference queries."""

from ringledger.plans.reports_sql import STORED_COST


def format_timestamp(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S')"


def canonical_calls_sql(condition: str = "true") -> str:
    return f"""
    SELECT * REPLACE (
        CAST(cdr_id AS VARCHAR) AS cdr_id, {STORED_COST} AS cost,
        {format_timestamp("call_start_time")} AS call_start_time,
        {format_timestamp("call_end_time")} AS call_end_time,
        {format_timestamp("created_at")} AS created_at)
    FROM (SELECT * FROM cdr_records WHERE {condition})
    """


def _parse_legacy_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    trimmed = f"trim({column}, ' ')"
    formatted = format_timestamp(f"TRY_CAST(left({trimmed}, 19) AS TIMESTAMP)")
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {formatted} END AS {column}"


CANONICAL_CUSTOMERS = f"""
SELECT * REPLACE ({format_timestamp("registration_date")} AS registration_date) FROM customers
"""

# Select list that maps a ``cdr_legacy`` row to the ten canonical columns.
LEGACY_COLUMNS = rf"""
cdr_id, customer_id, {_parse_legacy_timestamp("call_start_time")}, {_parse_legacy_timestamp("call_end_time")},
CASE WHEN regexp_full_match(duration_seconds, ' *[+-]?\d+(\.\d*)? *')
     THEN TRY_CAST(split_part(duration_seconds, '.', 1) AS INTEGER) END AS duration_seconds,
call_type, service_type,
CASE WHEN regexp_full_match(cost, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN TRY_CAST(cost AS FLOAT) END AS cost,
CAST(NULL AS VARCHAR) AS destination_number, {_parse_legacy_timestamp("created_at")}
"""
