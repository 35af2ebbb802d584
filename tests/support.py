"""Helpers for building test tables and comparing query results."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from ringledger.plans.catalog import QUERIES
from ringledger.schemas import SOURCE_CALLS, TABLES, TEXT, build_schema

LEGACY_COLUMNS = [
    *(name for name in SOURCE_CALLS.names if name != "destination_number"),
    "remark",
]
SCHEMAS = TABLES | {"cdr_legacy": build_schema(**dict.fromkeys(LEGACY_COLUMNS, TEXT))}

at = datetime.fromisoformat


def make_arrow_table(schema, rows):
    """Return an Arrow table and its Spark schema, built from tuples or dicts.

    Dicts may omit columns. Timestamp (NTZ) and decimal values may be given as strings.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsers = {TimestampNTZType: at, DecimalType: Decimal}

    def parse_value(name, value):
        parser = parsers.get(type(schema[name].dataType))
        return parser(value) if parser and isinstance(value, str) else value

    def to_record(row):
        values = (
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        )
        return {name: parse_value(name, value) for name, value in values.items()}

    return (
        pa.Table.from_pylist([to_record(row) for row in rows], to_arrow_schema(schema)),
        schema,
    )


def make_df(spark, schema, rows):
    table, schema = make_arrow_table(schema, rows)
    return spark.createDataFrame(table, schema)


def write_tables(folder, **tables):
    """Write each named table's rows to Parquet and return the folder path as a string."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows)[0], f"{folder}/{name}.parquet"
        )
    return str(folder)


def with_call_ids(calls):
    """Return the calls with sequential `cdr_id` values starting at 1."""
    return [{"cdr_id": cdr_id, **call} for cdr_id, call in enumerate(calls, 1)]


def sample(ts, metric, value, **labels):
    return {"ts": ts, "metric": metric, "labels": list(labels.items()), "value": value}


def get_query_sql(name):
    """Return the DuckDB reference SQL for a catalog query, or None if it has none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def run_sql(folder, sql):
    """Run SQL in DuckDB over the Parquet tables in a folder and return (columns, rows)."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    left, right = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_equal, left_row, right_row)
        ), (left_row, right_row)
    assert len(left) == len(right)


def assert_matches_sql(df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def collect_column(df, name):
    """Collect a column's values into a list, preserving row order."""
    return [row[name] for row in df.collect()]


def list_files(folder, pattern="**/*"):
    """Return the sorted relative paths of the non-hidden files under a folder."""
    paths = (path for path in Path(folder).glob(pattern) if path.is_file())
    return sorted(
        str(path.relative_to(folder)) for path in paths if path.name[0] != "."
    )


@contextmanager
def without_broadcast(spark):
    """Disable auto-broadcast and lower the skew threshold to force shuffle joins and salting."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch("ringledger.operators.joins.FEWEST_BUSY_ROWS", 2):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes():
    """Capture the physical plan of every Parquet write in the block.

    These intermediate steps no longer appear in the final query plan.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def count_scanned_rows(collected_df):
    """Return the scan's output row count for a single-scan query that has been collected."""
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
