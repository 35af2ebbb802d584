"""Rollup jobs that aggregate raw rows into small tables for long-term retention.

Each job expects complete hours or days, overwrites only those periods and returns the full table.
Rerunning a job on the same or an overlapping period therefore creates no duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.estimates import build_daily_caller_sketches
from ringledger.functions.times import HOUR, format_timestamp
from ringledger.operators.series import downsample, to_points
from ringledger.sinks.files import write_partitioned
from ringledger.sinks.keyed_table import KeyedTable


def roll_up_metrics(samples: DataFrame, path: str) -> DataFrame:
    """Write the sample count, min, max, mean and last value of each series per clock hour."""
    period_start = F.col("period_start")
    # Colons and spaces are awkward in object keys, so partition values look like 2025-02-28T13.
    partition_value = F.translate(
        F.substring_index(format_timestamp(period_start), ":", 1), " ", "T"
    )
    hourly = downsample(to_points(samples, HOUR), HOUR).select(
        "metric",
        "label_text",
        period_start.alias("hour_start"),
        "samples",
        "min_value",
        "max_value",
        "mean_value",
        "last_value",
        partition_value.alias("hour"),
    )
    write_partitioned(hourly, path, "hour")
    return samples.sparkSession.read.schema(hourly.schema).parquet(path).drop("hour")


def store_caller_sketches(calls: DataFrame, path: str) -> DataFrame:
    """Upsert the call count and caller sketch for each date."""
    sketches = build_daily_caller_sketches(calls)
    table = KeyedTable(calls.sparkSession, path, sketches.schema, ["call_date"])
    table.upsert(sketches, table.next_version())
    return table.read()
