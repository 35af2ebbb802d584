"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``date_format`` and ``date_trunc`` convert naive timestamps through the session time zone,
which shifts times in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Buckets count from this Monday midnight, so they are clock-aligned and never have negative indexes.
BUCKET_ORIGIN = datetime(1, 1, 1)
EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[start, end)``. A ``start`` of None means no lower bound."""

    start: datetime | None
    end: datetime

    def sql(self, column: str) -> str:
        """Build a SQL predicate on ``column`` that works in both Spark and relational databases."""
        before_end = f"{column} < '{self.end}'"
        return (
            f"{column} >= '{self.start}' AND {before_end}" if self.start else before_end
        )

    def holds(self, column: str) -> Column:
        return F.expr(self.sql(column))


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(EPOCH) + F.lit(timedelta.resolution) * F.unix_micros(
        timestamp
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_date(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_date(column), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``; the size must be whole seconds."""
    return F.floor(
        (timestamp - timestamp_ntz_lit(BUCKET_ORIGIN)).cast("long")
        / bucket_size.total_seconds()
    )


def ceil_time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the first bucket that starts at or after ``timestamp``."""
    return time_bucket_index(timestamp - F.lit(timedelta.resolution), bucket_size) + 1


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    return timestamp_ntz_lit(BUCKET_ORIGIN) + F.lit(bucket_size) * bucket_index


def floor_time(timestamp: Column, bucket_size: timedelta) -> Column:
    return time_bucket_start(time_bucket_index(timestamp, bucket_size), bucket_size)
