"""Safe casts that return null instead of raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ringledger.functions.times import to_utc_ntz, format_timestamp

# Accepted string formats; the first capture group is the part that is cast. These are stricter
# than Spark's casts, which also accept "NaN", "1f", a bare year or a time zone suffix.
INTEGER_PATTERN = r"([+-]?[0-9]+)(?:\.[0-9]*)?"
DECIMAL_PATTERN = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
TIMESTAMP_PATTERN = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?)"
)

_PATTERNS_BY_TYPE = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, DECIMAL_PATTERN),
    (TimestampNTZType, TIMESTAMP_PATTERN),
)


def parse(text: Column, target_type: DataType) -> Column:
    """Parse a number or timestamp from a string, ignoring leading and trailing spaces."""
    for type_class, pattern in _PATTERNS_BY_TYPE:
        if isinstance(target_type, type_class):
            return F.regexp_extract(text, rf"\A *{pattern} *\z", 1).try_cast(
                target_type
            )
    return text.try_cast(target_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from ``source_type`` to ``target_type``."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse(value, target_type)
    if isinstance(source_type, TimestampNTZType) and isinstance(
        target_type, StringType
    ):
        return format_timestamp(value)
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return to_utc_ntz(value)
    return value.try_cast(target_type)
