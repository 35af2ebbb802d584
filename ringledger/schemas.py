"""Schemas for every table the library reads or writes."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields``; ``columns`` override types in place or are appended."""
    column_types = {field.name: field.dataType for field in base_fields} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Source database tables. Timestamps are timezone-naive and represent UTC.
SOURCE_CUSTOMERS = build_schema(
    customer_id=TEXT,
    name=TEXT,
    phone_number=TEXT,
    plan_type=TEXT,
    registration_date=TIME,
    status=TEXT,
)
SOURCE_CALLS = build_schema(
    cdr_id=LongType(),
    customer_id=TEXT,
    call_start_time=TIME,
    call_end_time=TIME,
    duration_seconds=IntegerType(),
    call_type=TEXT,
    service_type=TEXT,
    cost=DecimalType(10, 2),
    destination_number=TEXT,
    created_at=TIME,
)

# Canonical lake schemas: IDs and timestamps are strings, and cost is a 32-bit float. PARSED_CALLS
# is the intermediate schema, before timestamps are formatted as strings.
CANONICAL_CUSTOMERS = build_schema(*SOURCE_CUSTOMERS, registration_date=TEXT)
PARSED_CALLS = build_schema(*SOURCE_CALLS, cdr_id=TEXT, cost=FloatType())
CANONICAL_CALLS = build_schema(
    *PARSED_CALLS, call_start_time=TEXT, call_end_time=TEXT, created_at=TEXT
)

# Tabular views of the lake: the object listing, and rows tagged with their source file or snapshot.
LAKE_OBJECTS = build_schema(object_key=TEXT, last_modified=TIME, size_bytes=LongType())
LAKE_CALLS = build_schema(*CANONICAL_CALLS, object_key=TEXT)
LAKE_CUSTOMERS = build_schema(*CANONICAL_CUSTOMERS, snapshot_at=TIME)

METRIC_SAMPLES = build_schema(
    ts=TIME, metric=TEXT, labels=MapType(TEXT, TEXT), value=DoubleType()
)

TABLES = {
    "customers": SOURCE_CUSTOMERS,
    "cdr_records": SOURCE_CALLS,
    "lake_objects": LAKE_OBJECTS,
    "lake_cdr": LAKE_CALLS,
    "lake_customers": LAKE_CUSTOMERS,
    "metric_samples": METRIC_SAMPLES,
}
