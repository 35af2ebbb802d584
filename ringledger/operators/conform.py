"""Conform DataFrames to a target schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ringledger import schemas
from ringledger.functions.casts import convert


def conform_to_schema(
    df: DataFrame, schema: StructType, times_only: bool = False
) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matching names case-insensitively.

    Missing columns and values that fail to cast become null; no rows are dropped. With
    ``times_only``, non-timestamp columns keep their source type.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return F.lit(None).cast(target_field.dataType)
        if times_only and target_field.dataType != schemas.TIME:
            return F.col(source_field.name)
        return convert(
            F.col(source_field.name), source_field.dataType, target_field.dataType
        )

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer prune joins and unions with it."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def canonicalize_calls(calls: DataFrame) -> DataFrame:
    """Convert calls to the canonical lake schema. String timestamps are parsed and reformatted."""
    return conform_to_schema(
        conform_to_schema(calls, schemas.PARSED_CALLS), schemas.CANONICAL_CALLS
    )


def canonicalize_customers(customers: DataFrame) -> DataFrame:
    """Convert customers to the canonical lake schema."""
    return conform_to_schema(
        conform_to_schema(customers, schemas.SOURCE_CUSTOMERS),
        schemas.CANONICAL_CUSTOMERS,
    )


def count_cast_failures(df: DataFrame, schema: StructType) -> DataFrame:
    """Count the non-null values per ``schema`` column that :func:`conform_to_schema` casts to null.

    ``in_source`` is false for columns missing from ``df``. ``example`` is the smallest failing
    value, compared as a string.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def build_failure_stats(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        value = F.col(source_field.name) if source_field else F.lit(None)
        converted = (
            convert(value, source_field.dataType, target_field.dataType)
            if source_field
            else value
        )
        failed_value = F.when(converted.isNull(), value.cast("string"))
        return F.struct(
            F.lit(target_field.name).alias("column_name"),
            F.lit(source_field is not None).alias("in_source"),
            F.count(value).alias("filled_values"),
            F.count(failed_value).alias("lost_values"),
            F.min(failed_value).alias("example"),
        )

    return df.agg(F.array(*map(build_failure_stats, schema)).alias("columns")).select(
        F.inline("columns")
    )
