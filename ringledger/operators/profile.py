"""Exact per-column statistics, computed in a single table scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank, distinct and most-frequent-value counts.

    Each column is a grouping set, so values keep their types and are counted before the shuffle.
    """
    columns = df.columns
    grouping_col = F.coalesce(
        *(F.when(F.grouping(name) == 0, F.lit(name)) for name in columns)
    )
    value_counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_col.alias("_column"), F.count("*").alias("_rows")
    )
    return value_counts_df.agg(
        F.array(*map(_column_statistics, df.schema)).alias("columns")
    ).select(F.inline("columns"))


def _column_statistics(field: StructField) -> Column:
    value = F.col(field.name)
    matches_field = F.col("_column") == field.name
    is_blank = (
        F.trim(value) == "" if isinstance(field.dataType, StringType) else F.lit(False)
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(matches_field & condition, F.col("_rows"))

    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.zeroifnull(F.sum(row_count_if(F.lit(True)))).alias("total_rows"),
        F.zeroifnull(F.sum(row_count_if(value.isNull()))).alias("null_values"),
        F.zeroifnull(F.sum(row_count_if(is_blank))).alias("blank_values"),
        F.count(value).alias("distinct_values"),
        F.zeroifnull(F.max(row_count_if(value.isNotNull()))).alias("top_value_rows"),
    )
