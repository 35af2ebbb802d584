"""Reconcile the lake against the source before the source purges its calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.money import exact_sum
from ringledger.operators.conform import conform_to_schema
from ringledger.schemas import CANONICAL_CALLS, SOURCE_CALLS, build_schema

_EXACT_COST_SCHEMA = build_schema(
    *CANONICAL_CALLS, exact_cost=SOURCE_CALLS["cost"].dataType
)


def reconcile(source_calls: DataFrame, lake_calls: DataFrame) -> DataFrame:
    """Compare source and lake call counts, revenue and row contents per start date.

    ``identical`` is based on the counts and a checksum over all ten canonical columns, so each side
    is scanned once and only daily aggregates are shuffled. Revenues differ by float32 rounding.
    """
    expected = conform_to_schema(
        source_calls.withColumn("exact_cost", F.col("cost")), _EXACT_COST_SCHEMA
    )
    daily_checksums = _compute_daily_checksums(
        expected, "source", F.sum("exact_cost")
    ).unionByName(
        _compute_daily_checksums(lake_calls, "lake", F.sum("cost")),
        allowMissingColumns=True,
    )
    source_count, lake_count = (
        F.zeroifnull(F.sum(f"{side}_calls")) for side in ("source", "lake")
    )
    return daily_checksums.groupBy("call_date").agg(
        source_count.alias("source_calls"),
        lake_count.alias("lake_calls"),
        ((source_count == lake_count) & (F.bit_xor("checksum") == 0)).alias(
            "identical"
        ),
        exact_sum("source_revenue").alias("source_revenue"),
        F.zeroifnull(F.sum("lake_revenue")).alias("lake_revenue"),
    )


def _compute_daily_checksums(calls: DataFrame, side: str, revenue: Column) -> DataFrame:
    # xxhash64 skips nulls, so hash null flags too to detect a value shifted to an adjacent column.
    columns = CANONICAL_CALLS.names
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return calls.groupBy(
        F.col("call_start_time").try_cast("date").alias("call_date")
    ).agg(
        F.count("*").alias(f"{side}_calls"),
        revenue.alias(f"{side}_revenue"),
        F.bit_xor(row_hash).alias("checksum"),
    )
