"""Streaming job that processes calls as their runs land in the lake."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ringledger.analytics import copies
from ringledger.sinks.keyed_table import KeyedTable
from ringledger.streaming.base import StreamJob
from ringledger.workspace import scratch

# Costs are summed as integer multiples of a unit, so retracting one leaves no rounding error.
# Floats in the same exponent band share a unit slightly smaller than their least significant bit.
BAND_BITS, PRECISION_BITS = 32, 25


class LakeRevenue(StreamJob):
    """Aggregates calls and revenue per service, deduplicated to each call's latest valid version.

    The job stores each call's contribution. A newer version retracts that contribution and adds
    its own, so a batch never re-aggregates the full history.
    """

    CALLS = """
        cdr_id string, last_modified timestamp_ntz, object_key string, service_type string,
        cost float
    """
    TOTALS = "service_type string, unit double, calls bigint, units decimal(38,0)"

    def __init__(self, spark: SparkSession, folder: str, objects_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self.files = copies.get_committed_files(objects_df)
        self.counted = KeyedTable(spark, f"{folder}/calls", self.CALLS, ["cdr_id"])
        self.totals = KeyedTable(
            spark, f"{folder}/totals", self.TOTALS, ["service_type", "unit"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        calls_df = stream_df.select("cdr_id", "object_key", "service_type", "cost")
        return calls_df.writeStream.foreachBatch(self.apply)

    def apply(self, calls_df: DataFrame, batch_id: int) -> None:
        latest_df = copies.get_latest_call_versions(
            copies.get_committed_call_versions(calls_df, self.files)
        )
        with scratch(self.spark) as scratch_dir:
            incoming = scratch_dir.keep(latest_df)
            if not incoming.count:
                return
            existing_df = self.counted.read(
                before=batch_id, matching=incoming.rows.select("cdr_id")
            )
            changes_df = copies.get_calls_to_upsert(incoming.rows, existing_df)
            previous_version = F.col("replaces")
            deltas = F.array(
                _signed_contribution(F.struct("service_type", "cost"), 1),
                F.when(
                    previous_version.isNotNull(),
                    _signed_contribution(previous_version, -1),
                ),
            )
            self.totals.add(
                changes_df.select(F.inline(deltas)).dropna(subset="calls"), batch_id
            )
            self.counted.upsert(changes_df, batch_id)

    def read(self) -> DataFrame:
        calls, unit = F.col("calls"), F.col("unit")
        return (
            self.totals.read()
            .filter(calls > 0)
            .groupBy("service_type")
            .agg(
                F.sum(calls).alias("total_calls"),
                F.sum(F.when(unit.isNull(), calls).otherwise(0)).alias(
                    "unpriced_calls"
                ),
                F.sum(unit * F.col("units").cast("double")).alias("total_revenue"),
            )
        )


def _signed_contribution(call: Column, sign: int) -> Column:
    """Return a call's contribution to its service's totals. A negative ``sign`` retracts it.

    A zero, infinite, NaN or null cost is used as its own unit.
    """
    cost = call["cost"].cast("double")
    is_finite_nonzero = (cost != 0) & (F.abs(cost) < math.inf)
    band = F.floor(F.log2(F.abs(cost)) / BAND_BITS)
    unit = F.when(
        is_finite_nonzero, F.pow(2, band * BAND_BITS - PRECISION_BITS)
    ).otherwise(cost)
    return F.struct(
        call["service_type"].alias("service_type"),
        unit.alias("unit"),
        F.lit(sign).alias("calls"),
        (
            sign * F.when(is_finite_nonzero, (cost / unit).cast("long")).otherwise(1)
        ).alias("units"),
    )
