"""Erasure job: delete cancelled customers from all retained runs and snapshots."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import extract_digits, has_status
from ringledger.functions.times import truncate_to_date
from ringledger.operators.joins import salted_join
from ringledger.schemas import LAKE_CALLS, LAKE_CUSTOMERS
from ringledger.sinks.dated_table import DAY_COLUMN, DatePartitionedTable
from ringledger.workspace import scratch

RUN_DATE_PATTERN = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


@dataclass(frozen=True)
class ErasureResult:
    """Row counts from an erasure. Contains no personal data."""

    removed_calls: int
    removed_snapshot_rows: int
    cleared_numbers: int


class Archive:
    """Archive of calls and customer snapshots that supports permanently erasing customers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.calls = DatePartitionedTable(spark, f"{path}/calls", LAKE_CALLS)
        self.snapshots = DatePartitionedTable(
            spark, f"{path}/snapshots", LAKE_CUSTOMERS
        )

    def store(self, lake_calls: DataFrame, snapshots: DataFrame) -> None:
        """Load whole days, partitioning calls by run date and snapshots by snapshot date."""
        run_date = F.translate(
            F.regexp_extract("object_key", RUN_DATE_PATTERN, 1), "/", "-"
        )
        self.calls.load(
            lake_calls.withColumn(DAY_COLUMN, _day_partition_name(run_date))
        )
        self.snapshots.load(
            snapshots.withColumn(
                DAY_COLUMN, _day_partition_name(truncate_to_date("snapshot_at"))
            )
        )

    def erase_cancelled(self, customers: DataFrame) -> ErasureResult:
        """Delete cancelled customers' snapshot rows and calls, and redact their phone numbers.

        Their current and past numbers, compared by digits only, are set to null in other
        customers' calls. Only affected partitions are rewritten. Snapshots are rewritten last
        because they are the only record of past numbers, so an interrupted erasure is safe to rerun.
        """
        self.calls.recover()
        self.snapshots.recover()
        cancelled = customers.filter(has_status("cancelled"))
        with scratch(self.spark) as workspace:
            cancelled_ids = workspace.keep(
                cancelled.select("customer_id", F.lit(True).alias("removed"))
            ).rows
            snapshots = self.snapshots.read().join(cancelled_ids, "customer_id", "left")
            cancelled_records = snapshots.filter("removed").unionByName(
                cancelled, allowMissingColumns=True
            )
            phone_numbers = cancelled_records.select(
                extract_digits("phone_number"), F.lit(True)
            ).toDF("number", "cleared")
            numbers_to_redact = workspace.keep(phone_numbers.dropna().distinct()).rows

            calls = salted_join(
                self.calls.read(), cancelled_ids, "customer_id", "cdr_id", "left"
            )
            destination_digits = F.when(
                F.isnull("removed"), extract_digits("destination_number")
            )
            calls = calls.withColumn("number", destination_digits)
            calls = salted_join(calls, numbers_to_redact, "number", "cdr_id", "left")
            redacted_destination = F.when(
                F.isnull("cleared"), F.col("destination_number")
            )
            calls = calls.withColumn("destination_number", redacted_destination)
            removed_calls, cleared_numbers = _rewrite_affected_partitions(
                self.calls, calls, "removed", "cleared"
            )
            (removed_snapshot_rows,) = _rewrite_affected_partitions(
                self.snapshots, snapshots, "removed"
            )
        return ErasureResult(removed_calls, removed_snapshot_rows, cleared_numbers)


def _rewrite_affected_partitions(
    table: DatePartitionedTable, flagged_df: DataFrame, *flags: str
) -> list[int]:
    """Rewrite partitions with flagged rows, dropping ``removed`` rows, and return counts per flag."""
    daily_counts = flagged_df.groupBy(DAY_COLUMN).agg(
        *(F.count(flag).alias(flag) for flag in flags)
    )
    affected_counts = [
        row for row in daily_counts.collect() if any(row[flag] for flag in flags)
    ]
    affected_days = [row[DAY_COLUMN] for row in affected_counts]
    table.rewrite(
        affected_days,
        flagged_df.filter(F.col(DAY_COLUMN).isin(affected_days) & F.isnull("removed")),
    )
    return [sum(row[flag] for row in affected_counts) for flag in flags]


def _day_partition_name(day: Column) -> Column:
    return F.coalesce(F.nullif(day.cast("string"), F.lit("")), F.lit("undated"))
