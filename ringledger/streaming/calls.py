"""Streaming jobs that process calls as they arrive from the source."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from ringledger.analytics.revenue import compute_daily_revenue_by_plan
from ringledger.functions.money import AMOUNT_TYPE, exact_sum
from ringledger.functions.risk import risk_level
from ringledger.functions.times import (
    HOUR,
    MINUTE,
    truncate_to_date,
    floor_time,
    time_bucket_index,
)
from ringledger.operators.conform import canonicalize_calls, empty_dataframe
from ringledger.operators.intervals import assign_island_ids
from ringledger.operators.joins import null_safe_join
from ringledger.schemas import CANONICAL_CALLS, build_schema
from ringledger.sinks.keyed_table import KeyedTable
from ringledger.sinks.periods import MinuteRanges, collect_distinct_hours
from ringledger.sources.storage import Folder
from ringledger.streaming.base import StreamJob
from ringledger.workspace import scratch


class CallIngest(StreamJob):
    """Streaming extract that writes canonical calls exactly once, partitioned by ``call_date``.

    The file sink logs the files of each committed batch, and readers see only those. Each batch
    adds at most ``files_per_date`` files to a partition, regardless of the number of input tasks.
    """

    SCHEMA = build_schema(*CANONICAL_CALLS, call_date=DateType())

    def __init__(
        self, spark: SparkSession, folder: str, files_per_date: int = 4
    ) -> None:
        super().__init__(spark, folder)
        self.files_per_date = files_per_date

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        calls_df = canonicalize_calls(stream_df).withColumn(
            "call_date", truncate_to_date("call_start_time")
        )
        repartitioned_df = calls_df.repartition(
            "call_date", F.pmod(F.hash("cdr_id"), self.files_per_date)
        )
        sink = repartitioned_df.writeStream.format("parquet").partitionBy("call_date")
        return sink.option("path", f"{self.folder}/calls")

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.folder).holds("calls"):
            return empty_dataframe(self.spark, self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/calls")


class HourlyServiceMetrics(StreamJob):
    """Aggregates calls, distinct customers, duration and revenue per clock hour and service.

    An exact distinct count requires tracking each hour's callers for as long as late calls may
    arrive. That is nearly one row per call, too much for a state store, so the state is kept in a
    table from which each batch reads only the affected hours.
    """

    SCHEMA = f"""
        window_start timestamp_ntz, service_type string, total_calls bigint,
        unique_customers bigint, total_seconds bigint, total_revenue {AMOUNT_TYPE}
    """
    KEYS = ("window_start", "service_type")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = KeyedTable(spark, f"{folder}/hours", self.SCHEMA, self.KEYS)
        caller_schema = (
            "window_start timestamp_ntz, service_type string, customer_id string"
        )
        self.callers = KeyedTable(
            spark, f"{folder}/callers", caller_schema, [*self.KEYS, "customer_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hour = floor_time(F.col("call_start_time"), HOUR).alias("window_start")
        calls_df = stream_df.dropna(subset="call_start_time").select(
            hour, "service_type", "customer_id", "duration_seconds", "cost"
        )
        return calls_df.writeStream.foreachBatch(self.apply)

    def apply(self, calls_df: DataFrame, batch_id: int) -> None:
        keys = self.callers.keys
        per_caller_df = calls_df.groupBy(*keys).agg(
            F.count("*").alias("total_calls"),
            F.sum("duration_seconds").alias("total_seconds"),
            F.sum("cost").alias("total_revenue"),
        )
        with scratch(self.spark) as scratch_dir:
            incoming = scratch_dir.keep(
                per_caller_df, hours=collect_distinct_hours("window_start")
            )
            if not incoming.count:
                return
            callers_df = incoming.rows.dropna(subset="customer_id").select(*keys)
            affected_ranges = MinuteRanges.of_hours(incoming.figures["hours"])
            existing_callers_df = self.callers.read(
                before=batch_id, during=affected_ranges
            )
            new_callers_df = null_safe_join(
                callers_df, existing_callers_df, keys, "anti"
            )
            usage_delta_df = incoming.rows.withColumn("unique_customers", F.lit(0))
            caller_delta_df = new_callers_df.withColumn("unique_customers", F.lit(1))
            self.hours.add(
                usage_delta_df.unionByName(caller_delta_df, allowMissingColumns=True),
                batch_id,
                affected_ranges,
            )
            self.callers.upsert(new_callers_df, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


class ChurnRisk(StreamJob):
    """Tracks each caller's activity and churn risk. A batch upserts only the customers it contains.

    State is one fixed-size row per customer, service type and call type, so row size does not grow
    with the number of products a customer uses.
    """

    SCHEMA = f"""
        customer_id string, total_calls bigint, total_spent {AMOUNT_TYPE}, service_types_used bigint,
        call_types_used bigint, last_call_time timestamp_ntz, churn_risk_level string
    """
    USAGE = f"""
        customer_id string, service_type string, call_type string, total_calls bigint,
        total_spent {AMOUNT_TYPE}, last_call_time timestamp_ntz
    """
    USAGE_KEYS = ("customer_id", "service_type", "call_type")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.customers = KeyedTable(
            spark, f"{folder}/customers", self.SCHEMA, ["customer_id"]
        )
        self.usage = KeyedTable(spark, f"{folder}/usage", self.USAGE, self.USAGE_KEYS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        calls_df = stream_df.select(
            *self.USAGE_KEYS, F.lit(1), "cost", "call_start_time"
        )
        return calls_df.toDF(*self.usage.schema.names).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, calls_df: DataFrame, batch_id: int) -> None:
        agg_exprs = (
            F.sum("total_calls").alias("total_calls"),
            F.sum("total_spent").alias("total_spent"),
            F.max("last_call_time").alias("last_call_time"),
        )
        distinct_counts = (
            F.count_distinct(name).alias(f"{name}s_used")
            for name in self.USAGE_KEYS[1:]
        )
        with scratch(self.spark) as scratch_dir:
            incoming_df = scratch_dir.keep(
                calls_df.groupBy(*self.USAGE_KEYS).agg(*agg_exprs)
            ).rows
            existing_df = self.usage.read(
                before=batch_id, matching=incoming_df.select("customer_id")
            )
            usage_df = scratch_dir.keep(
                incoming_df.withColumn("changed", F.lit(True))
                .unionByName(existing_df, allowMissingColumns=True)
                .groupBy(*self.USAGE_KEYS)
                .agg(*agg_exprs, F.max("changed").alias("changed"))
            ).rows
            activity_df = usage_df.groupBy("customer_id").agg(
                *agg_exprs, *distinct_counts
            )
            risk_df = activity_df.withColumn(
                "churn_risk_level", risk_level(F.col("total_calls"))
            )
            self.customers.upsert(risk_df, batch_id)
            self.usage.upsert(usage_df.filter("changed"), batch_id)

    def read(self) -> DataFrame:
        return self.customers.read()


class PlanRevenue(StreamJob):
    """Aggregates calls and revenue per date and plan, using the plan known at processing time."""

    SCHEMA = f"""
        call_date date, known boolean, plan_type string, total_calls bigint, total_revenue {AMOUNT_TYPE}
    """
    KEYS = ("call_date", "known", "plan_type")

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self.customers = customers
        self.totals = KeyedTable(spark, f"{folder}/totals", self.SCHEMA, self.KEYS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        calls_df = stream_df.select("customer_id", "call_start_time", "cost")
        return calls_df.writeStream.foreachBatch(self.apply)

    def apply(self, calls_df: DataFrame, batch_id: int) -> None:
        """Join per batch rather than on the stream, so calls can be pre-aggregated per customer."""
        self.totals.add(
            compute_daily_revenue_by_plan(calls_df, self.customers), batch_id
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class CallSessions(StreamJob):
    """Sessionizes each customer's calls, grouping those that start within ``gap`` of each other.

    Unless late rows are dropped, Spark's session windows must emit the full result on every batch.
    Instead, each batch is merged with the stored sessions it can affect, and writes only the
    sessions that were created, extended or merged.
    """

    SCHEMA = f"""
        customer_id string, first_start timestamp_ntz, last_start timestamp_ntz, calls bigint,
        total_cost {AMOUNT_TYPE}
    """
    KEYS = ("last_start", "customer_id", "first_start")

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = 30 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        path = f"{folder}/sessions"
        self.sessions = KeyedTable(
            spark, path, self.SCHEMA, self.KEYS, since="first_start"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        calls_df = stream_df.dropna(subset=["customer_id", "call_start_time"]).select(
            "customer_id",
            F.col("call_start_time").alias("first_start"),
            F.col("call_start_time").alias("last_start"),
            F.lit(1).alias("calls"),
            F.col("cost").alias("total_cost"),
        )
        return calls_df.writeStream.foreachBatch(self.apply)

    def apply(self, calls_df: DataFrame, batch_id: int) -> None:
        # Calls in the same gap-sized bucket share a session, so pre-aggregate them before any
        # shuffle. Even for a skewed customer, that leaves only a few dozen rows per day to sort.
        bucketed_df = calls_df.withColumn(
            "slot", time_bucket_index(F.col("first_start"), self.gap)
        )
        with scratch(self.spark) as scratch_dir:
            incoming = scratch_dir.keep(
                self._united(bucketed_df, "slot"),
                hours=collect_distinct_hours("first_start"),
            )
            if not incoming.count:
                return
            nearby_sessions_df = self.sessions.read(
                before=batch_id,
                # A bucket spans one gap, and its calls can merge with sessions one gap beyond that.
                during=MinuteRanges.of_hours(
                    incoming.figures["hours"], margin=2 * self.gap
                ),
                matching=incoming.rows.select("customer_id"),
            )
            intervals_df = nearby_sessions_df.unionByName(incoming.rows)
            islands_df = assign_island_ids(
                intervals_df, ["customer_id"], "first_start", "last_start", self.gap
            )
            self.sessions.swap(
                nearby_sessions_df, self._united(islands_df, "island"), batch_id
            )

    def read(self) -> DataFrame:
        return self.sessions.read()

    @staticmethod
    def _united(intervals_df: DataFrame, group_col: str) -> DataFrame:
        return (
            intervals_df.groupBy("customer_id", group_col)
            .agg(
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.sum("calls").alias("calls"),
                exact_sum("total_cost").alias("total_cost"),
            )
            .drop(group_col)
        )
