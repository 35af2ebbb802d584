"""Streaming jobs that process work queue metric samples.

A late sample can change how adjacent samples are interpreted, so these jobs store the samples and
recompute the time ranges that each batch affects.
"""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ringledger.functions.labels import label_columns, label_map_and_text_columns
from ringledger.functions.times import MINUTE, time_bucket_index
from ringledger.monitoring import job_operator as op
from ringledger.operators.intervals import find_streaks
from ringledger.operators.series import (
    RATE_WINDOW,
    SERIES_KEYS,
    counter_rates,
    to_points,
)
from ringledger.sinks.keyed_table import KeyedTable
from ringledger.sinks.periods import MinuteRanges, minute_index, collect_distinct_hours
from ringledger.streaming.base import StreamJob
from ringledger.workspace import scratch

SERIES_COLUMNS = "metric string, label_set array<struct<key: string, value: string>>"


@dataclass(frozen=True)
class MetricBatch:
    """The points in one micro-batch and the indexes of the hours they fall in."""

    points: DataFrame
    hours: list[int]


class MetricSampleJob(StreamJob):
    """Stores one value per series and timestamp for ``METRICS``, then calls :meth:`revise`."""

    METRICS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"ts timestamp_ntz, {SERIES_COLUMNS}, value double"
        self.points = KeyedTable(
            spark, f"{folder}/points", schema, ["ts", *SERIES_KEYS]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(op.scraped(*self.METRICS)).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, samples_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark) as scratch_dir:
            incoming = scratch_dir.keep(
                to_points(samples_df), hours=collect_distinct_hours("ts")
            )
            if not incoming.count:
                return
            batch = MetricBatch(incoming.rows, **incoming.figures)
            existing_df = self.points.read(
                before=batch_id, during=MinuteRanges.of_hours(batch.hours)
            )
            updates_df = incoming.rows.join(
                existing_df.withColumnRenamed("value", "held"), self.points.keys, "left"
            ).filter(F.isnull("held") | (F.col("value") > F.col("held")))
            self.points.upsert(updates_df, batch_id)
            self.revise(batch, batch_id)

    @abstractmethod
    def revise(self, batch: MetricBatch, batch_id: int) -> None:
        """Update the result table. The batch has already been merged into the stored points."""


class QueueRates(MetricSampleJob):
    """Computes add and retry rates per controller over five-minute tumbling windows."""

    METRICS = (op.QUEUE_ADDS, op.QUEUE_RETRIES)
    SCHEMA = """
        metric string, controller string, window_start timestamp_ntz, rate_per_second double,
        series_count bigint
    """
    KEYS = ("window_start", "metric", "controller")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rates = KeyedTable(spark, f"{folder}/rates", self.SCHEMA, self.KEYS)

    def revise(self, batch: MetricBatch, batch_id: int) -> None:
        window = time_bucket_index(F.col("ts"), RATE_WINDOW).alias("window")
        affected_points_df = (
            self.points.read(during=MinuteRanges.of_hours(batch.hours))
            .select("*", window)
            .join(batch.points.select(window).distinct(), "window", "semi")
        )
        rates_df = (
            counter_rates(
                affected_points_df,
                window=RATE_WINDOW,
                step=RATE_WINDOW,
                sized_by=batch.points,
            )
            .groupBy("metric", *label_columns("controller"), "window_start")
            .agg(
                F.sum("rate_per_second").alias("rate_per_second"),
                F.count("*").alias("series_count"),
            )
        )
        self.rates.upsert(rates_df, batch_id)

    def read(self) -> DataFrame:
        return self.rates.read()


class QueueDepthAlerts(MetricSampleJob):
    """Emits one alert per interval in which queue depth stays at or above ``threshold``.

    A sample below the threshold or a pause longer than ``gap`` ends the interval. Late samples
    may extend, merge or split alerts.
    """

    METRICS = (op.QUEUE_DEPTH,)
    SCHEMA = f"""
        {SERIES_COLUMNS}, first_ts timestamp_ntz, last_ts timestamp_ntz, samples bigint, peak double
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = op.QUEUE_DEPTH_RED_THRESHOLD,
        gap: timedelta = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.gap = gap
        keys = ["last_ts", *SERIES_KEYS, "first_ts"]
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", self.SCHEMA, keys, since="first_ts"
        )

    def revise(self, batch: MetricBatch, batch_id: int) -> None:
        # Only alerts within one gap of the new points can change. Recomputed alerts in that range
        # extend no further than the stored ones, so points beyond those need not be read.
        affected_ranges = MinuteRanges.of_hours(batch.hours, margin=self.gap)
        first_minute = minute_index("first_ts")
        last_minute = minute_index("last_ts")
        stale_df = self.alerts.read(before=batch_id, during=affected_ranges)
        bounds_exprs = (
            F.array(
                F.min(F.when(overlaps, first_minute)),
                F.max(F.when(overlaps, last_minute)),
            )
            for overlaps in affected_ranges.each_meets(first_minute, last_minute)
        )
        stale_ranges = [
            tuple(bounds)
            for bounds in stale_df.agg(*bounds_exprs).first()
            if None not in bounds
        ]
        points_df = self.points.read(
            during=MinuteRanges.covering(
                [*affected_ranges.minutes, *stale_ranges], self.gap
            )
        )
        recomputed_df = find_streaks(
            points_df, SERIES_KEYS, F.col("value") >= self.threshold, self.gap
        )
        self.alerts.swap(
            stale_df,
            recomputed_df.filter(affected_ranges.meet(first_minute, last_minute)),
            batch_id,
        )

    def read(self) -> DataFrame:
        alerts_df = self.alerts.read().select("*", *label_map_and_text_columns())
        peak = F.col("peak").alias("peak_depth")
        return alerts_df.select("label_text", "first_ts", "last_ts", "samples", peak)
