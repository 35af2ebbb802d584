"""Time interval operators: gaps and islands, streak detection and peak concurrency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.times import HOUR, MINUTE, truncate_to_date, time_bucket_index


def assign_island_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add an ``island`` ID shared by a key's consecutive intervals that are at most ``max_gap`` apart.

    Intervals may overlap. Each key is sorted in a single partition, so pre-aggregate raw events to
    one interval per ``max_gap``-sized bucket. The time range then bounds the row count per key.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", F.col(start_col) > previous_max_end + F.lit(max_gap)
        )
        .withColumn("island", F.count_if("_opens").over(key_window))
        .drop("_opens")
    )


def find_streaks(
    points: DataFrame,
    keys: Sequence[str],
    condition: Column,
    max_gap: timedelta,
    block_size: timedelta = HOUR,
) -> DataFrame:
    """Find maximal runs of consecutive points that satisfy ``condition``, at most ``max_gap`` apart.

    ``points`` must have one ``value`` per key and ``ts``. Returns ``first_ts``, ``last_ts``,
    ``samples`` and ``peak``. Runs are found per time block; only those at block boundaries are merged.
    """
    flagged_points = points.withColumns(
        {"_block": time_bucket_index(F.col("ts"), block_size), "_holds": condition}
    )
    cross_block_window = Window.partitionBy(*keys, "_interior_of").orderBy("first_ts")
    continues_previous_run = (
        F.col("_opens_block")
        & (F.col("_holds") == F.lag("_holds").over(cross_block_window))
        & (
            F.col("first_ts")
            <= F.lag("last_ts").over(cross_block_window) + F.lit(max_gap)
        )
    )
    is_boundary_run = F.col("_opens_block") | F.col("_closes_block")
    return (
        _streaks_per_block(flagged_points, keys, max_gap)
        .withColumn("_interior_of", F.when(~is_boundary_run, F.col("_block")))
        .withColumn("_breaks", ~continues_previous_run)
        .withColumn("_streak", F.count_if("_breaks").over(cross_block_window))
        .filter("_holds")
        .groupBy(*keys, "_interior_of", "_streak")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
            F.max("peak").alias("peak"),
        )
        .drop("_interior_of", "_streak")
    )


def _streaks_per_block(
    flagged_points: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Find the contiguous runs within each block, including those that do not satisfy the condition."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("ts")
    condition_changed = F.col("_holds") != F.lag("_holds").over(block_window)
    adjacent_timestamps = {
        "_before": F.lag("ts").over(block_window),
        "_after": F.lead("ts").over(block_window),
    }
    return (
        flagged_points.withColumns({**adjacent_timestamps, "_flips": condition_changed})
        .withColumn(
            "_breaks",
            F.col("_flips") | (F.col("ts") > F.col("_before") + F.lit(max_gap)),
        )
        .withColumn("_run", F.count_if("_breaks").over(block_window))
        .groupBy(*keys, "_block", "_run", "_holds")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("samples"),
            F.max("value").alias("peak"),
            F.bool_or(F.isnull("_before")).alias("_opens_block"),
            F.bool_or(F.isnull("_after")).alias("_closes_block"),
        )
    )


def daily_peak_concurrency(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    block_size: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Compute the peak number of concurrent half-open intervals per key and ``day``.

    Returns ``peak`` and ``peak_at``, the first time it is reached. Concurrency is a running sum of
    start (+1) and end (-1) events. Each time block computes its peak relative to its starting level;
    a running sum of net changes across blocks makes it absolute. ``block_size`` must divide a day.
    """
    boundary_events = F.array(
        F.struct(F.col(start_col).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.filter(F.col(end_col) > F.col(start_col))
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("block", time_bucket_index(F.col("at"), block_size))
    )
    return (
        _peak_candidates(_concurrency_per_block(deltas, keys))
        .filter(F.col("level") > 0)
        .groupBy(*keys, "day")
        .agg(
            F.max("level").alias("peak"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        )
    )


def _concurrency_per_block(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's peak (``best``), peak time, ``closing`` concurrency and next event time."""
    block_window = Window.partitionBy("block", *keys).orderBy("at")
    previous_peak = F.max("rise").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("block")
    return (
        deltas.withColumn("rise", F.sum("change").over(block_window))
        .withColumn("is_record", F.coalesce(F.col("rise") > previous_peak, F.lit(True)))
        .groupBy("block", *keys)
        .agg(
            F.min("at").alias("first_at"),
            F.sum("change").alias("net"),
            F.max("rise").alias("best_rise"),
            F.max(F.when(F.col("is_record"), F.col("at"))).alias("best_at"),
        )
        .withColumns(
            {
                "closing": F.sum("net").over(cross_block_window),
                "next_at": F.lead("first_at").over(cross_block_window),
            }
        )
        .withColumn("best", F.col("closing") - F.col("net") + F.col("best_rise"))
    )


def _peak_candidates(blocks: DataFrame) -> DataFrame:
    """Return each block's peak, plus its carried-over concurrency at each midnight before the next event."""
    last_carryover_date = (F.col("next_at") - F.lit(timedelta.resolution)).cast("date")
    carryover_days = F.when(
        F.col("closing") > 0,
        F.datediff(last_carryover_date, truncate_to_date("first_at")),
    )
    is_block_peak = F.col("days_on") == 0
    midnight = F.col("day").cast("timestamp_ntz")
    return (
        blocks.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), carryover_days.otherwise(0)))
        )
        .withColumn("day", F.date_add(truncate_to_date("first_at"), "days_on"))
        .withColumn(
            "level", F.when(is_block_peak, F.col("best")).otherwise(F.col("closing"))
        )
        .withColumn("at", F.when(is_block_peak, F.col("best_at")).otherwise(midnight))
    )
