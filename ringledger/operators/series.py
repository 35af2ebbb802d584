"""Time-series operators on metric samples ``(ts, metric, labels, value)``.

A series is a metric with one label set. Samples may be out of order or duplicated: if a series has
several values for one timestamp, the maximum is used. Null, NaN and infinite values are treated as
missing. Filter series with ``where`` before calling an operator so that the predicate is pushed
down to the scan. Results identify each series by ``metric``, ``labels`` and ``label_text``.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ringledger.functions.casts import parse
from ringledger.functions.labels import (
    COMPACT_LABEL_COLUMNS,
    serialize_label_set,
    label_set,
    deserialize_label_set,
    label_map_and_text_columns,
)
from ringledger.functions.times import (
    MINUTE,
    seconds_between,
    ceil_time_bucket_index,
    time_bucket_index,
    time_bucket_start,
)
from ringledger.operators.partitions import repartition_by_size

SERIES_KEYS = ("metric", "label_set")
LOOKBACK = 5 * MINUTE
RATE_WINDOW = 5 * MINUTE
# Each series is split into blocks of this many steps, so no task has to sort a whole series.
STEPS_PER_BLOCK = 30
# Using a hash as the leading sort key avoids most label comparisons.
BLOCK_KEYS = ("block_hash", *SERIES_KEYS, "block")
# Memory needed to compute points and rates, as approximate multiples of the stored sample size.
# Files store repeated labels once, but sorts and hash tables materialize them for every row.
POINTS_GROWTH, RATES_GROWTH = 64, 128


def finite_value() -> Column:
    """Return the sample's value, or null if it is NaN or infinite."""
    return F.when(F.abs("value") < math.inf, F.col("value"))


def to_points(samples_df: DataFrame, period: timedelta | None = None) -> DataFrame:
    """Deduplicate to one finite ``value`` per series and ``ts``, with a groupable ``label_set``.

    Pass ``period`` if the points will be downsampled. Samples are then partitioned by series and
    period, and the points retain ``COMPACT_LABEL_COLUMNS``, so :func:`downsample` can partially
    aggregate them before its own shuffle. This only affects performance.
    """
    valid_df = samples_df.filter(finite_value().isNotNull()).select(
        "metric", label_set().alias("label_set"), "ts", "value"
    )
    if period is None:
        return _max_per_timestamp(valid_df, *SERIES_KEYS, "ts")
    partition_key = _salted_period_key(F.col("ts"), period).alias("part")
    compact_df = valid_df.select(
        partition_key, "ts", "value", "metric", *serialize_label_set()
    )
    points_df = _max_per_timestamp(compact_df, "metric", *COMPACT_LABEL_COLUMNS, "part")
    return points_df.drop("part").withColumn("label_set", deserialize_label_set())


def current_values(
    samples_df: DataFrame, step: timedelta = MINUTE, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each series' latest ``value`` and its ``sample_ts`` at every ``eval_time``.

    Series are evaluated every ``step``. A sample is forward-filled until a newer one replaces it
    or its age reaches ``lookback``.
    """
    latest_df = _latest_per_step(samples_df, step)
    blocks_df = _explode_into_blocks(
        latest_df, F.col("slot"), F.col("slot") + _count_steps(lookback, step) - 1
    )
    next_slot = F.lead("slot").over(Window.partitionBy(*BLOCK_KEYS).orderBy("sample"))
    return (
        blocks_df.withColumn("last_step", F.least("last_step", next_slot - 1))
        .filter(F.col("first_step") <= F.col("last_step"))
        .select(
            "metric", *label_map_and_text_columns(), "sample", "first_step", "last_step"
        )
        .withColumn("step", F.explode(F.sequence("first_step", "last_step")))
        .select(
            "metric",
            "labels",
            "label_text",
            time_bucket_start(F.col("step"), step).alias("eval_time"),
            F.col("sample.ts").alias("sample_ts"),
            F.col("sample.value").alias("value"),
        )
    )


def counter_rates(
    points_df: DataFrame,
    window: timedelta = RATE_WINDOW,
    step: timedelta = MINUTE,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute each counter's ``increase`` and ``rate_per_second`` in windows sliding by ``step``.

    Expects the output of :func:`to_points`. A decrease is treated as a counter reset to zero. The
    rate is measured from a window's first sample to its last, so it requires at least two samples
    and is not extrapolated. If the points are a small subset of a large table, pass a table of
    similar size as ``sized_by`` to size the shuffle.
    """
    slot = F.col("slot")
    bucketed_df = points_df.withColumn("slot", time_bucket_index(F.col("ts"), step))
    blocks_df = _explode_into_blocks(
        bucketed_df, slot - _count_steps(window, step) + 1, slot
    )
    blocks_df = repartition_by_size(
        blocks_df, *BLOCK_KEYS, growth=RATES_GROWTH, sized_by=sized_by
    )
    increases_df = _increases_per_slot(blocks_df)
    boundary_increase = F.when(
        F.col("entered_from") >= F.col("step"), F.col("entry_rise")
    ).otherwise(0.0)
    elapsed_seconds = seconds_between(F.col("first_ts"), F.col("last_ts")).cast(
        "double"
    )
    # Including the block in the grouping keys reuses the window function's partitioning.
    return (
        increases_df.withColumn(
            "step", F.explode(F.sequence("first_step", "last_step"))
        )
        .groupBy(*BLOCK_KEYS, "step")
        .agg(
            F.sum(F.col("inner_rise") + boundary_increase).alias("increase"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .filter(F.col("first_ts") < F.col("last_ts"))
        .select(
            "metric",
            *label_map_and_text_columns(),
            time_bucket_start(F.col("step"), step).alias("window_start"),
            "increase",
            F.try_divide("increase", elapsed_seconds).alias("rate_per_second"),
        )
    )


def last_in_range(
    samples_df: DataFrame, interval: timedelta, skip_nulls: Column | bool
) -> DataFrame:
    """Return each series' last ``value`` and its ``sample_ts`` in every non-empty time range.

    Where ``skip_nulls`` is true, the last finite value is used, and both columns are null if there
    is none. Otherwise the last sample is used, even if its value is null.
    """
    sample = F.struct("ts", finite_value().alias("value"))
    candidate = F.when(finite_value().isNotNull() | ~F.lit(skip_nulls), sample)
    return (
        samples_df.withColumns(
            {"label_set": label_set(), "slot": time_bucket_index(F.col("ts"), interval)}
        )
        .groupBy("slot", *SERIES_KEYS)
        .agg(F.max(candidate).alias("sample"))
        .select(
            "metric",
            *label_map_and_text_columns(),
            time_bucket_start(F.col("slot"), interval).alias("range_start"),
            F.col("sample.ts").alias("sample_ts"),
            F.col("sample.value").alias("value"),
        )
    )


def downsample(points_df: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate :func:`to_points` output to count, min, max, mean and last per series and period."""
    aggregates = {
        "samples": F.count("*"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": F.avg("value"),
        "last_value": F.max_by("value", "ts"),
    }
    if not set(COMPACT_LABEL_COLUMNS) <= set(points_df.columns):
        points_df = points_df.select("*", *serialize_label_set())
    return (
        points_df.groupBy(
            "metric",
            *COMPACT_LABEL_COLUMNS,
            time_bucket_index(F.col("ts"), period).alias("slot"),
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("label_set", deserialize_label_set())
        .select(
            "metric",
            *label_map_and_text_columns(),
            time_bucket_start(F.col("slot"), period).alias("period_start"),
            *aggregates,
        )
    )


def bucket_bound(text: Column) -> Column:
    """Parse a histogram bucket's upper bound, returning null unless it is a decimal or ``+Inf``."""
    return F.when(text == "+Inf", math.inf).otherwise(parse(text, DoubleType()))


def histogram_quantiles(
    buckets_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of each key's cumulative histogram, one column per quantile.

    ``buckets_df`` has one row per key and numeric upper ``bound``, with the ``cumulative`` weight
    up to that bound. Quantiles are linearly interpolated within a bucket and capped at the highest
    finite bound. Histograms that are empty or have no finite bound are omitted.
    """
    bound = F.col("bound")
    cumulative = F.col("cumulative")
    bound_window = Window.partitionBy(*keys).orderBy(bound)
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_ranges_df = buckets_df.withColumns(
        {
            "floor": F.lag(bound, 1, 0.0).over(bound_window),
            "below": F.lag(cumulative, 1, 0.0).over(bound_window),
            "total": F.max(F.when(bound == math.inf, cumulative)).over(full_window),
            "lowest": F.min(bound).over(full_window),
        }
    ).filter((F.col("total") > 0) & (F.col("lowest") < math.inf))

    def interpolate_quantile(probability: float) -> Column:
        target_rank = F.col("total") * probability
        fraction = F.try_divide(
            target_rank - F.col("below"), cumulative - F.col("below")
        )
        width = F.when(bound < math.inf, bound - F.col("floor")).otherwise(0.0)
        # Weights are sums of rates, so rounding error can leave a bucket just short of the target.
        reaches_target = cumulative >= target_rank * (1 - 1e-9)
        return F.min_by(
            F.col("floor") + width * fraction, F.when(reaches_target, bound)
        )

    return bucket_ranges_df.groupBy(*keys).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _salted_period_key(timestamp: Column, period: timedelta) -> Column:
    """Return the timestamp's period index, salted with its hundredths of a second.

    A series scraped at whole-second intervals gets only one or two salts, while one dense enough
    to overload a task is split 100 ways. Samples with the same timestamp always get the same key.
    """
    salt = (F.extract(F.lit("second"), timestamp) * 100).cast("int") % 100
    return time_bucket_index(timestamp, period) * 100 + salt


def _max_per_timestamp(samples_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate samples that match on all other columns, keeping the maximum ``value``."""
    # Duplicates are rare, so map-side aggregation would only buffer a whole file in memory.
    return (
        repartition_by_size(samples_df, *partition_cols, growth=POINTS_GROWTH)
        .groupBy(samples_df.drop("value").columns)
        .agg(F.max("value").alias("value"))
    )


def _latest_per_step(samples_df: DataFrame, step: timedelta) -> DataFrame:
    """Return each series' latest finite ``sample`` in the step ending at each ``slot``.

    Sorting labels is the most expensive per-row operation, so it is deferred until after the
    aggregation. A series whose labels appear in several orders may therefore keep one sample per
    label order.
    """
    keys = ("metric", "names", "values", "slot")
    keyed_df = samples_df.filter(finite_value().isNotNull()).withColumns(
        {
            "names": F.map_keys("labels"),
            "values": F.map_values("labels"),
            "slot": ceil_time_bucket_index(F.col("ts"), step),
        }
    )
    # Spark uses sort-based aggregation for the max of a struct, so lead with a hash here too.
    return (
        keyed_df.groupBy(F.xxhash64(*keys), *keys)
        .agg(F.max(F.struct("ts", "value")).alias("sample"))
        .withColumn("labels", F.map_from_arrays("names", "values"))
        .select("metric", label_set().alias("label_set"), "slot", "sample")
    )


def _increases_per_slot(blocks_df: DataFrame) -> DataFrame:
    """Compute each counter's increase within a slot and across the boundary into that slot.

    ``inner_rise`` is the increase within the slot, and ``entry_rise`` is the increase since the
    previous slot, ``entered_from``. A window includes ``entry_rise`` only if it covers both slots.
    """
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("ts")
    value = F.col("value")
    prev_value = F.lag("value").over(block_window)
    increase = F.col("rise")
    is_same_slot = F.col("rise_from") == F.col("slot")
    return (
        blocks_df.withColumns(
            {
                "rise": F.when(value < prev_value, value).otherwise(value - prev_value),
                "rise_from": F.lag("slot").over(block_window),
            }
        )
        .groupBy(*BLOCK_KEYS, "slot", "first_step", "last_step")
        .agg(
            F.sum(F.when(is_same_slot, increase).otherwise(0.0)).alias("inner_rise"),
            F.sum(F.when(~is_same_slot, increase).otherwise(0.0)).alias("entry_rise"),
            F.min("rise_from").alias("entered_from"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _count_steps(duration: timedelta, step: timedelta) -> int:
    if duration < step or duration % step:
        raise ValueError(f"{duration} is not a whole number of steps of {step}")
    return duration // step


def _explode_into_blocks(
    df: DataFrame, start_step: Column, end_step: Column
) -> DataFrame:
    """Replicate each row into every ``block`` that overlaps ``start_step`` through ``end_step``.

    ``first_step`` and ``last_step`` are that range clipped to the block. Each block can then
    compute its own steps independently, and no step is computed twice.
    """
    block_ids = F.sequence(
        F.floor(start_step / STEPS_PER_BLOCK), F.floor(end_step / STEPS_PER_BLOCK)
    )
    block_start = F.col("block") * STEPS_PER_BLOCK
    return df.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "block_hash": F.xxhash64(*SERIES_KEYS, "block"),
            "first_step": F.greatest(start_step, block_start),
            "last_step": F.least(end_step, block_start + STEPS_PER_BLOCK - 1),
        }
    )
