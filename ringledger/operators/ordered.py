"""Order-dependent operators that avoid sorting all rows of a key in a single task.

Each operator first processes time blocks independently, then combines them using only a few rows
per block.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.times import HOUR, time_bucket_index
from ringledger.operators.partitions import repartition_by_size

# Approximate memory needed to sort and aggregate a timeline, as a multiple of its stored size.
TIMELINE_EXPANSION_FACTOR = 16


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row (null for the first).

    ``order`` must be unique within a key, and ``block`` must split that ordering into contiguous
    ranges, for example the hour of the leading timestamp column.
    """
    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    # The first and last rows of a key's blocks share a partition; interior rows stay split by block.
    boundary_window = Window.partitionBy(*keys, "_interior_of").orderBy(*order)
    is_interior = F.col("_before").isNotNull() & F.col("_after").isNotNull()
    return (
        df.withColumns({"_block": block, "_row": F.struct(*columns)})
        .withColumns(
            {
                "_before": F.lag("_row").over(block_window),
                "_after": F.lead("_row").over(block_window),
            }
        )
        .withColumn("_interior_of", F.when(is_interior, F.col("_block")))
        .select(
            *df.columns,
            F.coalesce("_before", F.lag("_row").over(boundary_window)).alias("previous")
        )
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add ``greatest``, the maximum ``value`` over the key's preceding rows (null if none).

    ``order`` must be non-null, and ``block`` must be non-decreasing in that order. Each block gets
    one extra carry-over row, sorted first, that holds the maximum of all preceding blocks.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    blocks_df = df.withColumns({"_block": block, "_value": value})
    carryover_df = (
        blocks_df.groupBy("_block", *keys)
        .agg(F.max("_value").alias("_value"))
        .withColumn("_value", F.max("_value").over(key_window))
    )
    return (
        blocks_df.unionByName(carryover_df, allowMissingColumns=True)
        .select(*df.columns, F.max("_value").over(block_window).alias("greatest"))
        .filter(F.isnotnull(order[0]))
    )


def aggregate_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    measures: Sequence[str],
    block: timedelta = HOUR,
) -> DataFrame:
    """Return partial sums of ``measures``, each with the ``version`` in effect at event time.

    Both inputs need the ``key`` and ``time_col`` columns, which must form a non-null unique key in
    ``versions_df``. ``version`` is a struct of the key's latest version row at or before the
    events. It is null if there is no such row or the events have a null key or timestamp. Callers
    are expected to aggregate the result further.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (key, time_col)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    # These events cannot match a version, and null timestamps would all land in one block.
    unmatched_df = (
        events_df.filter(F.isnull(key) | F.isnull(time_col))
        .groupBy(key)
        .agg(*sum_exprs)
    )
    valid_df = events_df.select(key, time_col, *measures).dropna(subset=[key, time_col])
    timeline_df = valid_df.unionByName(
        versions_df.select(
            key, time_col, F.struct(time_col, *attribute_cols).alias("version")
        ),
        allowMissingColumns=True,
    )
    # Range frames include peer rows, so a version also applies to events with the same timestamp.
    block_window = Window.partitionBy("_block", key).orderBy(time_col)
    key_window = Window.partitionBy(key).orderBy("_block", "version")
    blocks_df = timeline_df.withColumns(
        {
            "_block": time_bucket_index(F.col(time_col), block),
            "_is_event": F.col("version").isNull(),
        }
    )
    return (
        repartition_by_size(blocks_df, "_block", key, growth=TIMELINE_EXPANSION_FACTOR)
        .withColumn("version", F.max("version").over(block_window))
        .groupBy(key, "_block", "version")
        .agg(F.max("_is_event").alias("_has_events"), *sum_exprs)
        .withColumn("version", F.max("version").over(key_window))
        .filter("_has_events")
        .select(key, "version", *measures)
        .unionByName(unmatched_df, allowMissingColumns=True)
    )
