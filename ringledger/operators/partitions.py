"""Repartitioning helpers that scale the partition count with the input size."""

import math

from pyspark.sql import DataFrame

# Target amount of memory per task for sorts and hash tables.
TASK_BYTES = 128 * 2**20
# Above this partition count, tracking shuffle blocks costs more than letting tasks spill.
MOST_TASKS = 20_000


def estimate_source_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the source tables of ``df``, or None if any is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    return None if unknown_size in sizes else sum(sizes)


def repartition_by_size(
    df: DataFrame, *keys: str, growth: int, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` for a stage that needs ``growth`` times its stored input in memory.

    Spark coalesces shuffle partitions by compressed size, which overloads tasks when a stage
    multiplies its rows or the data compresses well. This targets about ``TASK_BYTES`` per task.
    The input size comes from the source tables of ``sized_by`` if given, otherwise of ``df``. If it
    is unknown or fits in one task per core, Spark chooses the partition count. Results are
    unaffected either way.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df if sized_by is None else sized_by)
    num_partitions = math.ceil((source_bytes or 0) * growth / TASK_BYTES)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    max_partitions = max(MOST_TASKS, spark._jconf.numShufflePartitions())
    return df.repartition(min(num_partitions, max_partitions), *keys)
