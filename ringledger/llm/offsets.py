"""Distributed prefix sums over ordered data that is too large for a single task."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

RANGES_PER_PARTITION = 4
# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
ROW_NUMBER_BITS = 33


def hash_to_unit_interval(hash_col: str) -> Column:
    """Map a signed 64-bit hash to the interval [0, 1], preserving order."""
    return F.col(hash_col) / 2.0**64 + 0.5


def with_offsets(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    progress: Column,
    **amounts: Column,
) -> DataFrame:
    """Add a column for each named amount with its exclusive prefix sum within the group.

    ``progress`` must be a small number that is non-decreasing along ``order``. It splits each
    group into ranges, which are sorted independently and combined using one subtotal row per
    range. Range boundaries are fixed rather than sampled, so retried tasks produce the same offsets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_index = F.floor(progress * (RANGES_PER_PARTITION * num_partitions)).alias(
        "index"
    )
    bucketed_df = df.withColumn("_range", F.struct(*groups, range_index))

    def exclusive_prefix_sum(
        amount: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    range_totals = bucketed_df.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in amounts.items())
    )
    group_cols = [f"_range.{name}" for name in groups]
    range_offsets = (
        exclusive_prefix_sum(F.col(name), group_cols, ["_range.index"]).alias(name)
        for name in amounts
    )
    joined_df = bucketed_df.join(
        range_totals.select("_range", F.struct(*range_offsets).alias("_start")),
        "_range",
    )
    return joined_df.withColumns(
        {
            name: F.col("_start")[name] + exclusive_prefix_sum(expr, ["_range"], order)
            for name, expr in amounts.items()
        }
    ).drop("_range", "_start")


def with_sorted_offsets(df: DataFrame, order: Column, **amounts: Column) -> DataFrame:
    """Like :func:`with_offsets`, for a unique sort key with no numeric proxy, such as a name.

    Spark samples the range boundaries for this sort, so the sorted rows are materialized before
    the offsets are computed.
    """
    sorted_df = materialize(
        df.orderBy(order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_NUMBER_BITS)
    return with_offsets(sorted_df, [], ["_place"], partition_id, **amounts).drop(
        "_place"
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add or replace ``position``, the zero-based row number in the table's write order.

    Spark does not guarantee file read order, so the order is recovered from the file names. This
    requires aggregating only one row count per file. Input that is not read directly from Parquet
    files is materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return with_positions(materialize(df))
    indexed_df = indexed_df.toDF("row", "path", "index").withColumn(
        "file", F.xxhash64("path")
    )
    file_row_counts = indexed_df.groupBy("path", "file").agg(
        (F.max("index") + 1).alias("rows")
    )
    # Sort by path length first because file names get longer from part number 100,000 onward.
    file_offsets = with_sorted_offsets(
        file_row_counts, F.struct(F.length("path"), "path"), start=F.col("rows")
    )
    position = F.col("start") + F.col("index")
    return (
        salted_join(
            indexed_df,
            materialize(file_offsets.select("file", "start")),
            "file",
            "index",
        )
        .select(F.col("row").withField("position", position).alias("row"))
        .select("row.*")
    )
