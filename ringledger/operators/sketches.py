"""Bounded-size sketches for approximate distinct counts and frequent items."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error below 1%.
HLL_PRECISION = 14
# Number of intermediate groups that frequency sketches are merged into before the final merge.
MERGE_GROUPS = 256


def distinct_sketch(column: str, precision: int = HLL_PRECISION) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because Spark's sketch ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), precision)


def heavy_hitters(df: DataFrame, item: Column, min_share: float) -> DataFrame:
    """Find the items that account for at least ``min_share`` of the non-null values, in one pass.

    Returns ``item``, its count ``estimate`` and the exact ``total``. The estimation error is below
    ``min_share * total / 4``, so items that close to the threshold may be misclassified.
    Only sketches are shuffled, and the result has at most ``2 / min_share`` rows.
    """
    max_tracked = F.lit(math.ceil(16 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_df = (
        df.select(
            item.alias("item"), (F.spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .filter(F.col("item").isNotNull())
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches; a constant grouping key yields no rows for empty input.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged_df.select(
        F.inline(top_items).alias("item", "estimate"), "total"
    ).filter(F.col("estimate") >= min_share * F.col("total"))
