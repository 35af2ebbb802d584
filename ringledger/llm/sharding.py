"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Scaling
from ``n`` to ``m`` shards moves a fraction ``(m - n) / m`` of the rows, all into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.offsets import hash_to_unit_interval, with_offsets

# The multiplier of the paper's linear congruential generator.
LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * LCG_MULTIPLIER + np.uint64(1)
        next_shard_ids = (shard_ids[active_indices] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + 1)
        )
        in_range = next_shard_ids < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard_ids[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Null is hashed like any other key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    jump_hash_udf = F.arrow_udf(
        lambda hashes: pa.array(jump_hash(hashes.to_numpy(), num_shards)), "int"
    )
    return jump_hash_udf(F.xxhash64(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based position in that shard.

    Slots are ordered by a hash of ``doc_id``, so each shard is in pseudorandom order and no single
    task sorts a whole shard, even when ``key`` is a skewed column such as the source. Rows with the
    same ``doc_id``, including null, get adjacent slots in arbitrary order. The text is not used.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    sharded_df = _with_shard_and_sort_key(df.drop("slot"), num_shards, key)
    numbered_df = with_offsets(
        sharded_df, ["shard"], ["draw"], hash_to_unit_interval("draw"), slot=F.lit(1)
    )
    return numbered_df.select("row.*", "shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    rows_per_file: int = 250_000,
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<n>`` with file names in slot order.

    Rows are range-partitioned, so a large shard spans several tasks and small shards share a task.
    """
    sorted_df = (
        _with_shard_and_sort_key(df, num_shards, key)
        .orderBy("shard", "draw")
        .select("row.*", "shard")
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling out to ``new_num_shards``, with their new ``shard``."""
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).filter(
        F.col("shard") >= num_shards
    )


def _with_shard_and_sort_key(df: DataFrame, num_shards: int, key: str) -> DataFrame:
    return df.select(
        F.struct("*").dropFields("shard").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), "doc_id").alias("draw"),
    )
