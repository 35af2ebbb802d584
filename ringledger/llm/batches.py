"""Helpers for processing DataFrames with NumPy in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use about 30 times as much memory as the input text.
MAX_BATCH_BYTES = 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless it is already configured.

    Rows are never split: a row that exceeds the limit ends its batch. Results are unaffected.
    """
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, str(MAX_BATCH_BYTES))


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
) -> DataFrame:
    """Map each record batch to the Arrow or NumPy columns returned by ``batch_fn``."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(batch_fn(batch)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(left, right)`` index pairs in ascending order, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts
