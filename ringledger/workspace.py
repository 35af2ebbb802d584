"""Shared storage for intermediate results that must survive executor loss.

Results are written as Parquet tables. Unlike checkpoints, these support column pruning and give
Spark accurate sizes, so it can broadcast a small table before shuffling the other side of a join.
"""

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringledger.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FALLBACK_ROOT_CONFIG_KEY = "spark.ringledger.workspace"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without the setting, a cluster uses the folder that a job has offered, and a session on a
    single machine gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        temp_dir = tempfile.TemporaryDirectory(
            prefix="ringledger-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        return sc.getCheckpointDir()
    if fallback_root := spark.conf.get(FALLBACK_ROOT_CONFIG_KEY, None):
        return fallback_root
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def set_fallback_shared_root(spark: SparkSession, path: str) -> None:
    """Set the shared folder to use on a cluster with no checkpoint directory configured."""
    spark.conf.set(FALLBACK_ROOT_CONFIG_KEY, path)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root. Data written there lasts as long as the root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a Parquet table that is deleted on application exit."""
    spark = rows.sparkSession
    root = Folder(spark, get_shared_root(spark))
    path = root / f"{root.temporary()}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedTable:
    """A table in a :class:`ScratchDirectory`, with the metrics observed while writing it."""

    rows: DataFrame
    path: str
    count: int
    figures: dict[str, Any]


@dataclass(frozen=True)
class ScratchDirectory:
    """A folder for the intermediate results of one iterative job or micro-batch."""

    spark: SparkSession
    path: str

    def keep(self, rows: DataFrame, **aggregates: Column) -> MaterializedTable:
        """Materialize ``rows``, computing the row count and ``aggregates`` in the same pass."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        observation = Observation()
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        rows.observe(
            observation, F.count(F.lit(1)).alias("count"), *agg_exprs
        ).write.parquet(path)
        metrics = dict(observation.get)
        materialized_df = self.spark.read.schema(rows.schema).parquet(path)
        return MaterializedTable(materialized_df, path, metrics.pop("count"), metrics)

    def union(self, tables: Sequence[MaterializedTable]) -> DataFrame:
        """Read several tables with the same schema in a single scan."""
        reader = self.spark.read.schema(tables[0].rows.schema)
        return reader.parquet(*(table.path for table in tables))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a new :class:`ScratchDirectory` under the shared root, deleting it on context exit."""
    root = Folder(spark, get_shared_root(spark))
    with root.staging() as name:
        yield ScratchDirectory(spark, root / name)
