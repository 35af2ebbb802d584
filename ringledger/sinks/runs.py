"""Write call runs to the lake and track the start-time window that each run covers."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.object_keys import SUCCESS_MARKER
from ringledger.functions.times import (
    BUCKET_ORIGIN,
    TimeRange,
    timestamp_ntz_lit,
    truncate_to_month,
)
from ringledger.operators.ordered import with_preceding_max
from ringledger.schemas import TIME, build_schema
from ringledger.settings import LakeLayout
from ringledger.sinks.files import read_json_records, write_parquet
from ringledger.sources.storage import Folder, glob_escape

RUN_WINDOW_SCHEMA = build_schema(start=TIME, end=TIME)


@dataclass(frozen=True)
class StagedOutput:
    """Rows written to the lake's staging folder ``name``, with their ``count`` if computed."""

    root: Folder
    name: str
    rows: DataFrame
    count: int | None

    def publish(self, folder: str, single_file: bool = False) -> None:
        """Overwrite a run folder with the staged rows. The staged files may be gone afterwards.

        The staging folder is renamed into place when possible. Otherwise Spark rewrites the rows,
        which also overwrites any output from an earlier attempt.
        """
        if not single_file and self.root.rename_staged(self.name, folder):
            self.root.write_text(f"{folder}/{SUCCESS_MARKER}")
        else:
            write_parquet(self.rows, self.root / folder, single_file)


def write_unless_empty(
    df: DataFrame, lake: LakeLayout, folder: str, single_file: bool = False
) -> int:
    """Overwrite a run folder with ``df`` unless it is empty, and return the row count.

    Checking for emptiness up front would query the source window twice, so the rows are staged
    and counted first, then published.
    """
    spark = df.sparkSession
    root = Folder(spark, lake.root)
    with root.staging() as staging:
        name = f"{staging}/rows"
        count = write_parquet(df, root / name)
        if count:
            staged_df = spark.read.schema(df.schema).parquet(glob_escape(root / name))
            StagedOutput(root, name, staged_df, count).publish(folder, single_file)
        return count


@contextmanager
def staged_by(
    df: DataFrame, partition_col: Column, lake: LakeLayout, counted: Sequence[int] = ()
) -> Iterator[dict[str, StagedOutput]]:
    """Stage ``df`` partitioned by a date or numeric column, and yield the outputs keyed by value.

    A single pass writes all partitions and counts the rows of those listed in ``counted``.
    """
    spark = df.sparkSession
    root = Folder(spark, lake.root)
    observation = Observation()
    rebalanced_df = df.withColumn("part", partition_col).hint("rebalance", "part")
    if counted:
        # Observe after the shuffle: before it, a task retried on executor loss would count twice.
        count_exprs = (
            F.count_if(F.col("part") == value).alias(str(value)) for value in counted
        )
        rebalanced_df = rebalanced_df.observe(observation, *count_exprs)
    with root.staging() as staging:
        rebalanced_df.write.parquet(root / f"{staging}/rows", partitionBy="part")
        counts = observation.get if counted else {}
        partition_dirs = {
            name.rpartition("=")[2]: name
            for name in root.names(f"{staging}/rows/part=*")
        }
        reader = spark.read.schema(df.schema)
        yield {
            value: StagedOutput(
                root, name, reader.parquet(glob_escape(root / name)), counts.get(value)
            )
            for value, name in partition_dirs.items()
        }


class RunWindowStore:
    """Stores the start-time window of each completed run, even an empty one, in a small JSON file.

    The file is named after the run folder, so overwriting a run also overwrites its window.
    """

    def __init__(self, spark: SparkSession, lake: LakeLayout) -> None:
        self.spark = spark
        self.files = Folder(spark, lake.path(lake.window_prefix))
        self.prefix = lake.cdr_prefix

    def record(self, folder: str, window: TimeRange) -> None:
        bounds = {
            "start": (window.start or BUCKET_ORIGIN).isoformat(),
            "end": window.end.isoformat(),
        }
        self.files.write_text(f"{folder}.json", json.dumps(bounds))

    def withdraw(self, folder: str) -> None:
        """Mark a run as incomplete before it is rewritten."""
        if self.files.holds(f"{folder}.json"):
            self.files.write_text(f"{folder}.json")

    def read(self) -> DataFrame:
        """Return the ``folder``, ``start`` and ``end`` of every completed run."""
        run_path = F.regexp_extract("file", r"((?:/[^/]+){4})\.json$", 1)
        windows_df = read_json_records(
            self.spark, self.files / self.prefix, RUN_WINDOW_SCHEMA
        ).dropna()
        return windows_df.select(
            F.concat(F.lit(self.prefix), run_path).alias("folder"),
            *RUN_WINDOW_SCHEMA.names,
        )

    def gaps(self, until: datetime) -> list[TimeRange]:
        """Return the maximal ranges before ``until`` that no completed run covers, in time order."""
        sentinel_df = self.spark.range(1).select(
            timestamp_ntz_lit(until), timestamp_ntz_lit(until)
        )
        windows_df = (
            self.read()
            .select(RUN_WINDOW_SCHEMA.names)
            .filter(F.col("start") < timestamp_ntz_lit(until))
        )
        running_max_df = with_preceding_max(
            windows_df.union(sentinel_df),
            [],
            ["start"],
            truncate_to_month("start"),
            F.col("end"),
        )
        has_gap_before = F.coalesce(
            "greatest", timestamp_ntz_lit(BUCKET_ORIGIN)
        ) < F.col("start")
        gap_rows = (
            running_max_df.filter(has_gap_before).select("greatest", "start").collect()
        )
        return sorted(
            (TimeRange(*bounds) for bounds in gap_rows), key=lambda gap: gap.end
        )
