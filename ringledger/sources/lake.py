"""List lake objects, read calls from run folders, and find the latest run."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.object_keys import (
    PARQUET_SUFFIX,
    parent_folder,
    top_level_prefix,
)
from ringledger.functions.times import to_utc_ntz
from ringledger.operators.conform import conform_to_schema, empty_dataframe
from ringledger.schemas import CANONICAL_CALLS, LAKE_CALLS, TEXT, build_schema
from ringledger.sources.storage import Folder, glob_escape
from ringledger.sources.tables import read_tables

# Spark keeps every listed file name in memory, so the lake is listed in batches of this many days.
DAYS_PER_LISTING = 32


class NoInputError(RuntimeError):
    """Raised when a job finds no input to process."""


class Lake(Protocol):
    def listings(self, prefix: str) -> Iterator[DataFrame]:
        """Yield batches of ``object_key``, ``last_modified`` and ``size_bytes`` under a prefix."""

    def calls(self, folder: str) -> DataFrame:
        """Return the calls in one folder, with the ten canonical columns and ``object_key``."""


@dataclass(frozen=True)
class FileLake:
    """A lake read directly from the file system."""

    spark: SparkSession
    root: str

    def listings(self, prefix: str) -> Iterator[DataFrame]:
        return map(self.objects, self.stretches(prefix))

    def stretches(self, prefix: str) -> Iterator[tuple[str, ...]]:
        """Yield the :meth:`days` under a prefix in batches of at most ``DAYS_PER_LISTING``."""
        return batched(self.days(prefix), DAYS_PER_LISTING)

    def days(self, prefix: str) -> Iterator[str]:
        """Yield the day folders under a prefix, plus any entries outside the date layout."""
        root = Folder(self.spark, self.root)

        def walk(folder: str, depth: int) -> Iterator[str]:
            for entry in root.names(f"{glob_escape(folder)}/[!_.]*"):
                is_year_or_month = depth and entry.rpartition("/")[2].isdigit()
                yield from walk(entry, depth - 1) if is_year_or_month else [entry]

        return walk(prefix, depth=2)

    def objects(self, folders: Sequence[str]) -> DataFrame:
        """List files recursively. Spark skips empty and hidden files, such as incomplete writes."""
        root = Folder(self.spark, self.root)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([glob_escape(root / folder) for folder in folders]).select(
            _relative_object_key(root, F.col("path")).alias("object_key"),
            to_utc_ntz(F.col("modificationTime")).alias("last_modified"),
            F.col("length").alias("size_bytes"),
        )

    def finished_runs(self, days: Iterable[str], run_id: str = "*") -> list[str]:
        """Return the runs in ``days`` that match the ``run_id`` glob and have a success marker."""
        root = Folder(self.spark, self.root)
        return [
            run
            for day in days
            for run in root.finished(f"{glob_escape(day)}/run_{run_id}")
        ]

    def calls(self, *folders: str) -> DataFrame:
        # The path is a URI, where "+" is literal. Escape it so it is not decoded as a space.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        key = _relative_object_key(Folder(self.spark, self.root), path)
        return self._scan(folders).withColumn("object_key", key)

    def runs(self, folders: Sequence[str]) -> DataFrame:
        """Read calls from zero or more run folders, adding ``run`` as ``YYYY/MM/DD/run_<id>``."""
        if not folders:
            return empty_dataframe(self.spark, build_schema(*CANONICAL_CALLS, run=TEXT))
        run = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -5), "/", 4
        )
        return self._scan(folders).withColumn("run", run)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = (glob_escape(f"{self.root.rstrip('/')}/{folder}") for folder in folders)
        reader = self.spark.read.schema(CANONICAL_CALLS)
        return reader.parquet(*paths, pathGlobFilter=f"*{PARQUET_SUFFIX}")


def _relative_object_key(root: Folder, path: Column) -> Column:
    return F.substr(path, F.lit(len(f"{root.qualified()}/") + 1))


@dataclass(frozen=True)
class CatalogLake:
    """A lake backed by two tables: the object inventory, and all calls with their object key."""

    listing: DataFrame
    rows: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*read_tables(spark, folder, "lake_objects", "lake_cdr"))

    def listings(self, prefix: str) -> Iterator[DataFrame]:
        yield self.listing.filter(F.col("object_key").startswith(f"{prefix}/"))

    def calls(self, folder: str) -> DataFrame:
        key = F.col("object_key")
        # The second predicate implies the first, but only the first can be pushed down to the scan.
        calls_df = self.rows.filter(
            key.startswith(f"{folder}/") & (parent_folder(key) == folder)
        )
        return conform_to_schema(calls_df, LAKE_CALLS)


def get_latest_objects(objects_df: DataFrame) -> DataFrame:
    """Return the latest Parquet object per top-level prefix, breaking ties by greatest key."""
    key = F.col("object_key")
    return (
        objects_df.filter(key.endswith(PARQUET_SUFFIX) & key.contains("/"))
        .groupBy(top_level_prefix(key).alias("prefix"))
        .agg(F.max(F.struct("last_modified", key)).alias("newest"))
        .select("prefix", "newest.object_key", "newest.last_modified")
        .withColumn("run_folder", parent_folder(key))
    )


@dataclass(frozen=True)
class LatestRun:
    object_key: str
    folder: str
    calls: DataFrame


def get_latest_run(lake: Lake, prefix: str) -> LatestRun:
    """Return the entire run that contains the latest Parquet object under ``prefix``."""
    candidates = (
        row
        for listing_df in lake.listings(prefix)
        for row in get_latest_objects(listing_df).collect()
    )
    latest = max(
        candidates,
        key=lambda row: (row["last_modified"], row["object_key"]),
        default=None,
    )
    if latest is None:
        raise NoInputError(f"The lake holds no Parquet object under {prefix}/")
    return LatestRun(
        latest["object_key"], latest["run_folder"], lake.calls(latest["run_folder"])
    )
