"""Read tables stored in one folder as ``<name>.parquet``, each a file or a folder of files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.times import BUCKET_ORIGIN, TimeRange, timestamp_ntz_lit
from ringledger.operators.conform import conform_to_schema
from ringledger.schemas import TABLES
from ringledger.sources.storage import glob_escape

# By default Spark skips files over a week older than the newest, which can drop restored files.
UNLIMITED_FILE_AGE = "365000d"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if it is not in ``TABLES``."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table with its declared schema, reading existing files and then new ones."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches one.
    pattern = f"{glob_escape(folder.rstrip('/'))}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(TABLES[name]).parquet(pattern)


class Source(Protocol):
    """The source from which an extract reads ``customers`` and ``cdr_records``."""

    def read(
        self,
        spark: SparkSession,
        table: str,
        condition: str | None = None,
        start_range: TimeRange | None = None,
    ) -> DataFrame:
        """Return rows matching a SQL condition on the timestamps, with missing columns as null.

        ``start_range`` is a partition pruning hint: all requested calls start within it.
        """


@dataclass(frozen=True)
class ParquetDumpSource:
    """A Parquet dump that an extract can read instead of the source database.

    Spark cannot push ``timestamp_ntz`` filters down to Parquet. Partition a large dump's calls by
    ``call_date=<start date>`` so that an extract reads only the days it needs.
    """

    path: str

    def read(
        self,
        spark: SparkSession,
        table: str,
        condition: str | None = None,
        start_range: TimeRange | None = None,
    ) -> DataFrame:
        dump_df = spark.read.parquet(table_path(self.path, table))
        if start_range and "call_date" in dump_df.columns:
            date_bounds = (
                timestamp_ntz_lit(ts).cast("date")
                for ts in (start_range.start or BUCKET_ORIGIN, start_range.end)
            )
            dump_df = dump_df.filter(dump_df["call_date"].between(*date_bounds))
        df = conform_to_schema(dump_df, TABLES[table], times_only=True)
        return df.filter(condition) if condition else df
