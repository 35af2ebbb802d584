"""Parquet, CSV and JSON file sinks. All writes use overwrite mode."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.operators.conform import empty_dataframe
from ringledger.sources.storage import Folder, glob_escape

# RFC 4180 CSV, without whitespace trimming. Null is an empty field; an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is set to something else, so use two Unicode
# noncharacters as a sentinel.
NULL_SENTINEL = chr(0xFFFF) + chr(0xFFFE)


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` and return its row count, observed during the write to avoid a second scan."""
    observation = Observation()
    # Unlike coalesce, repartition keeps the scan parallel and limits only the write to one task.
    output_df = df.repartition(1) if single_file else df
    output_df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(
        path, "overwrite"
    )
    return observation.get["rows"]


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, using dynamic partition overwrite.

    Rows are rebalanced first, so a small partition gets one file and a large one is split
    across tasks.
    """
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", partitionBy=partition_col)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV report. Sort order is preserved when the part files are read in name order."""
    output_df = df.coalesce(1) if single_file else df
    output_df.write.options(**CSV_OPTIONS).csv(path, "overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, round-tripping every value."""
    reader = spark.read.options(**CSV_OPTIONS, nullValue=NULL_SENTINEL, multiLine=True)
    return reader.csv(path, schema)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    df.write.json(path, "overwrite", ignoreNullFields=False)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records recursively, adding a ``file`` column. A missing path yields no rows."""
    if not Folder(spark, path).holds(""):
        return empty_dataframe(spark, schema).withColumn("file", F.lit(""))
    records_df = spark.read.json(glob_escape(path), schema, recursiveFileLookup=True)
    return records_df.withColumn("file", F.col("_metadata.file_path"))
