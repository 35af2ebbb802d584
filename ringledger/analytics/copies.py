"""Deduplicate and compare the call versions that overlapping extract runs write to the lake.

A version is valid if its file is in the object listing and its run committed. Versions are ordered
by file modification time, then by object key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.object_keys import SUCCESS_MARKER, file_name, parent_folder
from ringledger.operators.joins import salted_join
from ringledger.operators.partitions import repartition_by_size

VERSION_ORDER_COLUMNS = ("last_modified", "object_key")
# Long object keys compress to almost nothing in Parquet or a shuffle, but a sort stores one per row.
VERSIONS_EXPANSION_FACTOR = 20
# Calls clustered by id compress less well than calls clustered by file.
INCOMING_EXPANSION_FACTOR = 8


def get_committed_files(objects: DataFrame) -> DataFrame:
    """Return ``object_key`` and ``last_modified`` for objects in a folder with a success marker."""
    key = F.col("object_key")
    files = objects.select(*VERSION_ORDER_COLUMNS, parent_folder(key).alias("folder"))
    committed_folders = files.filter(file_name(key) == SUCCESS_MARKER).select("folder")
    committed_files = salted_join(
        files, committed_folders, "folder", spread_by="object_key", how="semi"
    )
    return committed_files.select(*VERSION_ORDER_COLUMNS)


def get_committed_call_versions(lake_calls: DataFrame, files: DataFrame) -> DataFrame:
    """Join calls to the output of :func:`get_committed_files`, adding ``last_modified``."""
    return salted_join(
        lake_calls,
        files,
        "object_key",
        spread_by="cdr_id",
        growth=VERSIONS_EXPANSION_FACTOR,
    )


def get_latest_call_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each call, taking every column from it, including nulls.

    The aggregation requires a sort. Each call has few versions, so rows are repartitioned first
    and sorted only once, in partitions sized for the sort.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in ("cdr_id", *VERSION_ORDER_COLUMNS)
    ]
    latest = F.max(F.struct(*VERSION_ORDER_COLUMNS, *value_cols)).alias("newest")
    grouped = repartition_by_size(
        versions, "cdr_id", growth=VERSIONS_EXPANSION_FACTOR
    ).groupBy("cdr_id")
    return grouped.agg(latest).select("cdr_id", "newest.*").select(*versions.columns)


def get_calls_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming calls that are new or a later version, with any existing row in ``replaces``.

    Both inputs must be unique on ``cdr_id``. The partition count is based on the size of
    ``incoming``, so ``existing`` should be prefiltered to the incoming calls.
    """
    existing_rows = existing.select(
        "cdr_id", F.struct(*existing.columns).alias("replaces")
    )
    existing_version = F.struct(*(f"replaces.{name}" for name in VERSION_ORDER_COLUMNS))
    repartitioned = repartition_by_size(
        incoming, "cdr_id", growth=INCOMING_EXPANSION_FACTOR
    )
    return repartitioned.join(existing_rows, "cdr_id", "left").filter(
        F.isnull("replaces") | (F.struct(*VERSION_ORDER_COLUMNS) > existing_version)
    )


def find_repriced_calls(versions: DataFrame) -> DataFrame:
    """Return versions whose cost differs from the previous version's, using null-safe comparison.

    A call has at most one version per file, and in practice one per run, so its window is small
    enough for a single sort.
    """
    window = Window.partitionBy("cdr_id").orderBy(*VERSION_ORDER_COLUMNS)
    with_previous = versions.withColumn(
        "previous", F.lag(F.struct("object_key", "cost")).over(window)
    )
    cost_changed = F.isnotnull("previous") & ~F.col("cost").eqNullSafe(
        F.col("previous.cost")
    )
    return with_previous.filter(cost_changed).select(
        "cdr_id",
        "object_key",
        F.col("previous.object_key").alias("previous_object_key"),
        F.col("previous.cost").alias("old_cost"),
        F.col("cost").alias("new_cost"),
    )


def find_superseded_runs(versions: DataFrame) -> DataFrame:
    """Count total and latest-version rows for each committed run that contains calls.

    A run with no latest versions is ``superseded``: deleting it would not lose any calls.
    """
    version_keys = versions.select("cdr_id", *VERSION_ORDER_COLUMNS)
    total_counts = version_keys.groupBy("object_key").agg(F.count("*").alias("held"))
    latest_counts = (
        get_latest_call_versions(version_keys)
        .groupBy("object_key")
        .agg(F.count("*").alias("last"))
    )
    return (
        total_counts.unionByName(latest_counts, allowMissingColumns=True)
        .groupBy(parent_folder(F.col("object_key")).alias("run_folder"))
        .agg(
            F.sum("held").alias("call_rows"),
            F.zeroifnull(F.sum("last")).alias("current_rows"),
        )
        .withColumn("superseded", F.col("current_rows") == 0)
    )
