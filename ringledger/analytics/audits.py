"""Audits of job outputs, based on the data lake's object listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.reports import REPORTS, SUMMARY
from ringledger.functions.object_keys import (
    PARQUET_SUFFIX,
    SUCCESS_MARKER,
    parent_folder,
)
from ringledger.functions.times import DAY, seconds_between, time_bucket_index
from ringledger.operators.ordered import with_preceding_max
from ringledger.settings import LakeLayout

OUTPUT_SUFFIXES = dict.fromkeys(REPORTS, ".csv") | {SUMMARY: ".json"}


def audit_extract_runs(
    objects: DataFrame,
    lake_calls: DataFrame,
    prefixes: tuple[str, ...] = (LakeLayout.cdr_prefix, LakeLayout.customer_prefix),
) -> DataFrame:
    """Return the commit status, data volume and unexpected file count of each run folder.

    Data files are the Parquet files directly in the folder. Any other file except the success
    marker counts towards ``stray_files``, at any depth.
    """
    rows_per_file = lake_calls.groupBy("object_key").agg(F.count("*").alias("rows"))
    prefix_pattern = "|".join(rf"\Q{prefix}\E" for prefix in prefixes)
    files = _split_keys(
        objects, "run_folder", rf"((?:{prefix_pattern})(?:/[^/]*){{3}}/run_[^/]*)"
    )
    relative_path = F.col("rest")
    is_data = relative_path.endswith(PARQUET_SUFFIX) & ~relative_path.contains("/")
    is_marker = relative_path == SUCCESS_MARKER
    return (
        files.join(rows_per_file, "object_key", "left")
        .groupBy("run_folder")
        .agg(
            F.count_if(is_data).alias("data_files"),
            F.zeroifnull(F.sum(F.when(is_data, F.col("size_bytes")))).alias(
                "data_bytes"
            ),
            F.bool_or(is_marker).alias("committed"),
            F.count_if(~is_data & ~is_marker).alias("stray_files"),
            F.zeroifnull(F.sum(F.when(is_data, F.col("rows")))).alias("call_rows"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def audit_report_runs(
    objects: DataFrame, prefix: str = LakeLayout.report_prefix
) -> DataFrame:
    """Return the status of each expected output for each analytics run.

    The status is ``ok``, ``no_marker``, ``no_data`` or ``missing``.
    """
    files = _split_keys(objects, "run_id", rf"\Q{prefix}\E/([^/]*)")
    checks = [
        _build_output_status(output, suffix)
        for output, suffix in OUTPUT_SUFFIXES.items()
    ]
    return (
        files.withColumn("parts", F.split("rest", "/"))
        .groupBy("run_id")
        .agg(F.array(*checks).alias("checks"))
        .select("run_id", F.inline("checks"))
    )


def report_lineage(
    objects: DataFrame,
    cdr_prefix: str = LakeLayout.cdr_prefix,
    report_prefix: str = LakeLayout.report_prefix,
) -> DataFrame:
    """Match each analytics run to the latest CDR extract as of the run's first output file.

    The analytics job always reads the latest extract, so after a failed or empty extract it
    silently reprocesses stale data. ``source_age_seconds`` shows when that happened.
    """
    key = F.col("object_key")
    modified_at = F.col("last_modified")
    reports = (
        _split_keys(objects, "run_id", rf"\Q{report_prefix}\E/([^/]*)")
        .groupBy("run_id")
        .agg(F.min(modified_at).alias("last_modified"))
    )
    extracts = (
        objects.filter(key.startswith(f"{cdr_prefix}/") & key.endswith(PARQUET_SUFFIX))
        .groupBy(modified_at)
        .agg(F.struct(modified_at, F.max(key).alias("key")).alias("source"))
    )
    # Extracts have a null run_id, so they sort before reports written in the same second.
    timeline = with_preceding_max(
        reports.unionByName(extracts, allowMissingColumns=True),
        keys=[],
        order=["last_modified", "run_id"],
        block=time_bucket_index(modified_at, DAY),
        value=F.col("source"),
    )
    source_age = seconds_between(F.col("greatest.last_modified"), modified_at).cast(
        "double"
    )
    return timeline.dropna(subset="run_id").select(
        "run_id",
        modified_at.alias("published_at"),
        parent_folder(F.col("greatest.key")).alias("source_folder"),
        source_age.alias("source_age_seconds"),
    )


def _split_keys(objects: DataFrame, group_col: str, folder_pattern: str) -> DataFrame:
    """Filter to objects under folders matching ``folder_pattern`` and split their keys.

    Adds the pattern's capture group as ``group_col`` and the relative path as ``rest``.
    """
    pattern = rf"(?s)\A{folder_pattern}/(.*)"
    return objects.filter(F.col("object_key").rlike(pattern)).withColumns(
        {
            group_col: F.regexp_extract("object_key", pattern, 1),
            "rest": F.regexp_extract("object_key", pattern, 2),
        }
    )


def _build_output_status(output: str, suffix: str) -> Column:
    relative_path = F.col("rest")
    parts = F.col("parts")
    data_files = F.count_if(
        (F.size(parts) == 2) & (parts[0] == output) & relative_path.endswith(suffix)
    )
    has_marker = F.bool_or(relative_path == f"{output}/{SUCCESS_MARKER}")
    status = (
        F.when((data_files > 0) & has_marker, "ok")
        .when(data_files > 0, "no_marker")
        .when(has_marker, "no_data")
        .otherwise("missing")
    )
    return F.struct(
        F.lit(output).alias("output"),
        data_files.alias("data_files"),
        status.alias("status"),
    )
