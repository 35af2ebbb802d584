"""Merge job: upsert overlapping runs into a single deduplicated calls table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics.copies import (
    VERSION_ORDER_COLUMNS,
    get_calls_to_upsert,
    get_latest_call_versions,
    get_committed_call_versions,
)
from ringledger.functions.object_keys import parent_folder
from ringledger.schemas import LAKE_CALLS, TIME, build_schema
from ringledger.settings import LakeLayout
from ringledger.sinks.keyed_table import KeyedTable
from ringledger.sources.lake import FileLake
from ringledger.workspace import set_fallback_shared_root, scratch

MERGED_CALLS_SCHEMA = build_schema(*LAKE_CALLS, last_modified=TIME)


@dataclass(frozen=True)
class MergeResult:
    """The run folders processed by one merge and the path of the target table."""

    merged: list[str]
    table: str


def run_merge(spark: SparkSession, layout: LakeLayout) -> MergeResult:
    """Incrementally merge completed runs that are new or rewritten, without reading other runs."""
    lake = FileLake(spark, layout.root)
    path = layout.path(layout.merged_prefix)
    set_fallback_shared_root(spark, layout.path(layout.workspace_prefix))
    table = MergedCallsTable(spark, path)
    folder = parent_folder(F.col("object_key"))
    merged_runs = []
    for days in lake.stretches(layout.cdr_prefix):
        files = lake.objects(days).filter(folder.isin(lake.finished_runs(days)))
        pending_runs = sorted(
            run for (run,) in table.unmerged(files).select(folder).distinct().collect()
        )
        if pending_runs:
            table.merge(lake.calls(*pending_runs), files)
        merged_runs += pending_runs
    return MergeResult(merged_runs, path)


class MergedCallsTable:
    """Table of the latest valid version of each call, updated by incrementally merging runs.

    A stored call is only replaced by a later version, so merges are idempotent and the result does
    not depend on their order or batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.calls = KeyedTable(spark, f"{path}/calls", MERGED_CALLS_SCHEMA, ["cdr_id"])
        self.merged_files = KeyedTable(
            spark,
            f"{path}/files",
            "object_key string, last_modified timestamp_ntz",
            ["object_key"],
        )

    def unmerged(self, files: DataFrame) -> DataFrame:
        return files.select(*VERSION_ORDER_COLUMNS).join(
            self.merged_files.read(), list(VERSION_ORDER_COLUMNS), "anti"
        )

    def merge(self, lake_calls: DataFrame, files: DataFrame) -> None:
        """Upsert the calls in the given ``files`` of completed runs, skipping already merged files.

        Only new and changed calls are written; the table is compacted every few merges. Files are
        marked as merged last, so a retry after an interruption reprocesses them.
        """
        object_key = F.col("object_key")
        with scratch(self.calls.spark) as workspace:
            new_files = workspace.keep(
                self.unmerged(files), low=F.min(object_key), high=F.max(object_key)
            )
            # Object keys are date-prefixed, so this range filter prunes older runs from the scan.
            candidate_calls = lake_calls.filter(
                object_key.between(new_files.figures["low"], new_files.figures["high"])
            )
            call_versions = get_committed_call_versions(candidate_calls, new_files.rows)
            if self.calls.next_version() == 0:
                self.calls.replace(get_latest_call_versions(call_versions))
            else:
                incoming_calls = workspace.keep(
                    get_latest_call_versions(call_versions)
                ).rows
                existing_calls = self.calls.read(
                    matching=incoming_calls.select("cdr_id")
                )
                self.calls.upsert(
                    get_calls_to_upsert(incoming_calls, existing_calls),
                    self.calls.next_version(),
                )
            self.merged_files.upsert(new_files.rows, self.merged_files.next_version())

    def read(self) -> DataFrame:
        return self.calls.read().select(*LAKE_CALLS.names)
