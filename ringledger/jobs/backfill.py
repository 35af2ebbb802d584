"""Backfill job: load the source's full call history as one 24-hour run per day."""

from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.object_keys import SUCCESS_MARKER, run_folder
from ringledger.functions.times import DAY, TimeRange, truncate_to_date
from ringledger.operators.conform import canonicalize_calls
from ringledger.session import run_concurrently
from ringledger.settings import LakeLayout, Run
from ringledger.sinks.runs import RunWindowStore, staged_by
from ringledger.sources.lake import FileLake
from ringledger.sources.storage import Folder


@dataclass(frozen=True)
class BackfillResult:
    """Result of a backfill: the folders written and the number of already completed days."""

    written: list[str]
    skipped_days: int


def daily_run_folder(layout: LakeLayout, day: date) -> str:
    """Return the folder that a 24-hour extract at the midnight after ``day`` would write to."""
    return run_folder(layout.cdr_prefix, day, Run.at(_full_day_range(day).end).id)


def run_backfill(calls: DataFrame, layout: LakeLayout) -> BackfillResult:
    """Write the daily runs missing from the lake. ``calls`` must contain whole days.

    A day is complete only if the window recorded for its folder covers the full day, since an
    hourly extract at midnight uses the same folder. All other days are staged in a single pass
    over the source, and executors then append the missing calls to each folder. Nothing is
    overwritten, so neither a restart nor another run's files can cause lost or duplicate calls.
    """
    spark = calls.sparkSession
    root = Folder(spark, layout.root)
    window_store = RunWindowStore(spark, layout)

    def publish_day(day: date, staged_calls: DataFrame) -> str:
        folder = daily_run_folder(layout, day)
        if root.holds(folder):
            staged_calls = staged_calls.join(
                FileLake(spark, layout.root).calls(folder), "cdr_id", "anti"
            )
        staged_calls.write.parquet(root / folder, "append")
        window_store.record(folder, _full_day_range(day))
        return folder

    call_date = truncate_to_date("call_start_time")
    completed_days = _find_completed_days(window_store, root, layout)
    pending_calls = canonicalize_calls(
        calls.filter(call_date.isNotNull() & ~call_date.isin(completed_days))
    )
    with staged_by(pending_calls, call_date, layout) as partitions:
        tasks = [
            partial(publish_day, date.fromisoformat(day), part.rows)
            for day, part in partitions.items()
        ]
        return BackfillResult(run_concurrently(spark, tasks), len(completed_days))


def describe_runs(
    spark: SparkSession, layout: LakeLayout, run_id_glob: str = "*"
) -> DataFrame:
    """Return call count, first and last start time and revenue for each matching completed run."""
    file_lake = FileLake(spark, layout.root)
    return (
        file_lake.runs(
            file_lake.finished_runs(file_lake.days(layout.cdr_prefix), run_id_glob)
        )
        .groupBy(F.concat(F.lit(f"{layout.cdr_prefix}/"), "run").alias("run_folder"))
        .agg(
            F.count("*").alias("calls"),
            F.min("call_start_time").alias("first_start"),
            F.max("call_start_time").alias("last_start"),
            F.zeroifnull(F.sum("cost")).alias("total_revenue"),
        )
    )


def _full_day_range(day: date) -> TimeRange:
    midnight = datetime.combine(day, time())
    return TimeRange(midnight, midnight + DAY)


def _find_completed_days(
    window_store: RunWindowStore, root: Folder, layout: LakeLayout
) -> list[date]:
    daily_windows = window_store.read().filter(
        F.col("end") - F.col("start") == F.lit(DAY)
    )
    return [
        start.date()
        for folder, start in daily_windows.select("folder", "start").collect()
        if start.time() == time()
        and folder == daily_run_folder(layout, start.date())
        and root.holds(f"{folder}/{SUCCESS_MARKER}")
    ]
