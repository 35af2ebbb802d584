"""Repair job: backfill only the time ranges that no completed run covers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.object_keys import run_folder
from ringledger.functions.times import BUCKET_ORIGIN, TimeRange, timestamp_ntz_lit
from ringledger.jobs.backfill import describe_runs
from ringledger.operators.conform import canonicalize_calls
from ringledger.session import run_concurrently
from ringledger.settings import LakeLayout, Run
from ringledger.sinks.runs import RunWindowStore, StagedOutput, staged_by
from ringledger.sources.tables import Source

RUN_PREFIX = "gap_"
# Maximum number of gaps per source query, to keep the SQL predicate short.
GAPS_PER_PASS = 64


@dataclass(frozen=True)
class RepairResult:
    """The number of ``gaps`` repaired and the call count of each folder written."""

    gaps: int
    written: dict[str, int]


def run_repair(
    spark: SparkSession, source: Source, lake: LakeLayout, as_of: datetime
) -> RepairResult:
    """Write one run for each maximal uncovered time range before ``as_of``.

    Each run is named after its gap's start and is committed when its window is recorded, so
    retrying an interrupted repair overwrites its partial runs, even with a later ``as_of``. As with
    any extract, a gap with no calls creates no folder.
    """
    window_store = RunWindowStore(spark, lake)

    def publish_gap(
        gap: TimeRange, staged_calls: StagedOutput | None
    ) -> tuple[str, int]:
        run_id = RUN_PREFIX + (Run.at(gap.start).id if gap.start else "first")
        folder = run_folder(
            lake.cdr_prefix, (gap.start or BUCKET_ORIGIN).date(), run_id
        )
        if staged_calls is not None:
            staged_calls.publish(folder)
        window_store.record(folder, gap)
        return folder, 0 if staged_calls is None else staged_calls.count

    runs = []
    for gaps in batched(window_store.gaps(as_of), GAPS_PER_PASS):
        predicate = " OR ".join(f"({gap.sql('call_start_time')})" for gap in gaps)
        batch_range = TimeRange(gaps[0].start, gaps[-1].end)
        missing_calls = canonicalize_calls(
            source.read(spark, "cdr_records", predicate, batch_range)
        )
        with staged_by(
            missing_calls, _gap_index(gaps), lake, counted=range(len(gaps))
        ) as staged:
            tasks = [
                partial(publish_gap, gap, staged.get(str(i)))
                for i, gap in enumerate(gaps)
            ]
            runs += run_concurrently(spark, tasks)
    return RepairResult(
        len(runs), {folder: row_count for folder, row_count in runs if row_count}
    )


def describe_repairs(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Return each repaired gap with its run's call count, first and last start time and revenue."""
    repaired_windows = (
        RunWindowStore(spark, lake)
        .read()
        .filter(F.col("folder").contains(f"/run_{RUN_PREFIX}"))
    )
    run_stats = describe_runs(spark, lake, f"{RUN_PREFIX}*")
    return repaired_windows.join(
        run_stats, F.col("folder") == F.col("run_folder"), "left"
    ).select(
        F.nullif("start", timestamp_ntz_lit(BUCKET_ORIGIN)).alias("gap_start"),
        F.col("end").alias("gap_end"),
        F.zeroifnull("calls").alias("calls"),
        "first_start",
        "last_start",
        F.zeroifnull("total_revenue").alias("total_revenue"),
    )


def _gap_index(gaps: Sequence[TimeRange]) -> Column:
    """Return the index of the gap that contains each call's start time.

    Gaps end on whole seconds, so a canonicalized start time falls in the same gap as the original.
    """
    start = F.col("call_start_time").cast("timestamp_ntz")
    return F.coalesce(
        *(F.when(start < timestamp_ntz_lit(gap.end), i) for i, gap in enumerate(gaps))
    )
