"""Incremental extracts by arrival time, which also capture late-arriving calls."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.object_keys import run_folder
from ringledger.functions.times import TimeRange
from ringledger.operators.conform import canonicalize_calls
from ringledger.operators.joins import salted_join
from ringledger.schemas import TEXT, build_schema
from ringledger.settings import RUN_ID_FORMAT, LakeLayout, Run
from ringledger.sinks.files import read_json_records
from ringledger.sinks.runs import write_unless_empty
from ringledger.sources.lake import FileLake
from ringledger.sources.storage import Folder
from ringledger.sources.tables import Source

# Avoids folder name collisions with an extract or backfill that has the same run time.
RUN_SUFFIX = "_arrivals"
FINISHED_RUNS = build_schema(run_id=TEXT, mark=TEXT)


@dataclass(frozen=True)
class IncrementalExtractResult:
    """Result of an incremental extract: the current high-water mark and count of calls written."""

    mark: str
    calls: int


def build_arrival_predicate(window: TimeRange) -> str:
    """Build a pushdown-friendly SQL predicate for calls that arrived within ``window``.

    Arrival time is ``created_at``, falling back to ``call_start_time``. Calls with neither
    timestamp belong to the first window, which has no lower bound.
    """
    fallback_predicate = window.sql("call_start_time")
    if window.start is None:
        fallback_predicate += " OR call_start_time IS NULL"
    return f"({window.sql('created_at')}) OR (created_at IS NULL AND ({fallback_predicate}))"


class IncrementalExtract:
    """Incremental extract in which each run loads the calls that arrived since the previous run.

    A run writes one state file when it starts and another after writing its calls. Both are named
    after the run time and grouped by month. The latest finished run time is the high-water mark.
    An interrupted run is retried with its original window before any later run, so no call is
    lost or duplicated.
    """

    def __init__(self, spark: SparkSession, source: Source, lake: LakeLayout) -> None:
        self.spark = spark
        self.source = source
        self.lake = lake
        self.state = Folder(spark, lake.path(f"{lake.mark_prefix}/{lake.cdr_prefix}"))

    def mark(self) -> datetime | None:
        """Return the high-water mark: all calls that arrived before it are in the lake."""
        return next(self._latest_first("finished"), None)

    def run(self, run_time: datetime) -> IncrementalExtractResult:
        """Extract up to ``run_time``, unless the high-water mark is already at or past it."""
        self.state.write_text(_state_file_path("started", run_time))
        watermark = self.mark()
        pending = takewhile(
            lambda end: watermark is None or end > watermark,
            self._latest_first("started"),
        )
        boundaries = [watermark, *sorted(pending)]
        rows_written = sum(
            self._extract(TimeRange(start, end)) for start, end in pairwise(boundaries)
        )
        return IncrementalExtractResult(boundaries[-1].isoformat(), rows_written)

    def read(self) -> DataFrame:
        """Read the calls of all finished runs, with each run's ``run_id`` and starting ``mark``."""
        file_lake = FileLake(self.spark, self.lake.root)
        calls = file_lake.runs(
            file_lake.finished_runs(
                file_lake.days(self.lake.cdr_prefix), f"*{RUN_SUFFIX}"
            )
        )
        calls_with_run_id = calls.withColumn(
            "run_id", F.regexp_extract("run", f"/run_(.*){RUN_SUFFIX}", 1)
        )
        finished_runs = read_json_records(
            self.spark, self.state / "finished", FINISHED_RUNS
        ).drop("file")
        return salted_join(calls_with_run_id, finished_runs, "run_id", "cdr_id").drop(
            "run"
        )

    def _extract(self, window: TimeRange) -> int:
        calls = canonicalize_calls(
            self.source.read(self.spark, "cdr_records", build_arrival_predicate(window))
        )
        run_date = (window.start or window.end).date()
        run_id = Run.at(window.end).id
        folder = run_folder(self.lake.cdr_prefix, run_date, run_id + RUN_SUFFIX)
        rows_written = write_unless_empty(calls, self.lake, folder)
        run_state = {"run_id": run_id, "mark": window.start and str(window.start)}
        self.state.write_text(
            _state_file_path("finished", window.end), json.dumps(run_state)
        )
        return rows_written

    def _latest_first(self, status: str) -> Iterator[datetime]:
        """Yield the run times recorded for ``status``, latest first, listing each month lazily."""
        for month in reversed(self.state.names(f"{status}/[0-9]*")):
            for name in reversed(self.state.names(f"{month}/[0-9]*")):
                yield datetime.strptime(name, f"{month}/{RUN_ID_FORMAT}")


def _state_file_path(status: str, run_time: datetime) -> str:
    run = Run.at(run_time)
    return f"{status}/{run.clock:%Y%m}/{run.id}"
