"""Extract job: copy calls and customers from the source into a dated run folder in the lake."""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.object_keys import run_folder
from ringledger.functions.times import TimeRange
from ringledger.operators.conform import canonicalize_calls, canonicalize_customers
from ringledger.schemas import CANONICAL_CALLS
from ringledger.session import run_concurrently
from ringledger.settings import ExtractSettings, LakeLayout
from ringledger.sinks.files import write_parquet
from ringledger.sinks.runs import RunWindowStore, write_unless_empty
from ringledger.sources.storage import Folder
from ringledger.sources.tables import Source

MANIFEST_SCHEMA = """
    run_id string, extract_mode string, window_start string, window_end string,
    counts struct<cdr_records: bigint, customers: bigint>,
    outputs struct<cdr_path: string, customers_path: string>,
    schema_columns array<string>
"""


@dataclass(frozen=True)
class TableWriteResult:
    """A table's output folder relative to the lake root (None if not written) and row count."""

    folder: str | None
    rows: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for one extract run. Paths are relative to ``lake_root``."""

    run_id: str
    extract_mode: str
    window_start: str
    window_end: str
    lake_root: str
    counts: dict[str, int]
    outputs: dict[str, str | None]
    schema_columns: list[str]


def run_extract(
    spark: SparkSession, source: Source, settings: ExtractSettings
) -> Manifest:
    """Write the run's calls and all customers, then store and return the run's manifest.

    A run with the same id and date overwrites the folders it writes, so an interrupted run is safe
    to retry. The run's window is recorded as covered only after all writes succeed.
    """
    window_store = RunWindowStore(spark, settings.lake)
    folder = _build_run_folder(settings.lake.cdr_prefix, settings)
    window_store.withdraw(folder)
    calls_result, customers_result = run_concurrently(
        spark,
        [
            partial(writer, spark, source, settings)
            for writer in (write_calls, write_customers)
        ],
    )
    manifest = Manifest(
        run_id=settings.run.id,
        extract_mode=settings.mode,
        window_start=settings.window.start.isoformat(),
        window_end=settings.window.end.isoformat(),
        lake_root=settings.lake.root,
        counts={"cdr_records": calls_result.rows, "customers": customers_result.rows},
        outputs={
            "cdr_path": calls_result.folder,
            "customers_path": customers_result.folder,
        },
        schema_columns=CANONICAL_CALLS.names,
    )
    manifest_key = f"{_build_run_folder(settings.lake.manifest_prefix, settings)}.json"
    Folder(spark, settings.lake.root).write_text(
        manifest_key, json.dumps(asdict(manifest))
    )
    full_range = TimeRange(None, settings.run.clock)
    window_store.record(
        folder, full_range if settings.mode == "full" else settings.window
    )
    return manifest


def write_calls(
    spark: SparkSession, source: Source, settings: ExtractSettings
) -> TableWriteResult:
    """Write canonicalized calls: all of them in full mode, else those starting in the run's window.

    A run with no calls creates no folder, so it does not become the lake's latest run.
    """
    lake, window = settings.lake, settings.window
    if settings.mode == "full":
        calls = canonicalize_calls(source.read(spark, "cdr_records"))
        # Without a window filter, isEmpty() is cheap: it only needs to read the first row.
        return (
            TableWriteResult(None, 0)
            if calls.isEmpty()
            else _write(calls, lake.cdr_prefix, settings)
        )
    calls = source.read(spark, "cdr_records", window.sql("call_start_time"), window)
    folder = _build_run_folder(lake.cdr_prefix, settings)
    row_count = write_unless_empty(
        canonicalize_calls(calls), lake, folder, settings.single_file
    )
    return TableWriteResult(folder if row_count else None, row_count)


def write_customers(
    spark: SparkSession, source: Source, settings: ExtractSettings
) -> TableWriteResult:
    """Write a full snapshot of the customers table, even if it is empty."""
    customers = canonicalize_customers(source.read(spark, "customers"))
    return _write(customers, settings.lake.customer_prefix, settings)


def read_manifests(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Read the lake's manifests as a flat table with one row per completed run."""
    manifests = spark.read.json(
        lake.path(lake.manifest_prefix), MANIFEST_SCHEMA, recursiveFileLookup=True
    )
    return manifests.select(
        "run_id",
        "extract_mode",
        "window_start",
        "window_end",
        F.col("counts.cdr_records").alias("cdr_count"),
        F.col("counts.customers").alias("customer_count"),
        "outputs.*",
        "schema_columns",
    )


def _build_run_folder(prefix: str, settings: ExtractSettings) -> str:
    return run_folder(prefix, settings.window.start.date(), settings.run.id)


def _write(df: DataFrame, prefix: str, settings: ExtractSettings) -> TableWriteResult:
    folder = _build_run_folder(prefix, settings)
    return TableWriteResult(
        folder, write_parquet(df, settings.lake.path(folder), settings.single_file)
    )
