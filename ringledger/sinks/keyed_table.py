"""Upserts on plain Parquet, for clusters without a transactional table format."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from ringledger.functions.object_keys import SUCCESS_MARKER
from ringledger.operators.conform import conform_to_schema, empty_dataframe
from ringledger.operators.joins import null_safe_join
from ringledger.operators.partitions import repartition_by_size
from ringledger.schemas import TEXT, TIME, build_schema
from ringledger.sinks.periods import MinuteRanges, minute_index, key_range_filter
from ringledger.sources.storage import Folder

VERSION_COLUMN = "_version"
TOMBSTONE_COLUMN = "_removed"
# Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so times are also stored as integers.
MINUTE_RANGE_COLUMNS = ("_first_minute", "_last_minute")
# The index file names the active directories so that reads can avoid a full listing. It is
# complete only if it ends with END_OF_INDEX.
INDEX, END_OF_INDEX = "_index", "end"
# Memory needed to deduplicate to the latest version of each row, as a multiple of the stored size.
VERSIONS_EXPANSION_FACTOR = 8


class VersionRange(NamedTuple):
    """The inclusive range of versions whose changes are stored in one directory."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> Self:
        return cls(*map(int, name.split("-")))

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}"


class KeyedTable:
    """A versioned, merge-on-read table with one row per key.

    Each version writes only its changed rows to its own directory and is committed once that
    directory has a success marker, so readers never see a partial write. Writing an already
    committed version is a no-op, which makes micro-batch replays and job restarts idempotent.

    Compaction is tiered: every ``fan_in``-th version compacts the last ``fan_in`` versions, every
    ``fan_in**2``-th the last ``fan_in**2``, and so on. This keeps read and write amplification low.
    Only one writer may run at a time. It deletes its own directories once the last two versions no
    longer reference them. :meth:`superseded` lists those left by earlier writers for cleanup.

    If the first key is a timestamp, reads can be filtered by time range. Each row then covers the
    interval from the key column ``since``, if given, to that first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        fan_in: int = 8,
        since: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.fan_in = fan_in
        metadata_columns = {VERSION_COLUMN: LongType(), TOMBSTONE_COLUMN: BooleanType()}
        self._stored_schema = build_schema(*self.schema, **metadata_columns)
        is_time_keyed = self.schema[self.keys[0]].dataType == TIME
        self._times = (
            dict(zip(MINUTE_RANGE_COLUMNS, (since or self.keys[0], self.keys[0])))
            if is_time_keyed
            else {}
        )

    def next_version(self) -> int:
        return max((span.last + 1 for span in self._spans()), default=0)

    def read(
        self,
        before: int | None = None,
        during: MinuteRanges | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``before`` must be the latest version or higher. ``matching`` is a materialized DataFrame
        of key values to look up. The scan skips Parquet pages outside the time ranges ``during``
        or, if the first key is a string, outside the ranges covering the lookup keys. Filters are
        applied before deduplicating by version, so only matching rows are shuffled. For a full
        scan, the number of deduplication tasks scales with the table size.
        """
        spans = _minimal_covering_ranges(self._spans(), before)
        df = self._load(spans, during)
        first_key = self.schema[self.keys[0]]
        if matching is not None and spans:
            if first_key.dataType == TEXT and first_key.name in matching.columns:
                df = df.filter(key_range_filter(matching, first_key.name))
            df = null_safe_join(df, matching.distinct(), matching.columns, "semi")
        if len(spans) > 1:
            if during is None and matching is None:
                df = repartition_by_size(
                    df, *self.keys, growth=VERSIONS_EXPANSION_FACTOR
                )
            df = self._newest(df)
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows by key; a row with ``TOMBSTONE_COLUMN`` true deletes its key."""
        spans = _minimal_covering_ranges(self._spans())
        if spans and spans[0].last >= version:
            return
        compaction_start = version + 1 - self._versions_to_fold(version)
        spans_to_compact = [span for span in spans if span.last >= compaction_start]
        changes_df = self._stamp(df, version)
        if spans_to_compact:
            changes_df = self._newest(
                self._load(spans_to_compact).unionByName(changes_df)
            )
        if len(spans_to_compact) == len(spans):
            changes_df = changes_df.filter(~F.col(TOMBSTONE_COLUMN))
        self._write(
            changes_df,
            VersionRange(
                spans_to_compact[-1].first if spans_to_compact else version, version
            ),
        )

    def swap(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the diff.

        Key columns must not contain nulls.
        """
        value_struct = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        joined_df = old_df.select(*self.keys, value_struct.alias("old")).join(
            new_df.select(*self.keys, value_struct.alias("new")), self.keys, "full"
        )
        changed_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
        self.upsert(
            changed_df.select(
                *self.keys, "new.*", F.isnull("new").alias(TOMBSTONE_COLUMN)
            ),
            version,
        )

    def add(
        self, increments_df: DataFrame, version: int, during: MinuteRanges | None = None
    ) -> None:
        """Add increments to a table whose non-key columns are all sums. Input keys may repeat.

        If given, ``during`` must cover all increments, and only totals in those ranges are read.
        """
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        )
        combined_df = self.read(version, during).unionByName(
            increments_df.withColumn("_touched", F.lit(True)), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *sum_exprs, F.max("_touched").alias("_touched")
        )
        self.upsert(totals_df.filter("_touched"), version)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` as a new version."""
        version = self.next_version()
        self._write(self._stamp(df, version), VersionRange(0, version))

    def superseded(self) -> list[str]:
        """Return the directories that are not needed to read or replay the latest version."""
        stored_spans = self._listed_spans()
        return [
            self.folder / span.name
            for span in sorted(set(stored_spans) - _referenced_ranges(stored_spans))
        ]

    def _versions_to_fold(self, version: int) -> int:
        num_versions = 1
        while (version + 1) % (num_versions * self.fan_in) == 0:
            num_versions *= self.fan_in
        return num_versions

    def _spans(self) -> list[VersionRange]:
        *names, last_token = (self.folder.read_text(INDEX) or "").split(" ")
        if last_token != END_OF_INDEX:
            return self._listed_spans()
        return [
            VersionRange.named(name)
            for name in names
            if self.folder.holds(f"{name}/{SUCCESS_MARKER}")
        ]

    def _listed_spans(self) -> list[VersionRange]:
        return list(map(VersionRange.named, self.folder.finished("[0-9]*-[0-9]*")))

    def _load(
        self, spans: list[VersionRange], during: MinuteRanges | None = None
    ) -> DataFrame:
        if not spans:
            return empty_dataframe(self.spark, self._stored_schema)
        schema = build_schema(
            *self._stored_schema, **dict.fromkeys(self._times, LongType())
        )
        df = self.spark.read.schema(schema).parquet(
            *(self.folder / span.name for span in spans)
        )
        return df.filter(
            during.meet(*map(F.col, MINUTE_RANGE_COLUMNS)) if during else "true"
        ).drop(*MINUTE_RANGE_COLUMNS)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(VERSION_COLUMN))
        )
        return (
            df.withColumn("_place", row_num).filter(F.col("_place") == 1).drop("_place")
        )

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        versioned_df = df.select(
            *self.schema.names,
            F.lit(version).alias(VERSION_COLUMN),
            is_deleted.alias(TOMBSTONE_COLUMN),
        )
        return conform_to_schema(versioned_df, self._stored_schema)

    def _write(self, df: DataFrame, span: VersionRange) -> None:
        committed_spans = self._spans()
        # Index the new directory before writing it; readers ignore it until its marker exists.
        index_entries = (
            entry.name for entry in sorted({*_referenced_ranges(committed_spans), span})
        )
        self.folder.write_text(INDEX, " ".join([*index_entries, END_OF_INDEX]))
        self.folder.claim(span.name)
        # Sort so that range filters on the first key can skip most Parquet pages.
        sorted_df = df.sortWithinPartitions(self.keys[0])
        minute_cols = (
            minute_index(time_col).alias(name) for name, time_col in self._times.items()
        )
        sorted_df.select("*", *minute_cols).write.parquet(
            self.folder / span.name, "overwrite"
        )
        marker = f"{span.name}/{SUCCESS_MARKER}"
        if not self.folder.holds(marker):
            # Some clusters disable Spark's own success markers.
            self.folder.write_text(marker)
        for obsolete_span in set(committed_spans) - _referenced_ranges(
            [*committed_spans, span]
        ):
            self.folder.release(obsolete_span.name)


def _minimal_covering_ranges(
    spans: list[VersionRange], before: int | None = None
) -> list[VersionRange]:
    """Return the fewest ranges that cover all versions below ``before``, newest first."""
    selected = []
    for span in sorted(spans, key=lambda span: (-span.last, span.first)):
        if before is None or span.last < before:
            selected.append(span)
            before = span.first
    return selected


def _referenced_ranges(spans: list[VersionRange]) -> set[VersionRange]:
    """Return the ranges needed to read or replay the latest version."""
    return {
        *_minimal_covering_ranges(spans),
        *_minimal_covering_ranges(spans, max((span.last for span in spans), default=0)),
    }
