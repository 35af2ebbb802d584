"""A date-partitioned Parquet table rewritten in place, so no file retains old row versions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringledger.operators.conform import empty_dataframe
from ringledger.schemas import TEXT, build_schema
from ringledger.sinks.files import write_parquet, write_partitioned
from ringledger.sources.storage import Folder, glob_escape

DAY_COLUMN = "day"
STATE, PENDING = "_state", "pending"


class DatePartitionedTable:
    """A table partitioned by ``DAY_COLUMN``, whose values must be non-null and path-safe.

    Rewrites go to a write-ahead journal before any partition is overwritten, so an interrupted
    writer loses no data: :meth:`recover` replays the journal.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = build_schema(*schema, **{DAY_COLUMN: TEXT})

    def read(self) -> DataFrame:
        return (
            self._scan("rows")
            if self.folder.holds("rows")
            else empty_dataframe(self.spark, self.schema)
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, which must come from another source."""
        write_partitioned(
            df.select(self.schema.names), self.folder / "rows", DAY_COLUMN
        )

    def rewrite(self, days: Collection[str], df: DataFrame) -> None:
        """Replace the partitions for ``days`` with ``df``, which may be read from this table."""
        write_parquet(df.select(self.schema.names), self.folder / "journal")
        self.folder.write_text(STATE, PENDING)
        self.recover()
        written_days = {
            day
            for (day,) in self._scan("journal").select(DAY_COLUMN).distinct().collect()
        }
        for day in set(days) - written_days:
            empty_df = empty_dataframe(self.spark, self.schema).drop(DAY_COLUMN)
            write_parquet(empty_df, self.folder / f"rows/{DAY_COLUMN}={day}")

    def recover(self) -> None:
        if self.folder.read_text(STATE) == PENDING:
            self.load(self._scan("journal"))
            self.folder.write_text(STATE)

    def _scan(self, subdir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            glob_escape(self.folder / subdir)
        )
