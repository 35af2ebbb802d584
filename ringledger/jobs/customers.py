"""Jobs that maintain the current-state and history customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.analytics.snapshots import customer_history, merge_customers
from ringledger.operators.conform import canonicalize_customers
from ringledger.schemas import CANONICAL_CUSTOMERS, TEXT, build_schema
from ringledger.sinks.keyed_table import KeyedTable

MERGED_CUSTOMERS_SCHEMA = build_schema(*CANONICAL_CUSTOMERS, change_type=TEXT)


class CustomerTable:
    """Table of all current and deleted customers, with the latest merge's ``change_type``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, MERGED_CUSTOMERS_SCHEMA, ["customer_id"])

    def load(self, snapshot: DataFrame) -> None:
        """Overwrite the table with a canonical snapshot, leaving its values unchanged."""
        self.table.replace(snapshot.withColumn("change_type", F.lit("inserted")))

    def merge(self, customers: DataFrame) -> None:
        """Atomically merge a full customer snapshot into the table."""
        self.table.replace(
            merge_customers(self.table.read(), canonicalize_customers(customers))
        )

    def read(self) -> DataFrame:
        return self.table.read()


def write_history(snapshots: DataFrame, path: str) -> DataFrame:
    """Rebuild the history from all snapshots, write it as a new table version and return it."""
    history = customer_history(snapshots)
    table = KeyedTable(
        snapshots.sparkSession, path, history.schema, ["customer_id", "valid_from"]
    )
    table.replace(history)
    return table.read()
