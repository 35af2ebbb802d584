"""Change detection across full customer snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.times import truncate_to_month
from ringledger.operators.joins import salted_join
from ringledger.operators.ordered import with_previous_row
from ringledger.schemas import CANONICAL_CUSTOMERS

ATTRIBUTE_COLUMNS = CANONICAL_CUSTOMERS.names[1:]
DELETED = "deleted"


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the customers in the latest snapshot."""
    latest_snapshot_at = snapshots.agg(F.max("snapshot_at")).scalar()
    return snapshots.filter(F.col("snapshot_at") == latest_snapshot_at).drop(
        "snapshot_at"
    )


def merge_customers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` into ``target``, tagging each customer with a ``change_type``.

    The type is ``inserted``, ``updated``, ``unchanged`` or ``deleted``. Soft-deleted customers
    keep their last values. ``target`` is a previous merge result, so a deleted customer who
    reappears is marked as inserted.
    """
    old, new = F.col("old"), F.col("new")
    was_deleted = F.col("change_type") == DELETED
    joined = target.select(
        "customer_id", "change_type", F.struct(*ATTRIBUTE_COLUMNS).alias("old")
    ).join(
        source.select("customer_id", F.struct(*ATTRIBUTE_COLUMNS).alias("new")),
        "customer_id",
        "full",
    )
    change_type = (
        F.when(new.isNull(), DELETED)
        .when(old.isNull() | was_deleted, "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns(
        {"kept": F.coalesce(new, old), "change_type": change_type}
    )
    return merged.select("customer_id", "kept.*", "change_type")


def customer_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer version.

    A version spans consecutive snapshots with unchanged attributes, starting at ``valid_from``.
    ``valid_to`` is the first snapshot in which the customer changed or was absent, or null for the
    current version. Customers are unique within a snapshot, so the size of each window partition
    is bounded by the number of snapshots.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_at")
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    is_new_version = (
        F.lag("next_at").over(customer_window) != F.col("snapshot_at")
    ) | (F.lag(attributes).over(customer_window) != attributes)
    return (
        salted_join(
            snapshots,
            _build_snapshot_intervals(snapshots),
            "snapshot_at",
            "customer_id",
            "left",
        )
        .withColumn("breaks", is_new_version)
        .withColumn("stretch", F.count_if("breaks").over(customer_window))
        .groupBy("customer_id", "stretch", *ATTRIBUTE_COLUMNS)
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            F.max_by("next_at", "snapshot_at").alias("valid_to"),
        )
        .select("customer_id", "valid_from", "valid_to", *ATTRIBUTE_COLUMNS)
    )


def _build_snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    """Pair each snapshot timestamp with the next one, omitting the latest snapshot."""
    time_columns = ["snapshot_at"]
    lagged = with_previous_row(
        snapshots.select(*time_columns).distinct(),
        [],
        time_columns,
        truncate_to_month("snapshot_at"),
        time_columns,
    )
    return lagged.filter(F.isnotnull("previous")).select(
        "previous.snapshot_at", F.col("snapshot_at").alias("next_at")
    )
