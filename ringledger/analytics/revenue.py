"""Revenue aggregations over time, by customer and by plan.

Sums over source calls are exact decimals. Calls are always pre-aggregated per customer before
they are joined to another table, so high-volume customers do not skew the join.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.money import AMOUNT_TYPE, exact_sum, coalesce_to_zero
from ringledger.functions.times import (
    truncate_to_date,
    truncate_to_month,
    format_timestamp,
)
from ringledger.operators.conform import conform_to_schema
from ringledger.operators.joins import null_safe_join
from ringledger.operators.ordered import aggregate_as_of
from ringledger.operators.partitions import repartition_by_size
from ringledger.schemas import PARSED_CALLS, TIME
from ringledger.workspace import materialize

# Memory needed to count distinct customers in all eight grouping sets, relative to stored size.
CUBE_EXPANSION_FACTOR = 24
# The lake-to-source join sorts only a few columns; legacy deduplication holds all of them as text.
MATCH_GROWTH, LEGACY_GROWTH = 4, 16


def revenue_cube(calls: DataFrame) -> DataFrame:
    """Cube call count, distinct customers and revenue by month, service and call type.

    ``totalled`` is a grouping ID that distinguishes subtotal nulls from null values. Its bits mark
    the rolled-up dimensions: 4 for month, 2 for service and 1 for call type.
    """
    grouping_bits = {"call_month": 4, "service_type": 2, "call_type": 1}
    masked_dimensions = {
        name: F.when(F.col("totalled").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in grouping_bits.items()
    }
    per_customer = (
        calls.withColumn("call_month", truncate_to_month("call_start_time"))
        .groupBy(*grouping_bits, "customer_id")
        .agg(F.count("*").alias("calls"), F.sum("cost").alias("revenue"))
    )
    # The built-in cube would shuffle all eight copies of each customer's rows. Repartitioning by
    # customer first lets the exploded rows be aggregated within their partition.
    return (
        repartition_by_size(per_customer, "customer_id", growth=CUBE_EXPANSION_FACTOR)
        .withColumn(
            "totalled",
            F.explode(F.sequence(F.lit(0), F.lit(sum(grouping_bits.values())))),
        )
        .withColumns(masked_dimensions)
        .groupBy("totalled", *grouping_bits)
        .agg(
            F.sum("calls").alias("total_calls"),
            F.count_distinct("customer_id").alias("unique_customers"),
            exact_sum("revenue").alias("total_revenue"),
        )
    )


def compute_daily_revenue_trend(calls: DataFrame) -> DataFrame:
    """Compute daily revenue per service, filling dates without calls with zero.

    Also includes the rolling seven-day total, the month-to-date total and the week-over-week
    change.
    """
    daily_totals = materialize(
        calls.dropna(subset="call_start_time")
        .groupBy("service_type", truncate_to_date("call_start_time").alias("call_date"))
        .agg(F.count("*").alias("calls"), F.sum("cost").alias("revenue"))
    )
    min_date, max_date = daily_totals.agg(
        F.min("call_date"), F.max("call_date")
    ).first()
    dates = F.sequence(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
    date_spine = (
        daily_totals.select("service_type")
        .distinct()
        .withColumn("call_date", F.explode(dates))
    )
    service_window = Window.partitionBy("service_type").orderBy("call_date")
    month_window = Window.partitionBy(
        "service_type", truncate_to_month("call_date")
    ).orderBy("call_date")
    trend_columns = {
        "revenue_7d": F.sum("revenue").over(service_window.rowsBetween(-6, 0)),
        "month_to_date": F.sum("revenue").over(month_window),
        "week_change": F.col("revenue") - F.lag("revenue", 7).over(service_window),
    }
    return (
        null_safe_join(date_spine, daily_totals, date_spine.columns, "left")
        .withColumns(
            {"calls": F.zeroifnull("calls"), "revenue": coalesce_to_zero("revenue")}
        )
        .withColumns(
            {name: amount.cast(AMOUNT_TYPE) for name, amount in trend_columns.items()}
        )
    )


def top_customers_by_service(calls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by spend per service and month, breaking ties by lowest ID.

    Spark limits each task's rows to ``top_n`` per group before the ranking shuffle.
    """
    rank_window = Window.partitionBy("call_month", "service_type").orderBy(
        F.desc("total_spent"), "customer_id"
    )
    return (
        calls.dropna(subset=["customer_id", "call_start_time", "cost"])
        .groupBy(
            truncate_to_month("call_start_time").alias("call_month"),
            "service_type",
            "customer_id",
        )
        .agg(exact_sum("cost").alias("total_spent"), F.count("*").alias("total_calls"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "call_month",
            "service_type",
            "place",
            "customer_id",
            "total_spent",
            "total_calls",
        )
    )


def compute_revenue_by_plan(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue, customer counts and revenue per customer by current plan and status.

    Calls with no matching customer are grouped into an extra row where ``known`` is false.
    """
    per_customer = calls.groupBy("customer_id").agg(
        F.count("*").alias("calls"), F.sum("cost").alias("revenue")
    )
    has_calls = F.isnotnull("customer_id") & (F.col("calls") > 0)
    return (
        customers.withColumn("listed", F.lit(True))
        .join(per_customer, "customer_id", "full")
        .groupBy(F.isnotnull("listed").alias("known"), "plan_type", "status")
        .agg(
            F.count("listed").alias("customer_count"),
            F.count_if(has_calls).alias("calling_customers"),
            F.zeroifnull(F.sum("calls")).alias("total_calls"),
            exact_sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "revenue_per_customer",
            F.try_divide(F.col("total_revenue").cast("double"), "customer_count"),
        )
    )


def compute_daily_revenue_by_plan(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum calls and revenue by date and current plan; ``known`` is false for unmatched calls."""
    plans = customers.select("customer_id", "plan_type", F.lit(True).alias("listed"))
    return (
        calls.groupBy(
            truncate_to_date("call_start_time").alias("call_date"), "customer_id"
        )
        .agg(F.count("*").alias("calls"), F.sum("cost").alias("revenue"))
        .join(plans, "customer_id", "left")
        .groupBy("call_date", F.isnotnull("listed").alias("known"), "plan_type")
        .agg(
            F.sum("calls").alias("total_calls"),
            exact_sum("revenue").alias("total_revenue"),
        )
    )


def revenue_by_plan_at_call_time(
    lake_calls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Sum calls and revenue by plan, using an as-of join to the customer snapshots.

    Expects deduplicated canonical calls. ``matched`` is false if the customer has no snapshot at
    or before the call's start, or if the start is not in the canonical timestamp format.
    """
    start_string = F.col("call_start_time")
    start_time = start_string.try_cast(TIME)
    events = lake_calls.select(
        "customer_id",
        F.when(format_timestamp(start_time) == start_string, start_time).alias("at"),
        F.lit(1).alias("calls"),
        F.col("cost").cast("double").alias("revenue"),
    )
    plans = snapshots.select(
        "customer_id", F.col("snapshot_at").alias("at"), "plan_type"
    )
    return (
        aggregate_as_of(events, plans, "customer_id", "at", ["calls", "revenue"])
        .groupBy(F.isnotnull("version").alias("matched"), "version.plan_type")
        .agg(
            F.sum("calls").alias("total_calls"),
            F.zeroifnull(F.sum("revenue")).alias("total_revenue"),
        )
    )


def revenue_history(
    calls: DataFrame, lake_calls: DataFrame, legacy_calls: DataFrame
) -> DataFrame:
    """Sum calls and revenue by month, service and ``origin`` (source, lake or legacy).

    ``lake_calls`` must be deduplicated; calls not yet purged from the source are attributed to the
    source. The legacy table has no reliable IDs, so only exact duplicate rows are dropped. As in
    the revenue reports, a call recorded again under a new ID is counted again.
    """
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in legacy_calls.columns)
    calls_by_origin = {
        "source": calls,
        "lake": _find_purged_calls(calls, lake_calls),
        "legacy": repartition_by_size(
            legacy_calls, *quoted_columns, growth=LEGACY_GROWTH
        ).distinct(),
    }
    conformed_dfs = (
        conform_to_schema(df, PARSED_CALLS).withColumn("origin", F.lit(origin))
        for origin, df in calls_by_origin.items()
    )
    return (
        reduce(DataFrame.union, conformed_dfs)
        .groupBy(
            truncate_to_month("call_start_time").alias("call_month"),
            "service_type",
            "origin",
        )
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(F.isnull("cost")).alias("unpriced_calls"),
            F.zeroifnull(F.sum("cost")).alias("total_revenue"),
        )
    )


def _find_purged_calls(calls: DataFrame, lake_calls: DataFrame) -> DataFrame:
    """Return lake calls that are no longer in the source, sizing partitions for both tables."""
    source_ids = calls.select(F.col("cdr_id").cast("string"))
    all_ids = source_ids.union(lake_calls.select("cdr_id"))
    repartitioned = repartition_by_size(
        lake_calls, "cdr_id", growth=MATCH_GROWTH, sized_by=all_ids
    )
    # Spark would push an anti join below the repartition, into tasks sized for the lake alone.
    joined = repartitioned.join(
        source_ids.withColumn("_in_source", F.lit(True)), "cdr_id", "left"
    )
    return joined.filter(F.isnull("_in_source")).drop("_in_source")
