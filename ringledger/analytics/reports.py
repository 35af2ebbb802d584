"""The five standard call reports and their summary.

String keys are compared exactly, and null keys form their own group. Sums and averages ignore
nulls and are null when there are no values.
"""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.money import to_lake_precision
from ringledger.functions.risk import HIGH_RISK_BELOW, MEDIUM_RISK_BELOW, risk_level
from ringledger.session import run_concurrently
from ringledger.workspace import materialize

REPORTS = (
    "revenue_by_service",
    "revenue_by_call_type",
    "customer_usage",
    "service_metrics",
    "churn_risk",
)
SUMMARY = "summary"

GRAIN = ("customer_id", "service_type", "call_type")
MEASURES = ("calls", "priced_calls", "revenue", "timed_calls", "seconds")


class CallReports:
    """Build the standard reports for a set of calls from the source or the lake.

    All reports derive from partial aggregates: counts and sums by customer, service and call type.
    Costs are converted to the lake's float32 precision so that reports on the source match reports
    on its extract. With ``exact=True``, costs keep their original type.

    Each report scans the calls separately, reading only the columns it needs, unless
    :meth:`share_scan` is called first.
    """

    def __init__(self, calls: DataFrame, exact: bool = False) -> None:
        self._tallies = to_partial_aggregates(calls, exact=exact)

    def share_scan(self) -> Self:
        """Eagerly pre-aggregate and materialize the calls so that all reports share one scan."""
        self._tallies = materialize(merge_partial_aggregates(self._tallies, *GRAIN))
        rollups = (
            _aggregate_by_service(self._tallies),
            _aggregate_by_customer(self._tallies),
        )
        self._services, self._customers = run_concurrently(
            self._tallies.sparkSession,
            [partial(materialize, rollup) for rollup in rollups],
        )
        return self

    @cached_property
    def _services(self) -> DataFrame:
        return _aggregate_by_service(self._tallies)

    @cached_property
    def _customers(self) -> DataFrame:
        return _aggregate_by_customer(self._tallies)

    def by_name(self, name: str) -> DataFrame:
        """Return the report with the given name, one of ``REPORTS``."""
        return getattr(self, name)()

    def revenue_by_service(self) -> DataFrame:
        """Return revenue, call count and distinct customers per service, highest revenue first."""
        return self.service_metrics().select(
            "service_type",
            "total_revenue",
            F.col("avg_cost_per_call").alias("avg_revenue_per_call"),
            "total_calls",
            "unique_customers",
        )

    def revenue_by_call_type(self) -> DataFrame:
        """Return revenue and call count per call type, highest revenue first."""
        report = merge_partial_aggregates(self._tallies, "call_type").select(
            "call_type",
            F.col("revenue").alias("total_revenue"),
            F.try_divide("revenue", "priced_calls").alias("avg_revenue_per_call"),
            F.col("calls").alias("total_calls"),
        )
        return _sort_by_measure(report, "total_revenue")

    def service_metrics(self) -> DataFrame:
        """Return calls, distinct customers, minutes and revenue per service, highest revenue first."""
        return _sort_by_measure(self._services, "total_revenue")

    def customer_usage(self) -> DataFrame:
        """Return calls, minutes, spend and distinct service and call type counts per caller.

        Rows are sorted by spend, descending.
        """
        return _sort_by_measure(self._customers, "total_spent")

    def customer_activity(self) -> DataFrame:
        """Return calls, spend and distinct service and call type counts per caller, unsorted."""
        return self._customers.drop("total_minutes")

    def churn_risk(
        self, high_below: int = HIGH_RISK_BELOW, medium_below: int = MEDIUM_RISK_BELOW
    ) -> DataFrame:
        """Return each caller's activity with a churn risk level based on their call count."""
        level = risk_level(F.col("total_calls"), high_below, medium_below)
        return self.customer_activity().withColumn("churn_risk_level", level)

    def high_risk_customers(self) -> DataFrame:
        """Return the rows of :meth:`churn_risk` whose risk level is ``High``."""
        return self.churn_risk().filter(F.col("churn_risk_level") == "High")

    def summary(self) -> DataFrame:
        """Return the summary metrics as exactly one row."""
        return compute_summary_metrics(self._tallies)


def to_partial_aggregates(
    calls: DataFrame, *extra_keys: Column, exact: bool = False
) -> DataFrame:
    """Convert each call to a partial aggregate with a call count of one."""
    cost = F.col("cost")
    seconds = F.col("duration_seconds")
    return calls.select(
        *extra_keys,
        *GRAIN,
        F.lit(1).alias("calls"),
        cost.isNotNull().cast("int").alias("priced_calls"),
        (cost if exact else to_lake_precision(cost)).alias("revenue"),
        seconds.isNotNull().cast("int").alias("timed_calls"),
        seconds.alias("seconds"),
    )


def merge_partial_aggregates(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    """Group partial aggregates by ``keys`` and sum their measures."""
    return partial_aggs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def compute_summary_metrics(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    """Compute calls, customers, revenue, average duration and high-risk customers by ``keys``.

    Unlike in the reports, a null ``customer_id`` counts as one customer, and sums and averages are
    zero when there are no values.
    """
    avg_seconds = F.try_divide(F.sum("seconds"), F.sum("timed_calls"))
    return (
        merge_partial_aggregates(partial_aggs, *keys, "customer_id")
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("calls")).alias("total_records"),
            F.count("*").alias("unique_customers"),
            F.zeroifnull(F.sum("revenue")).alias("total_revenue"),
            F.zeroifnull(avg_seconds).alias("avg_call_duration_seconds"),
            F.count_if(F.col("calls") < HIGH_RISK_BELOW).alias(
                "high_churn_risk_customers"
            ),
        )
    )


def with_minutes(calls: DataFrame) -> DataFrame:
    """Add each call's duration in minutes, unrounded."""
    return calls.withColumn("call_duration_minutes", F.col("duration_seconds") / 60)


def _aggregate_by_service(partial_aggs: DataFrame) -> DataFrame:
    minutes = F.sum("seconds") / 60
    revenue = F.sum("revenue")
    return partial_aggs.groupBy("service_type").agg(
        F.sum("calls").alias("total_calls"),
        F.count_distinct("customer_id").alias("unique_customers"),
        minutes.alias("total_minutes"),
        F.try_divide(minutes, F.sum("timed_calls")).alias("avg_call_duration"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue, F.sum("priced_calls")).alias("avg_cost_per_call"),
    )


def _aggregate_by_customer(partial_aggs: DataFrame) -> DataFrame:
    # Two distinct counts would make Spark expand the rows 3x; two grouping sets expand them only 2x.
    # Only the service_type grouping set carries the sums, to avoid double counting.
    dimensions = ("service_type", "call_type")
    is_service_group = F.grouping("service_type") == 0
    grouped = partial_aggs.groupingSets(
        [["customer_id", dim] for dim in dimensions], *GRAIN
    ).agg(*(F.when(is_service_group, F.sum(name)).alias(name) for name in MEASURES))
    return grouped.groupBy("customer_id").agg(
        F.sum("calls").alias("total_calls"),
        (F.sum("seconds") / 60).alias("total_minutes"),
        F.sum("revenue").alias("total_spent"),
        *(F.count(dim).alias(f"{dim}s_used") for dim in dimensions),
    )


def _sort_by_measure(report: DataFrame, measure: str) -> DataFrame:
    """Sort by ``measure`` descending with nulls last, breaking ties by the first (key) column."""
    return report.orderBy(F.desc_nulls_last(measure), report.columns[0])
