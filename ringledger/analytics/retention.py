"""Retention analytics: inactive customers, churn risk transitions and cohort activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.money import coalesce_to_zero
from ringledger.functions.risk import HIGH_RISK_BELOW, risk_level
from ringledger.functions.text import has_status
from ringledger.functions.times import TimeRange, timestamp_ntz_lit, truncate_to_month
from ringledger.operators.joins import null_safe_join
from ringledger.workspace import materialize

INACTIVE_LEVEL = "Silent"


def build_retention_list(
    customers: DataFrame,
    calls: DataFrame,
    recent_period: TimeRange,
    call_threshold: int = HIGH_RISK_BELOW,
) -> DataFrame:
    """Return active customers with fewer than ``call_threshold`` calls in ``recent_period``.

    Includes contact details, plus last call time and revenue before the period to help prioritize
    outreach.
    """
    is_recent = recent_period.holds("call_start_time")
    activity = (
        calls.filter(F.col("call_start_time") < timestamp_ntz_lit(recent_period.end))
        .groupBy("customer_id")
        .agg(
            F.count_if(is_recent).alias("recent_calls"),
            F.max("call_start_time").alias("last_call_time"),
            F.sum(F.when(~is_recent, F.col("cost"))).alias("earlier_revenue"),
        )
    )
    return (
        customers.filter(has_status("active"))
        .select("customer_id", "name", "phone_number", "plan_type")
        .join(activity, "customer_id", "left")
        .withColumn("recent_calls", F.zeroifnull("recent_calls"))
        .withColumn("earlier_revenue", coalesce_to_zero("earlier_revenue"))
        .filter(F.col("recent_calls") < call_threshold)
    )


def count_churn_level_transitions(calls: DataFrame) -> DataFrame:
    """Count customers for each month-over-month transition between churn risk levels.

    A month without calls has the level ``Silent``. Per-customer rows are built only for months
    with calls; ``Silent`` to ``Silent`` counts are derived by subtracting from the total.
    """
    month, level = F.col("month"), F.col("level")
    activity = materialize(_aggregate_monthly_activity(calls))
    first_month, last_month, total_customers = activity.agg(
        F.min(month), F.max(month), F.sum("in_last_month")
    ).first()
    first_month, last_month = (
        F.lit(day).cast("date") for day in (first_month, last_month)
    )

    # Start each month with all customers as Silent -> Silent, then subtract observed transitions.
    baseline_transitions = F.transform(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")),
        lambda call_month: _build_transition(
            call_month, INACTIVE_LEVEL, INACTIVE_LEVEL, F.lit(total_customers)
        ),
    )
    customer_count = F.col("customers")
    lapsing_count = F.col("pausing")
    next_month = F.add_months(month, 1)
    transition_deltas = F.array(
        _build_transition(month, F.col("level_before"), level, customer_count),
        _build_transition(month, INACTIVE_LEVEL, INACTIVE_LEVEL, -customer_count),
        _build_transition(next_month, level, INACTIVE_LEVEL, lapsing_count),
        _build_transition(next_month, INACTIVE_LEVEL, INACTIVE_LEVEL, -lapsing_count),
    )
    return (
        activity.select(F.inline(transition_deltas))
        .unionByName(calls.sparkSession.tvf.inline(baseline_transitions))
        .filter(
            (F.col("call_month") > first_month) & (F.col("call_month") <= last_month)
        )
        .groupBy("call_month", "from_level", "to_level")
        .agg(F.sum("customer_count").alias("customer_count"))
        .filter(F.col("customer_count") > 0)
    )


def _aggregate_monthly_activity(calls: DataFrame) -> DataFrame:
    """Count calling ``customers`` by ``month``, ``level`` and ``level_before``.

    ``pausing`` counts those with no calls in the next month, and ``in_last_month`` counts those
    with no calls in any later month.
    """
    month = F.col("month")
    window = Window.partitionBy("customer_id").orderBy("month")
    is_consecutive = F.lag(month).over(window) == F.add_months(month, -1)
    return (
        calls.dropna(subset=["customer_id", "call_start_time"])
        .groupBy("customer_id", truncate_to_month("call_start_time").alias("month"))
        .agg(risk_level(F.count("*")).alias("level"))
        .withColumns(
            {
                "level_before": F.when(
                    is_consecutive, F.lag("level").over(window)
                ).otherwise(INACTIVE_LEVEL),
                "next_active": F.lead(month).over(window),
            }
        )
        .groupBy(month, "level_before", "level")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(~F.col("next_active").eqNullSafe(F.add_months(month, 1))).alias(
                "pausing"
            ),
            F.count_if(F.isnull("next_active")).alias("in_last_month"),
        )
    )


def _build_transition(
    month: Column, from_level: Column | str, to_level: Column | str, count: Column
) -> Column:
    return F.struct(
        month.alias("call_month"),
        F.lit(from_level).alias("from_level"),
        F.lit(to_level).alias("to_level"),
        count.cast("long").alias("customer_count"),
    )


def compute_cohort_activity(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute active customers and revenue for each registration cohort and month with calls."""
    customer_cohorts = customers.select(
        "customer_id", truncate_to_month("registration_date").alias("cohort_month")
    )
    activity = materialize(
        calls.dropna(subset="call_start_time")
        .groupBy(
            "customer_id", truncate_to_month("call_start_time").alias("call_month")
        )
        .agg(F.sum("cost").alias("revenue"))
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "call_month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # collect_set is safe here: the set has at most twelve entries per year.
    call_months = activity.agg(F.collect_set("call_month")).scalar()
    cohort_grid = (
        customer_cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("call_months", call_months)
        .withColumn("call_month", F.explode("call_months"))
    )
    active_count = F.zeroifnull("active_customers")
    return null_safe_join(
        cohort_grid, activity, ["cohort_month", "call_month"], "left"
    ).select(
        "cohort_month",
        "call_month",
        "cohort_size",
        active_count.alias("active_customers"),
        (active_count / F.col("cohort_size")).alias("active_share"),
        coalesce_to_zero("revenue").alias("revenue"),
    )
