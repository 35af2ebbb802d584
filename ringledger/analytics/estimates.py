"""Approximate reports that shuffle compact sketches instead of every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import extract_digits
from ringledger.functions.times import truncate_to_date, truncate_to_month
from ringledger.operators.sketches import distinct_sketch, heavy_hitters

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_monthly_reach(calls: DataFrame) -> DataFrame:
    """Count calls exactly and estimate distinct customers and destinations per month and service."""
    return calls.groupBy(
        truncate_to_month("call_start_time").alias("call_month"), "service_type"
    ).agg(
        F.count("*").alias("total_calls"),
        F.hll_sketch_estimate(distinct_sketch("customer_id")).alias("unique_customers"),
        F.hll_sketch_estimate(distinct_sketch("destination_number")).alias(
            "unique_destinations"
        ),
    )


def build_daily_caller_sketches(calls: DataFrame) -> DataFrame:
    """Return one bounded-size row per date with the call count and an HLL sketch of callers."""
    return (
        calls.dropna(subset=["customer_id", "call_start_time"])
        .groupBy(truncate_to_date("call_start_time").alias("call_date"))
        .agg(
            F.count("*").alias("calls"), distinct_sketch("customer_id").alias("callers")
        )
    )


def estimate_rolling_active_customers(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct callers per date over each trailing window in ``window_days``.

    Windows include the date itself. Reads only the output of :func:`build_daily_caller_sketches`,
    never the raw calls.
    """
    day_offset = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("call_date", day_offset).alias("call_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("calls"))).alias("calls"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(day_offset < days, F.col("callers")))
                ).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .dropna(subset="calls")
    )


def estimate_call_quantiles(calls: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 of duration and cost per service and call type.

    Each estimate is an observed value whose relative rank error is at most ``rank_error``.
    """
    keys = ["service_type", "call_type"]
    measures = ["duration_seconds", "cost"]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(
                F.col(measure).cast("double"),
                list(QUANTILES.values()),
                round(1 / rank_error),
            ).alias("quantiles"),
        )
        for measure in measures
    ]
    return (
        calls.groupBy(*keys)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*keys, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_frequent_destinations(
    calls: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find destinations, normalized to digits, that receive roughly ``min_share`` of calls or more."""
    return heavy_hitters(calls, extract_digits("destination_number"), min_share).toDF(
        "destination", "estimated_calls", "total_calls"
    )
