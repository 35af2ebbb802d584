"""Data quality checks on source calls: invalid records, duplicates, overlaps and late arrivals."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.money import exact_sum
from ringledger.functions.text import normalize_text
from ringledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    truncate_to_date,
    seconds_between,
    time_bucket_index,
)
from ringledger.operators.joins import salted_join, with_group_aggregates
from ringledger.operators.ordered import with_preceding_max
from ringledger.workspace import materialize

REQUIRED_COLUMNS = (
    "customer_id",
    "call_start_time",
    "call_end_time",
    "duration_seconds",
    "cost",
)
# Deduplication key: the call's attributes, excluding the record id and arrival time. Start time is
# first because it decides almost every comparison, which keeps sorts on these columns cheap.
DEDUP_COLUMNS = (
    "call_start_time",
    "customer_id",
    "call_end_time",
    "duration_seconds",
    "call_type",
    "service_type",
    "cost",
    "destination_number",
)
CONVERSATION_CALL_TYPES = ("voice", "video")
LATENESS_THRESHOLDS = (
    MINUTE,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
    3 * DAY,
    WEEK,
)


def with_rule_violations(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of the validation rules each call violates (empty if valid).

    Calls are joined to the unknown caller ids rather than the full customer table. That set is
    usually small enough to broadcast, which avoids shuffling the calls.
    """
    callers = calls.select("customer_id").dropna().distinct()
    unknown_callers = callers.join(customers, "customer_id", "anti").withColumn(
        "unknown", F.lit(True)
    )
    joined = salted_join(
        calls, materialize(unknown_callers), "customer_id", "cdr_id", "left"
    )
    violations = [
        F.when(condition, name)
        for name, condition in _build_violation_conditions().items()
    ]
    return joined.select(
        *calls.columns, F.array_compact(F.array(*violations)).alias("reasons")
    )


def _build_violation_conditions() -> dict[str, Column]:
    """Map rule names to violation conditions. A condition that evaluates to null is no violation."""
    duration = F.col("duration_seconds")
    start = F.col("call_start_time")
    end = F.col("call_end_time")
    return {
        "missing_value": reduce(or_, map(F.isnull, REQUIRED_COLUMNS)),
        "unknown_customer": F.col("unknown"),
        "ends_before_start": end < start,
        "negative_duration": duration < 0,
        "duration_mismatch": F.abs(seconds_between(start, end) - duration) > 1,
    }


def find_duplicate_calls(calls: DataFrame) -> DataFrame:
    """Return records that duplicate another under a different id, along with the original's id.

    The original is the record with the lowest id. Records with a null customer or start time are
    skipped.
    """
    candidates = calls.dropna(subset=["customer_id", "call_start_time"])
    return (
        with_group_aggregates(
            candidates, DEDUP_COLUMNS, original_cdr_id=F.min("cdr_id")
        )
        .filter(F.col("cdr_id") != F.col("original_cdr_id"))
        .select("cdr_id", "original_cdr_id", "customer_id", "cost")
    )


def overlapping_calls(
    calls: DataFrame, call_types: Sequence[str] = CONVERSATION_CALL_TYPES
) -> DataFrame:
    """Find calls of ``call_types`` that start before the same customer's earlier call has ended.

    On a single line, an overlap suggests a cloned SIM or a bad record. Each call appears once,
    with the earlier call that ends last and the overlap in seconds. Two columns help identify
    false positives: ``is_repeat`` flags duplicate records, and a high ``customer_overlap_share``
    (computed over non-duplicate calls) indicates a multi-line account. Call type matching ignores
    ASCII case and leading or trailing spaces.
    """
    start = F.col("call_start_time")
    end = F.col("call_end_time")
    conversations = calls.filter(
        normalize_text("call_type").isin(*call_types)
        & F.isnotnull("customer_id")
        & (end > start)
    )
    with_duplicate_flag = with_group_aggregates(
        conversations, DEDUP_COLUMNS, original=F.min("cdr_id")
    ).select(
        "cdr_id",
        "customer_id",
        start,
        end,
        (F.col("cdr_id") != F.col("original")).alias("repeat"),
    )
    with_prior_end = with_preceding_max(
        with_duplicate_flag,
        keys=["customer_id"],
        order=["call_start_time", "cdr_id"],
        block=time_bucket_index(start, HOUR),
        value=F.struct(end, "cdr_id"),
    )
    max_prior_end = F.col("greatest.call_end_time")
    with_overlap_flag = materialize(
        with_prior_end.withColumn("overlapping", max_prior_end > start)
    )
    overlap_share = (F.count_if("overlapping") / F.count("*")).alias(
        "customer_overlap_share"
    )
    customer_shares = (
        with_overlap_flag.filter(~F.col("repeat"))
        .groupBy("customer_id")
        .agg(overlap_share)
    )
    return salted_join(
        with_overlap_flag.filter("overlapping"),
        customer_shares,
        "customer_id",
        "cdr_id",
    ).select(
        "cdr_id",
        "customer_id",
        start,
        F.col("greatest.cdr_id").alias("earlier_cdr_id"),
        seconds_between(start, F.least(end, max_prior_end))
        .cast("double")
        .alias("overlap_seconds"),
        F.col("repeat").alias("is_repeat"),
        "customer_overlap_share",
    )


def summarize_missed_late_calls(
    calls: DataFrame, period: timedelta = HOUR
) -> DataFrame:
    """Summarize late-arriving calls missed by start-time-based extracts, per day and service.

    An extract runs at the end of each ``period`` and selects the calls that started within it, so
    it misses records created at or after that cutoff. Calls with a null start time are always
    missed.
    """
    start = F.col("call_start_time")
    created_at = F.col("created_at")
    is_missed = start.isNull() | (
        time_bucket_index(created_at, period) > time_bucket_index(start, period)
    )
    return (
        calls.withColumn("missed", is_missed)
        .groupBy(truncate_to_date("call_start_time").alias("call_date"), "service_type")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("missed").alias("missed_calls"),
            exact_sum(F.when(F.col("missed"), F.col("cost"))).alias("missed_revenue"),
        )
    )


def arrival_delays(
    calls: DataFrame, thresholds: Sequence[timedelta] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Report the calls and revenue still outstanding at each lateness threshold after call start.

    This shows how much watermark delay a start-time-based extract needs to be nearly complete.
    Calls with a null start or creation time are excluded.
    """

    def build_lateness_metrics(threshold: timedelta) -> Column:
        is_outstanding = F.col("delay") >= F.lit(threshold)
        return F.struct(
            F.lit(threshold // MINUTE).alias("wait_minutes"),
            F.count_if(is_outstanding).alias("outstanding_calls"),
            F.try_divide(F.count_if(is_outstanding), F.count("*")).alias(
                "outstanding_share"
            ),
            exact_sum(F.when(is_outstanding, F.col("cost"))).alias(
                "outstanding_revenue"
            ),
        )

    return (
        calls.dropna(subset=["call_start_time", "created_at"])
        .withColumn("delay", F.col("created_at") - F.col("call_start_time"))
        .agg(F.array(*map(build_lateness_metrics, thresholds)).alias("waits"))
        .select(F.inline("waits"))
    )
