"""Detect anomalies in each customer's daily usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.quality import DEDUP_COLUMNS
from ringledger.functions.money import exact_sum
from ringledger.functions.times import truncate_to_date
from ringledger.operators.joins import with_group_aggregates
from ringledger.operators.partitions import repartition_by_size
from ringledger.workspace import materialize

SIGNALS = ("calls", "night_calls", "minutes", "spent", "credited", "repeats")
NIGHT_END_HOUR = 6
# Weights of the plan-level mean and variance priors, in equivalent days of customer history.
MEAN_PRIOR_DAYS = 1
VARIANCE_PRIOR_DAYS = 5
# Without a variance floor, a low-usage customer's first night call or credit would score infinity.
MIN_VARIANCE = 0.09
# Approximate memory needed to detect duplicates, as a multiple of the calls' stored size.
DUPLICATES_EXPANSION_FACTOR = 16


def score_usage_anomalies(
    calls: DataFrame, customers: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute an anomaly score per customer and day with calls, for fraud and billing review.

    Each day's signals are compared with the same customer's other days on a log scale. ``score`` is
    the highest z-score, ``reason`` names its signal and ``usual`` is that signal's expected value.
    The baseline is leave-one-out, so a spike cannot inflate its own baseline. Customers with little
    history are compared mostly with others on the same plan.
    """
    daily_usage = materialize(aggregate_daily_usage(calls))
    signal_scores = [_score_signal(signal) for signal in SIGNALS]
    return (
        daily_usage.join(
            _compute_baselines(_compute_usage_stats(daily_usage, customers)),
            "customer_id",
        )
        .withColumns({f"{signal}_log": F.log1p(signal) for signal in SIGNALS})
        .withColumn("finding", F.greatest(*signal_scores))
        .select("customer_id", "call_date", "plan_type", *SIGNALS, "finding.*")
        .withColumn("flagged", F.col("score") >= threshold)
    )


def aggregate_daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate the ``SIGNALS`` per customer and date. Values are never null or negative.

    ``repeats`` counts the duplicate records that bill the same call again.
    """
    zero, cost = F.lit(0), F.col("cost")
    keyed_calls = calls.dropna(subset=["customer_id", "call_start_time"]).withColumns(
        {
            "call_date": truncate_to_date("call_start_time"),
            "facts": F.xxhash64(*DEDUP_COLUMNS),
        }
    )
    # Duplicates are rare, so shuffle before any partial aggregation. Including the dedup hash in
    # the partition key spreads a high-volume day across partitions.
    return (
        repartition_by_size(
            keyed_calls,
            "customer_id",
            "call_date",
            "facts",
            growth=DUPLICATES_EXPANSION_FACTOR,
        )
        .groupBy("customer_id", "call_date")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.hour("call_start_time") < NIGHT_END_HOUR).alias("night_calls"),
            (F.sum(F.greatest("duration_seconds", zero)) / 60).alias("minutes"),
            exact_sum(F.greatest(cost, zero)).alias("spent"),
            exact_sum(F.greatest(-cost, zero)).alias("credited"),
            (F.count("*") - F.count_distinct("facts")).alias("repeats"),
        )
    )


def _compute_usage_stats(daily_usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each log signal's mean and sum of squared deviations, per customer and per plan."""
    customer_aggs = {"days": F.count("*")}
    plan_aggs = {"peer_freedom": F.sum(F.col("days") - 1)}
    for signal in SIGNALS:
        customer_aggs[f"{signal}_mean"] = F.avg(F.log1p(signal))
        customer_aggs[f"{signal}_squares"] = F.var_pop(F.log1p(signal)) * F.count("*")
        plan_aggs[f"{signal}_peer_mean"] = F.avg(f"{signal}_mean")
        plan_aggs[f"{signal}_peer_squares"] = F.sum(f"{signal}_squares")
    customer_stats = (
        daily_usage.groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in customer_aggs.items()))
        .join(customers.select("customer_id", "plan_type"), "customer_id", "left")
    )
    return with_group_aggregates(
        materialize(customer_stats), ["plan_type"], **plan_aggs
    )


def _compute_baselines(usage_stats: DataFrame) -> DataFrame:
    """Combine each customer's sums with the plan-level priors into a baseline per signal."""

    def build_baseline(signal: str) -> Column:
        mean = F.col(f"{signal}_mean")
        peer_mean = F.col(f"{signal}_peer_mean")
        peer_variance = F.zeroifnull(
            F.try_divide(f"{signal}_peer_squares", "peer_freedom")
        )
        return F.struct(
            mean.alias("own_mean"),
            (mean * F.col("days") + MEAN_PRIOR_DAYS * peer_mean).alias("total"),
            (F.col(f"{signal}_squares") + VARIANCE_PRIOR_DAYS * peer_variance).alias(
                "squares"
            ),
        ).alias(f"{signal}_baseline")

    return usage_stats.select(
        "customer_id", "plan_type", "days", *map(build_baseline, SIGNALS)
    )


def _score_signal(signal: str) -> Column:
    """Compute the z-score of one daily signal against its leave-one-out baseline."""
    value = F.col(f"{signal}_log")
    baseline = F.col(f"{signal}_baseline")
    days = F.col("days")
    effective_days = days + (MEAN_PRIOR_DAYS - 1)
    expected = (baseline["total"] - value) / effective_days
    deviation = value - baseline["own_mean"]
    excluded_squares = deviation * deviation * days / F.greatest(days - 1, F.lit(1))
    degrees_of_freedom = F.greatest(days - 2, F.lit(0)) + VARIANCE_PRIOR_DAYS
    variance = F.greatest(
        (baseline["squares"] - excluded_squares) / degrees_of_freedom,
        F.lit(MIN_VARIANCE),
    )
    return F.struct(
        ((value - expected) / F.sqrt(variance * (1 + 1 / effective_days))).alias(
            "score"
        ),
        F.lit(signal).alias("reason"),
        F.expm1(F.greatest(expected, F.lit(0.0))).alias("usual"),
    )
