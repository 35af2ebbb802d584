"""Fit a tariff model to priced calls and use it to estimate call costs.

A call costs ``(fee + rate * minutes) * plan factor * hour factor``. The fee and rate are fitted per
product (call type and service). An unseen product falls back to its call type, then to the global
fit; an unseen plan or hour has a factor of 1. A call without a valid duration is priced from other
such calls of the same product. If the data shows a cap on billed duration, as for a call left
connected, the cap is fitted too; otherwise all minutes are billed.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.times import timestamp_ntz_lit
from ringledger.operators.joins import null_safe_join, salted_join
from ringledger.session import run_concurrently
from ringledger.workspace import materialize

PRODUCT_COLUMNS = ["call_type", "service_type"]
MODIFIER_COLUMNS = ["plan_type", "hour"]
# Weight, in calls, of the prior that shrinks each factor towards 1.
PRIOR_CALLS = 20
# A product gets a per-minute rate only if duration explains this fraction of its cost variance.
# Otherwise, a spurious slope for messages would hugely overprice one with an outlier duration.
MIN_EXPLAINED_VARIANCE = 0.1
# Candidate billing caps form a log-spaced grid starting at one hour.
MIN_BILLING_CAP_MINUTES = 60
CAP_CANDIDATES_PER_DOUBLING = 4
# A cap must reduce the total relative error by at least this much, which is the error of one call
# billed at a third of its predicted base price.
MIN_ERROR_REDUCTION = 0.5


def add_pricing_features(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the pricing features ``plan_type``, ``hour`` and ``minutes``.

    A missing or negative duration falls back to the difference between the end and start times.
    """
    plans = customers.select("customer_id", "plan_type")
    duration = F.col("duration_seconds")
    elapsed = (F.col("call_end_time") - F.col("call_start_time")).cast("long")
    seconds = F.when(duration >= 0, duration).when(elapsed >= 0, elapsed)
    return salted_join(
        calls, plans, "customer_id", spread_by="cdr_id", how="left"
    ).withColumns({"hour": F.hour("call_start_time"), "minutes": seconds / 60})


@dataclass(frozen=True)
class Tariff:
    """A fitted tariff model.

    ``lines`` holds fees and rates at three ``detail`` levels, and ``factors`` holds the plan and
    hour multipliers. Both are materialized, so Spark has accurate sizes for planning broadcast
    joins. ``billing_stop`` is the billing cap in minutes, or ``None`` if there is no cap.
    """

    lines: DataFrame
    factors: DataFrame
    billing_stop: float | None

    @classmethod
    def learn(cls, priced_calls: DataFrame) -> Self:
        """Fit by weighted least squares, using sufficient statistics collected in a single pass."""
        stats = materialize(_weighted_regression_sums(priced_calls))
        base_rates = materialize(_fit_base_rates(stats))
        stats_with_rates = _with_base_rate(stats, base_rates)
        fit_tasks = (
            lambda: materialize(_fit_modifier_factors(stats_with_rates)),
            lambda: _fit_billing_cap(stats_with_rates),
        )
        return cls(base_rates, *run_concurrently(priced_calls.sparkSession, fit_tasks))

    def price(self, calls: DataFrame) -> DataFrame:
        """Add a non-null, non-negative ``predicted_cost`` to a materialized table of calls.

        Prices are precomputed per product, plan and hour, so the calls are joined only once.
        """
        rates = _with_base_rate(
            calls.select(*PRODUCT_COLUMNS, *MODIFIER_COLUMNS).distinct(), self.lines
        )
        factor = F.lit(1.0)
        for name in MODIFIER_COLUMNS:
            factors = self.factors.filter(F.col("modifier") == name).select(
                name, "factor"
            )
            rates = null_safe_join(
                rates, factors.toDF(name, f"{name}_factor"), [name], "left"
            )
            factor *= F.coalesce(f"{name}_factor", F.lit(1.0))
        # Wrapping the join key in a struct makes the join null-safe.
        join_key = F.struct(*PRODUCT_COLUMNS, *MODIFIER_COLUMNS).alias("offer")
        price_list = materialize(
            rates.select(join_key, "line.*", factor.alias("factor"))
        )
        minutes = F.col("minutes")
        billed_minutes = F.when(
            minutes > self.billing_stop, self.billing_stop
        ).otherwise(minutes)
        base_cost = F.coalesce(
            F.col("fee") + F.col("rate") * billed_minutes, "untimed_price"
        )
        predicted_cost = F.greatest(base_cost * F.col("factor"), F.lit(0.0)).alias(
            "predicted_cost"
        )
        calls_with_rates = salted_join(
            calls.select("*", join_key), price_list, "offer", "cdr_id", "left"
        )
        return calls_with_rates.select(*calls.columns, predicted_cost)


def estimate_costs(
    calls: DataFrame, customers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a tariff on calls before ``cutoff``, then price the later calls and any with a null cost."""
    is_new = F.col("is_new")
    features_df = materialize(
        add_pricing_features(calls, customers)
        .withColumn("is_new", F.col("call_start_time") >= timestamp_ntz_lit(cutoff))
        .select(
            "cdr_id", *PRODUCT_COLUMNS, *MODIFIER_COLUMNS, "minutes", "cost", is_new
        )
    )
    tariff = Tariff.learn(features_df.filter(~is_new & (F.col("cost") >= 0)))
    calls_to_price = features_df.filter(is_new | F.isnull("cost"))
    return tariff.price(calls_to_price).select("cdr_id", "cost", "predicted_cost")


def _weighted_regression_sums(priced_calls: DataFrame) -> DataFrame:
    """Aggregate the sums needed to regress cost (y) on minutes (x), per product, plan and hour.

    Errors grow with price, so a call's weight (w) decreases with its duration. This also stops a
    few outlier durations from skewing the fit. Calls with null minutes are summed separately, and
    long calls are grouped by ``last_stop``, the index of the highest candidate cap they reach.
    """
    x = F.col("minutes")
    y = F.col("cost").cast("double")
    w = 1 / ((1 + x) * (1 + x))
    terms = {
        "w": w,
        "wx": w * x,
        "wy": w * y,
        "wxx": w * x * x,
        "wxy": w * x * y,
        "wyy": w * y * y,
    }
    terms |= {"untimed": F.when(x.isNull(), 1), "untimed_y": F.when(x.isNull(), y)}
    doublings = F.when(x > MIN_BILLING_CAP_MINUTES, F.log2(x / MIN_BILLING_CAP_MINUTES))
    cap_index = F.floor(CAP_CANDIDATES_PER_DOUBLING * doublings).alias("last_stop")
    return priced_calls.groupBy(*PRODUCT_COLUMNS, *MODIFIER_COLUMNS, cap_index).agg(
        F.count(x).alias("calls"),
        *(F.zeroifnull(F.sum(term)).alias(name) for name, term in terms.items()),
    )


def _fit_base_rates(stats: DataFrame) -> DataFrame:
    """Fit a fee and rate per product, per call type and overall; flat pricing has a zero rate."""

    def weighted_mean(term: str) -> Column:
        return F.try_divide(F.sum(term), F.sum("w"))

    def covariance(a: str, b: str) -> Column:
        return weighted_mean(f"w{a}{b}") - weighted_mean(f"w{a}") * weighted_mean(
            f"w{b}"
        )

    var_x = covariance("x", "x")
    cov_xy = covariance("x", "y")
    var_y = covariance("y", "y")
    slope = F.when(var_x > 1e-9, F.try_divide(cov_xy, var_x))
    r_squared = F.try_divide(slope * cov_xy, var_y)
    rate = F.when((slope > 0) & (r_squared >= MIN_EXPLAINED_VARIANCE), slope).otherwise(
        0.0
    )
    flat_price = (F.sum("wy") + F.sum("untimed_y")) / (F.sum("w") + F.sum("untimed"))
    untimed_price = F.when(rate > 0, F.try_divide(F.sum("untimed_y"), F.sum("untimed")))
    base_rate = F.struct(
        F.when(rate > 0, weighted_mean("wy") - rate * weighted_mean("wx"))
        .otherwise(flat_price)
        .alias("fee"),
        rate.alias("rate"),
        F.coalesce(untimed_price, flat_price).alias("untimed_price"),
    )
    detail_level = len(PRODUCT_COLUMNS) - F.bit_count(F.grouping_id())
    return stats.rollup(*PRODUCT_COLUMNS).agg(
        detail_level.alias("detail"), base_rate.alias("line")
    )


def _fit_modifier_factors(stats: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of actual cost to predicted base cost, per plan and per hour."""
    expected = F.col("line.fee") * F.col("w") + F.col("line.rate") * F.col("wx")
    ratio = F.coalesce(F.try_divide(F.sum("wy"), F.sum(expected)), F.lit(1.0))
    factor = (F.sum("calls") * ratio + PRIOR_CALLS) / (F.sum("calls") + PRIOR_CALLS)
    modifier = F.coalesce(
        *(F.when(F.grouping(name) == 0, F.lit(name)) for name in MODIFIER_COLUMNS)
    )
    return stats.groupingSets(
        [[name] for name in MODIFIER_COLUMNS], *MODIFIER_COLUMNS
    ).agg(modifier.alias("modifier"), factor.alias("factor"))


def _fit_billing_cap(stats: DataFrame) -> float | None:
    """Return the cap that best fits the calls exceeding it, or ``None`` if none reduces error enough.

    Errors are relative and bounded by 1, so no single call can outweigh many fully billed calls.
    """
    mean_cost = F.try_divide("wy", "w")
    cap = F.col("stop")

    def relative_error(minutes: Column) -> Column:
        price = F.greatest(F.col("line.fee") + F.col("line.rate") * minutes, F.lit(0.0))
        return F.try_divide(F.abs(price - mean_cost), price + mean_cost)

    error_reduction = F.sum(
        F.col("calls") * (relative_error(F.try_divide("wx", "w")) - relative_error(cap))
    )
    candidates = (
        stats.withColumn("passed", F.explode(F.sequence(F.lit(0), "last_stop")))
        .withColumn(
            "stop",
            MIN_BILLING_CAP_MINUTES
            * 2 ** (F.col("passed") / CAP_CANDIDATES_PER_DOUBLING),
        )
        .groupBy(cap)
        .agg(error_reduction.alias("gain"))
    )
    return (
        candidates.filter(F.col("gain") >= MIN_ERROR_REDUCTION)
        .agg(F.max_by(cap, "gain"))
        .first()[0]
    )


def _with_base_rate(df: DataFrame, base_rates: DataFrame) -> DataFrame:
    """Add the most specific base rate, as ``line``, to each combination of product, plan and hour."""
    result = df.withColumn(
        "line", base_rates.filter(F.col("detail") == 0).select("line").scalar()
    )
    for level in range(1, len(PRODUCT_COLUMNS) + 1):
        join_keys = PRODUCT_COLUMNS[:level]
        level_rates = base_rates.filter(F.col("detail") == level).select(
            *join_keys, F.col("line").alias("closer")
        )
        result = null_safe_join(result, level_rates, join_keys, "left")
        result = result.withColumn("line", F.coalesce("closer", "line")).drop("closer")
    return result
