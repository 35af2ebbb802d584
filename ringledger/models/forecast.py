"""Forecast next week's hourly call volume per service."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.times import HOUR, WEEK, timestamp_ntz_lit, time_bucket_index
from ringledger.operators.joins import null_safe_join
from ringledger.workspace import materialize

HOURS_PER_WEEK = WEEK // HOUR
# Call count at which a service's own weekly seasonality and the pooled one have equal weight.
PRIOR_WEIGHT_CALLS = 5000
# Age at which a week gets half weight, in the seasonal baseline and in the trend respectively.
SEASONALITY_HALF_LIFE_WEEKS = 12
TREND_HALF_LIFE_WEEKS = 2
# Prior on the relative weekly change in volume, which shrinks the trend towards zero.
TYPICAL_WEEKLY_CHANGE = 0.03


def forecast_week(calls: DataFrame, start: datetime) -> DataFrame:
    """Forecast calls for the 168 hours from ``start``, for each service seen before it.

    The forecast is the seasonal baseline for the hour of the week times a growth factor. The full
    history is used, with older weeks weighted less. Low-volume services are shrunk towards the
    pooled seasonality of all services. Calls from ``start`` on only populate ``actual_calls``.
    """
    service_window = Window.partitionBy("service_type")
    history_calls = F.zeroifnull(F.sum("tamed").over(service_window))
    forecast_hours = (
        _with_growth_factor(_with_seasonal_baseline(_hourly_call_counts(calls, start)))
        .withColumn("trust", history_calls / (history_calls + PRIOR_WEIGHT_CALLS))
        .filter(F.col("week") == 0)
        .withColumn("of_all", F.sum("usual").over(Window.partitionBy("hour_of_week")))
    )
    service_share = F.try_divide(
        F.sum("usual").over(service_window), F.sum("of_all").over(service_window)
    )
    service_weight = F.col("trust")
    baseline = service_weight * F.col("usual") + (1 - service_weight) * F.col(
        "of_all"
    ) * F.zeroifnull(service_share)
    return forecast_hours.select(
        "service_type",
        (timestamp_ntz_lit(start) + F.lit(HOUR) * F.col("hour")).alias("hour_start"),
        F.col("calls").alias("actual_calls"),
        (F.col("growth") * baseline).alias("forecast_calls"),
    )


def _with_seasonal_baseline(hourly_counts: DataFrame) -> DataFrame:
    """Add outlier-adjusted past counts (``tamed``) and their hour-of-week weighted mean (``usual``).

    A count far above the expected value for its hour and week is replaced by that value, so one-off
    spikes such as New Year's Eve are not forecast to recur. A uniformly busier week is not treated
    as an outlier.
    """
    is_past = F.col("week") < 0
    past_calls = F.when(is_past, F.col("calls"))
    weight = F.when(
        is_past, 1 / (1 + (F.col("week") / SEASONALITY_HALF_LIFE_WEEKS) ** 2)
    )
    hour_window = Window.partitionBy("service_type", "hour_of_week")
    week_window = Window.partitionBy("service_type", "week")
    weighted_median = F.percentile(
        past_calls, F.lit(0.5), F.zeroifnull(F.ceil(1000 * weight))
    )
    week_factor = F.median((past_calls + 1) / (F.col("median") + 1)).over(week_window)
    expected = F.col("expected")
    is_outlier = past_calls > 1.25 * expected + 4 * F.sqrt(expected + 1)
    weighted_sum = F.sum(weight * F.col("tamed")).over(hour_window)
    return (
        hourly_counts.withColumn("median", weighted_median.over(hour_window))
        .withColumn("expected", F.col("median") * F.greatest(week_factor, F.lit(1.0)))
        .withColumn("tamed", F.when(is_outlier, expected).otherwise(past_calls))
        .withColumn(
            "usual", F.zeroifnull(weighted_sum / F.sum(weight).over(hour_window))
        )
    )


def _with_growth_factor(hourly_counts: DataFrame) -> DataFrame:
    """Add ``growth``, next week's volume relative to the baseline, estimated by ridge regression."""
    week = F.col("week").cast("double")
    recency_weight = F.when(week < 0, F.pow(2, week / TREND_HALF_LIFE_WEEKS))

    def weighted_moment(count_col: str, power: int) -> Column:
        return F.sum(recency_weight * F.col(count_col) * week**power).over(
            Window.partitionBy("service_type")
        )

    penalized_moment = weighted_moment("usual", 2) + TYPICAL_WEEKLY_CHANGE**-2
    level = F.try_divide(
        weighted_moment("tamed", 0) * penalized_moment
        - weighted_moment("tamed", 1) * weighted_moment("usual", 1),
        weighted_moment("usual", 0) * penalized_moment
        - weighted_moment("usual", 1) ** 2,
    )
    # A linear decline would go negative; this curve has the same initial slope but stays positive.
    growth = F.when(F.col("level") < 1, 1 / (2 - F.col("level"))).otherwise(
        F.col("level")
    )
    return hourly_counts.withColumn("level", F.coalesce(level, F.lit(1.0))).withColumn(
        "growth", growth
    )


def _hourly_call_counts(calls: DataFrame, start: datetime) -> DataFrame:
    """Count calls per known service and ``hour`` offset from ``start``, filling gaps with zero.

    The hours run from the first call to one week after ``start``. A past week with no calls at all
    is treated as missing data, so an outlier date adds one week rather than the entire gap.
    """
    call_time = F.col("call_start_time")
    hour = F.col("hour")
    week = F.floor(hour / HOURS_PER_WEEK)
    counts = materialize(
        calls.filter(call_time < timestamp_ntz_lit(start + WEEK))
        .withColumn(
            "hour",
            time_bucket_index(call_time, HOUR)
            - time_bucket_index(timestamp_ntz_lit(start), HOUR),
        )
        .groupBy("service_type", "hour")
        .agg(F.count("*").alias("calls"))
    )
    history = counts.filter(hour < 0)
    coverage = F.struct(F.collect_set(week).alias("weeks"), F.min(hour).alias("first"))
    week_start = F.col("week") * HOURS_PER_WEEK
    grid = (
        history.select("service_type")
        .distinct()
        .withColumn("recorded", history.agg(coverage).scalar())
        .select("*", F.explode(F.array_append("recorded.weeks", 0)).alias("week"))
        .select(
            "*",
            F.explode(F.sequence(week_start, week_start + HOURS_PER_WEEK - 1)).alias(
                "hour"
            ),
        )
        .filter(hour >= F.col("recorded.first"))
        .select("service_type", "hour")
    )
    return null_safe_join(grid, counts, grid.columns, "left").withColumns(
        {
            "calls": F.zeroifnull("calls"),
            "week": week,
            "hour_of_week": F.pmod(hour, HOURS_PER_WEEK),
        }
    )
