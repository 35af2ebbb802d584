"""Predict churn: the probability that a customer makes no calls in the next period."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.times import truncate_to_date, timestamp_ntz_lit
from ringledger.workspace import materialize

RECENT_DAYS = 31
# Light L2 regularization keeps the fit stable despite strongly correlated features.
REGULARIZATION = 0.01


def score_churn(
    calls: DataFrame,
    customers: DataFrame,
    train_cutoff: datetime,
    as_of: datetime,
    horizon_end: datetime,
) -> DataFrame:
    """Predict churn from ``as_of`` to ``horizon_end`` for customers registered before ``as_of``.

    A logistic regression is trained on features at ``train_cutoff``, labelled by whether the
    customer then made no calls until ``as_of``, and applied to the features at ``as_of``. Both
    timestamps must be at midnight. Later calls only populate ``went_silent``, the ground truth for
    evaluating the scores.
    """
    activity = (
        calls.filter(F.col("call_start_time") < timestamp_ntz_lit(horizon_end))
        .groupBy("customer_id", truncate_to_date("call_start_time").alias("day"))
        .agg(F.count("*").alias("calls"))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            _aggregate_activity(train_cutoff, as_of).alias("earlier"),
            _aggregate_activity(as_of, horizon_end).alias("current"),
        )
    )
    registrations = customers.select(
        "customer_id", truncate_to_date("registration_date").alias("registered")
    )
    customer_activity = materialize(registrations.join(activity, "customer_id", "left"))
    history_start = (
        customer_activity.agg(F.min("first_day")).first()[0] or train_cutoff.date()
    )
    probability = fit_churn_probability(
        _build_examples(
            customer_activity, F.col("earlier"), train_cutoff.date(), history_start
        )
    )
    return _build_examples(
        customer_activity, F.col("current"), as_of.date(), history_start
    ).select(
        "customer_id",
        "recent_calls",
        "went_silent",
        probability.alias("churn_probability"),
    )


def fit_churn_probability(train_df: DataFrame) -> Column:
    """Fit ``went_silent`` on ``features`` and return the model as a native column expression."""
    num_examples, num_churned = train_df.agg(
        F.count("*"), F.count_if("went_silent")
    ).first()
    if num_churned in (0, num_examples):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return F.lit((num_churned + 1) / (num_examples + 2))
    labelled = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("went_silent").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(labelled)
    terms = (F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _aggregate_activity(cutoff: datetime, horizon_end: datetime) -> Column:
    """Aggregate daily calls before ``cutoff`` and count active days from then to ``horizon_end``."""
    age_days = F.datediff(F.lit(cutoff.date()), "day")
    is_past = age_days > 0
    is_recent = age_days.between(1, RECENT_DAYS)
    return F.struct(
        F.sum(F.when(is_past, F.col("calls"))).alias("past_calls"),
        F.sum(F.when(is_recent, F.col("calls"))).alias("recent_calls"),
        F.count_if(is_recent).alias("active_days"),
        F.min(F.when(is_past, age_days)).alias("idle_days"),
        F.count_if(~is_past & (F.col("day") < horizon_end.date())).alias("later_days"),
    )


def _build_examples(
    customer_activity: DataFrame, activity: Column, cutoff: date, history_start: date
) -> DataFrame:
    """Build each customer's ``features`` before ``cutoff`` and the ``went_silent`` label after it.

    The features are recent active days, long-term call rate, days since the last call, and tenure.
    The last two are capped at ``RECENT_DAYS``.
    """
    history_days = max((cutoff - history_start).days, 1)
    tenure = F.datediff(F.lit(cutoff), "registered")
    features = F.array(
        F.log1p(F.zeroifnull(activity["active_days"])),
        F.log1p(F.zeroifnull(activity["past_calls"]) * (RECENT_DAYS / history_days)),
        F.least(activity["idle_days"], F.lit(RECENT_DAYS)),
        F.least(tenure, F.lit(RECENT_DAYS)),
    )
    return customer_activity.filter(F.isnull("registered") | (tenure > 0)).select(
        "customer_id",
        F.zeroifnull(activity["recent_calls"]).alias("recent_calls"),
        (F.zeroifnull(activity["later_days"]) == 0).alias("went_silent"),
        features.alias("features"),
    )
