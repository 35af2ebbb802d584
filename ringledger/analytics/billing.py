"""Monthly customer billing statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.quality import DEDUP_COLUMNS
from ringledger.functions.money import exact_sum
from ringledger.functions.times import truncate_to_month


def monthly_statements(calls: DataFrame) -> DataFrame:
    """Compute each customer's monthly charges, credits and amount due as exact decimals.

    Unlike the revenue reports, statements deduplicate calls; ``repeated_amount`` is what the
    duplicates would have added. Calls with a null customer or start time cannot be billed and are
    excluded.
    """
    cost = F.col("cost")
    duplicate_count = F.col("count") - 1
    return (
        calls.dropna(subset=["customer_id", "call_start_time"])
        .groupBy(*DEDUP_COLUMNS)
        .count()
        .groupBy(
            "customer_id", truncate_to_month("call_start_time").alias("call_month")
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(cost.isNull()).alias("unpriced_calls"),
            exact_sum(F.when(cost > 0, cost)).alias("charges"),
            exact_sum(F.when(cost < 0, -cost)).alias("credits"),
            exact_sum(cost).alias("amount_due"),
            F.sum(duplicate_count).alias("repeated_records"),
            exact_sum(cost * duplicate_count).alias("repeated_amount"),
        )
    )
