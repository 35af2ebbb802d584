"""Data quality statistics for scraped metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.labels import label_set, label_map_and_text_columns
from ringledger.functions.times import HOUR, seconds_between, time_bucket_index
from ringledger.monitoring.job_operator import is_counter
from ringledger.operators.ordered import with_previous_row
from ringledger.operators.series import SERIES_KEYS, finite_value


def series_health(samples: DataFrame) -> DataFrame:
    """Return one row per series summarizing data quality issues that the charts do not surface.

    Reports invalid (null or non-finite) and duplicate samples, timestamps with conflicting values,
    the longest gap between valid samples and, for counters, the number of resets.
    """
    value, is_valid = F.col("value"), F.col("usable")
    timestamp_stats = samples.groupBy(
        "metric", label_set().alias("label_set"), "ts"
    ).agg(
        F.count("*").alias("samples"),
        F.count_if(finite_value().isNull()).alias("unusable"),
        F.max(finite_value()).alias("value"),
        F.min(finite_value()).alias("least"),
    )
    lagged_df = with_previous_row(
        timestamp_stats.withColumn("usable", value.isNotNull()),
        keys=[*SERIES_KEYS, "usable"],
        order=["ts"],
        block=time_bucket_index(F.col("ts"), HOUR),
        columns=["ts", "value"],
    )
    gap_seconds = seconds_between(F.col("previous.ts"), F.col("ts")).cast("double")
    aggregates = {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "samples": F.sum("samples"),
        "unusable_samples": F.sum("unusable"),
        "repeated_samples": F.sum(F.col("samples") - 1),
        "conflicts": F.count_if(F.col("least") < value),
        "longest_pause_seconds": F.max(F.when(is_valid, gap_seconds)),
        "restarts": F.when(is_counter(), F.count_if(value < F.col("previous.value"))),
    }
    return (
        lagged_df.groupBy(*SERIES_KEYS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select("metric", *label_map_and_text_columns(), *aggregates)
        .drop("labels")
    )
