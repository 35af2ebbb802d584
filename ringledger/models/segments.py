"""Cluster customers into segments by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.money import exact_sum
from ringledger.workspace import materialize

USAGE = ("total_calls", "total_minutes", "total_spent")


def segment_customers_by_usage(
    calls: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return total calls, minutes, spend and a k-means ``segment`` for each customer with calls.

    Credits and negative durations are clipped to zero. The three features are log-transformed and
    standardised, so neither their units nor very heavy users dominate. Segments are numbered from
    0 in ascending order of usage.
    """
    usage = materialize(
        calls.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_calls"),
            (F.sum(_clip_at_zero("duration_seconds")) / 60).alias("total_minutes"),
            exact_sum(_clip_at_zero("cost")).alias("total_spent"),
        )
    )
    log_features = [F.log1p(name) for name in USAGE]
    num_distinct, *moments = usage.agg(
        F.count_distinct(*USAGE),
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if num_distinct < 2:
        return usage.withColumn("segment", F.lit(0))
    scaled_features = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = usage.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Spark's k-means fails when k exceeds the number of distinct points.
    model = KMeans(
        k=min(num_segments, num_distinct), seed=seed, maxIter=50, tol=0.005
    ).fit(features_df)
    center_sums = [center.sum() for center in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(center_sums)), key=center_sums.__getitem__)
    segment = F.array_position(F.lit(clusters_by_usage), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *usage.columns, segment.cast("int").alias("segment")
    )


def _clip_at_zero(column: str) -> Column:
    return F.greatest(column, F.lit(0))
