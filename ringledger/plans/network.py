"""Queries on the customer call graph."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.analytics import network
from ringledger.sources.tables import read_tables


def calling_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's community of mutual contacts and its size, for group offers."""
    return network.find_calling_communities(
        *read_tables(spark, data_dir, "cdr_records", "customers")
    )


def customer_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's PageRank, to identify whose churn would have the most impact."""
    return network.compute_customer_pagerank(
        *read_tables(spark, data_dir, "cdr_records", "customers")
    )


def churn_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's hop count to the nearest cancelled customer, since churn spreads."""
    return network.compute_churn_distance(
        *read_tables(spark, data_dir, "cdr_records", "customers")
    )
