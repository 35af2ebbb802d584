"""Graph analytics on the customer-to-customer call graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import extract_digits, has_status
from ringledger.operators import graphs
from ringledger.operators.joins import HotKeys, salted_join
from ringledger.workspace import materialize


def build_call_edges(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Build directed ``source`` to ``target`` customer edges, with the call count as ``weight``.

    Self-loops are excluded. Phone numbers are matched on digits only, and a shared number is
    assigned to the lowest customer id.
    """
    number_owners = (
        customers.select(extract_digits("phone_number").alias("number"), "customer_id")
        .dropna()
        .groupBy("number")
        .agg(F.min("customer_id").alias("target"))
    )
    known_callers = customers.select(F.col("customer_id").alias("source"))
    call_counts = materialize(
        calls.groupBy(
            F.col("customer_id").alias("source"),
            extract_digits("destination_number").alias("number"),
        )
        .agg(F.count("*").alias("weight"))
        .dropna()
    )
    hot_keys = HotKeys(
        call_counts.select(F.explode(F.array("source", "number")).alias("end")), "end"
    )
    with_targets = salted_join(
        call_counts, number_owners, "number", "source", busy=hot_keys
    )
    return (
        salted_join(with_targets, known_callers, "source", "number", "semi", hot_keys)
        .filter(F.col("source") != F.col("target"))
        .select("source", "target", "weight")
    )


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return one undirected edge for each pair of customers who have both called each other."""
    endpoints = ("source", "target")
    return (
        edges.groupBy(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .count()
        .filter(F.col("count") == 2)
        .select(*endpoints)
    )


def find_calling_communities(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's connected component over mutual edges, labelled by its lowest id."""
    components = graphs.connected_components(
        find_mutual_edges(build_call_edges(calls, customers))
    )
    return _join_to_customers(customers, components).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("circle_id"),
        F.coalesce("size", F.lit(1)).alias("circle_size"),
    )


def compute_churn_distance(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's hop count over mutual edges to the nearest cancelled customer."""
    churned = customers.filter(has_status("cancelled")).select("customer_id")
    distances = graphs.nearest_seeds(
        find_mutual_edges(build_call_edges(calls, customers)), churned
    )
    return _join_to_customers(customers, distances).withColumnRenamed(
        "seed", "nearest_leaver"
    )


def compute_customer_pagerank(
    calls: DataFrame, customers: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each customer's calls received from other customers and call-weighted PageRank."""
    edges = materialize(build_call_edges(calls, customers))
    inbound_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("calls")
    )
    scores = graphs.page_rank(customers.select("customer_id"), edges, iterations)
    return scores.join(inbound_counts, "node", "left").select(
        F.col("node").alias("customer_id"),
        F.zeroifnull("calls").alias("calls_received"),
        F.col("score").alias("influence"),
    )


def _join_to_customers(customers: DataFrame, node_metrics: DataFrame) -> DataFrame:
    customer_metrics = node_metrics.withColumnRenamed("node", "customer_id")
    return customers.select("customer_id").join(customer_metrics, "customer_id", "left")
