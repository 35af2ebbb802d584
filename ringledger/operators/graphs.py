"""Graph algorithms on ``(source, target)`` edge tables.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to one step. The edges of a high-degree node never go to a single task.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.joins import (
    SALT,
    HotKeys,
    hot_key_fingerprints,
    is_broadcastable,
    salted_join,
    with_group_aggregates,
)
from ringledger.workspace import MaterializedTable, materialize, scratch


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return :func:`component_labels` with the ``size`` of each component added."""
    return with_group_aggregates(
        component_labels(edges), ["component"], size=F.count("*")
    )


def component_labels(undirected_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    Edges are directed from the larger node to the smaller. The large-star and small-star steps of
    Kiveris et al. (2014) rewire them until every node points to the minimum of its component.
    The edge count never grows, and each iteration halves the length of a chain. One aggregation
    per iteration provides the new targets, the hot keys and the convergence check.
    """
    endpoints = ("source", "target")
    oriented_edges = undirected_edges.select(
        F.greatest(*endpoints), F.least(*endpoints)
    ).toDF(*endpoints)
    is_unconverged = (F.col("outgoing") > 0) & (
        F.col("outgoing") + F.col("incoming") > 1
    )
    with scratch(undirected_edges.sparkSession) as checkpoints:
        edges = checkpoints.keep(
            oriented_edges.filter(F.col("source") != F.col("target"))
        )
        while True:
            nodes = checkpoints.keep(
                _neighbourhood_stats(edges.rows),
                unsettled=F.count_if(is_unconverged),
                sources=hot_key_fingerprints("node", "outgoing", edges.count),
                targets=hot_key_fingerprints("node", "incoming", edges.count),
            )
            if not nodes.figures["unsettled"]:
                return materialize(
                    nodes.rows.select("node", F.col("smallest").alias("component"))
                )
            edges = checkpoints.keep(_small_star(_large_star(edges.rows, nodes), nodes))


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's in-degree, out-degree and the ``smallest`` of itself and its neighbours."""
    node, neighbour = F.col("source"), F.col("target")
    return (
        to_bidirectional_edges(edges)
        .groupBy(node.alias("node"))
        .agg(
            F.min(F.least(node, neighbour)).alias("smallest"),
            F.count_if(neighbour < node).alias("outgoing"),
            F.count_if(neighbour > node).alias("incoming"),
        )
    )


def _large_star(edges: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Redirect each edge to the minimum of its target's neighbourhood, preserving out-degrees."""
    hot_keys = HotKeys(edges, "target", known=nodes.figures["targets"])
    neighbourhood_min = nodes.rows.select(F.col("node").alias("target"), "smallest")
    joined_df = salted_join(edges, neighbourhood_min, "target", "source", busy=hot_keys)
    return joined_df.select("source", F.col("smallest").alias("target"))


def _small_star(edges: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    node = F.col("source")
    neighbour = F.col("target")
    smallest = F.col("smallest")
    hot_keys = HotKeys(edges, "source", known=nodes.figures["sources"])
    return (
        with_group_aggregates(edges, ["source"], hot_keys, smallest=F.min(neighbour))
        .select(F.when(neighbour != smallest, neighbour).otherwise(node), smallest)
        .toDF("source", "target")
        .distinct()
    )


def nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the nearest ``seed`` and its distance in ``hops`` for each ``node`` reachable from ``seeds``.

    Ties are broken by the smallest seed. A multi-source breadth-first search advances one hop per
    iteration until the frontier is empty. Edges are undirected, so any visited neighbour is in one
    of the last two frontiers and earlier frontiers need not be read.
    """
    initial_frontier = seeds.toDF("node").withColumns(
        {"hops": F.lit(0), "seed": F.col("node")}
    )
    with scratch(edges.sparkSession) as checkpoints:
        frontiers = [checkpoints.keep(initial_frontier)]
        with _prepare_edge_join(
            checkpoints.keep(to_bidirectional_edges(edges)).rows
        ) as join_to_edges:
            while frontiers[-1].count:
                candidates = join_to_edges(frontiers[-1].rows).select(
                    F.col("target").alias("node"),
                    (F.col("hops") + 1).alias("hops"),
                    "seed",
                )
                visited = checkpoints.union(frontiers[-2:]).select(
                    "node", F.lit(True).alias("seen")
                )
                reached = (
                    candidates.unionByName(visited, allowMissingColumns=True)
                    .groupBy("node")
                    .agg(
                        *(F.min(name).alias(name) for name in ("hops", "seed", "seen"))
                    )
                )
                frontiers.append(
                    checkpoints.keep(reached.filter(F.isnull("seen")).drop("seen"))
                )
        return materialize(checkpoints.union(frontiers))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores sum to one.

    ``edges`` must be materialized, have a positive ``weight`` and only reference nodes in
    ``nodes``. The score of a dangling node is distributed uniformly across all nodes.

    Each iteration gives every node the same base score and propagates all earlier scores by one
    hop. A score is therefore a weighted sum of *walks*: the mass reaching the node after 0, 1, 2...
    hops when every node starts with one unit. Walks are independent of the base scores, so all
    iterations reuse the same compiled plan and each collects only one scalar to the driver.
    """
    transitions = with_group_aggregates(edges, ["source"], sent=F.sum("weight")).select(
        "source", "target", (damping * F.col("weight") / F.col("sent")).alias("share")
    )
    initial_walks = nodes.toDF("node").withColumns(
        {"length": F.lit(0), "amount": F.lit(1.0)}
    )
    next_hop_aggregates = (F.max("length") + 1, F.sum(F.col("amount") * F.col("share")))
    total_mass = F.zeroifnull(F.sum("amount"))
    with scratch(nodes.sparkSession) as checkpoints, _prepare_edge_join(
        checkpoints.keep(transitions).rows
    ) as join_to_edges:
        walks = [checkpoints.keep(initial_walks, total=total_mass)]
        for _ in range(iterations):
            next_walks = (
                join_to_edges(walks[-1].rows)
                .groupBy("target")
                .agg(*next_hop_aggregates)
            )
            walks.append(
                checkpoints.keep(
                    next_walks.toDF(*initial_walks.columns), total=total_mass
                )
            )
        base_scores = F.lit(
            _iteration_base_scores([walk.figures["total"] for walk in walks])
        )
        score = F.sum(base_scores[F.col("length")] * F.col("amount"))
        return materialize(
            checkpoints.union(walks).groupBy("node").agg(score.alias("score"))
        )


def _iteration_base_scores(walk_totals: list[float]) -> list[float]:
    """Return the base score that makes each iteration's scores sum to one, latest iteration first."""
    node_count, *propagated_totals = walk_totals
    base_scores = []
    for _ in walk_totals:
        propagated_mass = sum(
            base * total for base, total in zip(base_scores, propagated_totals)
        )
        base_scores.insert(0, (1 - propagated_mass) / max(node_count, 1))
    return base_scores


@contextmanager
def _prepare_edge_join(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame with one row per ``node`` to its outgoing edges.

    Unless the edges are small enough to broadcast, they are salted on hot keys, repartitioned once
    and persisted, so each join shuffles only the node side.
    """
    if is_broadcastable(edges):
        yield lambda nodes: edges.join(
            nodes.withColumnRenamed("node", "source"), "source"
        )
        return
    hot_keys = HotKeys(edges, "source")
    partitioned_edges = (
        hot_keys.spread(edges, "source", "target").repartition("source", SALT).persist()
    )

    def join_to_edges(nodes: DataFrame) -> DataFrame:
        replicated_nodes = hot_keys.repeat(
            nodes.withColumnRenamed("node", "source"), "source"
        )
        return partitioned_edges.join(
            replicated_nodes.hint("shuffle_hash"), ["source", SALT]
        )

    try:
        yield join_to_edges
    finally:
        partitioned_edges.unpersist()
