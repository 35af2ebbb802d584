"""Similarity joins over size-limited cells, and the connected components of their matches.

Each item is assigned to one or more cells, as a member (index side) or a visitor (probe side), so
that every similar pair shares a cell with one item on each side. Oversized cells are split into
tiles. Each tile emits a spanning forest and link counts instead of the matching pairs, so its
output is never larger than its input.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.graphs import component_labels
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

# Takes a tile's members and visitors, and yields the row indices of matching pairs in batches.
TileMatcher = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


class UnionFind:
    """Vectorized union-find over ``0 .. size - 1`` that processes edges in batches."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def self_join_by_cell(
    df: DataFrame, matcher: TileMatcher, block_rows: int
) -> DataFrame:
    """Match rows ``(cell, visiting, node, copies, ...)`` within cells and materialize the result.

    Returns one row per tile and matched ``node``, with its ``root`` in the tile's spanning forest
    and ``n_links``, the sum of its neighbors' ``copies``. A tile pairs one block of about
    ``block_rows`` members with a similarly sized block of visitors.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        is_visitor = tile["visiting"].to_numpy()
        nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        members = node_indices[~is_visitor]
        visitors = node_indices[is_visitor]
        copies, n_links = np.zeros((2, len(nodes)), np.int64)
        copies[node_indices] = tile["copies"].to_numpy()
        forest = UnionFind(len(nodes))
        join_sides = tile.filter(pc.invert(tile["visiting"])), tile.filter(
            tile["visiting"]
        )
        for member_indices, visitor_indices in (
            matcher(*join_sides) if all(map(len, join_sides)) else ()
        ):
            left = members[member_indices]
            right = visitors[visitor_indices]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            forest.link(left, right)
        result = pa.table(
            {"node": nodes, "root": nodes[forest.roots], "n_links": n_links}
        )
        return result.filter(n_links > 0)

    tiles = _assign_tiles(df, block_rows).groupBy(
        "cell", "member_block", "visitor_block"
    )
    return materialize(
        tiles.applyInArrow(join_tile, "node long, root long, n_links long")
    )


def find_component_representatives(classes: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each matched ``node`` to its ``leader``: the minimum ``first`` in its component."""
    edges = matches.select(F.col("node").alias("source"), F.col("root").alias("target"))
    labeled_nodes = materialize(
        component_labels(edges).join(classes.select("node", "first"), "node")
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return salted_join(labeled_nodes, representatives, "component", "node").select(
        "node", "leader"
    )


def _assign_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Hash each row to one block on its own side and replicate it for each block on the other."""
    is_visitor = F.col("visiting")
    side_filters = {"member_blocks": ~is_visitor, "visitor_blocks": is_visitor}
    block_counts = (
        F.ceil(F.count_if(condition) / block_rows).alias(name)
        for name, condition in side_filters.items()
    )
    oversized_cells = materialize(
        df.groupBy("cell").agg(*block_counts).filter(F.greatest(*side_filters) > 1)
    )

    member_blocks, visitor_blocks = (
        F.greatest(name, F.lit(1)) for name in side_filters
    )
    own_block = F.pmod(
        F.xxhash64("node"), F.when(is_visitor, visitor_blocks).otherwise(member_blocks)
    )
    opposite_blocks = F.sequence(
        F.lit(0), F.when(is_visitor, member_blocks).otherwise(visitor_blocks) - 1
    )
    return (
        salted_join(df, oversized_cells, "cell", "node", "left")
        .withColumn("other", F.explode(opposite_blocks))
        .select(
            *df.columns,
            F.when(is_visitor, F.col("other"))
            .otherwise(own_block)
            .alias("member_block"),
            F.when(is_visitor, own_block)
            .otherwise(F.col("other"))
            .alias("visitor_block"),
        )
    )
