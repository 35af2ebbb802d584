import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringledger.llm import queries
from ringledger.llm.embedding_dedup import (
    compute_cosine_upper_bounds,
    find_near_duplicate_vectors,
    route,
)
from tests.llm.corpus import connected_component_ids, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(ids, vectors, min_cosine=0.9):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    components = connected_component_ids(ids, lambda i, j: adjacency[i, j])
    return [
        (n, int(neighbors.sum()), c, n == c)
        for n, neighbors, c in zip(ids, adjacency, components)
    ]


def test_report_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(table["vec_id"], table["embedding"])
    assert_rows_equal(queries.embedding_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "pivots", "block_rows"),
    [(3, 0.995, 40, 4096), (8, 0.9, 12, 50), (2, 0.9999, 1, 300), (3, 0.5, 20, 200)],
)
def test_pairs_are_counted_exactly_once_at_cell_boundaries_and_in_dense_clusters(
    spark, dimensions, min_cosine, pivots, block_rows
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(500, dimensions))
    dense_cluster = base_vectors[0] + rng.normal(scale=0.02, size=(200, dimensions))
    vectors = np.vstack(
        [base_vectors, dense_cluster, base_vectors[:30], 3 * base_vectors[:30]]
    ).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = make_df(spark, SCHEMA, list(zip(ids, vectors)))
    result_df = find_near_duplicate_vectors(vectors_df, min_cosine, pivots, block_rows)
    assert_rows_equal(result_df, brute_force_dedup(ids, vectors, min_cosine))


def test_only_vectors_near_cell_boundary_are_replicated():
    vectors = [[1.0, offset, 0.0] for offset in (0.05, 0.3, 0.55, 0.95)]
    routes = route(pa.array(vectors), np.eye(3), radius=0.25).to_pylist()
    in_core, near_core, interior, on_boundary = (
        tuple(assignment.values()) for assignment in routes
    )
    assert (in_core, near_core) == ((1, []), (0, [0, 1]))
    assert (interior, on_boundary) == ((0, [0]), (0, [0, 2]))


@pytest.mark.parametrize("dimensions", [1, 2, 3, 64, 1536])
def test_cosine_upper_bounds_hold_despite_rounding(dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(900, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    upper_bounds = compute_cosine_upper_bounds(unit_vectors, unit_vectors[:300])
    assert (upper_bounds >= (unit_vectors @ unit_vectors[:300].T).max(axis=1)).all()
    assert dimensions < 64 or (upper_bounds[300:] < 0.9).mean() > 0.99


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    cluster_size, id_col = 150_000, F.col("id")
    noise = [F.hash(id_col, F.lit(axis)) / 2**37 for axis in range(7)]
    vector = F.array(F.when(id_col < cluster_size, 1.0).otherwise(-1.0), *noise)
    vectors_df = spark.range(cluster_size + 1).select(
        id_col.alias("vec_id"), vector.alias("embedding")
    )
    groups_df = (
        find_near_duplicate_vectors(vectors_df)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_rows_equal(
        groups_df, [(0, cluster_size - 1, cluster_size), (cluster_size, 0, 1)]
    )


def test_handles_edge_case_vectors(spark, no_broadcast):
    cases = [
        ((1, [1.0, 0, 0, 0]), (1, 1, True)),
        (
            (2, [9.0, 3, 3, 1]),
            (2, 1, False),
        ),  # Cosine similarity to the first vector is exactly 0.9
        ((3, [9.0, 3, 3, 1.0000001]), (1, 1, False)),
        ((4, [1e300, 1e300]), (3, 4, True)),
        ((5, [1e-300, 1e-300]), (3, 4, False)),
        ((5, [1e-300, 1e-300]), (3, 4, False)),
        ((None, [2.0, 2.0]), (3, 4, False)),
        ((6, [1.0, 1.0, 0.0]), (0, 6, True)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases += [
        ((n, vector), (0, n, True)) for n, vector in enumerate(invalid_vectors, 10)
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [row for row, _ in cases])
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []
