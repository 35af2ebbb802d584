"""Find near-duplicate vectors with an exact range join on the unit sphere.

For unit vectors, cosine similarity >= ``c`` is equivalent to Euclidean distance <=
``r = sqrt(2 - 2c)``. Each vector is assigned to its nearest pivot's cell and probes only the cells
that the triangle inequality cannot prune. Pivot selection affects performance, never the result:
clustered vectors stay in their home cell, while uniformly distributed ones probe many cells.

Vectors within ``r / 2`` of a pivot form a separate *core* cell. Every pair in a core is guaranteed
to match, so dense clusters of near duplicates are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.batches import limit_arrow_batch_size
from ringledger.llm.cells import self_join_by_cell, find_component_representatives
from ringledger.llm.offsets import hash_to_unit_interval
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

MIN_COSINE = 0.9
BLOCK_ROWS = 4_096
MAX_PIVOTS = 2_048
SAMPLE_PER_PIVOT = 8
# Number of vectors per matrix multiplication; bounds each task's working memory.
STRIPE_ROWS = 256
# Tolerances well above the floating-point error of a cosine and of a distance derived from it.
COSINE_SLACK, DISTANCE_SLACK = 1e-9, 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    num_pivots: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Each connected component is identified by its smallest id, and that row is kept. Null, empty
    and zero vectors have no links, nor do those with null or non-finite elements. Vectors of
    different dimensions are never linked. Duplicate rows are linked to each other, rows with a
    null id are never kept, and empty input produces empty output.

    Pivots are selected from a sample of ``SAMPLE_PER_PIVOT`` vectors per pivot. By default,
    ``num_pivots`` grows with the square root of the distinct vector count, up to ``MAX_PIVOTS``.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies from -1 to 1")
    input_df = vectors.select("vec_id", "embedding")
    distinct_vectors = materialize(
        input_df.filter(_is_finite_nonzero(F.col("embedding")))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    assignments = _assign_cells(
        distinct_vectors,
        choose_pivots(distinct_vectors, min_cosine, num_pivots),
        _cosine_to_euclidean(min_cosine),
    )
    pairwise_links = self_join_by_cell(
        _explode_cell_assignments(assignments),
        partial(_find_similar_pairs, min_cosine),
        block_rows,
    )
    links = pairwise_links.unionByName(_build_core_links(assignments))

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    vector_stats = distinct_vectors.join(
        degrees.join(find_component_representatives(distinct_vectors, links), "node"),
        "node",
        "left",
    )
    component_id = F.coalesce("leader", "first", "vec_id")
    return salted_join(input_df, vector_stats, "embedding", "vec_id", "left").select(
        "vec_id",
        (F.zeroifnull("others") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def choose_pivots(
    vectors: DataFrame, min_cosine: float, num_pivots: int | None = None
) -> np.ndarray:
    """Select pivots from a hash-based sample: cluster centroids, then farthest-first traversal."""
    count = vectors.count()
    num_pivots = num_pivots or min(MAX_PIVOTS, 4 + math.isqrt(count) // 16)
    sample_size = num_pivots * SAMPLE_PER_PIVOT
    hashed_df = vectors.select("embedding", F.xxhash64("embedding").alias("draw"))
    oversampled_df = hashed_df.filter(
        hash_to_unit_interval("draw") * count < 2 * sample_size
    )
    sample = (
        oversampled_df.orderBy("draw")
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = _normalize_rows(_to_scaled_matrix(sample))
    pivots = []
    max_similarity = np.full(len(unit_vectors), -np.inf)

    def add_pivot(pivot: np.ndarray) -> None:
        pivots.append(pivot)
        np.maximum(max_similarity, unit_vectors @ pivot, out=max_similarity)

    for index, vector in enumerate(unit_vectors[: 2 * num_pivots]):
        neighbors = unit_vectors[unit_vectors @ vector >= max(min_cosine, 0)]
        is_uncovered = max_similarity[index] < min_cosine
        if (
            is_uncovered
            and len(neighbors) >= SAMPLE_PER_PIVOT
            and len(pivots) < num_pivots
        ):
            add_pivot(_normalize_rows(neighbors.sum(axis=0, keepdims=True))[0])
    while len(pivots) < num_pivots and max_similarity.min() < min_cosine - COSINE_SLACK:
        add_pivot(unit_vectors[max_similarity.argmin()])
    return np.array(pivots)


def route(embeddings: pa.Array, pivots: np.ndarray, radius: float) -> pa.StructArray:
    """Return each vector's ``home`` cell and the cells it must probe (``visits``).

    Pivot ``p`` owns cell ``2p`` and core cell ``2p + 1``. If a match belongs to another pivot, the
    triangle inequality puts that pivot at most two radii farther from the vector than its own
    pivot, and the hyperplane bisecting the two pivots within one radius. If the match is in a
    core, its pivot is within 1.5 radii.

    Each pair must be compared exactly once, so core vectors probe only other cores, and cells of
    the same type are probed in one direction only. The parity of the pivot indices sets that
    direction, which balances probes across cells.
    """
    unit_vectors = _normalize_rows(_to_scaled_matrix(embeddings))
    shared_dims = min(unit_vectors.shape[1], pivots.shape[1])
    cosines = unit_vectors[:, :shared_dims] @ pivots[:, :shared_dims].T
    home_pivot = cosines.argmax(axis=1, keepdims=True)
    home_cosine = cosines.max(axis=1, keepdims=True)
    distances = _cosine_to_euclidean(cosines)
    search_radius = radius + DISTANCE_SLACK
    pivot_ids = np.arange(len(pivots))
    near_boundary = home_cosine - cosines <= search_radius * _cosine_to_euclidean(
        pivots[home_pivot[:, 0]] @ pivots.T
    )
    is_candidate = near_boundary & (
        distances - _cosine_to_euclidean(home_cosine) <= 2 * search_radius
    )
    in_core = _cosine_to_euclidean(home_cosine) <= radius / 2 - DISTANCE_SLACK
    is_outbound = (home_pivot != pivot_ids) & (
        (home_pivot + pivot_ids) % 2 == (home_pivot < pivot_ids)
    )

    probes_cell = is_candidate & ~in_core & (is_outbound | (home_pivot == pivot_ids))
    probes_core = (
        is_candidate & (distances <= 1.5 * search_radius) & (is_outbound | ~in_core)
    )
    vector_indices, cell_ids = np.nonzero(
        np.stack([probes_cell, probes_core], axis=2).reshape(len(unit_vectors), -1)
    )
    probed_cells = pa.ListArray.from_arrays(
        np.searchsorted(vector_indices, np.arange(len(unit_vectors) + 1)), cell_ids
    )
    return pa.StructArray.from_arrays(
        [(2 * home_pivot + in_core)[:, 0], probed_cells], ["home", "visits"]
    )


def compute_cosine_upper_bounds(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's cosine similarity to any of the ``candidates``.

    Both inputs hold unit vectors. By the triangle inequality, replacing the second half of each
    vector with its norm never increases the distance between two vectors. In single precision,
    this bound costs a quarter as much as the exact cosine.
    """
    half_dims = queries.shape[1] // 2
    left, right = (
        np.column_stack(
            [matrix[:, :half_dims], np.linalg.norm(matrix[:, half_dims:], axis=1)]
        ).astype(np.float32)
        for matrix in (queries, candidates)
    )
    rounding_error = (half_dims + 3) * np.finfo(np.float32).eps
    return (
        np.concatenate(
            [(stripe @ right.T).max(axis=1) for stripe in _iter_stripes(left)]
        )
        + rounding_error
    )


def _assign_cells(
    distinct_vectors: DataFrame, pivots: np.ndarray, radius: float
) -> DataFrame:
    """Add the ``home`` and ``visits`` columns, using separate cells for each vector length.

    The result is materialized so that a retried task cannot round a tie differently.
    """

    def route_batch(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [route(stripe, pivots, radius) for stripe in _iter_stripes(embeddings)]
        )

    limit_arrow_batch_size(distinct_vectors.sparkSession)
    route_udf = F.arrow_udf(route_batch, "struct<home: long, visits: array<long>>")
    cell_offset = F.size("embedding").cast("long") * (2 * len(pivots))
    return materialize(
        distinct_vectors.withColumn("route", route_udf("embedding")).select(
            "node",
            "copies",
            "embedding",
            (cell_offset + F.col("route.home")).alias("home"),
            F.transform("route.visits", lambda cell: cell_offset + cell).alias(
                "visits"
            ),
        )
    )


def _explode_cell_assignments(assignments: DataFrame) -> DataFrame:
    """Emit one row for each vector's home cell and one for each cell it probes."""
    exploded_cells = F.posexplode(F.array_prepend("visits", F.col("home"))).alias(
        "stop", "cell"
    )
    return assignments.select("*", exploded_cells).select(
        "cell",
        (F.col("stop") > 0).alias("visiting"),
        (F.col("cell") == F.col("home")).alias("at_home"),
        "node",
        "copies",
        "embedding",
    )


def _build_core_links(assignments: DataFrame) -> DataFrame:
    """Build the links within each core without comparing pairs, in the cell self-join's schema."""
    members = assignments.filter(F.col("home") % 2 == 1).select(
        "home", "node", "copies"
    )
    aggregations = F.min("node").alias("root"), F.sum("copies").alias("crowd")
    core_stats = materialize(members.groupBy("home").agg(*aggregations))
    return salted_join(members, core_stats, "home", "node").select(
        "node", "root", (F.col("crowd") - F.col("copies")).alias("n_links")
    )


def _find_similar_pairs(
    min_cosine: float, members: pa.Table, probes: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member and probe indices of the matching pairs in a tile.

    A pair with the same home cell is emitted once, with the smaller node id as the probe.
    """
    member_vectors, probe_vectors = (
        _to_scaled_matrix(table["embedding"].combine_chunks())
        for table in (members, probes)
    )
    member_nodes = members["node"].to_numpy()
    probe_nodes = probes["node"].to_numpy()
    in_home_cell = probes["at_home"].to_numpy()
    normalized_members = _normalize_rows(member_vectors)
    normalized_probes = _normalize_rows(probe_vectors)
    candidate_indices = np.flatnonzero(
        compute_cosine_upper_bounds(normalized_probes, normalized_members) >= min_cosine
    )
    for stripe in _iter_stripes(candidate_indices):
        cosines = (normalized_probes[stripe] @ normalized_members.T).ravel()
        pairs = np.flatnonzero(cosines >= min_cosine - COSINE_SLACK)
        probe_indices = stripe[pairs // len(member_vectors)]
        member_indices = pairs % len(member_vectors)
        is_match = ~in_home_cell[probe_indices] | (
            probe_nodes[probe_indices] < member_nodes[member_indices]
        )
        # Matrix product rounding depends on shape, so recheck pairs near the threshold one by one.
        for pair in np.flatnonzero(cosines[pairs] < min_cosine + COSINE_SLACK):
            is_match[pair] &= (
                _cosine_similarity(
                    member_vectors[member_indices[pair]],
                    probe_vectors[probe_indices[pair]],
                )
                >= min_cosine
            )
        yield member_indices[is_match], probe_indices[is_match]


def _iter_stripes(rows: np.ndarray | pa.Array) -> Iterator[np.ndarray | pa.Array]:
    return (
        rows[start : start + STRIPE_ROWS] for start in range(0, len(rows), STRIPE_ROWS)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix.

    Each row is scaled by a power of two so that its squared norm cannot overflow or underflow.
    """
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    return math.fsum(left * right) / math.sqrt(math.fsum(left**2) * math.fsum(right**2))


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
