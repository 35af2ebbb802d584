"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact Hamming distance join.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
the join, so a large group of exact duplicates costs no more than a single document.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringledger.llm.batches import limit_arrow_batch_size
from ringledger.llm.cells import self_join_by_cell, find_component_representatives
from ringledger.llm.columns import document_key, join_source_rows
from ringledger.llm.pigeonhole import (
    FINGERPRINT_BITS,
    BitPartition,
    plan_partitions,
    unpack_bits,
)
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 8_192
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint of the bits set in over half of the XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        set_bit_counts = unpack_bits(np.array(batch, np.uint64)).sum(
            axis=0, dtype=np.int32
        )
        bit_votes += 2 * set_bit_counts - len(batch)
    return np.packbits(bit_votes > 0, bitorder="little").view(np.int64).item()


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Null, empty and blank texts have
    fingerprint zero, which is matched like any other. Duplicate rows are preserved. Rows with a
    null ID are matched too, but ``component_id`` is null only if every ID in the component is null.
    Empty input gives empty output.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_size)
    groups_df = group_by_hamming_distance(fingerprints_df, max_distance).select(
        "fingerprint", "leader"
    )
    return salted_join(fingerprints_df, groups_df, "fingerprint", "document").select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, one whose ID is the component ID."""
    groups_df = group_by_hamming_distance(
        _compute_fingerprints(docs_df, shingle_size), max_distance
    )
    representatives_df = (
        groups_df.filter(F.col("first") == F.col("leader"))
        .select("first")
        .toDF("document")
    )
    return join_source_rows(docs_df, representatives_df).select("row.*")


def group_by_hamming_distance(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group a materialized ``(document, fingerprint)`` DataFrame into connected components.

    Returns each distinct ``fingerprint`` with its smallest document key (``first``) and its
    component's representative (``leader``).
    """
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    num_distinct = distinct_df.count()
    probes_df = _generate_probes(
        distinct_df,
        plan_partitions(distinct_df, num_distinct, max_distance),
        num_distinct,
        block_rows,
    )
    matches = self_join_by_cell(
        probes_df, partial(_verify_candidates, max_distance), block_rows
    )
    nodes_df = distinct_df.withColumn("node", F.col("fingerprint"))
    return nodes_df.join(
        find_component_representatives(nodes_df, matches), "node", "left"
    ).select("fingerprint", "first", F.coalesce("leader", "first").alias("leader"))


def _compute_fingerprints(docs_df: DataFrame, shingle_size: int) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            simhash(text or b"", shingle_size) for text in texts.to_pylist()
        )
        return pa.array(fingerprints, pa.int64())

    limit_arrow_batch_size(docs_df.sparkSession)
    fingerprint = F.arrow_udf(fingerprint_batch, "long")(F.col("text").cast("binary"))
    fingerprints_df = docs_df.select(
        document_key().alias("document"), fingerprint.alias("fingerprint")
    )
    return materialize(fingerprints_df)


def _generate_probes(
    distinct_df: DataFrame,
    partitions: Sequence[BitPartition],
    num_distinct: int,
    block_rows: int,
) -> DataFrame:
    """Generate the build and probe rows for the Hamming distance self-join.

    For each bit partition, a fingerprint gets one build row keyed by its own masked value, and
    probe rows (``visiting``) for the values within the partition's threshold. Of two different
    values, only the smaller probes the larger.
    """
    row_specs = [(partition.mask, 0, False) for partition in partitions]
    row_specs += [
        (partition.mask, flip, True)
        for partition in partitions
        for flip in partition.flips()
    ]
    specs_sql = ", ".join(
        f"struct({mask}L, {flip}L, {is_probe})" for mask, flip, is_probe in row_specs
    )
    num_cells = max(1, math.ceil(2 * num_distinct * len(row_specs) / block_rows))
    masked_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_value = masked_value.bitwiseXOR(F.col("flip"))
    join_key = F.xxhash64("mask", probe_value)
    return (
        distinct_df.selectExpr(
            "fingerprint", f"inline(array({specs_sql})) AS (mask, flip, visiting)"
        )
        .filter(probe_value >= masked_value)
        .select(
            F.pmod(join_key, num_cells), "visiting", "fingerprint", F.lit(1), join_key
        )
        .toDF("cell", "visiting", "node", "copies", "key")
    )


def _verify_candidates(
    max_distance: int, build_table: pa.Table, probe_table: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield build and probe row indices with equal join keys and a distance of 1 to ``max_distance``.

    The scan is vectorized: each iteration advances every probe row to its next candidate.
    """
    sort_order = np.argsort(build_table["key"].to_numpy())
    build_keys, build_fingerprints = (
        build_table[name].to_numpy()[sort_order] for name in ("key", "node")
    )
    probe_keys = probe_table["key"].to_numpy()
    probe_fingerprints = probe_table["node"].to_numpy()
    cursors, ends = (
        np.searchsorted(build_keys, probe_keys, side) for side in ("left", "right")
    )
    active_probes = np.flatnonzero(cursors < ends)
    while len(active_probes):
        distances = np.bitwise_count(
            (
                probe_fingerprints[active_probes]
                ^ build_fingerprints[cursors[active_probes]]
            ).view(np.uint64)
        )
        matched_probes = active_probes[(distances > 0) & (distances <= max_distance)]
        yield sort_order[cursors[matched_probes]], matched_probes
        cursors[active_probes] += 1
        active_probes = active_probes[cursors[active_probes] < ends[active_probes]]


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
