"""Plan a Hamming distance join using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and assign thresholds of at least -1 that sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold in at
least one partition. Every such plan is exact; fingerprint statistics are used only to select the
cheapest one.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.batches import map_batches

FINGERPRINT_BITS = 64
# Distance distributions are exact within slices of this width; slices are assumed independent.
SLICE_BITS = 8
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 100


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and the maximum Hamming distance allowed on them for a candidate."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed_mask(self.bits)

    def flips(self) -> list[int]:
        """Return the XOR masks that enumerate all values within the threshold of a given value."""
        combinations_by_size = (
            combinations(self.bits, n) for n in range(self.threshold + 1)
        )
        return [
            _signed_mask(bits) for subsets in combinations_by_size for bits in subsets
        ]


def plan_partitions(
    fingerprints: DataFrame, count: int, distance: int
) -> list[BitPartition]:
    """Choose the bit partitions to probe for a table of ``count`` distinct ``fingerprint`` values.

    Estimates the cost of every partition count below the ``distance + 1`` used by the basic
    pigeonhole principle. Larger tables get fewer, wider partitions. The statistics take two passes
    over the data and collect a few thousand sums to the driver.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}")
    agreement = _sum_over_batches(
        fingerprints, _compute_bit_agreement, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    layouts = [
        group_correlated_bits(agreement, m) for m in range(1, max(distance, 1) + 1)
    ]
    slices = sorted(
        {s for layout in layouts for bits in layout for s in batched(bits, SLICE_BITS)}
    )
    histograms = _sum_over_batches(
        fingerprints,
        lambda bits: _compute_slice_histograms(bits, slices),
        len(slices) << SLICE_BITS,
    )
    slice_distributions = dict(
        zip(
            slices,
            map(_compute_distance_distribution, histograms.reshape(len(slices), -1)),
        )
    )

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        """Estimate the cost per fingerprint for each threshold from -1 to ``distance``."""
        distribution = reduce(
            np.convolve, (slice_distributions[s] for s in batched(bits, SLICE_BITS))
        )
        probe_counts = np.array(
            [math.comb(len(bits), n) for n in range(distance + 1)], float
        )
        candidate_counts = count * np.pad(distribution, (0, distance))[: distance + 1]
        return [0.0, *np.cumsum(PROBE_COST * probe_counts + candidate_counts)]

    plans = [
        (allocate_thresholds(list(map(estimate_costs, layout)), distance), layout)
        for layout in layouts
    ]
    (_, thresholds), best_layout = min(plans)
    return [
        BitPartition(bits, threshold)
        for bits, threshold in zip(best_layout, thresholds)
        if threshold >= 0
    ]


def group_correlated_bits(
    agreement: np.ndarray, num_partitions: int
) -> list[tuple[int, ...]]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    Low-entropy bits end up in the same partition, which can be given a low threshold or skipped,
    while the other partitions stay selective.
    """
    correlation = np.abs(agreement)
    unassigned_bits = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_partitions in range(num_partitions, 0, -1):
        group = []
        for _ in range(len(unassigned_bits) // remaining_partitions):
            group.append(
                unassigned_bits.pop(
                    correlation[np.ix_(unassigned_bits, group or unassigned_bits)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, using dynamic programming.

    ``costs[p][t + 1]`` is the cost of threshold ``t`` for partition ``p``. A pair that exceeds
    threshold ``t`` differs in at least ``t + 1`` bits, and these bounds must sum to
    ``distance + 1``. ``best[n]`` is the cheapest allocation so far whose bounds sum to ``n``.
    """
    best = {0: (0.0, ())}
    for partition_costs in costs:
        best = {
            total: min(
                (
                    cost + partition_costs[total - allocated],
                    (*thresholds, total - allocated - 1),
                )
                for allocated, (cost, thresholds) in best.items()
                if allocated <= total
            )
            for total in range(distance + 2)
        }
    return best[distance + 1]


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _sum_over_batches(
    fingerprints: DataFrame,
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each batch's unpacked bits and sum the results element-wise."""

    def aggregate_batch(batch: pa.RecordBatch) -> list:
        return [
            np.arange(length),
            aggregate_fn(unpack_bits(batch["fingerprint"].to_numpy())).ravel(),
        ]

    partial_sums = map_batches(
        fingerprints.select("fingerprint"), aggregate_batch, "entry long, amount long"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["entry"].to_numpy(), sums["amount"].to_numpy(), length)


def _compute_bit_agreement(bits: np.ndarray) -> np.ndarray:
    """For each pair of bit positions, count agreements minus disagreements across fingerprints."""
    signs = 2.0 * bits - 1
    return (signs.T @ signs).astype(np.int64)


def _compute_slice_histograms(
    bits: np.ndarray, slices: Sequence[tuple[int, ...]]
) -> np.ndarray:
    slice_values = (
        np.packbits(bits[:, list(positions)], axis=1)[:, 0] for positions in slices
    )
    return np.array(
        [np.bincount(values, minlength=2**SLICE_BITS) for values in slice_values]
    )


def _compute_distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of all pairs at each Hamming distance within a slice."""
    probabilities = histogram / max(histogram.sum(), 1)
    values = np.arange(len(histogram))
    hamming_distances = np.bitwise_count(values[:, None] ^ values)
    return np.bincount(
        hamming_distances.ravel(), np.outer(probabilities, probabilities).ravel()
    )


def _signed_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
