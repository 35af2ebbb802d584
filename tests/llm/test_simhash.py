import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from ringledger.llm import pigeonhole, queries, simhash
from tests.llm.corpus import (
    documents,
    generate_text,
    connected_component_ids,
    split_words,
)
from tests.support import assert_rows_equal, collect_column, make_df


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(ids, simhashes, max_distance=4):
    return connected_component_ids(
        ids, lambda i, j: (simhashes[i] ^ simhashes[j]).bit_count() <= max_distance
    )


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    simhashes = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(ids, map("{:016x}".format, simhashes), reference_components(ids, simhashes))
    )


def fingerprints(spark, simhashes):
    signed_hashes = np.array(simhashes, np.uint64).view(np.int64).tolist()
    return make_df(
        spark, "document long, fingerprint long", list(enumerate(signed_hashes))
    )


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_report_matches_brute_force(spark, data_dir, corpus):
    expected = reference_groups([(doc["doc_id"], doc["text"]) for doc in corpus])
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


def test_groups_match_reference_on_edge_cases(awkward, awkward_rows):
    groups_df = simhash.find_near_duplicate_groups(awkward)
    hex_df = groups_df.withColumn("fingerprint", simhash.to_hex("fingerprint"))
    assert_rows_equal(hex_df, reference_groups(awkward_rows))


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(0, 8192), (4, 8192), (4, 60), (7, 500)]
)
def test_hamming_join_finds_matches_at_max_distance_and_in_dense_clusters(
    spark, distance, block_rows
):
    rng = random.Random(distance)
    simhashes = [rng.getrandbits(64) for _ in range(200)]
    simhashes += [
        flip_random_bits(value, distance + n % 2, rng)
        for n, value in enumerate(simhashes)
    ]
    simhashes += [
        flip_random_bits(simhashes[0], rng.randrange(6), rng) for _ in range(250)
    ]
    for _ in range(30):
        simhashes.append(flip_random_bits(simhashes[-1], distance, rng))
    groups = simhash.group_by_hamming_distance(
        fingerprints(spark, simhashes), distance, block_rows
    ).collect()
    component_ids = {row.fingerprint % 2**64: row.leader for row in groups}
    assert list(map(component_ids.get, simhashes)) == reference_components(
        range(len(simhashes)), simhashes, distance
    )


def test_allocate_thresholds_returns_min_cost_valid_allocation():
    costs = [
        [0, *np.cumsum(row)] for row in np.random.default_rng(5).integers(1, 99, (3, 5))
    ]
    valid_allocations = (
        t for t in itertools.product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1
    )
    expected = min(
        (sum(partition_costs[n + 1] for partition_costs, n in zip(costs, t)), t)
        for t in valid_allocations
    )
    assert pigeonhole.allocate_thresholds(costs, 4) == expected


def test_correlated_bits_are_grouped_and_not_probed(spark):
    rng = random.Random(2)
    even_mask = int("01" * 32, 2)
    simhashes = [
        rng.getrandbits(64) & ~even_mask | even_mask * rng.randrange(2)
        for _ in range(3000)
    ]
    plan = pigeonhole.plan_partitions(fingerprints(spark, simhashes), 10**6, 4)
    assert {bit % 2 for partition in plan for bit in partition.bits} == {1}
    assert sum(partition.threshold + 1 for partition in plan) == 5


def test_bit_partitions_widen_as_row_count_grows(spark):
    fingerprints_df = fingerprints(
        spark, [random.Random(n).getrandbits(64) for n in range(20_000)]
    )
    small_plan, large_plan = (
        pigeonhole.plan_partitions(fingerprints_df, count, 4)
        for count in (10**4, 10**11)
    )
    assert sorted(partition.threshold for partition in small_plan) == [0, 0, 0, 1]
    assert sorted(partition.threshold for partition in large_plan) == [1, 2]


def test_dedup_keeps_one_row_per_group_with_all_columns(awkward, awkward_rows):
    deduped_df = simhash.drop_near_duplicates(awkward)
    assert deduped_df.columns == awkward.columns and set(deduped_df.collect()) <= set(
        awkward.collect()
    )
    groups = {
        (fingerprint, component_id)
        for _, fingerprint, component_id in reference_groups(awkward_rows)
    }
    assert_rows_equal(
        deduped_df.select("doc_id"), [(component_id,) for _, component_id in groups]
    )


def test_removes_exact_and_near_duplicates(spark, no_broadcast):
    original = generate_text(1, 3000)
    rows = [(n, original) for n in range(10, 60)] + [
        (5, original + " More."),
        (70, generate_text(2, 80)),
    ]
    assert sorted(
        collect_column(simhash.drop_near_duplicates(documents(spark, rows)), "doc_id")
    ) == [5, 70]


def test_empty_input_returns_no_rows(no_documents):
    assert simhash.find_near_duplicate_groups(no_documents).collect() == []
