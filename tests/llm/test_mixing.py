import re
from collections import Counter

import pytest

from ringledger.llm import queries
from ringledger.llm.mixing import plan_mix, weights_by_name, round_robin_weights
from tests.llm.corpus import documents, split_words
from tests.support import assert_rows_equal, collect_column, recorded_writes


def reference_targets(sizes, budget):
    """Compute per-source targets for round-robin weights 5, 2, 1.

    Cap each source at two epochs and redistribute the excess until every target fits.
    """
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: 2.0 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_matches_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    budget = 1.5 * sizes.total()
    max_doc_size = max(row.size for row in rows)
    targets = reference_targets(sizes, budget)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_size for source in sizes
    )
    assert budget - max_doc_size < sampled_sizes.total() <= budget


@pytest.fixture
def three_sources(spark):
    sources = ["web"] * 900 + ["books"] * 500 + ["code"] * 100
    return documents(
        spark, [(n, "word " * (5 + n % 11), s) for n, s in enumerate(sources)]
    )


def test_report_matches_reference_targets(spark, data_dir, corpus):
    rows = queries.source_mix(spark, data_dir).collect()
    sizes = [(doc["doc_id"], len(split_words(doc["text"]))) for doc in corpus]
    assert_rows_equal([row[:2] for row in rows], sizes)
    assert_matches_targets(rows)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, no_broadcast):
    sources = (
        [None] * 200 + ["a"] * 300 + ["B"] * 20 + ["é"] * 90 + ["🙂", "\uffee", ""] * 40
    )
    rows = [(n, "w " * (n % 7), source) for n, source in enumerate(sources)] + [
        (999, None, "void")
    ]
    mix = plan_mix(
        documents(spark, rows), round_robin_weights([5, 2, 1]), 1.5, epochs=2
    )
    assert_matches_targets(mix.per_document().collect())


def test_high_cardinality_sources_avoid_single_partition_sort(spark, no_broadcast):
    rows = [
        (n, "w " * (1 + n % 40), f"{n * 7919 % 30_011:0>200}") for n in range(30_000)
    ]
    with recorded_writes() as plans:
        mix = plan_mix(
            documents(spark, rows), round_robin_weights([5, 2, 1]), 1.5, epochs=2
        )
    assert_matches_targets(mix.per_document().collect())
    leading_window_keys = re.findall(
        r"windowspecdefinition\(([a-zA-Z_]+)", "".join(plans)
    )
    assert leading_window_keys and all(
        key.startswith("_") for key in leading_window_keys
    )


def test_each_batch_has_target_proportions(three_sources):
    mix = plan_mix(
        three_sources, weights_by_name({"web": 1, "books": 3}), budget_share=0.4
    )
    mixed_rows = mix.documents().collect()
    assert sorted(collect_column(mix.schedule, "position")) == list(
        range(len(mixed_rows))
    )
    for start in range(0, len(mixed_rows) - 100, 100):
        word_counts = Counter()
        for row in mixed_rows[start : start + 100]:
            word_counts[row.source] += len(split_words(row.text))
        assert word_counts["books"] / word_counts["web"] == pytest.approx(3, rel=0.1)
        assert "code" not in word_counts


def test_documents_repeat_only_after_source_is_exhausted(three_sources):
    mix = plan_mix(
        three_sources, weights_by_name({}, others=1), budget_share=1.2, epochs=3
    )
    sample_counts = {
        (row.source, row.taken // row.size) for row in mix.per_document().collect()
    }
    assert sample_counts == {
        ("code", 3),
        ("books", 1),
        ("books", 2),
        ("web", 0),
        ("web", 1),
    }


def test_order_depends_on_seed_but_not_partitioning(three_sources):
    def get_doc_order(docs_df, seed):
        return collect_column(
            plan_mix(docs_df, round_robin_weights([1]), 0.5, seed=seed).documents(),
            "doc_id",
        )

    baseline = get_doc_order(three_sources, 1)
    assert baseline == get_doc_order(three_sources.repartition(7), 1)
    assert baseline != get_doc_order(three_sources, 2)


def test_oversized_budget_samples_each_edge_case_row_once_per_epoch(
    awkward, awkward_rows
):
    mix = plan_mix(awkward, round_robin_weights([1]), budget_share=5, epochs=2)
    expected = [(doc_id, 2 * len(split_words(text))) for doc_id, text in awkward_rows]
    assert_rows_equal(mix.per_document().select("doc_id", "taken"), expected)
    assert_rows_equal(
        mix.documents(), 2 * [row for row in awkward.collect() if split_words(row.text)]
    )


def test_samples_nothing_without_positive_weights(three_sources):
    mix = plan_mix(three_sources, weights_by_name({"web": -1}))
    assert_rows_equal(
        mix.per_document().select("target", "taken").distinct(), [(0.0, 0)]
    )


def test_empty_input_returns_empty_mix(no_documents):
    mix = plan_mix(no_documents, round_robin_weights([1]))
    assert mix.per_document().collect() == mix.documents().collect() == []
