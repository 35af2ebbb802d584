import hashlib
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ringledger.llm import bpe, pii, queries, recipe, simhash
from ringledger.sources.tables import read_table
from ringledger.workspace import materialize
from tests.llm.corpus import split_words
from tests.support import assert_rows_equal, collect_column


def apply_stages(spark, docs_df, input_dir):
    """Run all stages and return the input and each stage's output, keyed by name."""
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, input_dir))
    return results


@pytest.fixture(scope="module")
def after(spark, data_dir):
    return apply_stages(spark, read_table(spark, data_dir, "documents"), data_dir)


def test_all_stages_except_last_preserve_schema(after):
    *stage_dfs, _ = after.values()
    assert all(df.dtypes == after["input"].dtypes for df in stage_dfs)


def test_toxicity_stage_drops_toxic_documents(spark, data_dir, after):
    accepted_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("predicted = 0")
        .select("doc_id")
    )
    assert_rows_equal(after["toxicity"].select("doc_id"), accepted_df.collect())
    assert after["toxicity"].count() < after["input"].count()


def test_dedup_stage_keeps_one_document_per_group(after):
    groups_df = (
        simhash.find_near_duplicate_groups(after["toxicity"])
        .select("component_id")
        .distinct()
    )
    assert_rows_equal(after["simhash_near_dedup"].select("doc_id"), groups_df.collect())
    assert groups_df.count() < after["toxicity"].count()


def test_pii_stage_redacts_pii_and_leaves_other_documents_unchanged(after):
    has_pii = F.size(pii.format_spans(F.col("text"))) > 0
    has_pii |= F.col("text").rlike(r'password=\w|token = "\w|AKIA[A-Z]*[0-9]')
    input_df = after["simhash_near_dedup"]
    redacted_df = after["pii"]
    changed_rows = input_df.exceptAll(redacted_df).collect()
    assert changed_rows and redacted_df.count() == input_df.count()
    assert_rows_equal(input_df.filter(has_pii), changed_rows)
    assert redacted_df.filter(
        has_pii | (F.col("n_chars") != F.length("text"))
    ).isEmpty()


def test_document_counts_match_mix_plan(after):
    planned_rows = (
        recipe.plan_source_mix(after["pii"])
        .per_document()
        .filter("taken > 0")
        .collect()
    )
    sample_counts = {row.doc_id: row.taken // row.size for row in planned_rows}
    assert Counter(collect_column(after["mixing"], "doc_id")) == sample_counts
    assert set(sample_counts.values()) == {1, 2}


def test_bpe_stage_preserves_mix_positions(after):
    schedule_df = recipe.plan_source_mix(after["pii"]).schedule.select(
        "document.doc_id", "position"
    )
    assert_rows_equal(after["bpe"].select("doc_id", "position"), schedule_df.collect())


def test_end_to_end_token_ids_decode_to_mixed_texts(spark, data_dir, after):
    texts = [(row.doc_id, row.text.encode()) for row in after["mixing"].collect()]
    decoded_col = bpe.decode("token_ids", recipe.load_vocabulary())
    result_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", decoded_col, "decoded_sha256"
    )
    assert_rows_equal(
        result_df, [(*row, hashlib.sha256(row[1]).hexdigest()) for row in texts]
    )


def test_resumed_run_skips_completed_stages(spark, data_dir, tmp_path, monkeypatch):
    first_stage = Mock(return_value=spark.range(2))
    second_stage = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    second_stage.side_effect = lambda spark, docs_df, input_dir: docs_df
    assert_rows_equal(corpus_pipeline.run(spark, data_dir, str(tmp_path)), [(0,), (1,)])
    assert first_stage.call_count == 1


def test_all_stages_handle_edge_case_rows(spark, data_dir, awkward):
    docs_df = awkward.withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.lit(2**40)}
    )
    results = apply_stages(spark, docs_df, data_dir)
    mixed_rows = results["mixing"].collect()
    assert results["mixing"].dtypes == docs_df.dtypes
    assert mixed_rows and all(
        split_words(row.text) and row.score == "my score" for row in mixed_rows
    )
    assert_rows_equal(results["bpe"].select("doc_id"), [row[:1] for row in mixed_rows])


def test_empty_input_returns_no_rows(spark, data_dir, no_documents):
    assert apply_stages(spark, no_documents, data_dir)["bpe"].collect() == []
