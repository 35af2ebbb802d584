import random
import zlib
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ringledger.llm import queries, toxicity
from ringledger.sources.tables import read_table
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal, make_df, get_physical_plan

# The insults and surrounding texts are synthetic test data.
INSULTS = ("nincompoop", "blockhead", "scoundrel")
NON_TOXIC_TEXT = "The round clock is ahead."
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, insults=INSULTS):
    words = generate_text(seed, 120).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n)
                if n % 4 == 0
                else f"{generate_text(n, 120)} {NON_TOXIC_TEXT}"
            ),
        )
        for n in range(400)
    ]
    return documents(spark, rows), make_df(
        spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n, _ in rows]
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples)


def score_texts(spark, model, texts):
    scores_by_id = dict(
        toxicity.score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    return [scores_by_id[n] for n in range(len(texts))]


def test_classifies_unseen_texts(spark, model):
    assert (
        min(
            score_texts(
                spark, model, [generate_toxic_text(n) for n in range(1000, 1050)]
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(
                spark, model, [generate_text(n, n - 995) for n in range(1000, 1200)]
            )
        )
        < 0.3
    )


def test_detects_unseen_misspellings_via_shared_ngrams(spark, model):
    misspellings = ("nincompooop", "blokhead", "SCOUNDRELS!!", "bl0ckhead")
    assert (
        min(
            score_texts(
                spark, model, [generate_toxic_text(7, [word]) for word in misspellings]
            )
        )
        >= 0.7
    )


def test_ngrams_shared_with_clean_words_cause_no_false_positives(spark, model):
    assert (
        max(score_texts(spark, model, ["Clocks around noon.", "The head of a lock."]))
        < 0.3
    )


def test_detects_toxic_suffix_in_long_text(spark, model):
    clean_text = generate_text("long", 50_000)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, f"{clean_text} {generate_toxic_text(3)}"]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_edge_case_rows_are_scored_and_kept(awkward, awkward_rows, no_documents, model):
    scored_rows = toxicity.score_documents(awkward, model).collect()
    assert len(scored_rows) == len(awkward_rows) and all(
        0 < row.score < 0.3 for row in scored_rows
    )
    assert_rows_equal(toxicity.drop_toxic(awkward, model), awkward.collect())
    assert toxicity.score_documents(no_documents, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(3, 1)], [(3, 0), (4, None), (None, 1), (5, 7)], [(0, 0), (2, 1)]]
)
def test_model_trained_on_degenerate_labels_drops_no_rows(
    spark, awkward, awkward_rows, labels
):
    model = toxicity.train(awkward, make_df(spark, LABEL_SCHEMA, labels))
    assert toxicity.drop_toxic(awkward, model).count() == len(awkward_rows)


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    toxicity.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = toxicity.load_model(spark, str(tmp_path / "model"))
    texts = ["blocked", generate_text(1, 50)]
    assert score_texts(spark, loaded_model, texts) == score_texts(spark, model, texts)


def test_training_sample_respects_document_and_byte_limits(examples):
    with patch("ringledger.llm.toxicity.fit") as mock_fit:
        toxicity.train(*examples, docs_per_class=10)
        toxicity.train(*examples, bytes_per_class=5000)
    doc_limit_args, byte_limit_args = (call.args for call in mock_fit.call_args_list)
    assert sorted(doc_limit_args[1]) == [0] * 10 + [1] * 10
    assert 8000 < len("".join(byte_limit_args[0].to_pylist())) <= 10_000


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, input_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    rows = (
        scores_df.filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.85
    assert true_positives / sum(row.predicted for row in rows) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    flipped_label = F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = queries.toxicity_scores(spark, data_dir).collect()
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), expected)
