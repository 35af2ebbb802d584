import pytest
from tokenizers import Tokenizer

from ringledger.llm import queries, recipe
from ringledger.llm.token_counts import (
    ByteLevelTokenizer,
    count_tokens,
    count_pretoken_pieces,
)
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return recipe.load_tokenizer(str(tokenizer_dir))


@pytest.fixture(scope="module")
def counted(tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: (
        len(text.encode()),
        len(hf_tokenizer.encode(text, add_special_tokens=False)),
    )


@pytest.mark.parametrize("common", [0, 20, 10**6])
def test_counts_match_reference_for_any_broadcast_limit(
    awkward, awkward_rows, tokenizer, counted, common
):
    expected = [(doc_id, *counted(text or "")) for doc_id, text in awkward_rows]
    assert_rows_equal(count_tokens(awkward, tokenizer, common), expected)


def test_counts_frequent_pretoken_too_long_to_broadcast(
    spark, tokenizer, counted, no_broadcast
):
    rows = [(n, f"{'-' * 80}\n{n}") for n in range(300)]
    expected = [(n, *counted(text)) for n, text in rows]
    assert_rows_equal(count_tokens(documents(spark, rows), tokenizer), expected)


def test_each_distinct_pretoken_is_counted_once(spark, tokenizer):
    docs_df = documents(spark, [(1, "the cat the cat"), (2, " cat<|endoftext|>zqxj")])
    expected = [("the", 1, 1), (" the", 1, 1), (" cat", 3, 1), ("zqxj", 1, 4)]
    assert_rows_equal(count_pretoken_pieces(docs_df, tokenizer), expected)


def test_empty_input_returns_no_rows(no_documents, tokenizer):
    assert count_tokens(no_documents, tokenizer).collect() == []


def test_load_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.load(str(tokenizer_dir / "word_bpe_49k.json"))


def test_report_flags_documents_over_token_limit(spark, data_dir, corpus, counted):
    counts = ((doc["doc_id"], *counted(doc["text"])) for doc in corpus)
    assert_rows_equal(
        queries.document_tokens(spark, data_dir), [(*c, c[2] > 1024) for c in counts]
    )
