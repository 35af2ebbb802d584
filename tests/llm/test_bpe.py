import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import bpe, queries, recipe
from ringledger.llm.pretokens import Pretokens
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, collect_column, make_df

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''strevmld   \n\t\u00a0\x1c1²!é数🙂S"


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return recipe.load_vocabulary(str(tokenizer_dir))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), max_size=4))
def test_pretokens_match_reference_regex(texts):
    pieces = Pretokens(pa.array(texts, pa.string())).pieces().to_pylist()
    assert pieces == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, example):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    class_filter = tiktoken.Encoding(
        "sieve", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    piece_counts = (
        Pretokens(pa.array([example + char for char in chars])).pieces().value_lengths()
    )
    same_class_chars = "".join(
        char for char, count in zip(chars, piece_counts.to_pylist()) if count == 1
    )
    assert same_class_chars == class_filter.decode(
        class_filter.encode_ordinary("".join(chars))
    )


def test_encode_matches_tiktoken_on_edge_cases(
    awkward, awkward_rows, vocabulary, library
):
    expected = [
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in awkward_rows
    ]
    assert_rows_equal(bpe.encode(awkward, vocabulary), expected)


@pytest.mark.parametrize(("chunk", "overlap"), [(4, 4), (7, 5), (32, 12)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, library, chunk, overlap
):
    rng = random.Random(chunk)
    fragments = [*EDGE_CASE_CHARS, "'re", "'ll", "'s", "letters" * 9, " " * 40, "\n\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, chunk, overlap)
    assert_rows_equal(
        encoded_df, [(n, library.encode_ordinary(text)) for n, text in rows]
    )


def test_passthrough_columns_are_preserved_for_short_and_chunked_texts(
    spark, vocabulary, library
):
    rows = [
        (1, text, source)
        for text in ("short", "long " * 20)
        for source in ("a", "a", None)
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, 32, 12, carry=["source"]
    )
    assert_rows_equal(
        encoded_df,
        [(n, source, library.encode_ordinary(text)) for n, text, source in rows],
    )


def test_decode_restores_original_bytes(awkward, awkward_rows, vocabulary):
    decoded_df = bpe.encode(awkward, vocabulary).select(
        "doc_id", bpe.decode("token_ids", vocabulary)
    )
    assert_rows_equal(
        decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in awkward_rows]
    )


def test_decode_handles_partial_characters_and_returns_null_for_invalid_ids(
    spark, vocabulary, library
):
    partial_ids = library.encode_ordinary("🙂")[:1]
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(partial_ids,), (None,), ([-1],), ([10**6],), ([1, None],)],
    )
    decoded = collect_column(
        ids_df.select(bpe.decode("ids", vocabulary).alias("bytes")), "bytes"
    )
    assert decoded == [library.decode_bytes(partial_ids), None, None, None, None]


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert bpe.encode(no_documents, vocabulary).collect() == []


def test_encode_rejects_insufficient_overlap(no_documents, vocabulary):
    with pytest.raises(ValueError, match="overlap"):
        bpe.encode(no_documents, vocabulary, 100, 2)


def test_report_contains_token_id_and_text_digests(spark, data_dir, corpus, library):
    def expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, data_dir), map(expected_row, corpus)
    )
