"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ringledger.llm import pii, queries
from ringledger.llm.bootstrap import BootstrapThresholds
from ringledger.llm.spans import listed
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows_equal, make_df, get_physical_plan


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
CREDENTIAL_PATTERN = re.compile(
    r'(?:(?<=password=)|(?<=token = "))\w+|\bAKIA(?=[A-Z]*[0-9])\w+'
)


def reference_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def redact(spark, texts, **options):
    detection = pii.detect_pii(documents(spark, enumerate(texts)), **options)
    return [row.text for row in detection.redacted().orderBy("doc_id").collect()]


@pytest.fixture
def lessons():
    """Return training texts with phone numbers in one context and unknown identifiers in two."""
    texts = [
        f"{generate_text(n, 9)} Call me at +1 555 010 {1000 + n}. {generate_text(-n, 9)}"
        for n in range(12)
    ]
    texts += [
        f"{generate_text(n, 5)} call me at ZX-{n}, {generate_text(-n, 5)}"
        for n in range(7000, 7004)
    ]
    texts += [
        f"{generate_text(n + 9, 5)} Pager: ZX-{n} {generate_text(9 - n, 5)}"
        for n in range(7000, 7004)
    ]
    return texts + ["We met at noon at home, at last."] * 40


def test_report_matches_reference_spans_and_adds_only_credentials(
    spark, data_dir, corpus
):
    def expected_row(doc):
        base_spans = reference_spans(doc["text"])
        credential_spans = [
            f"identifier:{m.start()}:{m.end()}"
            for m in CREDENTIAL_PATTERN.finditer(doc["text"])
        ]
        counts = (base_spans.count(kind) for kind in REFERENCE_PII_FORMATS)
        all_spans = ",".join(filter(None, [base_spans, *credential_spans]))
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )

    report_df = queries.personal_data(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    assert_rows_equal(report_df, map(expected_row, corpus))


def test_format_spans_match_reference_on_random_fragments(spark):
    fragments = [
        *"a.@-+ (9🙂é\n_",
        "b@c.d",
        "255.",
        "256.",
        "001.",
        "1.2.3.4",
        "+49 30 123456",
    ]
    fragments += ["4111 1111 1111 1111", "5500-0000-0000-0004", "١٢٣"]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(3000)
    ]
    spans_df = documents(spark, rows).select(
        "doc_id", listed(pii.format_spans(F.col("text")))
    )
    assert_rows_equal(spans_df, [(n, reference_spans(text)) for n, text in rows])


def test_identifiers_found_by_learned_pattern_are_redacted_in_any_context(
    spark, lessons, no_broadcast
):
    texts = [
        "Please call me at 030 5550 1234!",
        "🙂 (030 5550 1234)",
        "Look at 20240131 or R2D2X9.",
    ]
    expected = ["Please call me at [IDENTIFIER]!", "🙂 ([IDENTIFIER])", texts[2]]
    assert redact(spark, texts + lessons)[:3] == expected


def test_discovered_identifiers_seed_later_iterations(spark, lessons):
    texts = ["Her pager: QQ-98765", *lessons]
    assert (
        redact(spark, texts, caution=BootstrapThresholds(iterations=1))[0] == texts[0]
    )
    assert redact(spark, texts)[0] == "Her pager: [IDENTIFIER]"


def test_learns_same_patterns_without_broadcast(spark, lessons, monkeypatch):
    monkeypatch.setattr("ringledger.llm.bootstrap.BROADCAST_PHRASES", 0)
    patterns_df = pii.detect_pii(documents(spark, enumerate(lessons))).learned.patterns
    assert_rows_equal(
        patterns_df.select("side", "phrase"), [("before", "me at"), ("before", "pager")]
    )


def test_duplicates_of_one_seed_do_not_create_pattern(spark):
    texts = ["server build-2024"] + ["server 10.0.0.1"] * 50
    assert redact(spark, texts)[:2] == ["server build-2024", "server [IP]"]


def test_high_confidence_secrets_seed_patterns_for_weaker_ones(spark):
    texts = ["password=hunter22", *(f"password={n}a2b3c4d5e6f7a8b9" for n in range(3))]
    assert redact(spark, texts) == ["password=[IDENTIFIER]"] * 4


def test_learned_spans_do_not_overlap_format_spans(spark):
    known_df = make_df(spark, "value string", [("ab-10.0.0.1",), ("555-0100",)])
    docs_df = documents(spark, [(1, "ab-10.0.0.1 +1 (202) 555-0100 or 555-0100")])
    spans_df = (
        pii.detect_pii(docs_df, known_df).spans().select(listed(F.col("learned_spans")))
    )
    assert_rows_equal(spans_df, [("identifier:33:41",)])


def test_known_identifiers_are_used_as_seeds(spark):
    known_df = make_df(
        spark, "value string", [(f"C{n}",) for n in range(10000, 10004)] + [(None,)]
    )
    texts = [f"Account C{n}" for n in range(10000, 10006)]
    assert redact(spark, texts, known=known_df) == ["Account [IDENTIFIER]"] * 6


def test_redaction_merges_overlaps_and_handles_many_spans(spark):
    texts = [
        "\ufeff🙂 a@1.2.3.4.example and\ufeff9.9.9.9\ufeff 8.8.8.8.",
        "é 10.0.0.1;" * 20_000,
    ]
    expected = ["\ufeff🙂 [EMAIL] and\ufeff[IP]\ufeff [IP].", "é [IP];" * 20_000]
    assert redact(spark, texts) == expected


def test_n_chars_is_recomputed_only_for_redacted_text(spark):
    rows = [(1, "at 10.0.0.1", 11), (2, "version 2", None), (3, None, 7)]
    docs_df = make_df(spark, "doc_id long, text string, n_chars int", rows)
    assert_rows_equal(
        pii.detect_pii(docs_df).redacted(), [(1, "at [IP]", 7), *rows[1:]]
    )


def test_edge_case_rows_have_no_spans_and_are_unchanged(awkward, awkward_rows):
    detection = pii.detect_pii(awkward)
    assert_rows_equal(
        detection.spans(), [(doc_id, [], []) for doc_id, _ in awkward_rows]
    )
    assert_rows_equal(detection.redacted(), awkward.collect())


def test_empty_input_returns_no_rows(no_documents):
    assert pii.detect_pii(no_documents).spans().collect() == []
