import random
import re
from collections import Counter

from ringledger.llm import queries
from ringledger.llm.quality import (
    LINE_RULES,
    QualityThresholds,
    clean_lines,
    filter_clean_documents,
)
from ringledger.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import assert_rows_equal, collect_column, get_physical_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, gram in enumerate(trigrams)
            if trigram_counts[gram] > 1
            for n in range(3)
        }
    )
    counts = len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return doc_id, *counts, len(lines) - len(set(lines)), n_repeat_words, failed


def test_metrics_match_reference_on_edge_cases(awkward, awkward_rows):
    assert_rows_equal(
        clean_lines(awkward).select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in awkward_rows],
    )


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng, fragments = random.Random(4), [
        "a ",
        "b ",
        "c ",
        "#",
        "🙂",
        "\n",
        "\r\n",
        "\u00a0",
        "\x0b",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(500)
    ]
    metrics_df = clean_lines(documents(spark, rows)).select(BASE_COLUMNS)
    assert_rows_equal(metrics_df, [reference_quality_metrics(*row) for row in rows])


def test_lines_are_flagged_by_expected_rule(spark):
    # The low-quality lines are synthetic test data.
    expected_rules = {
        "Home | Our products | About us | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "  Read more…\r": "navigation",
        "Copyright 2020. ALL RIGHTS RESERVED.": "boilerplate",
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big%%% today.": "punctuation",
        'She said: "It costs $5 & tax!"\r': None,
        "これは文です。": None,
        f"{generate_text(1, 40)} That is why the privacy policy changed.": None,
        f"{generate_text(2, 10)} | {generate_text(3, 10)} | {generate_text(4, 10)}": None,
        " \t": None,
    }
    rows = (
        clean_lines(documents(spark, enumerate(expected_rules)))
        .orderBy("doc_id")
        .collect()
    )
    failed_rules = [
        next((rule for rule in LINE_RULES if row[f"n_{rule}_lines"]), None)
        for row in rows
    ]
    assert dict(zip(expected_rules, failed_rules)) == expected_rules


def test_removes_failing_lines_and_drops_documents_over_removal_threshold(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    menu = "Home | News | Sport"
    long_menu = " | ".join(generate_text(3, 60).split())
    rows = [
        (1, f"{menu}\n{first}\n\n{second}\n© 2020"),
        (2, f"{first}\n{long_menu}\n{second}"),
    ]
    assert_rows_equal(
        filter_clean_documents(documents(spark, rows)),
        [(1, f"{first}\n\n{second}", "web")],
    )


def test_keeps_document_exactly_at_threshold(spark):
    docs_df = documents(spark, [(1, "abcdef.\nxyz"), (2, "abcde.\nxyz")])
    assert collect_column(
        filter_clean_documents(docs_df, QualityThresholds(fewest_words=2)), "doc_id"
    ) == [1]


def test_n_chars_is_recomputed_after_cleaning(spark):
    docs_df = documents(spark, [(1, "abcdef.\nxyz")]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    assert_rows_equal(
        filter_clean_documents(docs_df, QualityThresholds(fewest_words=2)),
        [(1, "abcdef.", "web", 7)],
    )


def test_other_columns_pass_through(awkward, no_documents):
    assert_rows_equal(
        filter_clean_documents(awkward), awkward.where("doc_id = 10").collect()
    )
    assert (
        filter_clean_documents(no_documents).collect()
        == clean_lines(no_documents).collect()
        == []
    )


def test_report_avoids_shuffle_and_agrees_with_labels(spark, data_dir, corpus):
    report_df = queries.line_quality(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(report_df))
    assert_rows_equal(
        report_df.select(BASE_COLUMNS),
        [reference_quality_metrics(d["doc_id"], d["text"]) for d in corpus],
    )
    labeled_df = report_df.where("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    label_matches = [row.kept == bool(row.quality) for row in labeled_df.collect()]
    assert sum(label_matches) / len(label_matches) > 0.98
