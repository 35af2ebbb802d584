"""Line-level quality filtering: remove non-prose lines, then filter documents by how much was removed.

All logic uses row-level built-in expressions, so it needs no shuffle and no Python UDF.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import (
    WORD_PATTERN,
    extract_all_matches,
    evaluate_once,
    count_matches,
    replace_row_text,
    sanitized_text,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation that ends a sentence or lead-in, followed by optional closing quotes and brackets.
SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]{0,3}\s*+\z"""
# Punctuation that is uncommon in prose.
NOISY_PUNCTUATION_PATTERN = r"[!#*$%&<>=~^{}]"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"[|›•·]| [>/] "
# Lowercase navigation link labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "share this",
    "sign in",
    "skip to content",
)
# Lowercase phrases that indicate legal or technical boilerplate.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPETITION_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. A document exactly at a threshold passes."""

    fewest_words: int = 50
    most_repeated_percent: int = 50
    most_lost_percent: int = 30
    menu_entry_words: int = 3
    notice_words: int = 30


def clean_lines(
    docs_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove low-quality lines and compute quality metrics for each document.

    Returns one row per input row, with ``doc_id`` and:

    - metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words
      covered by a repeated trigram);
    - ``base_failed``: whether the document has too few words or too much repetition;
    - ``kept``: whether it passes the base checks and the share of word characters in its failed
      lines is within the threshold;
    - ``lost_chars``: the number of word characters in failed lines;
    - ``n_<rule>_lines``: failed line counts, by the first of ``LINE_RULES`` that each line fails;
    - ``clean_text``: the text with failed lines removed. Blank lines are preserved.

    Null text is treated as empty and fails the minimum word count. Runtime is ``O(n log n)`` in
    the text length. Rows with null or duplicate IDs are preserved. Empty input gives empty output.
    """
    return _compute_quality_metrics(
        docs_df.select("doc_id", sanitized_text().alias("text")), "doc_id", thresholds
    )


def filter_clean_documents(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    length_column: str = "n_chars",
) -> DataFrame:
    """Return the rows that :func:`clean_lines` marks as ``kept``, with their cleaned ``text``.

    ``length_column`` is recomputed if present.
    """
    rows_df = docs_df.select(F.struct("*").alias("row"), sanitized_text().alias("text"))
    # Filter with explode: predicate pushdown would make a regular filter evaluate the rules twice.
    text_if_kept = F.explode(F.when(F.col("kept"), F.array("clean_text"))).alias("text")
    filtered_df = _compute_quality_metrics(rows_df, "row", thresholds).select(
        "row", text_if_kept
    )
    return filtered_df.select(
        replace_row_text(docs_df, length_column).alias("row")
    ).select("row.*")


def first_failed_rule(
    line: Column, n_words: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first of ``LINE_RULES`` that a line of ``n_words`` words fails, or null if none."""

    def is_menu(n_separators: Column) -> Column:
        n_entry_words = n_words - n_separators
        return (n_separators >= 2) & (
            n_entry_words <= thresholds.menu_entry_words * (n_separators + 1)
        )

    def has_boilerplate(lowercase_line: Column) -> Column:
        return reduce(operator.or_, map(lowercase_line.contains, BOILERPLATE_PHRASES))

    normalized_line = F.btrim(F.lower(line), F.lit(" \t\r.!…:«»<>"))
    is_nav_link = (n_words <= thresholds.menu_entry_words + 1) & normalized_line.isin(
        *NAVIGATION_LINES
    )
    is_noisy = count_matches(line, NOISY_PUNCTUATION_PATTERN) > F.greatest(
        n_words / 2, F.lit(2)
    )
    return (
        F.when(n_words == 0, None)
        .when(
            is_nav_link
            | evaluate_once(count_matches(line, MENU_SEPARATOR_PATTERN), is_menu),
            "navigation",
        )
        .when(
            (n_words <= thresholds.notice_words)
            & evaluate_once(F.lower(line), has_boilerplate),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _compute_quality_metrics(
    texts_df: DataFrame, passthrough_column: str, thresholds: QualityThresholds
) -> DataFrame:
    def classify_line(line: Column) -> Column:
        def build_line_struct(words: Column) -> Column:
            rule = first_failed_rule(line, F.size(words), thresholds)
            return F.struct(
                line.alias("text"), words.alias("words"), rule.alias("rule")
            )

        return evaluate_once(extract_all_matches(line, WORD_PATTERN), build_line_struct)

    def count_word_chars(lines: Column) -> Column:
        return F.length(F.array_join(F.flatten(lines["words"]), ""))

    def get_failed_lines(rule: str) -> Column:
        return F.filter("lines", lambda line: line["rule"] == rule)

    lines = F.col("lines")
    lines_with_words = F.filter(lines, lambda line: F.size(line["words"]) > 0)["text"]
    base_metrics = {
        "n_words": F.size(F.flatten(lines["words"])),
        "word_chars": count_word_chars(lines),
        "n_symbols": count_matches("text", SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines_with_words)
        - F.size(F.array_distinct(lines_with_words)),
        "n_repeat_words": evaluate_once(
            F.flatten(lines["words"]), _count_repeated_ngram_words
        ),
    }
    removal_metrics = {
        "lost_chars": count_word_chars(
            F.filter(lines, lambda line: line["rule"].isNotNull())
        )
    }
    removal_metrics |= {
        f"n_{rule}_lines": F.size(get_failed_lines(rule)) for rule in LINE_RULES
    }
    clean_text = F.array_join(
        F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
    )

    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.most_repeated_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.fewest_words) | is_repetitive
    exceeds_removal_limit = 100 * F.col(
        "lost_chars"
    ) > thresholds.most_lost_percent * F.col("word_chars")
    return (
        texts_df.withColumn("lines", F.transform(F.split("text", "\n"), classify_line))
        .withColumns(
            {
                name: metric.cast("long")
                for name, metric in (base_metrics | removal_metrics).items()
            }
        )
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
        )
        .select(
            passthrough_column,
            *base_metrics,
            "base_failed",
            "kept",
            *removal_metrics,
            clean_text.alias("clean_text"),
        )
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Duplicates are found by sorting. The first pass sorts longs that pack each n-gram's hash and
    start index, leaving few candidates. The second sorts only those candidates by their text,
    which rules out hash collisions.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPETITION_NGRAM_SIZE)

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["start"], ngram["start"] + REPETITION_NGRAM_SIZE - 1)

    # Trailing n-grams are truncated, but each has a different length, so they never match.
    candidates = _filter_duplicate_items(
        F.transform(words, pack_hash_and_start), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_items(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by ``key`` first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, matches_neighbour)

    return evaluate_once(F.sort_array(items), keep_adjacent_duplicates)
