"""Column expressions and join keys shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace means the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def extract_all_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text.

    The key sorts by ``doc_id``, nulls last. Any ``extra_cols`` are included in the content hash.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text", *extra_cols).alias("content"),
    )


def join_source_rows(
    docs: DataFrame, selected_docs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join ``selected_docs`` to ``docs`` on ``document``, adding the full source ``row``."""
    # With identical key types on both sides, the deduplication and the join share one shuffle.
    join_key = document_key(*extra_cols).cast(selected_docs.schema["document"].dataType)
    source_rows = docs.select(join_key.alias("document"), F.struct("*").alias("row"))
    return source_rows.dropDuplicates(["document"]).join(selected_docs, "document")


def replace_row_text(docs: DataFrame, length_column: str) -> Column:
    """Set ``row.text`` from the ``text`` column, and update ``length_column`` if ``docs`` has it."""
    row = F.col("row").withField("text", F.col("text"))
    if length_column not in docs.columns:
        return row
    return row.withField(
        length_column, F.length("text").cast(docs.schema[length_column].dataType)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum) with an associative function.

    Each pass doubles the range that an element covers, so ``n`` elements take ``O(n log n)`` steps
    instead of the ``O(n^2)`` needed to build the array by appending.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def build_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return evaluate_once(
        values, lambda array: F.aggregate(build_exponents(array), array, scan_step)
    )
