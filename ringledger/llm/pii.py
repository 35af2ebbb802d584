"""Find and redact personal data, with built-in expressions only.

Values in a known format are found by that format. Together with strings that are plainly keys,
they are the seeds from which :mod:`ringledger.llm.bootstrap` learns the wordings that announce
personal data, such as "call me at" or "password", and so finds identifiers that no format lists.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.bootstrap import (
    BootstrapThresholds,
    BootstrapResult,
    bootstrap,
    extract_context_patterns,
)
from ringledger.llm.columns import (
    evaluate_once,
    document_key,
    replace_row_text,
    prefix_scan,
    sanitized_text,
)
from ringledger.llm.pii_formats import PII_FORMATS, PiiFormat
from ringledger.llm.spans import select_span_fields, replace_spans
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

ALPHANUMERIC, JOINER = r"\p{L}\p{N}", r"._%+@/\-"
# What could be an identifier: six or more characters, a digit among them, with inner punctuation
# and with single spaces between digits.
CANDIDATE_FORMAT = PiiFormat(
    "identifier",
    rf"(?<![{ALPHANUMERIC}{JOINER}])(?=[{ALPHANUMERIC}{JOINER}]*?[0-9])[+@]?[{ALPHANUMERIC}]++"
    rf"(?:(?:[{JOINER}]++|(?<=[0-9]) (?=[0-9]))[{ALPHANUMERIC}]++)*+",
    lambda value: F.length(value) >= 6,
)
# A candidate that is plainly a key: a cloud access key id, or a long jumble of letters and digits.
SECRET_KEY_PATTERN = (
    r"^(?:AKIA[A-Z2-7]{16}$|(?=\p{Alnum}{16,}+$)(?:\p{Alpha}*+[0-9]++\p{Alpha}){4})"
)
# Every value of any format holds one of these, so other texts need no closer look.
PII_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class PiiDetectionResult:
    """What was ``learned`` from ``docs``, and the spans that this ``added`` to some of them."""

    docs: DataFrame
    learned: BootstrapResult
    added: DataFrame

    def spans(self) -> DataFrame:
        """One row per input row: ``doc_id``, ``format_spans`` and ``learned_spans``.

        Both hold ``(kind, start, end)`` in code points. The first is in the order of ``FORMATS``
        and then of starts, and may overlap between kinds. The second overlaps nothing.
        """
        rows = self.docs.select(
            document_key().alias("document"),
            evaluate_once(sanitized_text(), format_spans).alias("format_spans"),
        )
        return self._with_learned(rows).select(
            "document.doc_id", "format_spans", "learned_spans"
        )

    def redacted(self, length_column: str = "n_chars") -> DataFrame:
        """Every input row, with ``[EMAIL]``, ``[IDENTIFIER]`` and so on in place of its spans.

        A changed text's ``length_column``, if there is one, is counted again. A row without spans,
        one with a null text included, stays exactly as it is.
        """

        def redact(text: Column) -> Column:
            spans = F.concat(format_spans(text), "learned_spans")
            return evaluate_once(
                spans, lambda own: F.when(F.size(own) > 0, replace_spans(text, own))
            )

        suspect = F.coalesce(F.col("text").rlike(PII_PREFILTER_PATTERN), F.lit(False))
        rows = self.docs.filter(suspect).select(
            document_key().alias("document"), F.struct("*").alias("row")
        )
        changed = replace_row_text(self.docs, length_column)
        examined = (
            self._with_learned(rows)
            .withColumn("text", evaluate_once(F.make_valid_utf8("row.text"), redact))
            .select(
                F.when(F.isnull("text"), F.col("row")).otherwise(changed).alias("row")
            )
        )
        return self.docs.filter(~suspect).union(examined.select("row.*"))

    def _with_learned(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(self.added, "document", "left")
        return joined.withColumn(
            "learned_spans", F.coalesce("learned_spans", F.array())
        )


def detect_pii(
    docs: DataFrame,
    known: DataFrame | None = None,
    caution: BootstrapThresholds = BootstrapThresholds(),
) -> PiiDetectionResult:
    """Search all texts whole. ``known (value)`` may add seeds, such as a list of customer ids.

    An identifier that is learned in one place is marked wherever it occurs. Null and empty texts
    have no spans. Null and repeated ids keep their rows, a value supports a pattern once however
    often it is copied, and no rows give no rows.
    """
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    mentions = materialize(_extract_mentions(texts))
    is_candidate = F.col("kind") == CANDIDATE_FORMAT.kind
    seeds = mentions.filter(
        ~is_candidate | F.col("value").rlike(SECRET_KEY_PATTERN)
    ).select("value")
    if known is not None:
        seeds = seeds.union(known.select("value").dropna())
    learned = bootstrap(mentions, seeds, texts, caution)
    added = (
        salted_join(mentions.filter(is_candidate), learned.values, "value", "document")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias(
                "learned_spans"
            )
        )
    )
    return PiiDetectionResult(docs, learned, materialize(added))


def format_spans(text: Column) -> Column:
    """The spans ``(kind, start, end)`` of all values in one of the ``FORMATS``."""
    found = F.concat(*(known.spans(text) for known in PII_FORMATS))
    bare = select_span_fields(found, "kind", "start", "end")
    return F.when(text.rlike(PII_PREFILTER_PATTERN), bare).otherwise(F.array())


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Each value in a known format, and each candidate that overlaps none, with its patterns."""
    text = F.col("text")
    found = F.concat(*(known.spans(text) for known in (*PII_FORMATS, CANDIDATE_FORMAT)))
    apart = evaluate_once(F.sort_array(found), _drop_overlapping_candidates)
    return (
        texts.select(
            "document", F.inline(F.when(text.rlike(PII_PREFILTER_PATTERN), apart))
        )
        .withColumn(
            "patterns", extract_context_patterns(F.col("before"), F.col("after"))
        )
        .select("document", "kind", "start", "end", "value", "patterns")
    )


def _drop_overlapping_candidates(spans: Column) -> Column:
    """Of spans in the order of their starts, drop the candidates that a known format overlaps."""

    def formatted(field: str) -> Column:
        return F.transform(
            spans,
            lambda span: F.when(span["kind"] != CANDIDATE_FORMAT.kind, span[field]),
        )

    def unless_covered(place: Column) -> Column:
        span = place["span"]
        overlaps = (place["reach"] > span["start"]) | (place["upcoming"] < span["end"])
        return F.when(
            (span["kind"] == CANDIDATE_FORMAT.kind) & overlaps, None
        ).otherwise(span)

    reach = prefix_scan(formatted("end"), F.greatest).alias("reach")
    upcoming = F.reverse(prefix_scan(F.reverse(formatted("start")), F.least)).alias(
        "upcoming"
    )
    places = F.arrays_zip(spans.alias("span"), reach, upcoming)
    return F.array_compact(F.transform(places, unless_covered))
