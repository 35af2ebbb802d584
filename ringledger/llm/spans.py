"""Finding and replacing stretches of a text with built-in expressions.

Offsets count code points from 0, and a span ends before its ``end``. A text with very many spans
still takes about linear time.
"""

import codecs
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.llm.columns import extract_all_matches, evaluate_once, prefix_scan

CONTEXT_CHARS = 64
# Decoding drops a leading byte order mark; a spare one protects a text's own.
UTF32_BOM = codecs.BOM_UTF32_BE


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as ``(start, end, value, before, after)``.

    The last two are the nearest ``CONTEXT_CHARS`` characters up to the neighbouring matches.
    """

    def located(values: Column, gaps: Column) -> Column:
        def span(end: Column, at: Column) -> Column:
            return F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.substring(gaps[at], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[at + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        strides = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(prefix_scan(strides, operator.add), span)

    def if_any(values: Column) -> Column:
        spans = evaluate_once(
            F.split(text, pattern), lambda gaps: located(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return evaluate_once(extract_all_matches(text, pattern), if_any)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span ``(kind, start, end)``.

    Spans that overlap are replaced together, under the kind of the first.
    """

    def rewritten(ordered: Column, ends: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(UTF32_BOM), part), "UTF-32")

        def up_to_and_with(span: Column, at: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            covered, start = ends[at], span["start"]
            return F.when(start >= covered, F.concat(between(covered, start), tag))

        rest = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(ordered, up_to_and_with), ""), rest)

    def with_order(ordered: Column) -> Column:
        covered = prefix_scan(F.array_prepend(ordered["end"], 0), F.greatest)
        # With four bytes to a code point, an offset is reached without walking the text.
        wide = F.encode(text, "UTF-32")
        return evaluate_once(
            covered,
            lambda ends: evaluate_once(wide, lambda own: rewritten(ordered, ends, own)),
        )

    return evaluate_once(
        F.sort_array(select_span_fields(spans, "start", "end", "kind")), with_order
    )


def select_span_fields(spans: Column, *fields: str) -> Column:
    """The spans with only these fields, in this order."""
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
