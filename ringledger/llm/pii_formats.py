"""Regex-based PII formats: email addresses, IP addresses, card numbers and phone numbers.

The patterns avoid backtracking and start only where a leftmost match is possible, so long runs of
letters or digits cannot cause a stack overflow or quadratic matching time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.llm.columns import extract_all_matches, count_matches
from ringledger.llm.spans import find_spans

# Luhn checksum lookup table: maps each digit d to the digit sum of 2 * d.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
EMAIL_LOCAL_CHAR_PATTERN = r"[A-Za-z0-9._%+-]"
OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """A ``kind`` of PII, defined by a regex ``pattern`` and a ``valid`` predicate on its matches."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        """Return the spans from :func:`find_spans` that pass validation, tagged with ``kind``."""
        valid_spans = F.filter(
            find_spans(text, self.pattern), lambda span: self.valid(span["value"])
        )
        return F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(self.kind))
        )


def passes_luhn(number: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int")
        return F.when(index % 2 == 1, F.lit(LUHN_DOUBLED_DIGITS)[value]).otherwise(
            value
        )

    luhn_values = F.transform(
        F.reverse(extract_all_matches(number, "[0-9]")), to_luhn_value
    )
    return F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    digit_count = count_matches(value, "[0-9]")
    return (digit_count >= min_digits) & (digit_count <= max_digits)


PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR_PATTERN})){EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
    ),
    PiiFormat(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _has_digit_count_between(value, 16, 19) & passes_luhn(value),
    ),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _has_digit_count_between(value, 8, 15),
    ),
)
