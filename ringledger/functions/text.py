"""Normalization and matching for user-entered text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(column: str) -> Column:
    """Strip non-digit characters from a phone number, returning null if no digits remain."""
    return F.nullif(F.regexp_replace(column, "[^0-9]+", ""), F.lit(""))


def normalize_text(column: str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def has_status(status: str) -> Column:
    """Check whether a customer's normalized status equals ``status``, which must be lowercase."""
    return normalize_text("status") == status


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string; a dot also matches newlines."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")
